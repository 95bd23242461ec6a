"""Estimate the Zipf exponent of each day's per-user traffic by maximum likelihood."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from bidloom.functions.clock import utc_date
from bidloom.operators.requests.slots import is_identified_user
from bidloom.plans.records import deduplicate_records

MAX_EXPONENT = 10.0
_EXACT_SUM_RANKS = 1 << 15
_BISECTION_ITERATIONS = 55

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_log_rank_quadrature(num_ranks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes and weights to sum a smooth function of log rank: the head exactly, the tail as an integral."""
    head = np.log(np.arange(1, min(num_ranks, _EXACT_SUM_RANKS) + 1))
    low = math.log(len(head) + 0.5)
    high = math.log(num_ranks + 0.5)
    nodes, weights = np.polynomial.legendre.leggauss(64)
    tail = low + (nodes + 1) * (high - low) / 2
    return np.append(head, tail), np.append(
        np.ones(len(head)), weights * np.exp(tail) * (high - low) / 2
    )


def fit_exponent(auctions: np.ndarray, users: np.ndarray) -> float | None:
    """Fit the exponent to a histogram where ``users[i]`` users had ``auctions[i]`` auctions, by descending auctions.

    The likelihood peaks where the model's mean log rank, which decreases with the exponent, equals the observed mean.
    """
    if len(users) == 1:
        return None if users[0] == 1 else 0.0
    log_factorials = [math.lgamma(rank + 1) for rank in np.cumsum(users)]
    observed_mean = auctions @ np.diff(log_factorials, prepend=0.0) / (auctions @ users)
    log_ranks, weights = _build_log_rank_quadrature(int(users.sum()))
    low, high = 0.0, MAX_EXPONENT
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        expected_mean = np.average(
            log_ranks, weights=weights * np.exp(-mid * log_ranks)
        )
        low, high = (mid, high) if expected_mean > observed_mean else (low, mid)
    return high


def _fit_date(histogram: pd.DataFrame) -> pd.DataFrame:
    ordered = histogram.sort_values("auctions", ascending=False)
    auctions = ordered["auctions"].to_numpy()
    users = ordered["users"].to_numpy()
    return ordered.head(1).assign(
        users=users.sum(),
        auctions=auctions @ users,
        exponent=fit_exponent(auctions, users),
    )


def fit_daily_exponents(results: DataFrame) -> DataFrame:
    """Fit one exponent per date from a histogram of counts, which has fewer than sqrt(2n) rows for n auctions."""
    return (
        deduplicate_records(
            results.where(is_identified_user(col("user_id"))),
            "user_id",
            utc_date(col("ts_millis")).alias("event_date"),
        )
        .groupBy("event_date", "user_id")
        .agg(count("*").alias("auctions"))
        .groupBy("event_date", "auctions")
        .agg(count("*").alias("users"))
        .groupBy("event_date")
        .applyInPandas(
            _fit_date, "event_date date, users bigint, auctions bigint, exponent double"
        )
    )
