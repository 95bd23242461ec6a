"""Predict an auction's fill probability from features available before its rule stages run.

The probability is the fill rate of auctions with the same candidate count, times a per-user factor:
users who often hit frequency caps and competitive separation have lower fill rates than expected.
Both terms are shrunk towards the average, and fitting them takes one aggregation of the log.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit

from bidloom.outcomes import is_filled
from bidloom.plans.records import deduplicate_records
from bidloom.plans.skew import lookup_join
from bidloom.sources.outputs import SnapshotTable
from bidloom.sources.scratch import materialize

# Prior weights, measured in auctions for a fill rate and in expected fills for a user factor.
RATE_PRIOR = 10.0
USER_PRIOR = 12.0

# Rates are keyed by candidates_initial and factors by user_id. Both keys are null for the overall rate.
_COEFFICIENTS_SCHEMA = (
    "term string, candidates_initial int, user_id string, value double"
)


def build_labelled_features(results: DataFrame) -> DataFrame:
    """Return deduplicated auctions with the model's features and the ``filled`` label."""
    return deduplicate_records(
        results, "user_id", "candidates_initial", is_filled().alias("filled")
    )


class FillModel(NamedTuple):
    coefficients: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> FillModel:
        aggregated = examples.groupBy("user_id", "candidates_initial").agg(
            count("*").alias("auctions"), count_if("filled").alias("fills")
        )
        fill_counts = materialize(aggregated, "fill-counts")
        overall_rate = fill_counts.agg(
            expr("coalesce(sum(fills) / sum(auctions), 0.5D) AS value")
        )
        rates = (
            fill_counts.groupBy("candidates_initial")
            .agg(F.sum("fills").alias("fills"), F.sum("auctions").alias("auctions"))
            .withColumn(
                "value",
                (col("fills") + overall_rate.scalar() * RATE_PRIOR)
                / (col("auctions") + RATE_PRIOR),
            )
            .select("candidates_initial", "value")
        )
        factor = (F.sum("fills") + USER_PRIOR) / (
            expr("sum(auctions * value)") + USER_PRIOR
        )
        counts_with_rates = lookup_join(
            fill_counts, rates, ["candidates_initial"], spread_by="user_id"
        )
        user_factors = counts_with_rates.groupBy("user_id").agg(factor.alias("value"))
        return cls(
            overall_rate.withColumn("term", lit("overall"))
            .unionByName(
                rates.withColumn("term", lit("rate")), allowMissingColumns=True
            )
            .unionByName(
                user_factors.withColumn("term", lit("factor")), allowMissingColumns=True
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillModel:
        return cls(SnapshotTable(spark, path, _COEFFICIENTS_SCHEMA).read())

    def save(self, path: str) -> None:
        SnapshotTable(self.coefficients.sparkSession, path, _COEFFICIENTS_SCHEMA).write(
            self.coefficients
        )

    def score(self, auctions: DataFrame) -> DataFrame:
        """Add ``p_fill`` to rows with record_id, user_id and candidates_initial."""
        rates = self.coefficients.filter("term = 'rate'").selectExpr(
            "candidates_initial", "value AS rate"
        )
        user_factors = self.coefficients.filter("term = 'factor'").selectExpr(
            "user_id", "value AS factor"
        )
        overall_rate = (
            self.coefficients.filter("term = 'overall'").select("value").scalar()
        )
        with_coefficients = lookup_join(
            lookup_join(auctions, rates, ["candidates_initial"]),
            user_factors,
            ["user_id"],
        )
        probability = least(
            coalesce("rate", overall_rate) * coalesce("factor", lit(1.0)), lit(1.0)
        )
        return with_coefficients.select(*auctions.columns, probability.alias("p_fill"))

    def errors(self, scored: DataFrame) -> DataFrame:
        """Compute the mean squared error of the model and an overall-rate baseline on scored, labelled auctions."""
        overall_rate = (
            self.coefficients.filter("term = 'overall'").select("value").scalar()
        )
        return scored.withColumn("overall", overall_rate).agg(
            count("*").alias("auctions"),
            expr("avg(pow(p_fill - int(filled), 2)) AS model_mse"),
            expr("avg(pow(overall - int(filled), 2)) AS baseline_mse"),
        )
