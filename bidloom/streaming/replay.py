"""Replay a stored log through a job that requires ordered input, for example in a backfill."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from bidloom.plans.sizing import estimate_input_bytes
from bidloom.settings import MICRO_BATCH_BYTES
from bidloom.sources.outputs import PartitionedTable
from bidloom.streaming.base import StreamJob

_MAX_REPLAY_BATCHES = 10_000


def _assign_batch_number(log: DataFrame, time_col: str, min_batches: int) -> Column:
    """Assign rows to consecutive batches of roughly equal size. Rows with the same timestamp share a batch."""
    required_batches = math.ceil(
        estimate_input_bytes(log) / MICRO_BATCH_BYTES.of(log.sparkSession)
    )
    num_batches = max(min_batches, min(required_batches, _MAX_REPLAY_BATCHES))
    if num_batches <= 1:
        return lit(0)
    bounds = log.agg(
        percentile_approx(time_col, [i / num_batches for i in range(1, num_batches)])
    ).first()[0] or [0]
    return size(F.filter(lit(sorted(set(bounds))), lambda bound: bound < col(time_col)))


def _get_undelivered_rows(
    log: DataFrame, delivered: DataFrame, time_col: str
) -> DataFrame:
    """Return the log rows not yet delivered, including new rows at the last delivered timestamp."""
    last_ts = delivered.agg(F.max(time_col)).first()[0]
    if last_ts is None:
        return log
    before_last = col(time_col) < last_ts
    at_last = col(time_col) == last_ts
    if log.filter(before_last).count() > delivered.filter(before_last).count():
        raise ValueError(
            f"the log has gained rows before {time_col} {last_ts}, which is past; replay it into a new folder"
        )
    return log.filter(col(time_col) > last_ts).unionByName(
        log.filter(at_last).exceptAll(delivered.filter(at_last))
    )


def _iter_commit_streams(
    inbox: PartitionedTable, commit_number: int, log: DataFrame
) -> Iterator[DataFrame]:
    """Yield a stream for each batch partition of a commit, in order. A resumed query reads only unprocessed files."""
    commit = inbox.commits()[commit_number]
    for partition in sorted(
        inbox.sections(commit), key=lambda name: int(name.partition("=")[2])
    ):
        yield log.sparkSession.readStream.schema(log.schema).parquet(
            f"{inbox.path}/{commit}/{partition}/part-*"
        )


def iter_replay_batches(
    job: StreamJob, log: DataFrame, time_col: str, min_batches: int = 2
) -> Iterator[DataFrame]:
    """Stage the log in the job's inbox in one pass, batched by ``time_col``, and yield each batch as a stream.

    The inbox records the delivered rows, so a replay can resume after a stop or after rows are appended to the log.
    New rows older than the last delivered timestamp cannot be replayed in order and raise ``ValueError``.
    """
    schema = f"{log.schema.toNullable().toDDL()}, delivery int"
    inbox = PartitionedTable(job.spark, f"{job.output_dir}/inbox", schema, "delivery")
    if (commit_number := inbox.last_number()) >= 0:
        yield from _iter_commit_streams(inbox, commit_number, log)
        log = _get_undelivered_rows(log, inbox.read().drop("delivery"), time_col)
    yield from _iter_commit_streams(
        inbox,
        inbox.write(
            log.withColumn("delivery", _assign_batch_number(log, time_col, min_batches))
        ),
        log,
    )


def replay(job: StreamJob, log: DataFrame, time_col: str, min_batches: int = 2) -> None:
    """Run ``job`` over the whole log, resuming from its checkpoint for each batch."""
    job.catch_up(iter_replay_batches(job, log, time_col, min_batches))
