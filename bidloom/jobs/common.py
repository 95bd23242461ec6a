"""Input helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.batch import get_state_table
from bidloom.operators.auction.enrichment import with_state, with_empty_state
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.operators.requests.slots import extract_first_slots
from bidloom.operators.state.store import entries_to_user_state
from bidloom.operators.state.user_state import UserState
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.scratch import new_scratch_path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def read_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    return Inventory(*read_tables(spark, data_dir, *Inventory._fields))


def read_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> UserState:
    """Read user state from ``data_dir``, or from the latest export, rebuild or sweep in ``state_dir`` if set."""
    if state_dir is None:
        return entries_to_user_state(read_table(spark, data_dir, "state_entries"))
    state_table = get_state_table(spark, state_dir)
    if not state_table.commits():
        raise LookupError(f"no state is published in {state_dir}")
    return entries_to_user_state(state_table.read())


def read_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_first_slots(read_table(spark, data_dir, "bid_requests"))


def read_slots_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = read_table(spark, data_dir, "campaigns")
    return with_state(
        read_slots(spark, data_dir), read_state(spark, data_dir), campaigns
    )


def read_slots_without_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_empty_state(read_slots(spark, data_dir))
