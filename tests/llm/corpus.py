"""Builders for small test corpora. All data is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidloom.llm.batches import arrow_schema
from bidloom.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows

# Names that collide with operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "label",
    "score",
    "shard",
    "rate",
    "copy",
    "rule",
    "node",
    "identity",
    "_block",
    "a.b",
)


def _make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = arrow_schema(ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples in column order. Omitted fields are null."""
    return spark.createDataFrame(_make_arrow_table(ddl, rows))


def documents(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a corpus DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    return make_df(spark, SCHEMAS[table_name], rows).select(
        "*", *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", rows)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int = 60) -> str:
    """Generate text made of ten-word sentences of random words."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_same_rows(df.toArrow(), pa.table(connection.sql(query)))


def assert_native_plan(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
