"""Tests for output tables, scratch storage and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from bidloom.cli import main
from bidloom.sources.folders import Folder
from bidloom.sources.outputs import (
    GRACE_COMMITS,
    AppendTable,
    SnapshotTable,
    UpsertTable,
)
from bidloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.builders import make_impression, write_tables
from tests.comparison import read_latest_commit, collect_rows

SCHEMA = "key string, value int"


def make_key_value_df(spark, *values):
    return spark.sql(
        f"SELECT string(col1) AS key, col2 AS value FROM VALUES {', '.join(values)}"
    )


def test_failed_write_is_not_visible_to_readers(spark, out):
    table = SnapshotTable(spark, out, SCHEMA)
    assert table.read().isEmpty()
    table.write(make_key_value_df(spark, "('a', 1)"))
    with pytest.raises(Exception, match="midway"):
        table.write(
            spark.range(4).selectExpr(
                "'b' AS key", "if(id < 3, 2, raise_error('midway')) AS value"
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.write(make_key_value_df(spark, "('c', 3)"))
    assert (collect_rows(table.read()), collect_rows(table.read(before=1))) == (
        [("c", 3)],
        [("a", 1)],
    )


def test_append_skips_duplicate_commit_and_rejects_mismatched_checkpoint(spark, out):
    table = AppendTable(spark, out, SCHEMA, partition_by=["value"])
    for commit_number in (1, 2, 2):
        table.write(make_key_value_df(spark, f"('a', {commit_number})"), commit_number)
    assert collect_rows(table.read()) == [("a", 1), ("a", 2)]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(make_key_value_df(spark, "('a', 0)"), 1)


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_partitions(
    spark, out
):
    def make_partition_df(day, *values):
        return make_key_value_df(spark, *values).selectExpr("*", f"{day} AS day")

    def open_table():
        return UpsertTable(spark, out, f"{SCHEMA}, day int", "day", ["key"])

    table = open_table()
    table.write(
        make_partition_df(1, "('a', 1)", "('a', 2)", "('kept', 1)", "(NULL, 1)").union(
            make_partition_df(2, "('idle', 1)")
        )
    )
    unaffected_files = [file for file in table.read().inputFiles() if "day=2" in file]
    for value in ("('a', 3)", "(NULL, 4)", "('b', 5)"):
        table.write(make_partition_df(1, value))

    assert collect_rows(open_table().read(), "key", "value") == [
        (None, 4),
        ("a", 3),
        ("b", 5),
        ("idle", 1),
        ("kept", 1),
    ]
    earlier_version_df = open_table().read_sections(
        make_partition_df(1, "('a', 0)"), before=2
    )
    assert collect_rows(earlier_version_df, "key", "value") == [
        (None, 1),
        ("a", 3),
        ("kept", 1),
    ]
    assert [
        file for file in table.read().inputFiles() if "day=2" in file
    ] == unaffected_files
    assert [Path(path).name for path in table.superseded()] == [table.commits()[1]]


def test_writer_caches_commit_listing_and_deletes_only_its_own_superseded_commits(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table [1], old"
    existing_commit_dirs = [
        table_dir / f"commit={commit_number:010d}-0" for commit_number in range(3)
    ]
    for commit_dir in existing_commit_dirs:
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    table = SnapshotTable(spark, str(table_dir), SCHEMA)
    assert table.write(make_key_value_df(spark, "('a', 0)")) == 3

    monkeypatch.delattr(Folder, "find")
    while table.last_number() < 2 * GRACE_COMMITS:
        table.write(make_key_value_df(spark, "('a', 1)"))

    assert all(commit_dir.exists() for commit_dir in existing_commit_dirs)
    assert sorted(path.name for path in table_dir.iterdir()) == list(
        table.commits().values()
    )
    assert list(table.commits()) == [
        0,
        1,
        2,
        *range(GRACE_COMMITS - 1, 2 * GRACE_COMMITS + 1),
    ]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_paths(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(new_scratch_path(spark, "inner"))
        spark.range(3).write.parquet(str(inner_path))
    assert (
        inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not inner_path.exists()
    )
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_cli_runs_job_with_given_options(spark, tmp_path, out, capsys):
    data_dir = write_tables(
        tmp_path, impressions=[make_impression(1, 1), make_impression(2, 7_000)]
    )
    main(
        [
            "window_counts",
            "--data-dir",
            data_dir,
            "--output-dir",
            out,
            "--window-ms",
            "5000",
        ]
    )
    assert collect_rows(
        read_latest_commit(spark, f"{out}/result"), "window_end_ms"
    ) == [(5_000,), (10_000,)]
    main(["user_impression_totals", "--data-dir", data_dir])
    assert "top_campaign_id" in capsys.readouterr().out
