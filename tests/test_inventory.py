"""Tests for loading inventory uploads and publishing snapshots."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from bidloom.functions.numbers import parse_int, parse_price
from bidloom.jobs import inventory as jobs
from bidloom.jobs.common import read_inventory
from bidloom.sources.connectors import read_uploaded_lines
from bidloom.sources.outputs import AppendTable
from bidloom.sources.snapshots import SnapshotCatalog
from tests.builders import inventory, write_tables
from tests.comparison import read_latest_commit, collect_rows

ONE_CAMPAIGN = inventory(("c", "A", "1", 1))
CAMPAIGN_HEADER = "id,advertiser_id,category,bid_price,frequency_cap,active"


def upload(upload_id, table_name, *lines):
    return [
        (upload_id, f"{table_name}.csv", i + 1, line) for i, line in enumerate(lines)
    ]


def test_numbers_parse_strictly(spark):
    expected = {
        "+7": (7, Decimal(7)),
        "-2147483648": (-2147483648, None),
        "2147483648": (None, None),
        "1.00005": (None, Decimal("1.0001")),
        "999999.99994": (None, Decimal("999999.9999")),
        "999999.99995": (None, None),
        "1e2": (None, Decimal(100)),
        "1e-999999999": (None, Decimal(0)),
        **dict.fromkeys(
            ["", " 1", "1\n", "1d", "0x1", "٣", "Infinity", "1e999999999"], (None, None)
        ),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    actual_df = input_df.select(
        "text", struct(parse_int(input_df.text), parse_price(input_df.text))
    )
    assert dict(collect_rows(actual_df)) == expected


def test_rerun_completes_interrupted_load_without_duplicates(
    spark, tmp_path, out, monkeypatch
):
    lines = [
        *upload(
            1,
            "campaigns",
            CAMPAIGN_HEADER,
            "new,later,B,2,1,TRUE",
            "new,later,C,3,1,true",
            "c,later,D,4,1,true",
        ),
        *upload(
            2, "campaigns", CAMPAIGN_HEADER, "refused,later,B,2,1,true", "short,later"
        ),
        *upload(
            2, "creatives", "id,campaign_id,width,height,markup", "orphan,refused,1,1,"
        ),
        *upload(3, "advertisers", "", "domain,id,name", "later.example,later, Later "),
    ]
    data_dir = write_tables(tmp_path, **ONE_CAMPAIGN, inventory_lines=lines)
    original_insert_absent = AppendTable.insert_absent

    def fail_on_creatives(table, *args):
        if table.path.endswith("creatives"):
            raise InterruptedError
        return original_insert_absent(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "insert_absent", fail_on_creatives)
        jobs.inventory_csv_load(spark, data_dir, out)

    assert collect_rows(
        jobs.inventory_csv_load(spark, data_dir, out),
        "id",
        "upload_id",
        "name",
        "category",
    ) == [
        ("c", None, None, "A"),
        ("c-banner", None, None, None),
        ("c-owner", None, "c", None),
        ("later", 3, " Later ", None),
        ("new", 1, None, "B"),
    ]
    assert collect_rows(
        read_latest_commit(spark, f"{out}/refused_files"),
        "file_name",
        "status",
        "first_bad_line",
    ) == [
        ("campaigns.csv", "cell_count", 3),
        ("creatives.csv", "orphan", 2),
    ]


def test_duplicate_domain_fails_load_before_any_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **ONE_CAMPAIGN,
        inventory_lines=upload(1, "advertisers", "id,name,domain", "twin,,c.example"),
    )
    with pytest.raises(ValueError, match="c.example"):
        jobs.inventory_csv_load(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_only_active_campaigns_require_an_advertiser(spark, tmp_path):
    def write_with_orphan_campaign(active):
        campaigns = [
            *ONE_CAMPAIGN["campaigns"],
            ("stray", "nobody", "A", Decimal(1), 1, active),
        ]
        return write_tables(
            tmp_path / str(active), **{**ONE_CAMPAIGN, "campaigns": campaigns}
        )

    assert collect_rows(
        jobs.inventory_snapshot(spark, write_with_orphan_campaign(False)), "campaign_id"
    ) == [("c",)]
    with pytest.raises(Exception, match="campaign stray has no advertiser"):
        jobs.inventory_snapshot(spark, write_with_orphan_campaign(True))


def test_catalog_reports_effective_snapshots_and_snapshot_age(spark, tmp_path, out):
    snapshot = read_inventory(spark, write_tables(tmp_path, **ONE_CAMPAIGN)).snapshot()
    catalog = SnapshotCatalog(spark, out)
    with pytest.raises(LookupError):
        catalog.schedule(0, 0)

    assert [
        catalog.publish(snapshot, effective_ms) for effective_ms in (100, 300, 200)
    ] == [1, 2, 3]

    assert catalog.schedule(0, 50) == [(100, 1)]
    assert catalog.schedule(250, 300) == [(200, 3), (300, 2)]
    loaded_at_ms = collect_rows(catalog.versions.read(), "loaded_at_ms")[-1][0]
    assert collect_rows(catalog.gauges(loaded_at_ms + 61_500)) == [(3, 1, 61)]
    assert collect_rows(catalog.gauges(0)) == [(3, 1, 0)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 64)
    lines = [f"line {i}" if i % 7 else "" for i in range(60)]
    (tmp_path / "12").mkdir()
    (tmp_path / "12" / "campaigns.csv").write_text("\r\n".join(lines))
    assert collect_rows(read_uploaded_lines(spark, str(tmp_path))) == upload(
        12, "campaigns", *lines
    )
