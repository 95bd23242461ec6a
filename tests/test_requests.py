"""Tests for request body decoding, identity resolution and skewed feed generation."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from bidloom.jobs import requests
from bidloom.operators.requests.decoding import (
    REQUEST_FIELDS,
    decode_bodies,
    flatten_requests,
)
from bidloom.operators.requests.traffic import generate_skewed_feed
from tests.builders import make_request, read_stored_rows, table, write_tables
from tests.comparison import read_latest_commit, collect_rows


def make_body(extra_fields="", banner='"w":300,"h":250', slot=""):
    return (
        f'{{"id":"r","imp":[{{"id":"1","banner":{{{banner}}}{slot}}}]{extra_fields}}}'
    )


# Synthetic request bodies, most of them intentionally malformed.
EXPECTED_STATUS_BY_BODY = {
    make_body(): "ok",
    f" \n{make_body()}\t": "ok",
    make_body(
        ',"unknown":{"id":5},"ID":7,"site":null,"tmax":null,"user":{"id":null},"device":{}'
    ): "ok",
    make_body(',"_marker":{},"_corrupt":1,"items":2'): "ok",
    make_body(slot=',"bidfloor":2'): "ok",
    make_body(slot=',"bidfloor":-2.5e-1,"tagid":null'): "ok",
    make_body(banner='"w":-2147483648,"h":2147483647'): "ok",
    '{"id":"r","imp":[]}': "no_imp",
    '{"id":"r","imp":[],"tmax":"soon"}': "malformed",
    '{"id":"r"}': "malformed",
    '{"id":7,"imp":[]}': "malformed",
    '{"Id":"r","imp":[]}': "malformed",
    '{"id":"r","imp":[null]}': "malformed",
    '{"id":"r","imp":{}}': "malformed",
    "{'id':'r','imp':[]}": "malformed",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    f"[{make_body()}]": "malformed",
    json.dumps(make_body()): "malformed",
    make_body()[:-1]: "malformed",
    make_body() + "}": "malformed",
    make_body() + make_body(): "malformed",
    make_body() + ',"more":1': "malformed",
    make_body() + "," + make_body(): "malformed",
    make_body() + ",{}]}": "malformed",
    make_body(',"user":""'): "malformed",
    make_body(',"tmax":""'): "malformed",
    make_body(',"bcat":{}'): "malformed",
    make_body(',"bcat":[["A"]]'): "malformed",
    make_body(',"user":{"id":{"a":1,"a":2}}'): "malformed",
    make_body(slot=',"tagid":5'): "malformed",
    make_body(',"cur":null'): "malformed",
    make_body(',"bcat":["A",null]'): "malformed",
    make_body(',"bcat":["A",1]'): "malformed",
    make_body(',"badv":"a.example"'): "malformed",
    make_body(',"site":{"domain":"d"}'): "malformed",
    make_body(',"device":{"geo":[]}'): "malformed",
    make_body(',"user":"u"'): "malformed",
    make_body(',"user":{"yob":true}'): "malformed",
    make_body(banner='"w":300'): "malformed",
    make_body(banner='"w":300.5,"h":250'): "malformed",
    make_body(banner='"w":2147483648,"h":250'): "malformed",
    make_body(slot=',"bidfloor":null'): "malformed",
    make_body(slot=',"bidfloor":true'): "malformed",
    make_body(slot=',"bidfloor":NaN'): "malformed",
}


def decode_test_bodies(spark, *bodies):
    return decode_bodies(
        table(spark, "request_bodies", [(i, 0, body) for i, body in enumerate(bodies)])
    )


def test_bodies_are_validated_strictly(spark):
    assert (
        dict(
            collect_rows(
                decode_test_bodies(spark, *EXPECTED_STATUS_BY_BODY), "body", "status"
            )
        )
        == EXPECTED_STATUS_BY_BODY
    )


def test_defaults_are_filled_and_text_is_unescaped(spark):
    actual = (
        decode_test_bodies(
            spark, make_body(r',"site":{"id":"ü\"😀"},"bcat":["B","A","B"]')
        )
        .first()
        .asDict(True)
    )
    defaults = {"bidfloor": 0.0, "bidfloorcur": "USD", "tagid": None, "secure": 0}
    assert actual["imp"] == [
        {"id": "1", "banner": {"w": 300, "h": 250, "pos": None}, **defaults}
    ]
    assert actual["site"] == {"id": 'ü"😀', "domain": None, "cat": [], "page": None}
    assert (actual["cur"], actual["bcat"], actual["badv"]) == (
        ["USD"],
        ["B", "A", "B"],
        [],
    )
    assert actual["usr"] is None and actual["device"] is None


def matches_schema(value, schema):
    if isinstance(schema, list):
        return type(value) is list and all(
            matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, str):
        is_int32 = type(value) is int and -(2**31) <= value < 2**31
        return {
            "string": type(value) is str,
            "int": is_int32,
            "double": type(value) in (int, float),
        }[schema]

    def is_valid_field(name, field):
        if name not in value:
            return not field.required
        return matches_schema(value[name], field.shape) or (
            value[name] is None and not field.required and not field.default
        )

    return type(value) is dict and all(
        is_valid_field(*entry) for entry in schema.items()
    )


def digest(body):
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        document = None
    if not matches_schema(document, REQUEST_FIELDS) or not document["imp"]:
        return (
            "no_imp" if matches_schema(document, REQUEST_FIELDS) else "malformed",
            *[None] * 14,
        )
    first_imp = document["imp"][0]
    user = document.get("user") or {}
    return (
        "ok",
        document["id"],
        next(
            user_id
            for user_id in (user.get("id"), user.get("buyeruid"), "anonymous")
            if user_id is not None
        ),
        len(document["imp"]),
        first_imp["id"],
        "{w}x{h}".format(**first_imp["banner"]),
        *map(
            first_imp.get,
            ("bidfloor", "bidfloorcur", "secure", "tagid"),
            (0, "USD", 0, None),
        ),
        (document.get("site") or {}).get("id"),
        ((document.get("device") or {}).get("geo") or {}).get("country"),
        *map(document.get, ("cur", "bcat", "badv"), (["USD"], [], [])),
    )


def generate_mutations(value):
    """Yield each variant of a document with one key removed or one value replaced by a sample of each JSON type."""
    yield from (
        None,
        True,
        7,
        -1.5,
        2**40,
        "",
        "word",
        [],
        [None],
        ["word"],
        [7],
        [[]],
        [{}],
        {},
        {"id": "x"},
    )
    if isinstance(value, dict):
        for key in value:
            yield {name: item for name, item in value.items() if name != key}
            yield from (
                value | {key: mutation} for mutation in generate_mutations(value[key])
            )
    elif isinstance(value, list):
        for i, item in enumerate(value):
            yield from (
                [*value[:i], mutation, *value[i + 1 :]]
                for mutation in generate_mutations(item)
            )


def make_complete_document(schema):
    if isinstance(schema, dict):
        return {
            name: make_complete_document(field.shape) for name, field in schema.items()
        }
    return (
        [make_complete_document(schema[0])] * 2
        if isinstance(schema, list)
        else {"string": "é\n", "int": 1, "double": 0.1}[schema]
    )


def test_decoder_matches_reference_parser_on_mutated_and_truncated_bodies(spark):
    full_body = json.dumps(make_complete_document(REQUEST_FIELDS))
    bodies = [
        *map(json.dumps, generate_mutations(make_complete_document(REQUEST_FIELDS))),
        *(full_body[:length] for length in range(len(full_body) + 1)),
    ]
    actual = collect_rows(flatten_requests(decode_test_bodies(spark, *bodies)))
    assert dict(zip(bodies, (row[2:] for row in actual))) == {
        body: digest(body) for body in bodies
    }


def test_ingest_matches_reference_parser_and_is_idempotent(spark, week_dir, out):
    bodies = read_stored_rows(week_dir, "request_bodies")
    expected = sorted(
        (row["record_id"], row["ts_millis"], *digest(row["body"])) for row in bodies
    )

    for _ in range(2):
        assert (
            collect_rows(requests.bid_request_ingest(spark, week_dir, out)) == expected
        )

    mirror_df = spark.read.parquet(f"{out}/request_mirror")
    assert collect_rows(mirror_df, "record_id", "id") == [
        (row[0], row[3]) for row in expected if row[2] == "ok"
    ]
    assert all("/event_date=" in file for file in mirror_df.inputFiles())
    rejected_df = spark.read.parquet(f"{out}/rejected_bodies")
    assert collect_rows(rejected_df, "record_id", "status") == [
        (row[0], row[2]) for row in expected if row[2] != "ok"
    ]


def test_long_chain_and_star_graph_each_form_one_identity_group(spark, tmp_path):
    user_order = [i * 37 % 201 for i in range(201)]
    chain_edges = [
        (f"u{user}", f"b{i}") for i in range(200) for user in user_order[i : i + 2]
    ]
    edges = [
        *chain_edges,
        *((f"fan{i}", "opt-out") for i in range(50)),
        ("b0", None),
        ("", ""),
    ]
    bid_requests = [
        make_request(i, usr={"id": user, "buyeruid": buyer})
        for i, (user, buyer) in enumerate(edges)
    ]

    groups_df = requests.user_identity_groups(
        spark, write_tables(tmp_path, bid_requests=bid_requests)
    )

    assert collect_rows(groups_df.groupBy("group_id", "group_size").count()) == [
        ("buyer:b0", 401, 401),
        ("buyer:opt-out", 51, 51),
        ("user:b0", 1, 1),
    ]


@pytest.mark.parametrize("exponent", [1.07, 1.0, 0.0, 2.5])
def test_feed_matches_expected_distributions(spark, exponent):
    num_rows = 100_000
    feed = generate_skewed_feed(
        spark.range(num_rows).selectExpr("id AS record_id", "0L AS ts_millis"),
        exponent=exponent,
    ).toPandas()
    ranks = feed["user_id"].str.removeprefix("user-").astype(int)
    weights = [(rank + 1) ** -exponent for rank in range(100_000)]

    def assert_within_sampling_error(count, probability):
        assert abs(count - num_rows * probability) <= 3 + 4 * math.sqrt(
            num_rows * probability
        )

    for low, high in [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 10),
        (10, 1_000),
        (1_000, 10_000),
        (10_000, 100_000),
    ]:
        assert_within_sampling_error(
            ranks.between(low, high - 1).sum(), sum(weights[low:high]) / sum(weights)
        )
    size_slot_counts = Counter(zip(feed["banner_w"], feed["banner_h"], feed["slot_id"]))
    assert ranks.between(0, 99_999).all() and len(size_slot_counts) == 4 * 50
    assert (feed["slot_id"].min(), feed["slot_id"].max()) == ("slot-001", "slot-050")
    for count in size_slot_counts.values():
        assert_within_sampling_error(count, 1 / 200)


def test_feed_is_written_as_csv_and_independent_of_input_partitioning_and_order(
    spark, sample_dir, out
):
    shuffled_df = (
        spark.read.parquet(f"{sample_dir}/bid_requests.parquet")
        .repartition(5)
        .orderBy(desc("id"))
    )
    feed_df = requests.skewed_request_feed(spark, sample_dir, out)
    assert (
        collect_rows(feed_df)
        == collect_rows(generate_skewed_feed(shuffled_df))
        != collect_rows(generate_skewed_feed(shuffled_df, seed=1))
    )
    assert read_latest_commit(spark, f"{out}/feed", "text").first().value == ",".join(
        feed_df.columns
    )
