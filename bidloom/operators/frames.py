"""Serialization for the two event topics. A frame is a zero magic byte, a four-byte schema ID and an Avro record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from bidloom.functions import avro
from bidloom.outcomes import FUNNEL_COLUMNS, OUTCOMES

# The wire formats of the topics.
NUM_SHARDS = 6
HEADER_BYTES = 5
IMPRESSION_SCHEMA_ID = 21
RESULT_SCHEMA_ID = 22
IMPRESSION_FIELDS = {
    "user_id": "string",
    "campaign_id": "string",
    "creative_id": "string",
    "category": "string",
    "price": "double",
    "ts_millis": "long",
}

SCHEMA = "topic string, record_id bigint, arrived_ms bigint, msg_key string, shard int, payload binary"
SHARD_SORT_COLUMNS = ("topic", "shard", "msg_key", "arrived_ms", "record_id")


def user_shard() -> Column:
    """Hash ``user_id`` to the topic shard that holds all of the user's events."""
    return pmod(xxhash64("user_id"), lit(NUM_SHARDS)).cast("int").alias("shard")


def _encode_header(schema_id: int) -> str:
    return f"X'00{schema_id:08X}'"


def _encode_frames(
    events: DataFrame, topic: str, schema_id: int, fields: list[str]
) -> DataFrame:
    return events.select(
        lit(topic).alias("topic"),
        "record_id",
        "arrived_ms",
        col("user_id").alias("msg_key"),
        user_shard(),
        expr(f"concat({_encode_header(schema_id)}, {', '.join(fields)}) AS payload"),
    )


def impression_frames(impressions: DataFrame) -> DataFrame:
    encoders = {
        "string": avro.encode_string,
        "double": avro.encode_double,
        "long": avro.encode_long,
    }
    fields = [
        encoders[avro_type](name) for name, avro_type in IMPRESSION_FIELDS.items()
    ]
    return _encode_frames(impressions, "impressions", IMPRESSION_SCHEMA_ID, fields)


def result_frames(results: DataFrame) -> DataFrame:
    """Encode results as frames. The payload is null if a result violates the schema, e.g. has an unknown outcome."""
    fields = [
        *map(avro.encode_string, ("request_id", "user_id", "imp_id")),
        avro.encode_long("ts_millis"),
        avro.encode_enum("outcome", OUTCOMES),
        avro.encode_optional("winner_campaign_id", avro.encode_string),
        avro.encode_optional("winner_price", avro.encode_double),
        *map(avro.encode_int, FUNNEL_COLUMNS),
    ]
    return _encode_frames(results, "auction_results", RESULT_SCHEMA_ID, fields)


def _any_null(*columns: str) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def unencodable_impressions(impressions: DataFrame) -> DataFrame:
    """Return the ``impression_frames`` rows with a null payload, without encoding the valid rows."""
    return impression_frames(impressions.filter(_any_null(*IMPRESSION_FIELDS)))


def unencodable_results(results: DataFrame) -> DataFrame:
    """Return the ``result_frames`` rows with a null payload, without encoding the valid rows."""
    missing_required_field = _any_null(
        "request_id", "user_id", "imp_id", "ts_millis", "outcome", *FUNNEL_COLUMNS
    )
    return result_frames(
        results.filter(missing_required_field | ~col("outcome").isin(*OUTCOMES))
    )


def build_sorted_frames(impressions: DataFrame, results: DataFrame) -> DataFrame:
    """Build frames for both topics, sorted by shard, user and arrival time.

    Reading a shard's files in name order returns each user's records contiguously, in arrival order.
    Range partitioning balances row counts, so a large shard or skewed user is split across tasks. Spark evaluates
    the input an extra time to sample the range boundaries, so events are encoded only after repartitioning.
    """

    def range_partition(events: DataFrame) -> DataFrame:
        return events.repartitionByRange(
            user_shard(), "user_id", "arrived_ms", "record_id"
        )

    frames = impression_frames(range_partition(impressions)).unionByName(
        result_frames(range_partition(results))
    )
    return frames.sortWithinPartitions(*SHARD_SORT_COLUMNS)


def decode_impressions(frames: DataFrame) -> DataFrame:
    """Add a ``status`` (ok, empty, other or corrupt) and the decoded impression fields, which are null unless ok."""
    is_impression = (
        f"substr(payload, 1, {HEADER_BYTES}) = {_encode_header(IMPRESSION_SCHEMA_ID)}"
    )
    body = f"if({is_impression}, substr(payload, {HEADER_BYTES + 1}), NULL)"
    status = f"""
        CASE WHEN payload IS NULL THEN 'empty'
             WHEN length(payload) < {HEADER_BYTES} OR substr(payload, 1, 1) <> X'00' THEN 'corrupt'
             WHEN NOT {is_impression} THEN 'other'
             WHEN record IS NULL THEN 'corrupt'
             ELSE 'ok' END AS status
    """
    return avro.with_decoded_record(
        frames, "record", body, IMPRESSION_FIELDS
    ).selectExpr(*frames.columns, status, "record.*")
