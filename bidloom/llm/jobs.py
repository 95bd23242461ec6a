"""Ready-to-run corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from bidloom.llm.exact_dedup import find_copies, without_white_space
from bidloom.llm.extraction import extract_main_text
from bidloom.llm.fingerprints import sketch
from bidloom.llm.jaccard import jaccard_components
from bidloom.llm.labels import is_held_out
from bidloom.llm.mixing import mix_sources
from bidloom.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from bidloom.llm.quality import fit_quality, score_quality
from bidloom.llm.sharding import assign_shards, shard_placement, uniform_topology
from bidloom.llm.tables import read_corpus, read_labels
from bidloom.llm.toxicity import fit_toxicity, score_toxicity
from bidloom.llm.url_filter import UrlRule, apply_url_rules, create_rules_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir, "documents"), width=4, threshold=0.85
    ).drop("text_hash")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest as kept, breaking ties by lowest id."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_copies(docs, without_white_space("text"), -length("text")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its offending sentences. Training excludes ``held_out`` labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; ``predicted`` is 1 for high quality. Training excludes ``held_out`` labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "content_score",
        "metadata_score",
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return cut_pieces(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, replacing its token ids with a checksum to avoid shuffling them."""
    checksummed = (
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(checksummed, capacity=SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document, or each piece of a longer one, to a 1,024-token sequence."""
    return packing_plan(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, with their token ids and document start offsets."""
    pieces = _tokenize_documents(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    )
    return assemble_sequences(pack_pieces(pieces, capacity=SEQUENCE_TOKENS))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for later estimating its overlap with any other text or collection."""
    return read_corpus(spark, data_dir, "documents").select(
        "doc_id", sketch(col("text")).alias("sketch")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added.

    ``size`` is the stored record size: the text's bytes plus a 16-byte header. ``law`` is "key" because placement
    depends only on the id and the topology. Forty shards fill two regions, so adding one moves rows only to the
    new shard.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    scaled_out_shard = shard_placement(uniform_topology(shards + 1), col("doc_id"))[
        "shard"
    ].alias("grown_shard")
    return assign_shards(records, uniform_topology(shards)).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard,
        "region",
        "rack",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    urls = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, create_rules_table(spark, URL_RULES)).drop("url")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), seed=seed)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        url_verdicts,
        quality_scores,
        toxicity_scores,
        exact_copy_groups,
        near_copy_groups,
        document_fingerprints,
        source_mix,
        packed_pieces,
        training_sequences,
        document_shards,
    )
}
