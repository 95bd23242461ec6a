"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but the last
return the ``documents`` columns. Stages accept nulls in any column, ignore extra columns, and return no rows
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bidloom.llm.batches import SLICE_BYTES
from bidloom.llm.exact_dedup import drop_copies, without_white_space
from bidloom.llm.jaccard import drop_near_copies
from bidloom.llm.jobs import packing_plan
from bidloom.llm.mixing import mix_sources
from bidloom.llm.quality import fit_quality, keep_good
from bidloom.llm.tables import read_corpus, read_labels
from bidloom.sources.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the document columns. Default to small Arrow batches because Python workers are reused across stages."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a classifier co-trained on ``docs``. Duplicates are kept."""
    docs = _prepare_documents(spark, docs)
    return keep_good(docs, fit_quality(docs, read_labels(spark, sf_dir, "quality")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, including nulls and repeated rows. Keep the longest, then lowest ID."""
    return drop_copies(
        _prepare_documents(spark, docs), without_white_space("text"), -length("text")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (word 5-gram Jaccard >= 0.8). Texts without words are kept."""
    return drop_near_copies(_prepare_documents(spark, docs), width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source, including null, by the square root of its size, then shuffle."""
    return mix_sources(_prepare_documents(spark, docs), exponent=0.5).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into 1,024-token sequences, placing duplicates separately. A null or empty text counts as one token."""
    return packing_plan(_prepare_documents(spark, docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
