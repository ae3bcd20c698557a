"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus
tables. Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from shopmart.llm.corpus import read_table, exclude_docs
from shopmart.llm.decontamination import find_contamination
from shopmart.llm.near_duplicates import drop_near_duplicates
from shopmart.llm.packing import tokenize_and_chunk, pack_chunks
from shopmart.llm.quality import evaluate_quality
from shopmart.llm.secrets import redact_secrets
from shopmart.sources.scratch import Scratch, freeing_shuffles


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and outlier documents, and rows without a `doc_id`."""
    return exclude_docs(docs, evaluate_quality(docs).filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest `doc_id` per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Documents with no words are kept."""
    overlaps = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_docs(docs, overlaps.filter("size(spans) > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any rows."""
    return redact_secrets(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a packed sequence."""
    return pack_chunks(tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", keep_well_written),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each Parquet output until the next is written."""
    docs = read_table(spark, sf_dir)
    scratch = Scratch(spark, "corpus")
    for name, stage in STAGES:
        with scratch, freeing_shuffles(spark):
            scratch = Scratch(spark, name)
            docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
