"""Queries that run each operator on the corpus in `data_dir` and summarize it per document."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shopmart.llm.corpus import read_table
from shopmart.llm.decontamination import find_contamination
from shopmart.llm.languages import identify_languages, train_languages
from shopmart.llm.licenses import scan_licenses
from shopmart.llm.near_duplicates import near_duplicates
from shopmart.llm.packing import tokenize_and_chunk, pack_chunks
from shopmart.llm.pseudonyms import pseudonymize
from shopmart.llm.quality import evaluate_quality
from shopmart.llm.repeats import remove_repeats
from shopmart.llm.secrets import SECRET_PATTERNS, SecretScanner, find_secrets

log = logging.getLogger(__name__)

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_CONFIG = "spark.shopmart.pseudonyms.secret"
PUBLIC_DEMO_KEY = "a public key, for trials only"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_secrets(
        read_table(spark, data_dir), SecretScanner(with_names=True)
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicates(read_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, with a third of the corpus `held_out` from training."""
    docs = read_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, train_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key set in `PSEUDONYM_KEY_CONFIG`."""
    key = spark.conf.get(PSEUDONYM_KEY_CONFIG, PUBLIC_DEMO_KEY)
    if key == PUBLIC_DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_CONFIG,
        )
    pseudonymized = pseudonymize(read_table(spark, data_dir), key.encode())
    return pseudonymized.withColumn("n_replaced", size("replaced").cast("long"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and how permissive they are."""
    return scan_licenses(read_table(spark, data_dir))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum of its token IDs."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def _total_span_length(spans: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
