"""Run a corpus operator on a Parquet table and write the result to a new Parquet directory."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import Parameter, signature
from pathlib import Path

from pyspark.sql import DataFrame

from shopmart.llm.chat import WindowBudget, format_conversations
from shopmart.llm.corpus import exclude_docs
from shopmart.llm.decontamination import find_contamination
from shopmart.llm.languages import identify_languages, train_languages
from shopmart.llm.licenses import scan_licenses
from shopmart.llm.minhash import MinHash
from shopmart.llm.near_duplicates import drop_near_duplicates
from shopmart.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    tokenize_and_chunk,
    pack_chunks,
    assemble_sequences,
)
from shopmart.llm.pseudonyms import pseudonymize
from shopmart.llm.quality import evaluate_quality
from shopmart.llm.repeats import remove_repeats
from shopmart.llm.secrets import redact_secrets
from shopmart.session import start_session
from shopmart.sources.files import Location

# Each job exposes only the options that match its function's parameter names.
OPTIONS = {
    "min_words": {"type": int, "help": "the fewest words of a document that is kept"},
    "threshold": {
        "type": float,
        "help": "the Jaccard index from which two texts are similar",
    },
    "benchmark": {"help": "a Parquet table of test items, with item_id and text"},
    "window": {"type": int, "help": "the length of the shortest match"},
    "key_file": {
        "type": Path,
        "help": "a local file with a secret key of 16 bytes or more",
    },
    "restore": {
        "action": "store_true",
        "help": "turn pseudonyms back into the originals",
    },
    "labelled": {"help": "a Parquet table to learn from, with text and lang"},
    "tokens": {"type": int, "help": "the most tokens in a sequence"},
    "vocabulary": {"help": "a tokenizer file; by default the one in TOKENIZER_DIR"},
}


def _filter_quality(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Drop documents that are quality outliers for their language and source."""
    return exclude_docs(docs, evaluate_quality(docs, min_words).filter("NOT kept"))


def _drop_duplicates(
    docs: DataFrame, threshold: float = MinHash.threshold
) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, MinHash(threshold))


def _decontaminate(docs: DataFrame, benchmark: str, window: int = 10) -> DataFrame:
    """Drop documents that share a window of consecutive words with a benchmark."""
    overlaps = find_contamination(
        docs, docs.sparkSession.read.parquet(benchmark), window
    )
    return exclude_docs(docs, overlaps.filter("size(spans) > 0"))


def _mask_secrets(docs: DataFrame) -> DataFrame:
    """Redact credentials in each document."""
    return redact_secrets(docs)


def _pseudonymize(docs: DataFrame, key_file: Path, restore: bool = False) -> DataFrame:
    """Replace personal numbers, dates and email addresses with format-preserving pseudonyms."""
    return pseudonymize(docs, key_file.read_bytes(), restore)


def _remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Deduplicate substrings by removing byte windows that occur earlier in the corpus."""
    return remove_repeats(docs, window)


def _identify_languages(docs: DataFrame, labelled: str) -> DataFrame:
    """Identify each document's languages and their proportions."""
    return identify_languages(
        docs, train_languages(docs.sparkSession.read.parquet(labelled))
    )


def _scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(docs)


def _pack(
    docs: DataFrame, tokens: int = MAX_SEQUENCE_LENGTH, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs, vocabulary, tokens), tokens)
    )


def _format_chats(
    turns: DataFrame, tokens: int = WindowBudget.tokens, vocabulary: str | None = None
) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return format_conversations(turns, WindowBudget(tokens), vocabulary)


JOBS = {
    "filter-quality": _filter_quality,
    "drop-duplicates": _drop_duplicates,
    "decontaminate": _decontaminate,
    "mask-secrets": _mask_secrets,
    "pseudonymize": _pseudonymize,
    "remove-repeats": _remove_repeats,
    "identify-languages": _identify_languages,
    "scan-licenses": _scan_licenses,
    "pack": _pack,
    "format-chats": _format_chats,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name, input_path, output_path = (
        options.pop(key) for key in ("job", "input", "output")
    )
    spark = start_session(job_name)
    if Location(spark, output_path).exists():
        parser.error(f"{output_path} already exists")
    JOBS[job_name](spark.read.parquet(input_path), **options).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m shopmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        subparser = subparsers.add_parser(
            job_name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for param in list(signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is Parameter.empty,
                default=param.default,
                **OPTIONS[param.name],
            )
    return parser
