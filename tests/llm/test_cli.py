"""Test each corpus job through the CLI. All texts, credentials and chat turns are synthetic."""

import random
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopmart.llm.cli import main
from tests.llm.support import make_documents_table, generate_text, write_corpus


@pytest.fixture
def run(spark, tmp_path: Path) -> Callable[..., list]:
    """Provide a job runner that takes texts or a table and returns one column, sorted by the first."""
    table_ids = count()

    def run_job(job: str, rows: list | pa.Table, column: str, *options: object) -> list:
        source, target = (str(tmp_path / f"table-{next(table_ids)}") for _ in range(2))
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_documents_table(rows), source
        )
        main([job, "--input", source, "--output", target, *map(str, options)])
        result = pq.read_table(target)
        return result.sort_by(result.column_names[0])[column].to_pylist()

    return run_job


def test_filter_jobs_respect_options(run, tmp_path):
    words = generate_text(random.Random(1), 44).split()
    texts = [" ".join(words), " ".join(words[:28]), "three short words", None]
    assert run("filter-quality", texts, "doc_id", "--min-words", 3) == [0, 1, 2]
    assert run("drop-duplicates", texts, "doc_id", "--threshold", 0.6) == [0, 2, 3]
    benchmark = (
        f"{write_corpus(tmp_path, [], [(1, 'some short words')])}/benchmark.parquet"
    )
    options = ("--benchmark", benchmark, "--window", 2)
    assert run("decontaminate", texts, "doc_id", *options) == [0, 1, 3]


def test_jobs_mask_deduplicate_and_pseudonymize_text(run, tmp_path):
    assert run("mask-secrets", ["token = abcdefghijklm"], "text") == [
        "token = [SECRET]"
    ]
    assert run("remove-repeats", ["abcde", "xbcdy"], "kept", "--window", 3) == [
        b"abcde",
        b"xy",
    ]
    key_file = tmp_path / "key"
    texts = ["Born on 1980-02-29."]
    key_file.write_text("a key made up for this test")
    pseudonymized = run("pseudonymize", texts, "text", "--key-file", key_file)
    assert pseudonymized != texts
    assert (
        run("pseudonymize", pseudonymized, "text", "--key-file", key_file, "--restore")
        == texts
    )


def test_jobs_detect_languages_and_licenses(run, tmp_path):
    examples = [{"text": "aba ab", "lang": "aa"}, {"text": "xyx xy", "lang": "xx"}]
    options = ("--labelled", f"{write_corpus(tmp_path, examples)}/documents.parquet")
    assert run("identify-languages", ["xy", "ab"], "lang_pred", *options) == [
        "xx",
        "aa",
    ]
    assert run("scan-licenses", ["Released under the MIT License."], "licenses") == [
        ["MIT"]
    ]


def test_training_sequences_respect_token_budget(run):
    packed = run("pack", ["a b c", "a", "b"], "doc_ids", "--tokens", 4)
    assert sorted(map(sorted, packed)) == [[0], [1, 2]]
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["a", "b"],
    }
    assert sorted(
        run("format-chats", pa.table(turns), "first_turn", "--tokens", 8)
    ) == [0, 1]


def test_does_not_overwrite_existing_output_directory(spark, tmp_path):
    source = f"{write_corpus(tmp_path, ['text'])}/documents.parquet"
    with pytest.raises(SystemExit):
        main(["mask-secrets", "--input", source, "--output", str(tmp_path)])
    assert Path(source).exists()
