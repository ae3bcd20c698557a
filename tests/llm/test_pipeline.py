"""End-to-end pipeline tests on a synthetic corpus with injected defects, plus empty-input tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopmart.llm import queries
from shopmart.llm.corpus import exclude_docs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import read_tokenizer_definition
from tests.support import collect_sorted_rows


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(150, 400)) for _ in range(60)]
    question = generate_text(rng, 15)
    clean_texts.append(generate_text(rng, 20_000))
    # This is a fake credential used only for testing.
    text_with_secret = (
        f"{generate_text(rng, 200)} password=0123456789abcdef {generate_text(rng, 50)}"
    )
    defective_texts = {
        100: generate_text(rng, 200).replace(" ", "$$$ "),
        200: clean_texts[0],
        201: f"{clean_texts[1]} and more",
        300: f"{generate_text(rng, 200)} {question}",
        400: text_with_secret,
        None: generate_text(rng, 200),
    }
    rows = [*clean_texts, *EDGE_CASE_TEXTS, {"doc_id": 2, "text": clean_texts[2]}]
    rows += [
        {"doc_id": n, "text": text, "source": None}
        for n, text in defective_texts.items()
    ]
    data_dir = write_corpus(tmp_path, [], [(1, question)])

    docs, ids_by_stage = make_documents_df(spark, rows), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    clean_ids = list(range(len(clean_texts)))
    assert ids_by_stage[0] == sorted([*clean_ids, 2, 200, 201, 300, 400])
    assert ids_by_stage[1] == [*clean_ids, 300, 400]
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == sorted(set(ids_by_stage[4]))
        == [*clean_ids, 400]
    )
    ids = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            docs.filter("doc_id = 400"), "piece", "token_ids"
        )
    )
    text = Tokenizer.from_str(read_tokenizer_definition()).decode(
        np.frombuffer(ids, "<u4")[:-1].tolist()
    )
    assert text == text_with_secret.replace("0123456789abcdef", "[SECRET]")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("max_cells", [0, 100])
def test_exclude_docs_removes_only_rejected_ids(spark, monkeypatch, max_cells):
    monkeypatch.setattr("shopmart.llm.corpus.MAX_BROADCAST_CELLS", max_cells)
    ids = [-(2**63), *range(-70, 130), 2**63 - 1]
    docs = make_documents_df(spark, [{"doc_id": doc_id} for doc_id in ids]).selectExpr(
        "*", "1 AS cell"
    )
    rejected_df = spark.createDataFrame(zip(ids[::3] * 2), "doc_id long")
    assert collect_sorted_rows(exclude_docs(docs, rejected_df), "doc_id") == [
        (n,) for n in ids if n not in ids[::3]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, name, stage
):
    docs = make_documents_df(
        spark, [None, "", {"lang": None, "source": None}, "x" * 100_000]
    )
    result = stage(spark, docs, write_corpus(tmp_path, [], [(None, None)]))
    assert set(collect_sorted_rows(result, "doc_id")) == {(0,), (1,), (2,), (3,)}, name


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.secret_findings,
        queries.duplicate_groups,
        queries.language_predictions,
        queries.pseudonymized_texts,
        queries.benchmark_overlaps,
        queries.repeated_passages,
        queries.stated_licenses,
        queries.packing_plan,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
