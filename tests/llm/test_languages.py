"""Test language mixture identification on three synthetic languages and held-out documents."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from shopmart.llm.languages import identify_languages, infer_mixture, train_languages
from shopmart.llm.queries import language_predictions
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"north": "aeikstnrl", "south": "aeoumbdgl", "east": "аеиоктнрс"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        {"lang": lang, "text": generate_text(rng, 500, ALPHABETS[lang])}
        for lang in [*ALPHABETS] * 20
    ]
    rows += [{"lang": None, "text": "unlabelled"}, {"lang": "silent", "text": None}]
    return train_languages(make_documents_df(spark, rows))


def test_estimates_language_shares_in_mixed_documents(spark, model):
    rng = random.Random(2)
    word_counts = [
        {"north": 300},
        {"east": 4},
        {"south": 30_000},
        {"north": 100, "south": 300},
    ]
    word_counts += [
        {"north": 400, "south": 100, "east": 100},
        {"south": 500, "north": 1},
    ]
    texts = [
        " ".join(generate_text(rng, n, ALPHABETS[lang]) for lang, n in counts.items())
        for counts in word_counts
    ]
    actual = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    # Shares are measured in bytes, and each letter of the "east" alphabet takes two in UTF-8.
    expected = [{"north": 1}, {"east": 1}, {"south": 1}, {"south": 0.75, "north": 0.25}]
    expected += [{"north": 0.58, "east": 0.27, "south": 0.15}, {"south": 1}]
    for (_, lang, score, mixture), shares in zip(actual, expected, strict=True):
        assert dict(mixture) == pytest.approx(shares, abs=0.04)
        assert (lang, score) == (
            max(shares, key=shares.get),
            pytest.approx(mixture[0].share, 0.01),
        )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [None, "", "123 -- 456", "🎈 ½ \u00a0", {"doc_id": None}, {"doc_id": None}]
    actual = collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), model)
    )
    assert model.languages == sorted(ALPHABETS)
    assert [row[1:] for row in actual] == [("und", 0.0, [])] * 6


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs = make_documents_df(spark, [{"text": "some words", "lang": None}])
    assert collect_sorted_rows(identify_languages(docs, train_languages(docs))) == [
        (0, "und", 0.0, [])
    ]


def test_ties_resolve_to_first_language():
    assert infer_mixture(np.zeros((5, 3)), penalty=1) == {0: 1.0}


@pytest.mark.parametrize("seed", range(20))
def test_selected_languages_maximise_penalised_likelihood(seed):
    rng = np.random.default_rng(seed)
    log_likelihoods = -rng.uniform(3, 12, (60, 4))
    log_likelihoods[np.arange(60), rng.choice(4, 60, p=rng.dirichlet([0.4] * 4))] = 0

    def score_subset(subset: tuple) -> float:
        likelihoods = np.exp(log_likelihoods[:, subset])
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            shares *= (likelihoods / (likelihoods @ shares)[:, None]).mean(axis=0)
        return np.log(likelihoods @ shares).sum() - len(subset) * (12 + np.log(60) / 2)

    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    assert set(infer_mixture(log_likelihoods, penalty=12)) == set(
        max(subsets, key=score_subset)
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_shop, tmp_path
):
    rows = read_parquet_rows(medium_shop)
    held_out_ids = {
        r["doc_id"] for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1
    }
    result = language_predictions(spark, medium_shop)
    predicted = collect_by_doc_id(result.filter("held_out"), "lang_pred")
    assert set(predicted) == held_out_ids
    is_correct = [
        predicted[row["doc_id"]] == row["lang"]
        for row in rows
        if row["doc_id"] in held_out_ids
    ]
    assert np.mean(is_correct) > 0.98
    assert result.filter("score < 0 OR score > 1").isEmpty()

    mislabelled = [
        row | {"lang": "wrong"} if row["doc_id"] in held_out_ids else row
        for row in rows
    ]
    mislabelled_result = language_predictions(
        spark, write_corpus(tmp_path, mislabelled[::-1])
    )
    assert collect_sorted_rows(mislabelled_result) == collect_sorted_rows(result)
