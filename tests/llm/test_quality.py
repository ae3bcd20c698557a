"""Tests for text statistics, robust covariance and quality filtering. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopmart.llm.quality import evaluate_quality
from shopmart.llm.queries import quality_verdicts
from shopmart.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from shopmart.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "é🎈 ",
        "<#>",
        "\r\n",
        "\u00a0",
        "a-long-word-of-many-bytes ",
    ]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 2, 1, 1, 1, 1, 1], k=n))
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[-5:], generate_text(rng, 60_000)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(text_statistics(make_documents_df(spark, texts)), *columns)
        == expected
    )


@pytest.mark.parametrize(
    ("share", "dimensions", "tabled"),
    [(0.975, 1, 5.024), (0.5, 2, 1.386), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles(share, dimensions, tabled):
    assert chi_square_quantile(share, dimensions) == pytest.approx(tabled, abs=0.001)


@pytest.mark.usefixtures("without_broadcasts")
def test_robust_fit_tolerates_20_percent_outliers_and_matches_min_determinant_subset(
    spark,
):
    rng = np.random.default_rng(2)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    large_sample = np.vstack([inliers, rng.normal([6, -4], 0.2, (1000, 2))])
    angles = np.linspace(0, 2 * np.pi, 9, endpoint=False)
    small_sample = np.array(
        [*zip(np.cos(angles), np.sin(angles)), (9, 9), (9, 8), (-7, 9)]
    )
    groups = {
        "large": large_sample,
        "small": small_sample,
        "constant": np.ones((50, 2)),
    }
    rows = [
        (n, name, *p.tolist())
        for name, points in groups.items()
        for n, p in enumerate(points)
    ]
    points = spark.createDataFrame(
        rows, "doc_id long, group string, x double, y double"
    )
    models = {
        row.group: row
        for row in fit_robust_covariance(points, {"x": 0.01, "y": 0.01}).collect()
    }

    assert models["large"].centre == pytest.approx([3, -1], abs=0.06)
    estimated_covariance = np.linalg.inv(np.reshape(models["large"].precision, (2, 2)))
    assert estimated_covariance == pytest.approx(covariance, abs=0.15)
    subsets = (small_sample[list(indices)] for indices in combinations(range(12), 9))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert models["small"].centre == pytest.approx(best_subset.mean(axis=0), abs=1e-9)
    assert models["constant"].centre == [1, 1]


def test_quality_is_evaluated_per_peer_group(spark):
    rng = random.Random(3)

    def generate_table_text() -> str:
        return generate_text(rng, 150).replace(" ", " | ")

    cases = [
        ({"text": generate_table_text()}, False),
        ({"text": generate_table_text(), "source": "tables"}, True),
        ({"text": generate_text(rng, 150), "source": "tables"}, False),
        ({"text": generate_text(rng, 150).upper(), "source": None}, False),
        ({"text": generate_text(rng, 150), "source": None}, True),
        ({"text": generate_text(rng, 150).upper(), "lang": None}, True),
        ({"text": generate_text(rng, 19)}, False),
        ({"text": generate_text(rng, 30) * 3}, False),
        ({"text": generate_text(rng, 30_000)}, True),
        *(({"text": text}, False) for text in EDGE_CASE_TEXTS),
    ]
    baseline_rows = [generate_text(rng, rng.randint(80, 300)) for _ in range(200)]
    baseline_rows += [
        {"text": generate_table_text(), "source": "tables"} for _ in range(40)
    ]
    baseline_rows += [
        {"doc_id": doc_id, "text": baseline_rows[0]} for doc_id in (None, 999, 999)
    ]
    result = evaluate_quality(
        make_documents_df(spark, [row for row, _ in cases] + baseline_rows)
    )
    kept_by_id = collect_by_doc_id(result, "kept")
    assert [kept_by_id.pop(n) for n in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert all(kept_by_id.values())
    assert result.count() == len(cases) + len(baseline_rows)


def test_quality_verdicts_agree_with_labels(spark, medium_shop):
    kept_by_id = collect_by_doc_id(
        quality_verdicts(spark, medium_shop).filter("NOT base_failed"), "kept"
    )
    labels = [
        row
        for row in read_parquet_rows(medium_shop, "labels")
        if row["doc_id"] in kept_by_id
    ]
    high_quality_kept, low_quality_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98
    assert np.mean(low_quality_kept) < 0.1
