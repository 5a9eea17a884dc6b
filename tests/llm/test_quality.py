"""Tests for quality filtering, checking counts against Python, estimates against NumPy and results against labels."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, table
from tickerchorus.llm import quality, queries
from tickerchorus.llm.quality import mcd

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(doc_id, text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_report_matches_reference_counts_and_quality_labels(spark):
    report_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, get_data_folder("sf0.01")).collect()
    }
    expected = [
        reference_quality_counts(*row)
        for row in load_fixture_rows("documents", "doc_id", "text", scale="sf0.01")
    ]
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in report_by_id.values()], expected
    )
    assert not any(row.kept and row.base_failed for row in report_by_id.values())
    labelled_rows = [
        (report_by_id[doc_id], is_good)
        for doc_id, is_good in load_fixture_rows(
            "labels", "doc_id", "quality", scale="sf0.01"
        )
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_rows
                if not is_good and not row.base_failed
            ]
        )
        < 0.1
    )


def test_mcd_estimates_are_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.5, 0.0], [1.5, 1.0, 0.2], [0.0, 0.2, 0.5]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 3000),
            rng.normal(15, 1, (1000, 3)),
        ]
    )
    rows = [*(("large", point) for point in points.tolist()), ("tiny", [0.0, 0.0, 0.0])]
    estimates_df = mcd.fit(
        table(spark, "stratum string, point array<double>", rows),
        [0.01] * 3,
        0.7,
        10,
        tolerance=1e-3,
    )
    ((stratum, (center, precision, log_det)),) = estimates_df.collect()
    precision = np.reshape(precision, (3, 3))
    assert stratum == "large" and center == pytest.approx([1, 2, 3], abs=0.1)
    assert log_det == pytest.approx(-np.linalg.slogdet(precision)[1], abs=1e-3)
    support_points = points[
        np.argsort(
            np.einsum("ni,ij,nj->n", points - center, precision, points - center)
        )[:2800]
    ]
    consistency_factor = 0.7 / mcd.chi_square_cdf(mcd.chi_square_quantile(0.7, 3), 5)
    assert np.linalg.inv(precision) == pytest.approx(
        consistency_factor * np.cov(support_points.T), rel=0.03, abs=0.01
    )


def test_chi_square_quantiles():
    assert [mcd.chi_square_quantile(0.975, dof) for dof in (1, 7)] == pytest.approx(
        [5.0239, 16.0128], abs=1e-4
    )


def test_outlier_detection_is_per_source_and_unaffected_by_duplicates(spark):
    rows = [(n, generate_text(n, 200), "en", "books") for n in range(60)]
    rows += [
        (n, generate_text(n, 200).upper(), "en", "telegrams") for n in range(100, 160)
    ]
    rows += [(n, generate_text(0, 200).upper(), "en", "books") for n in range(200, 400)]
    rows += [(400, generate_text(1, 200), "en", "telegrams")]
    assert_same_rows(quality.keep_good(table(spark, SCHEMA, rows)), rows[:120])


def test_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e",
        "a\n \na\n \na\r\nb",
        "w " * 20_000,
        generate_text(1, 20_000),
        "<>|&%$*#" * 3,
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, generate_text(2, 50), "en", None)
    ] * 2
    input_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "kept", "key", "point", "n_words", "strata"
    )
    assessed_df = quality.assess(input_df)
    assert_same_rows(
        assessed_df.select(BASE_COLUMNS),
        [reference_quality_counts(*row[:2]) for row in rows],
    )
    assert all(
        row.kept != row.base_failed and row.distance is None
        for row in assessed_df.collect()
    )
    filtered_df = quality.keep_good(input_df)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(11,), (None,), (None,)])


def test_empty_input(spark):
    assert quality.assess(table(spark, SCHEMA, [])).collect() == []
