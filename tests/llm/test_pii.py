"""Tests for PII detection. Rule-based spans are checked against Python regexes, and the model on held-out examples.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, get_physical_plan, table
from tickerchorus.llm import pii, queries
from tickerchorus.llm.batches import sigmoid
from tickerchorus.llm.pii.boosting import BoostedTrees, fit_platt_scaling


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


DETECTION_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in DETECTION_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if DETECTION_RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_detector(pii.invented_examples(spark))


def test_report_includes_all_base_spans_and_does_not_flag_plain_text(spark):
    report_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, get_data_folder("sf0.01")).collect()
    }
    for doc_id, text in load_fixture_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        row, spans = report_by_id.pop(doc_id), reference_base_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in DETECTION_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not report_by_id


def test_base_spans_match_reference_on_fuzzed_text(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *".. -+@a_(é😀\n",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "000",
        "4111111111111111",
        "+49 30 ",
    ]
    rows = list(
        enumerate(
            [
                *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
                "a@b.c_d@e.f+g@h.i",
            ]
        )
    )
    marked_rows = pii.mark_personal_data(
        create_documents_df(spark, rows), detector
    ).collect()
    assert {span.kind for row in marked_rows for span in row.spans if span.base} == set(
        DETECTION_RULES
    )
    for row in marked_rows:
        assert sorted(span[:3] for span in row.spans if span.base) == sorted(
            reference_base_spans(row.text)
        )


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = pii.invented_examples(spark, 8000).join(
        pii.invented_examples(spark), "text", "left_anti"
    )
    rows = pii.mark_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), detector
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    base_spans, model_spans = (
        {
            (n, *span[:3])
            for n, row in enumerate(rows)
            for span in row.spans
            if span.base == is_base
        }
        for is_base in (True, False)
    )
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)
    assert len(model_spans & true_spans) > 0.95 * len(true_spans - base_spans) > 400


def test_redaction_uses_context_and_merges_overlapping_spans(spark, detector):
    non_pii_text = "On 2024-03-15 at 12:30:45, version 2.0 cost 1 250 000."
    cases = {
        "😀 Mail ann@example.org or bob [at] example [dot] com.": "😀 Mail [EMAIL] or [EMAIL].",
        "Please call 2025550147 about order 2025550147": "Please call [PHONE] about order 2025550147",
        "password=0f1e2d3c4b5a69788a but commit 0f1e2d3c4b5a69788a": "password=[SECRET] but commit 0f1e2d3c4b5a69788a",
        "+1 (202) 555-0147 4111111111111111": "[PHONE] [CARD]",
        "x10.0.0.1@example.org 10.0.0.2": "[EMAIL] [IP]",
        non_pii_text: non_pii_text,
    }
    redacted_df = pii.redact(create_documents_df(spark, enumerate(cases)), detector)
    assert_same_rows(redacted_df, enumerate(cases.values()))


def test_handles_edge_cases_and_very_long_texts(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        "1 " * 100_000,
        "a." * 100_000 + "@",
    ]
    non_pii_rows = [*enumerate(texts), (None, "x"), (None, "x")]
    input_df = create_documents_df(spark, [*non_pii_rows, (99, "é a@b.cd" * 10_000)])
    redacted_df = pii.redact(
        with_conflicting_columns(input_df, "spans", "candidate"), detector
    )
    assert "Python" not in get_physical_plan(redacted_df)
    expected_df = create_documents_df(
        spark, [*non_pii_rows, (99, "é [EMAIL]" * 10_000)]
    )
    assert_same_rows(
        redacted_df, with_conflicting_columns(expected_df, "spans", "candidate")
    )
    assert (
        pii.mark_personal_data(create_documents_df(spark, []), detector).collect() == []
    )


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 80, (600, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 50)
    model = BoostedTrees.fit(features[:400], labels[:400])
    assert np.mean((model.margins(features[400:]) > 0) == labels[400:]) > 0.95
    scored_df = table(
        spark, "x array<int>", [(row,) for row in features.tolist()]
    ).select(model.margin(F.col("x")))
    assert [margin for (margin,) in scored_df.collect()] == pytest.approx(
        model.margins(features)
    )


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(margins / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_rejects_training_set_without_candidates(spark):
    with pytest.raises(ValueError, match="too few"):
        pii.train_detector(pii.invented_examples(spark, 0))
