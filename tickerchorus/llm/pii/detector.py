"""Train the PII span classifier and apply it to documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.llm.batches import sigmoid
from tickerchorus.llm.frames import array_prefix_scan, text_or_empty, with_struct_fields
from tickerchorus.llm.pii.boosting import BoostedTrees, fit_platt_scaling
from tickerchorus.llm.pii.candidates import KINDS, candidates

# Minimum intersection over union (IoU) with a labelled span of the same kind for a candidate to count as positive.
MIN_OVERLAP = 0.8
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Detector:
    """A boosted-tree PII classifier with Platt scaling coefficients and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans (``kind``, ``start``, ``end``, ``base``) in a non-null text, sorted by start.

        Base spans are always included. Other candidates must meet their threshold and not be nested in another span.
        """
        thresholds = F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )

        def is_accepted(span: Column) -> Column:
            log_odds = self.slope * self.trees.margin(span["features"]) + self.intercept
            return span["base"] | (
                1 / (1 + F.exp(-log_odds)) >= thresholds[span["kind"]]
            )

        def with_sort_key(span: Column) -> Column:
            output_span = span.dropFields("features").alias("span")
            return F.struct(
                span["start"].alias("start"), -span["end"], ~span["base"], output_span
            )

        def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        sorted_spans = F.sort_array(
            F.transform(F.filter(candidates(text), is_accepted), with_sort_key)
        )["span"]
        return _with_running_max_end(sorted_spans, drop_nested_spans)


def train_detector(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> Detector:
    """Train a detector on texts whose ``spans`` (``kind``, ``start``, ``end``) label all the PII they contain.

    Collects a hash-based sample of at most ``max_candidates`` labelled candidates to the driver. Candidates from a
    third of the texts are held out to calibrate the model and to select, per kind, the lowest threshold of at least
    0.5 that achieves ``min_precision``. A kind with no such threshold falls back to its base rule.
    """
    text = text_or_empty()
    candidate = F.col("candidate")

    def is_match(span: Column) -> Column:
        starts, ends = ((span[field], candidate[field]) for field in ("start", "end"))
        intersection = F.least(*ends) - F.greatest(*starts)
        union = F.greatest(*ends) - F.least(*starts)
        return (span["kind"] == candidate["kind"]) & (
            intersection >= MIN_OVERLAP * union
        )

    texts_df = examples.select("spans", F.explode(F.array(text)).alias("text"))
    candidates_df = texts_df.select(
        "spans",
        F.xxhash64("text").alias("hash"),
        F.explode(candidates(text)).alias("candidate"),
    )
    label = F.exists("spans", is_match).alias("label")
    labelled_df = candidates_df.select(
        "hash", "candidate.kind", "candidate.features", label
    )
    sample = labelled_df.orderBy(labelled_df.columns).limit(max_candidates).collect()
    hashes, kinds, features = (np.array([row[i] for row in sample]) for i in range(3))
    labels, held_out = (
        np.array([bool(row.label) for row in sample]),
        hashes % CALIBRATION_FOLDS == 0,
    )
    if len({*zip(labels, held_out)}) < 4:
        raise ValueError(
            "The examples hold too few right and wrong candidates to fit and calibrate a detector."
        )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return Detector(trees, slope, intercept, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)).tolist():
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf


def mark_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column computed by ``Detector.spans``. Offsets are in code points and end-exclusive.

    Null text is treated as empty and yields no spans. Detection depends only on each row's text, so duplicate rows
    and null ids are allowed. An existing ``spans`` column is replaced and all other columns are preserved. Empty
    input returns an empty result.
    """
    return with_struct_fields(
        documents, F.struct(detector.spans(text_or_empty()).alias("spans"))
    )


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. All rows and other columns are preserved, and
    null text stays null.
    """
    text = F.col("text")

    def redact_spans(spans: Column, max_ends: Column) -> Column:
        def build_redacted_text(characters: Column) -> Column:
            # Index into a character array: substring scans from the start of the text, which would be quadratic.
            def slice_text(start: Column, end: Column) -> Column:
                slice_chars = F.transform(
                    F.sequence(start, end - 1), lambda i: characters[i]
                )
                return F.when(start < end, F.array_join(slice_chars, "")).otherwise("")

            def build_segment(span: Column, i: Column) -> Column:
                segment = F.concat(
                    slice_text(max_ends[i], span["start"]),
                    F.lit("["),
                    F.upper(span["kind"]),
                    F.lit("]"),
                )
                return F.when(span["start"] >= max_ends[i], segment)

            return F.concat_ws(
                "",
                F.transform(spans, build_segment),
                slice_text(F.array_max(max_ends), F.size(characters)),
            )

        return F.when(
            F.size(spans) > 0, evaluate_once(F.split(text, ""), build_redacted_text)
        ).otherwise(text)

    return documents.withColumn(
        "text", _with_running_max_end(detector.spans(text_or_empty()), redact_spans)
    )


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the spans and an array whose element ``i`` is the maximum end of the first ``i`` spans."""

    def apply_to_spans(bound_spans: Column) -> Column:
        return evaluate_once(
            array_prefix_scan(F.array_prepend(bound_spans["end"], 0), F.greatest),
            lambda max_ends: func(bound_spans, max_ends),
        )

    return evaluate_once(spans, apply_to_spans)
