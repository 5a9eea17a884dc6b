"""Evaluate documents against quality rules and filter out those that fail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm.frames import row_key, text_or_empty, temp_column_name
from tickerchorus.llm.quality import mcd
from tickerchorus.llm.quality.statistics import FEATURE_RESOLUTIONS, text_counts
from tickerchorus.runtime import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and outlier detection settings for quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    of them are in repeated n-grams. Otherwise it is compared with documents that have the same ``strata`` values.
    If a stratum has fewer than ``min_peers`` distinct documents, trailing columns are dropped one at a time,
    ultimately falling back to the whole corpus. A document is an outlier if the tail probability of its distance
    is below ``false_alarm``, assuming normally distributed features. Ratios are noisier in short texts, so
    variances are scaled by ``1 + steady_words / n_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    strata: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.6
    false_alarm: float = 1e-6
    steady_words: int = 40


def assess(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` fields, ``base_failed``, robust ``distance`` and ``kept`` for each row.

    Null text is treated as empty and fails the base rules. A null language or source is a regular grouping value.
    Estimates are fitted on all documents that pass the base rules, deduplicated so that copies cannot bias them.
    ``distance`` is null if the base rules fail or the corpus is too small for any estimate, in which case only the
    base rules apply. Ids may be null or duplicated, other columns are ignored, and empty input returns an empty
    result.
    """
    return _evaluate_documents(documents, rules).drop("key")


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``assess`` marks as ``kept``, preserving all input columns."""
    join_key = temp_column_name()
    rejected_keys = materialize(
        _evaluate_documents(documents, rules)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return (
        documents.withColumn(join_key, _document_key(rules))
        .join(rejected_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _document_key(rules: QualityRules) -> Column:
    return row_key("doc_id", "text", *rules.strata)


def _evaluate_documents(documents: DataFrame, rules: QualityRules) -> DataFrame:
    levels = range(len(rules.strata), -1, -1)
    strata_cols = [F.col(name).cast("string") for name in rules.strata]
    strata = F.array(
        *(
            F.to_json(F.array(*strata_cols[:level]).cast("array<string>"))
            for level in levels
        )
    )
    counts = F.inline(F.array(text_counts(text_or_empty())))
    df = materialize(
        documents.select(
            "doc_id", counts, _document_key(rules).alias("key"), strata.alias("strata")
        )
    )

    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    df = df.withColumns(
        {
            "base_failed": base_failed,
            "point": F.when(~base_failed, F.array(*map(F.expr, FEATURE_RESOLUTIONS))),
        }
    )
    deduplicated_df = (
        df.filter(~base_failed)
        .select("strata", "point", F.col("key").dropFields("id"))
        .distinct()
    )
    deduplicated_df = materialize(deduplicated_df.select("strata", "point"))
    points = deduplicated_df.select(F.explode("strata").alias("stratum"), "point")
    estimates = mcd.fit(
        points, list(FEATURE_RESOLUTIONS.values()), rules.support, rules.min_peers
    )

    estimate_cols = [f"estimate_{level}" for level in levels]
    for i, estimate_col in enumerate(estimate_cols):
        df = df.withColumn("stratum", F.col("strata")[i])
        df = df.join(
            estimates.withColumnRenamed("estimate", estimate_col), "stratum", "left"
        )
    squared_distance = mcd.squared_distance(len(FEATURE_RESOLUTIONS)) * F.try_divide(
        n_words, n_words + rules.steady_words
    )
    cutoff = (
        mcd.chi_square_quantile(1 - rules.false_alarm, len(FEATURE_RESOLUTIONS)) ** 0.5
    )
    return (
        df.withColumn("estimate", F.coalesce(*estimate_cols))
        .withColumn("distance", F.sqrt(F.abs(squared_distance)))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= cutoff, F.lit(True)),
        )
        .drop("strata", "stratum", "point", "estimate", *estimate_cols)
    )
