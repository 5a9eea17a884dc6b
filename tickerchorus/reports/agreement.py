"""Pairwise agreement and lexicon coverage metrics for the sentiment models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions.numeric import safe_corr
from tickerchorus.operators.comments import has_known_author
from tickerchorus.operators.sentiment import MODELS, hits_column
from tickerchorus.operators.signals import COMMUNITY_MONTH_KEY


def pick_overlap(
    picks_df: DataFrame, models: Iterable[str] = tuple(MODELS)
) -> DataFrame:
    """Compute the overlap and differences in picks per model pair, subreddit and month."""
    models = list(models)

    def collect_picks(model: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("model") == model, F.col("ticker")))
        )

    def collect_pair_picks(model_a: str, model_b: str) -> list[Column]:
        return [collect_picks(model_a).alias("a"), collect_picks(model_b).alias("b")]

    intersection_size = F.size(F.array_intersect("a", "b"))
    union_size = F.size(F.array_union("a", "b"))
    return (
        picks_df.groupBy(*COMMUNITY_MONTH_KEY)
        .agg(_model_pair_structs(models, collect_pair_picks).alias("comparisons"))
        .select(F.inline("comparisons"), *COMMUNITY_MONTH_KEY)
        .filter(union_size > 0)
        .withColumns(
            {
                "picks_a": F.size("a"),
                "picks_b": F.size("b"),
                "shared": intersection_size,
                "jaccard": intersection_size / union_size,
                "only_a": F.array_except("a", "b"),
                "only_b": F.array_except("b", "a"),
            }
        )
        .drop("a", "b")
    )


def score_agreement(scored_df: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Compute score agreement metrics over the same comments, per model pair and subreddit."""

    def build_pair_metrics(model_a: str, model_b: str) -> list[Column]:
        score_a = F.col(score_cols[model_a])
        score_b = F.col(score_cols[model_b])
        return [
            F.col("subreddit"),
            F.count("*").alias("comments"),
            F.count_if(F.signum(score_a) == F.signum(score_b)).alias("same_sign"),
            F.count_if(F.signum(score_a) * F.signum(score_b) < 0).alias(
                "opposite_sign"
            ),
            F.round(F.avg(F.abs(score_a - score_b)), 10).alias("mean_gap"),
            F.round(safe_corr(score_a, score_b), 10).alias("correlation"),
        ]

    metrics_df = scored_df.groupBy("subreddit").agg(
        _model_pair_structs(score_cols, build_pair_metrics).alias("comparisons")
    )
    return metrics_df.select(F.inline("comparisons"))


def lexicon_coverage(scored_df: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Count comments by scoring outcome and known authors with any lexicon match, per model and subreddit."""

    def build_outcome_counts(model: str, score_col: str) -> Column:
        has_match = F.col(hits_column(model)) > 0
        score = F.col(score_col)
        return F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("comments"),
            F.count_if(~has_match).alias("unmatched"),
            F.count_if(has_match & (score == 0)).alias("balanced"),
            F.count_if(score > 0).alias("positive"),
            F.count_if(score < 0).alias("negative"),
        )

    has_matched_comment = F.col("comments") > F.col("unmatched")
    return (
        scored_df.groupBy("subreddit", "author")
        .agg(
            F.array(
                *(
                    build_outcome_counts(model, score_col)
                    for model, score_col in score_cols.items()
                )
            ).alias("models")
        )
        .select("subreddit", "author", F.inline("models"))
        .groupBy("model", "subreddit")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "comments",
                    "unmatched",
                    "balanced",
                    "positive",
                    "negative",
                )
            ),
            F.count_if(has_known_author()).alias("authors"),
            F.count_if(has_known_author() & has_matched_comment).alias("authors_heard"),
        )
    )


def _model_pair_structs(
    models: Iterable[str], build_columns: Callable[[str, str], list[Column]]
) -> Column:
    """Build an array with one struct per model pair, so all comparisons run in a single aggregation."""
    return F.array(
        *(
            F.struct(
                F.lit(a).alias("model_a"),
                F.lit(b).alias("model_b"),
                *build_columns(a, b),
            )
            for a, b in combinations(sorted(models), 2)
        )
    )
