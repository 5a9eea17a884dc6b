"""The five stages of the study, each of which can run independently.

A stage publishes a new version of its output folder and returns that version's path. The next
stage accepts either the folder or the version path. ``label`` becomes part of the version's name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.numeric import is_finite
from tickerchorus.operators import signals
from tickerchorus.operators.backtest import Backtest, MissingPrices
from tickerchorus.operators.comments import (
    CommentSelection,
    filter_communities,
    is_usable,
    select_comments,
)
from tickerchorus.operators.comparison import compare_to_benchmarks, get_required_closes
from tickerchorus.operators.ranking import top_per_group
from tickerchorus.operators.sentiment import TickerScorer, score_columns
from tickerchorus.operators.symbols import TickerFinder, symbol_universe
from tickerchorus.operators.weights import compute_portfolio_weights
from tickerchorus.runtime import run_concurrently, materialize
from tickerchorus.sources import inputs, schemas
from tickerchorus.sources.formats import InputError, write_csv, write_json_lines
from tickerchorus.sources.model_files import (
    publish_model,
    write_model_outputs,
    read_model_outputs,
)
from tickerchorus.sources.versions import DEFAULT_LABEL, publish


@dataclass(frozen=True)
class SymbolFiles:
    """Paths to the exchange listings and an optional exclusion list that overrides the default."""

    listings: Sequence[str] | Mapping[str, str]
    excluded: str | None = None

    def paths(self) -> list[str]:
        """Return all input file paths."""
        listings = (
            self.listings.values()
            if isinstance(self.listings, Mapping)
            else self.listings
        )
        return [path for path in (*listings, self.excluded) if path is not None]

    def universe(self, spark: SparkSession) -> DataFrame:
        """Load the universe of valid tickers from these files."""
        listings_df = inputs.read_listings(spark, self.listings)
        return symbol_universe(
            listings_df, inputs.read_excluded_symbols(spark, self.excluded)
        )


@dataclass(frozen=True)
class TradingConfig:
    """Trading and benchmark settings. See :class:`Backtest` for the options."""

    capital: float = defaults.INITIAL_CAPITAL
    benchmarks: Sequence[str] = defaults.BENCHMARKS
    lag_months: int | None = None
    missing: MissingPrices = "zero"


def extract(
    spark: SparkSession,
    archive: str,
    output: str,
    selection: CommentSelection = CommentSelection(),
    *,
    label: str = DEFAULT_LABEL,
) -> str:
    """Publish the selected comments from the archive as gzipped JSON Lines."""
    comments_df = select_comments(
        inputs.read_records(spark, archive, schemas.ARCHIVE), selection
    )
    return publish(
        spark,
        output,
        partial(write_json_lines, comments_df.select(schemas.EXTRACT.names)),
        label=label,
    )


def score(
    spark: SparkSession,
    comments: str,
    symbols: SymbolFiles,
    lexicons: Mapping[str, str],
    output: str,
    *,
    supplied: Mapping[str, str] | None = None,
    min_mentions: int = defaults.MIN_MENTIONS,
    point_in_time: bool = False,
    label: str = DEFAULT_LABEL,
) -> list[str]:
    """Publish each model's panel of eligible tickers from a single pass over the comments.

    ``lexicons`` maps built-in models to their lexicon paths. ``supplied`` maps additional model names to
    columns with precomputed scores, such as those from an external analyzer. Other models' panels in
    ``output`` are left unchanged.
    """
    supplied = dict(supplied or {})
    if not lexicons and not supplied:
        raise InputError("Scoring needs a word list or a supplied score.")
    universe_df, *loaded_lexicons = run_concurrently(
        spark,
        partial(symbols.universe, spark),
        *(
            partial(inputs.read_lexicon, spark, model, path)
            for model, path in lexicons.items()
        ),
    )
    annotate = (
        TickerScorer(universe_df, dict(zip(lexicons, loaded_lexicons)))
        if lexicons
        else TickerFinder(universe_df)
    )
    score_cols = score_columns(lexicons) | {
        model: f"supplied_{index}" for index, model in enumerate(supplied)
    }

    comments_df = inputs.read_scorable(spark, comments, list(supplied.values())).select(
        *signals.COMMUNITY_MONTH_KEY,
        "body",
        *(F.col(field).alias(score_cols[model]) for model, field in supplied.items()),
    )
    usable_df = inputs.rebalance_records(comments_df, comments).filter(is_usable())
    monthly_sums_df = materialize(
        signals.aggregate_monthly_sums(annotate(usable_df), score_cols)
    )
    panel_df = signals.build_signal_panel(monthly_sums_df, min_mentions, point_in_time)
    return run_concurrently(
        spark,
        *(
            partial(publish_model, panel_df, output, model, schemas.PANEL, label)
            for model in score_cols
        ),
    )


def rank(
    spark: SparkSession,
    panels: str | Sequence[str],
    output: str,
    *,
    top_k: int = defaults.TOP_K,
    label: str = DEFAULT_LABEL,
) -> str:
    """Publish each model's ``top_k`` tickers per community and month."""
    picks_df = signals.select_top_signals(
        read_model_outputs(spark, panels, schemas.PANEL), top_k
    )
    return write_model_outputs(picks_df, output, schemas.PICKS, label)


def weigh(
    spark: SparkSession,
    picks: str | Sequence[str],
    output: str,
    *,
    smoothing: float = defaults.SMOOTHING,
    max_holdings: int = defaults.MAX_HOLDINGS,
    label: str = DEFAULT_LABEL,
) -> str:
    """Publish every model's portfolio weights. Fails on a score that is not a finite number.

    Picks without a ``rank`` column are ranked by their score.
    """
    input_schema = schemas.schema(
        schemas.SIGNAL_KEY, rank=schemas.INT, **{signals.SIGNAL_SCORE: schemas.DOUBLE}
    )
    score_col = F.col(signals.SIGNAL_SCORE)
    error_message = F.concat_ws(
        " ", F.lit("The score is not a number for"), "model", *signals.SIGNAL_KEY
    )
    validated_df = read_model_outputs(
        spark, picks, input_schema, optional=["rank"]
    ).withColumn(
        signals.SIGNAL_SCORE,
        F.when(is_finite(score_col), score_col).otherwise(F.raise_error(error_message)),
    )
    group_cols = ["model", *signals.COMMUNITY_MONTH_KEY]
    ranked_df = top_per_group(
        validated_df,
        group_cols,
        [F.asc_nulls_last("rank"), score_col.desc(), "ticker"],
        max_holdings,
    )
    return write_model_outputs(
        compute_portfolio_weights(ranked_df, smoothing, max_holdings),
        output,
        schemas.WEIGHTS,
        label,
    )


def backtest(
    spark: SparkSession,
    weights: str | Sequence[str],
    prices: str,
    output: str,
    *,
    communities: Sequence[str] | None = None,
    trading: TradingConfig = TradingConfig(),
    wide_prices: bool = False,
    label: str = DEFAULT_LABEL,
) -> str:
    """Backtest every weight file and publish each model's equity curves alongside the benchmarks."""
    allocations_df = read_allocations(spark, weights)
    if communities is not None:
        allocations_df = filter_communities(allocations_df, communities)
    prices_df = inputs.read_prices(spark, prices, wide=wide_prices)
    backtest_run = Backtest(
        materialize(allocations_df),
        prices_df,
        capital=trading.capital,
        lag_months=trading.lag_months,
        missing=trading.missing,
    )
    comparison_df = compare_to_benchmarks(
        backtest_run.curves(), prices_df, trading.benchmarks
    )
    # Rebalancing gives each small model a single file and splits a large one over several tasks.
    return write_model_outputs(
        comparison_df.hint("rebalance", "model"), output, schemas.COMPARISON, label
    )


def extract_prices(
    spark: SparkSession,
    weights: str | Sequence[str],
    prices: str,
    output: str,
    *,
    benchmarks: Sequence[str] = defaults.BENCHMARKS,
    wide_prices: bool = False,
) -> str:
    """Publish only the closing prices required by the weights and benchmarks, as CSV input for :func:`backtest`.

    A held ticker with no close in its window is omitted, so a backtest on the extract treats it as unpriced.
    """
    allocations_df = materialize(read_allocations(spark, weights))
    prices_df = get_required_closes(
        allocations_df, inputs.read_prices(spark, prices, wide=wide_prices), benchmarks
    )
    return publish(spark, output, partial(write_csv, prices_df))


def read_allocations(spark: SparkSession, weights: str | Sequence[str]) -> DataFrame:
    """Read weight files, or a Parquet table with a ``model`` column. Malformed values become null."""
    if isinstance(weights, str) and inputs.is_parquet(weights):
        return inputs.read_records(spark, weights, schemas.ALLOCATIONS)
    return read_model_outputs(spark, weights, schemas.TARGET_WEIGHTS, strict=False)
