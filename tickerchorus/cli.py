"""Turn forum comments into sentiment signals, portfolio weights and backtests."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tickerchorus import defaults
from tickerchorus.functions.dates import Month
from tickerchorus.jobs import curves, stages, stance, upkeep
from tickerchorus.jobs.study import StudyConfig, run_study
from tickerchorus.operators.comments import CommentSelection, filter_usable_comments
from tickerchorus.operators.sentiment import MODELS, TickerScorer
from tickerchorus.operators.symbols import TickerFinder
from tickerchorus.plans.catalog import QUERIES
from tickerchorus.runtime import build_session, materialize
from tickerchorus.sources import inputs, schemas
from tickerchorus.sources.versions import publish_parquet
from tickerchorus.streaming import buzz, extract, prices, signals
from tickerchorus.streaming.running import start_annotated_job, await_queries


def _parse_month(text: str) -> Month:
    start = datetime.strptime(text, "%Y-%m")
    return start.year, start.month


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _path(description: str, **kwargs: object) -> dict:
    return {"metavar": "PATH", "required": True, "help": description, **kwargs}


def _option_with_default(default: float, description: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{description} (default: {default})",
    }


OPTIONS: dict[str, dict] = {
    "output": _path("folder to write to"),
    "archive": _path("comment archive, as JSON lines or Parquet"),
    "comments": _path("comments, as JSON lines or Parquet"),
    "lines": _path("raw archive lines"),
    "annotations": _path("hand labels, as JSON lines or Parquet"),
    "downloads": _path("price downloads"),
    "stored": _path("rows to start the table from, on the first run", required=False),
    "listings": _path("exchange lists", nargs="+"),
    "excluded": _path(
        "symbols that never count as tickers (default: the built-in list)",
        required=False,
    ),
    **{
        model: _path(f"word list of the {model} model", required=False)
        for model in MODELS
    },
    "model": {"choices": list(MODELS), "required": True, "help": "sentiment model"},
    "lexicon": _path("word list of that model"),
    "supplied": {
        "type": _parse_key_value,
        "nargs": "+",
        "default": [],
        "metavar": "MODEL=FIELD",
        "help": "scores that the comments already have",
    },
    "panels": _path("folder of panels"),
    "picks": _path("folder of picks"),
    "weights": _path("folder of weight files"),
    "prices": _path("adjusted daily closes"),
    "wide-prices": {
        "action": "store_true",
        "help": "the CSV of closes has a date column and one column per ticker",
    },
    "communities": {
        "nargs": "*",
        "default": defaults.COMMUNITIES,
        "help": "communities to take; name none for all",
    },
    "only-communities": {
        "nargs": "+",
        "metavar": "COMMUNITY",
        "help": "communities to backtest (default: all)",
    },
    "first-month": {
        "type": _parse_month,
        "default": defaults.FIRST_MONTH,
        "metavar": "YYYY-MM",
        "help": "period's start",
    },
    "last-month": {
        "type": _parse_month,
        "default": defaults.LAST_MONTH,
        "metavar": "YYYY-MM",
        "help": "its end, inclusive",
    },
    "fraction": _option_with_default(
        defaults.SAMPLE_FRACTION, "share of the comments to keep; 1 turns sampling off"
    ),
    "seed": _option_with_default(defaults.SAMPLE_SEED, "seed of the sample"),
    "min-mentions": _option_with_default(
        defaults.MIN_MENTIONS, "mentions that a ticker needs in a community"
    ),
    "point-in-time": {
        "action": "store_true",
        "help": "decide eligibility without looking at later months",
    },
    "top-k": _option_with_default(defaults.TOP_K, "picks per community and month"),
    "smoothing": _option_with_default(
        defaults.SMOOTHING, "higher values flatten the weights"
    ),
    "max-holdings": _option_with_default(
        defaults.MAX_HOLDINGS, "tickers held per month"
    ),
    "capital": _option_with_default(defaults.INITIAL_CAPITAL, "starting capital"),
    "benchmarks": {
        "nargs": "*",
        "default": defaults.BENCHMARKS,
        "help": "tickers to compare with",
    },
    "lag-months": {
        "type": int,
        "help": "trade this many calendar months late (default: in the next signal month)",
    },
    "missing": {
        "choices": ["zero", "renormalize"],
        "default": "zero",
        "help": "how to treat missing prices",
    },
    "interval": {
        "help": "time between batches, such as '1 minute' (default: catch up, then stop)"
    },
    "files-per-batch": _option_with_default(
        defaults.FILES_PER_BATCH, "most files to take in one batch"
    ),
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "required": True,
        "help": "one of: %(choices)s",
    },
    "data": _path("folder of NAME.parquet tables"),
}
SYMBOL_OPTIONS = ("listings", "excluded")
PRICE_OPTIONS = ("prices", "wide-prices")
SELECTION_OPTIONS = ("communities", "first-month", "last-month", "fraction", "seed")
ELIGIBILITY_OPTIONS = ("min-mentions", "point-in-time")
WEIGHTING_OPTIONS = ("smoothing", "max-holdings")
TRADING_OPTIONS = ("capital", "benchmarks", "lag-months", "missing")
SINGLE_MODEL_OPTIONS = (*SYMBOL_OPTIONS, "model", "lexicon")
STREAMING_OPTIONS = ("interval", "files-per-batch")

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand that takes these options and ``--output``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, (*options, "output")
        return handler

    return register


@command(
    "study",
    "archive",
    *SYMBOL_OPTIONS,
    *MODELS,
    *PRICE_OPTIONS,
    *SELECTION_OPTIONS,
    *ELIGIBILITY_OPTIONS,
    "top-k",
    *WEIGHTING_OPTIONS,
    *TRADING_OPTIONS,
)
def _run_study(spark: SparkSession, given: Namespace) -> None:
    """Run or resume all five stages."""
    config = StudyConfig(
        given.archive,
        _get_symbol_files(given),
        _get_lexicon_paths(given),
        given.prices,
        _build_selection(given),
        trading=stages.TradingConfig(**_get_option_values(given, *TRADING_OPTIONS)),
        **_get_option_values(
            given, *ELIGIBILITY_OPTIONS, "top-k", *WEIGHTING_OPTIONS, "wide-prices"
        ),
    )
    print(run_study(spark, config, given.output))


@command("extract", "archive", *SELECTION_OPTIONS)
def _extract(spark: SparkSession, given: Namespace) -> None:
    """Stage 1: extract a sample of usable comments from the archive."""
    print(stages.extract(spark, given.archive, given.output, _build_selection(given)))


@command(
    "score", "comments", *SYMBOL_OPTIONS, *MODELS, "supplied", *ELIGIBILITY_OPTIONS
)
def _score(spark: SparkSession, given: Namespace) -> None:
    """Stage 2: build each model's monthly panel of eligible tickers."""
    options = {
        "supplied": dict(given.supplied),
        **_get_option_values(given, *ELIGIBILITY_OPTIONS),
    }
    print(
        *stages.score(
            spark,
            given.comments,
            _get_symbol_files(given),
            _get_lexicon_paths(given),
            given.output,
            **options,
        ),
        sep="\n",
    )


@command(
    "score-stance", "comments", "annotations", *SYMBOL_OPTIONS, "min-mentions", "top-k"
)
def _score_stance(spark: SparkSession, given: Namespace) -> None:
    """Run stages 2 and 3 with a stance model trained on manual labels."""
    options = _get_option_values(given, "min-mentions", "top-k")
    stance.score_by_stance(
        spark,
        given.comments,
        given.annotations,
        _get_symbol_files(given),
        given.output,
        **options,
    )


@command("rank", "panels", "top-k")
def _rank(spark: SparkSession, given: Namespace) -> None:
    """Stage 3: select the top tickers per community and month."""
    print(stages.rank(spark, given.panels, given.output, top_k=given.top_k))


@command("weigh", "picks", *WEIGHTING_OPTIONS)
def _compute_weights(spark: SparkSession, given: Namespace) -> None:
    """Stage 4: compute portfolio weights from picks."""
    print(
        stages.weigh(
            spark,
            given.picks,
            given.output,
            **_get_option_values(given, *WEIGHTING_OPTIONS),
        )
    )


@command("backtest", "weights", *PRICE_OPTIONS, "only-communities", *TRADING_OPTIONS)
def _backtest(spark: SparkSession, given: Namespace) -> None:
    """Stage 5: backtest weight files and compare the results with benchmarks."""
    trading = stages.TradingConfig(**_get_option_values(given, *TRADING_OPTIONS))
    options = {
        "communities": given.only_communities,
        "trading": trading,
        "wide_prices": given.wide_prices,
    }
    print(stages.backtest(spark, given.weights, given.prices, given.output, **options))


@command("extract-prices", "weights", *PRICE_OPTIONS, "benchmarks")
def _extract_prices(spark: SparkSession, given: Namespace) -> None:
    """Extract the closing prices required by the weight files from the price history."""
    options = _get_option_values(given, "benchmarks", "wide-prices")
    print(
        stages.extract_prices(
            spark, given.weights, given.prices, given.output, **options
        )
    )


@command("check-weights", "weights", *PRICE_OPTIONS)
def _check_weights(spark: SparkSession, given: Namespace) -> None:
    """Report data quality issues in weight files and quarantine invalid rows."""
    report_df = upkeep.validate_allocations(
        spark, given.weights, given.prices, given.output, wide_prices=given.wide_prices
    )
    print(publish_parquet(report_df, f"{given.output}/report"))


@command("ingest", "lines")
def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Parse raw archive lines into a typed table."""
    print(upkeep.ingest_lines(spark, given.lines, given.output))


@command("merge-comments", "lines", "stored")
def _merge_comments(spark: SparkSession, given: Namespace) -> None:
    """Upsert raw archive lines into the comment table."""
    upkeep.merge_comments(spark, given.lines, given.output, given.stored)


@command("merge-prices", "downloads", "stored", "wide-prices")
def _merge_prices(spark: SparkSession, given: Namespace) -> None:
    """Upsert price downloads into the price table."""
    upkeep.merge_prices(
        spark,
        given.downloads,
        given.output,
        given.stored,
        wide_prices=given.wide_prices,
    )


@command("refresh", *SINGLE_MODEL_OPTIONS)
def _refresh_panel(spark: SparkSession, given: Namespace) -> None:
    """Refresh the monthly panel from the merged comments in the same folder."""
    comment_table = upkeep.comment_table(spark, given.output)
    panel_table = upkeep.panel_table(spark, given.output)
    upkeep.refresh_panel(
        comment_table,
        panel_table,
        _build_scorer(spark, given),
        MODELS[given.model].score_column,
    )


@command("refresh-curves", "weights", "stored", "wide-prices", "capital")
def _refresh_curves(spark: SparkSession, given: Namespace) -> None:
    """Refresh the portfolio equity curves from the merged prices in the same folder."""
    price_table = upkeep.start_price_table(
        spark, given.output, given.stored, given.wide_prices
    )
    initial_prices_df = (
        inputs.read_prices(spark, given.stored, wide=given.wide_prices)
        if given.stored
        else None
    )
    allocations_df = materialize(stages.read_allocations(spark, given.weights))
    curves.refresh_curves(
        allocations_df,
        price_table,
        curves.curve_table(spark, given.output),
        initial_prices_df,
        given.capital,
    )


@command("stream-extract", "lines", *STREAMING_OPTIONS)
def _stream_extract(spark: SparkSession, given: Namespace) -> None:
    """Stream raw archive lines into a cleaned extract."""
    lines_df = inputs.stream_records(
        spark, given.lines, schemas.ARCHIVE_LINES, given.files_per_batch
    )
    await_queries(extract.start_comment_extract(lines_df, given.output, given.interval))


@command("stream-panel", "comments", *SINGLE_MODEL_OPTIONS, *STREAMING_OPTIONS)
def _stream_panel(spark: SparkSession, given: Namespace) -> None:
    """Update the monthly panel as comments arrive."""
    _run_scored_stream(spark, given, signals.start_monthly_sentiment)


@command(
    "stream-weights",
    "comments",
    *SINGLE_MODEL_OPTIONS,
    "min-mentions",
    "top-k",
    "smoothing",
    *STREAMING_OPTIONS,
)
def _stream_weights(spark: SparkSession, given: Namespace) -> None:
    """Update picks and weights as comments arrive."""
    options = _get_option_values(given, "min-mentions", "top-k", "smoothing")
    _run_scored_stream(
        spark, given, partial(signals.start_portfolio_weights, **options)
    )


@command("stream-buzz", "comments", *SINGLE_MODEL_OPTIONS, *STREAMING_OPTIONS)
def _stream_buzz(spark: SparkSession, given: Namespace) -> None:
    """Track each ticker's mentions and sentiment over sliding day windows."""
    _run_scored_stream(spark, given, buzz.start_sliding_buzz)


@command("stream-bursts", "comments", *SYMBOL_OPTIONS, *STREAMING_OPTIONS)
def _stream_bursts(spark: SparkSession, given: Namespace) -> None:
    """Detect bursts of ticker mentions as comments arrive."""
    _run_comment_stream(
        spark,
        given,
        TickerFinder(_get_symbol_files(given).universe(spark)),
        buzz.start_ticker_bursts,
    )


@command("stream-closes", "downloads", *STREAMING_OPTIONS)
def _stream_closes(spark: SparkSession, given: Namespace) -> None:
    """Update each ticker's latest closing price as downloads arrive."""
    downloads_df = inputs.stream_records(
        spark, given.downloads, schemas.PRICE_DOWNLOADS, given.files_per_batch
    )
    await_queries(
        prices.start_latest_closes(downloads_df, given.output, given.interval)
    )


@command("query", "name", "data")
def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a folder of tables and write the result as Parquet."""
    print(publish_parquet(QUERIES[given.name](spark, given.data), given.output))


def _get_option_values(given: Namespace, *options: str) -> dict:
    names = [option.replace("-", "_") for option in options]
    return {name: getattr(given, name) for name in names}


def _build_selection(given: Namespace) -> CommentSelection:
    return CommentSelection(
        given.communities or None,
        given.first_month,
        given.last_month,
        given.fraction,
        given.seed,
    )


def _get_symbol_files(given: Namespace) -> stages.SymbolFiles:
    return stages.SymbolFiles(given.listings, given.excluded)


def _get_lexicon_paths(given: Namespace) -> dict[str, str]:
    return {
        model: path
        for model, path in _get_option_values(given, *MODELS).items()
        if path
    }


def _build_scorer(spark: SparkSession, given: Namespace) -> TickerScorer:
    lexicon = inputs.read_lexicon(spark, given.model, given.lexicon)
    return TickerScorer(
        _get_symbol_files(given).universe(spark), {given.model: lexicon}
    )


def _run_comment_stream(
    spark: SparkSession, given: Namespace, annotate: Callable, start_job: Callable
) -> None:
    comments_df = filter_usable_comments(
        inputs.stream_records(
            spark, given.comments, schemas.EXTRACT, given.files_per_batch
        )
    )
    await_queries(
        start_annotated_job(
            comments_df, annotate, start_job, given.output, given.interval
        )
    )


def _run_scored_stream(
    spark: SparkSession, given: Namespace, start_job: Callable
) -> None:
    _run_comment_stream(
        spark,
        given,
        _build_scorer(spark, given),
        partial(start_job, score=MODELS[given.model].score_column),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="tickerchorus", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tickerchorus").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"tickerchorus: {error}", file=sys.stderr)
        return 1
    return 0
