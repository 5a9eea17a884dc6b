"""End-to-end study pipeline, from the comment archive to the benchmark comparison, resumable at any stage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from tickerchorus import defaults
from tickerchorus.jobs import stages
from tickerchorus.operators.comments import CommentSelection
from tickerchorus.runtime import run_concurrently
from tickerchorus.sources import inputs
from tickerchorus.sources.files import Location
from tickerchorus.sources.formats import InputError, require_paths
from tickerchorus.sources.model_files import model_folder
from tickerchorus.sources.versions import resolve_current_path, get_current_version

log = logging.getLogger(__name__)

REQUIRED_COMMENT_FIELDS = ("subreddit", "body", "year", "month")


@dataclass(frozen=True)
class StudyConfig:
    """Inputs and parameters for all stages. ``lexicons`` maps each model to its lexicon path."""

    archive: str
    symbols: stages.SymbolFiles
    lexicons: Mapping[str, str]
    prices: str
    selection: CommentSelection = CommentSelection()
    min_mentions: int = defaults.MIN_MENTIONS
    point_in_time: bool = False
    top_k: int = defaults.TOP_K
    smoothing: float = defaults.SMOOTHING
    max_holdings: int = defaults.MAX_HOLDINGS
    trading: stages.TradingConfig = stages.TradingConfig()
    wide_prices: bool = False


def run_study(spark: SparkSession, config: StudyConfig, output: str) -> str:
    """Run any pending stages and return the path of the comparison tables.

    Writes the folders ``extract``, ``panels``, ``picks``, ``weights`` and ``comparison`` under ``output``. Each
    result is labelled with a fingerprint of its inputs and parameters. A rerun skips stages whose
    completed output has a matching fingerprint, so it resumes an interrupted study and, after a change,
    recomputes only the dependent stages.
    """
    validate_inputs(spark, config)

    def run_stage(name: str, job: Callable[..., str], *dependencies: object) -> str:
        folder = f"{output}/{name}"
        label = _fingerprint(*dependencies)
        return _find_completed_output(spark, folder, label) or job(
            output=folder, label=label
        )

    extract_path = run_stage(
        "extract",
        partial(stages.extract, spark, config.archive, selection=config.selection),
        _get_input_signature(spark, config.archive),
        config.selection,
    )
    panel_paths = _score_models(spark, config, extract_path, f"{output}/panels")
    picks_path = run_stage(
        "picks",
        partial(stages.rank, spark, panel_paths, top_k=config.top_k),
        panel_paths,
        config.top_k,
    )
    weighting_options = {
        "smoothing": config.smoothing,
        "max_holdings": config.max_holdings,
    }
    weights_path = run_stage(
        "weights",
        partial(stages.weigh, spark, picks_path, **weighting_options),
        picks_path,
        weighting_options,
    )
    backtest_options = {"trading": config.trading, "wide_prices": config.wide_prices}
    return run_stage(
        "comparison",
        partial(
            stages.backtest, spark, weights_path, config.prices, **backtest_options
        ),
        weights_path,
        _get_input_signature(spark, config.prices),
        backtest_options,
    )


def validate_inputs(spark: SparkSession, config: StudyConfig) -> None:
    """Raise :class:`InputError` unless every input exists and has the columns its stage requires."""
    if not config.lexicons or not config.symbols.listings:
        raise InputError("A study needs at least one word list and one exchange list.")
    require_paths(
        spark,
        [
            config.archive,
            *config.symbols.paths(),
            *config.lexicons.values(),
            config.prices,
        ],
    )
    run_concurrently(
        spark,
        partial(inputs.require_fields, spark, config.archive, REQUIRED_COMMENT_FIELDS),
        partial(config.symbols.universe, spark),
        partial(inputs.check_prices, spark, config.prices, wide=config.wide_prices),
        *(
            partial(inputs.read_lexicon, spark, model, path)
            for model, path in config.lexicons.items()
        ),
    )


def _score_models(
    spark: SparkSession, config: StudyConfig, extract_path: str, folder: str
) -> list[str]:
    """Run scoring for models whose panel is missing or stale, and return all panel paths."""
    eligibility_options = {
        "min_mentions": config.min_mentions,
        "point_in_time": config.point_in_time,
    }
    input_signatures = [
        _get_input_signature(spark, path)
        for path in (*config.symbols.paths(), *config.lexicons.values())
    ]
    label = _fingerprint(
        extract_path, list(config.lexicons), input_signatures, eligibility_options
    )
    panel_paths = {
        model: _find_completed_output(spark, model_folder(folder, model), label)
        for model in config.lexicons
    }
    if pending := {
        model: path
        for model, path in config.lexicons.items()
        if panel_paths[model] is None
    }:
        panel_paths |= zip(
            pending,
            stages.score(
                spark,
                extract_path,
                config.symbols,
                pending,
                folder,
                label=label,
                **eligibility_options,
            ),
        )
    return list(panel_paths.values())


def _find_completed_output(spark: SparkSession, folder: str, label: str) -> str | None:
    version = get_current_version(spark, folder)
    if version is None or version.label != label:
        return None
    log.info("Using the finished result in %s", version.path)
    return version.path


def _get_input_signature(spark: SparkSession, path: str) -> tuple:
    return str(path), Location(spark, resolve_current_path(spark, path)).signature()


def _fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
