"""Intermediate DataFrames shared by the text queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerchorus.operators import signals
from tickerchorus.operators.comments import filter_usable_comments
from tickerchorus.operators.sentiment import MODELS, TickerScorer, score_columns
from tickerchorus.operators.symbols import TickerFinder, symbol_universe
from tickerchorus.runtime import rebalance_if_skewed
from tickerchorus.sources.dataset import LEXICON_TABLES, Dataset


class Corpus(Dataset):
    """Exposes each pipeline stage from raw comments to picks. Methods that take ``models`` default to all models."""

    def usable(self) -> DataFrame:
        """Return the usable comments, rebalanced if needed for parallel text processing."""
        return filter_usable_comments(rebalance_if_skewed(self.table("comments")))

    def universe(self) -> DataFrame:
        """Return the universe of valid tickers."""
        return symbol_universe(self.table("listings"), self.table("excluded_symbols"))

    def lexicons(self, *models: str) -> dict[str, DataFrame]:
        """Return the lexicons keyed by model name."""
        return {model: self.table(LEXICON_TABLES[model]) for model in models or MODELS}

    def finder(self) -> TickerFinder:
        """Build a ``TickerFinder`` for this dataset's ticker universe."""
        return TickerFinder(self.universe())

    def scorer(self, *models: str) -> TickerScorer:
        """Build a ``TickerScorer`` from this dataset's ticker universe and lexicons."""
        return TickerScorer(self.universe(), self.lexicons(*models))

    def named(self) -> DataFrame:
        """Return the usable comments that mention a ticker."""
        return self.finder()(self.usable())

    def scored(self, *models: str) -> DataFrame:
        """Return the usable comments that mention a ticker, with their sentiment scores."""
        return self.scorer(*models)(self.usable())

    def sums(self, *models: str) -> DataFrame:
        """Return the monthly mention counts and score sums."""
        return signals.aggregate_monthly_sums(
            self.scored(*models), score_columns(models or MODELS)
        )

    def picks(self) -> DataFrame:
        """Return every model's ranked picks, without the overall totals."""
        return signals.select_top_signals(signals.filter_eligible_signals(self.sums()))
