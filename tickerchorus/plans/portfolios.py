"""Queries that validate and backtest user-supplied portfolio weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerchorus import defaults
from tickerchorus.jobs.stages import extract_prices
from tickerchorus.jobs.upkeep import validate_allocations
from tickerchorus.operators import comparison, holdings, weights
from tickerchorus.operators.backtest import Backtest, MissingPrices
from tickerchorus.operators.comments import filter_communities
from tickerchorus.reports import experiments, performance, quality
from tickerchorus.runtime import new_work_folder
from tickerchorus.sources import schemas
from tickerchorus.sources.dataset import Dataset
from tickerchorus.sources.formats import CsvFiles


def allocation_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's data quality issues for review before a backtest. Invalid rows are quarantined."""
    dataset = Dataset(spark, folder)
    return validate_allocations(
        spark,
        dataset.path("allocations"),
        dataset.path("prices"),
        new_work_folder(spark, "checks"),
    )


def normalized_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize weights to sum to one, both over all tickers and over those with prices."""
    allocations, prices = _read_backtest_tables(spark, folder)
    return holdings.normalize(holdings.aggregate_holdings(allocations), prices)


def capped_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long holdings with weights capped at 20% per ticker."""
    return weights.cap_weights(
        holdings.aggregate_holdings(Dataset(spark, folder).table("allocations"))
    ).drop("weight")


def portfolio_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's turnover at every rebalance."""
    return performance.portfolio_turnover(Dataset(spark, folder).table("allocations"))


def price_window(spark: SparkSession, folder: str) -> DataFrame:
    """Report which prices each portfolio requires and how many are missing."""
    return quality.price_window(*_read_backtest_tables(spark, folder))


def trade_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trading schedule for each signal month."""
    return _build_backtest(spark, folder).schedule()


def portfolio_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares that each portfolio buys at every rebalance."""
    return _build_backtest(spark, folder).positions().drop("exit_price")


def monthly_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's compounded capital per trade month."""
    months = _build_backtest(spark, folder).months()
    return months.select(
        *holdings.PORTFOLIO_KEY,
        "trade_month",
        "opening_capital",
        "growth",
        "closing_capital",
    )


def portfolio_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's daily value, treating missing prices as zero."""
    return _build_backtest(spark, folder).curves()


def gap_filled_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's daily value without treating missing prices as losses."""
    return _build_backtest(spark, folder, missing="renormalize").curves()


def aligned_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Align each model's equity curves for the two study communities."""
    allocations, prices = _read_backtest_tables(spark, folder)
    return comparison.align_curves(
        Backtest(filter_communities(allocations, defaults.COMMUNITIES), prices).curves()
    )


def return_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's total return and its excess return over every benchmark."""
    allocations, prices = _read_backtest_tables(spark, folder)
    return performance.return_summary(Backtest(allocations, prices), prices)


def rolling_window_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each portfolio's rolling six-month returns with the market, to check consistency across periods."""
    allocations, prices = _read_backtest_tables(spark, folder)
    return performance.rolling_window_returns(Backtest(allocations, prices), prices)


def portfolio_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's volatility, worst daily return and maximum drawdown, with price gaps filled."""
    return performance.portfolio_risk(
        _build_backtest(spark, folder, missing="renormalize")
    )


def benchmark_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's beta and alpha against every benchmark, to separate skill from market exposure."""
    allocations, prices = _read_backtest_tables(spark, folder)
    return performance.benchmark_exposure(
        Backtest(allocations, prices, missing="renormalize"), prices
    )


def return_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each portfolio's gain by ticker, separating market moves from losses due to missing prices."""
    return performance.return_attribution(_build_backtest(spark, folder))


def lag_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure signal decay by backtesting the same weights with lags of zero to three months."""
    return experiments.lag_sweep(*_read_backtest_tables(spark, folder))


def trading_cost_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's return net of transaction costs from 0 to 100 basis points of traded value."""
    return experiments.trading_cost_sweep(*_read_backtest_tables(spark, folder))


def extract_held_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the price history required to backtest the portfolios and their benchmarks."""
    get_path = Dataset(spark, folder).path
    extract_path = extract_prices(
        spark,
        get_path("allocations"),
        get_path("prices"),
        new_work_folder(spark, "prices"),
    )
    return CsvFiles(spark, [extract_path]).read(schemas.HELD_PRICES, multi_line=False)


def _read_backtest_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return dataset.table("allocations"), dataset.table("prices")


def _build_backtest(
    spark: SparkSession, folder: str, missing: MissingPrices = "zero"
) -> Backtest:
    return Backtest(*_read_backtest_tables(spark, folder), missing=missing)
