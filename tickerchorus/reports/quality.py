"""Data quality audits for dropped, incorrectly partitioned, invalid and missing input records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import month_start, utc_date
from tickerchorus.functions.numeric import round_sum
from tickerchorus.operators import holdings
from tickerchorus.operators.comments import has_usable_body, has_valid_key, is_usable
from tickerchorus.operators.holdings import PORTFOLIO_KEY
from tickerchorus.operators.prices import (
    date_in_month,
    day_bits_to_days,
    priced_days_by_month,
)
from tickerchorus.operators.signals import COMMUNITY_MONTH_KEY
from tickerchorus.operators.symbols import TickerFinder


def archive_funnel(comments: DataFrame, universe: DataFrame) -> DataFrame:
    """Count all archive rows by their first failed check, if any, per stored community and month."""
    body = F.col("body")
    outcome_conditions = {
        "bad_key": ~has_valid_key().eqNullSafe(True),
        "null_body": body.isNull(),
        "tombstone": body.isin(*defaults.TOMBSTONES),
        "too_short": ~has_usable_body(),
        "no_ticker": F.size("tickers") == 0,
        "with_ticker": F.lit(True),
    }
    tagged_df = TickerFinder(universe).occurrences(
        comments, F.when(is_usable(), body).otherwise("")
    )
    outcome = F.array_position(F.array(*outcome_conditions.values()), True).alias(
        "outcome"
    )
    comment_outcomes_df = tagged_df.groupBy(*COMMUNITY_MONTH_KEY, "comment_id").agg(
        F.min(outcome).alias("outcome"), F.count("*").alias("copies")
    )
    return comment_outcomes_df.groupBy(*COMMUNITY_MONTH_KEY).agg(
        F.sum("copies").alias("total"),
        *(
            F.sum(
                F.when(F.col("outcome") == position, F.col("copies")).otherwise(0)
            ).alias(name)
            for position, name in enumerate(outcome_conditions, start=1)
        ),
        (F.sum("copies") - F.count("*")).alias("repeats"),
    )


def time_key_audit(usable_comments: DataFrame) -> DataFrame:
    """Count missing timestamps, month partition mismatches and late-arriving comments per community and month."""
    created_at = F.col("created_at")
    retrieved_at = F.col("retrieved_at")
    return usable_comments.groupBy(*COMMUNITY_MONTH_KEY).agg(
        F.count("*").alias("comments"),
        F.count_if(created_at.isNull()).alias("no_time"),
        F.count_if(F.trunc(utc_date(created_at), "month") != month_start()).alias(
            "misfiled"
        ),
        F.count_if(utc_date(retrieved_at) > F.last_day(month_start())).alias(
            "after_close"
        ),
        F.max(F.unix_seconds(retrieved_at) - F.unix_seconds(created_at)).alias(
            "max_delay_seconds"
        ),
    )


def allocation_checks(
    allocations: DataFrame, prices: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Count each model's invalid and duplicate rows, negative and unpriced holdings, and unbalanced months."""
    is_valid = F.col("usable")
    flagged_df = allocations.withColumn(
        "usable", holdings.allocation_rejection_reason().isNull()
    )
    # Put each model's invalid rows in one extra group so that all counts come from a single scan.
    holdings_df = flagged_df.groupBy(
        "model",
        "usable",
        *(F.when(is_valid, F.col(name)).alias(name) for name in COMMUNITY_MONTH_KEY),
        F.when(is_valid, F.upper("ticker")).alias("ticker"),
    ).agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    monthly_df = (
        holdings.with_priced_flag(holdings_df, prices)
        .groupBy("model", "usable", *COMMUNITY_MONTH_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(is_valid, F.col("rows") - 1).otherwise(0)).alias("repeats"),
            F.count_if(is_valid & (round_sum(F.col("weight")) < 0)).alias("negative"),
            F.count_if(is_valid & ~F.col("priced")).alias("unpriced"),
            round_sum(F.abs(F.sum("weight") - 1)).alias("imbalance"),
        )
    )
    return monthly_df.groupBy("model").agg(
        F.sum("rows").alias("total"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("rows"))).alias("unusable"),
        *(F.sum(name).alias(name) for name in ("repeats", "negative", "unpriced")),
        F.count_if(is_valid).alias("months"),
        F.count_if(is_valid & (F.col("imbalance") > tolerance)).alias(
            "unbalanced_months"
        ),
    )


def price_window(allocations: DataFrame, prices: DataFrame) -> DataFrame:
    """Report the date range a backtest requires and its price coverage per portfolio and ticker.

    A day counts as missing if the ticker has no closing price but another ticker in the portfolio does.
    """
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEY)
    requirements_df = holdings.get_price_requirements(allocations)
    month = F.col("trade_month")
    priced_days = day_bits_to_days(F.col("day_bits"))
    coverage_df = priced_days_by_month(prices).select(
        F.col("ticker").alias("priced_ticker"),
        month,
        "day_bits",
        date_in_month(month, F.array_min(priced_days)).alias("first_priced"),
        date_in_month(month, F.array_max(priced_days)).alias("last_priced"),
    )
    join_condition = (F.col("ticker") == F.col("priced_ticker")) & month.between(
        F.col("window_start"), F.col("window_end")
    )
    # Assign each month's trading day count to a single ticker to avoid double counting in the portfolio total.
    month_window = Window.partitionBy(*PORTFOLIO_KEY, month)
    trading_day_count = F.when(
        F.col("ticker") == F.min("ticker").over(month_window),
        F.bit_count(F.bit_or("day_bits").over(month_window)),
    )
    return (
        requirements_df.join(coverage_df, join_condition, "left")
        .fillna({"day_bits": 0})
        .withColumn("calendar_days", trading_day_count)
        .groupBy(requirements_df.columns)
        .agg(
            F.sum(F.bit_count("day_bits")).alias("priced_days"),
            F.sum("calendar_days").alias("calendar_days"),
            F.min("first_priced").alias("first_priced"),
            F.max("last_priced").alias("last_priced"),
        )
        .withColumn(
            "missing_days",
            F.sum("calendar_days").over(portfolio_window) - F.col("priced_days"),
        )
        .select(
            *requirements_df.columns,
            "priced_days",
            "missing_days",
            "first_priced",
            "last_priced",
        )
    )
