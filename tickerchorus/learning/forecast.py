"""Forecast a ticker's price growth next month from its popularity and sentiment this month."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.functions.dates import Month, in_or_after_month
from tickerchorus.learning.evaluation import write_report
from tickerchorus.operators.prices import next_month_growth
from tickerchorus.operators.sentiment import MODELS
from tickerchorus.runtime import materialize
from tickerchorus.sources.versions import publish_parquet

TICKER_MONTH_KEY = ["ticker", "year", "month"]
INTERCEPT = "intercept"


def forecast_growth(
    monthly_sums_df: DataFrame,
    prices_df: DataFrame,
    folder: str,
    *,
    models: Sequence[str] = tuple(MODELS),
    min_mentions: int = defaults.MIN_MENTIONS,
    penalty: float = 1.0,
    holdout_start: Month = defaults.HOLDOUT_START_MONTH,
) -> DataFrame:
    """Fit a ridge regression on the months before ``holdout_start`` and return ``predicted_growth`` for all months.

    The features are a ticker's log mention count and each model's mean sentiment. Writes the ``coefficients``
    to ``folder``, with a ``report`` comparing held-out RMSE to a baseline that predicts the training mean.
    """
    features_df = materialize(
        _build_features(monthly_sums_df, models, min_mentions)
        .join(next_month_growth(prices_df), TICKER_MONTH_KEY, "left")
        .withColumn("held_out", in_or_after_month(holdout_start))
    )
    labelled_df = features_df.filter(F.col("growth").isNotNull())
    train_df = labelled_df.filter("not held_out")
    coefficients = fit_ridge(train_df, ["log_mentions", *models], "growth", penalty)
    forecasts_df = features_df.withColumn(
        "predicted_growth", _linear_prediction(coefficients)
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("growth") - prediction, 2)))

    report_df = (
        labelled_df.filter("held_out")
        .withColumn("training_mean", train_df.agg(F.avg("growth")).scalar())
        .agg(
            F.count("*").alias("labelled"),
            rmse(_linear_prediction(coefficients)).alias("rmse"),
            rmse(F.col("training_mean")).alias("baseline_rmse"),
        )
    )
    coefficient_map = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    ).cast("map<string,double>")
    coefficients_df = monthly_sums_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(coefficient_map).alias("term", "coefficient")
    )
    publish_parquet(coefficients_df, f"{folder}/coefficients")
    write_report(report_df, folder)
    return forecasts_df.select(
        *TICKER_MONTH_KEY, "held_out", "growth", "predicted_growth"
    )


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, penalty: float
) -> dict[str, float]:
    """Return the coefficients that minimize squared errors plus ``penalty`` times the squared weights.

    Returns an empty dict for empty input. A single aggregation collects the means and covariances,
    whose size depends only on the number of features.
    """
    columns = [*feature_cols, target_col]
    count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(feature, other) for other in columns))
                for feature in feature_cols
            )
        ),
    ).first()
    if not count:
        return {}
    scatter = count * np.array(covariances)
    weights = np.linalg.solve(
        scatter[:, :-1] + penalty * np.eye(len(feature_cols)), scatter[:, -1]
    )
    return {
        INTERCEPT: float(means[-1] - weights @ means[:-1]),
        **dict(zip(feature_cols, weights.tolist())),
    }


def _build_features(
    monthly_sums_df: DataFrame, models: Sequence[str], min_mentions: int
) -> DataFrame:
    def sum_for_model(model: str, column: str) -> Column:
        return F.sum(F.when(F.col("model") == model, F.col(column)))

    mean_scores = [
        F.try_divide(
            sum_for_model(model, "score_sum").cast("double"),
            sum_for_model(model, "scored"),
        ).alias(model)
        for model in models
    ]
    return (
        monthly_sums_df.groupBy(*TICKER_MONTH_KEY)
        .agg(sum_for_model(models[0], "mentions").alias("mentions"), *mean_scores)
        .filter(F.col("mentions") >= min_mentions)
        .withColumn("log_mentions", F.log("mentions"))
    )


def _linear_prediction(coefficients: dict[str, float]) -> Column:
    intercept = F.lit(coefficients.get(INTERCEPT)).cast("double")
    return sum(
        (
            F.col(term) * weight
            for term, weight in coefficients.items()
            if term != INTERCEPT
        ),
        intercept,
    )
