"""Bag-of-words logistic regression, shared by the text classification jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.learning.evaluation import rate, write_report
from tickerchorus.learning.prediction import build_predictor
from tickerchorus.sources.versions import resolve_current_path, publish

log = logging.getLogger(__name__)


class TermClassifier:
    """Predicts one of ``classes`` from an array column ``terms``, and stores its model and report in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, classes: Sequence[object]):
        self.spark = spark
        self.folder = folder
        self.classes = classes
        self._loaded: Callable[[Column], Column] | None = None
        self._fit: dict[str, object] = {}

    def train(
        self,
        examples_df: DataFrame,
        penalty: float,
        num_features: int = 1 << 17,
        max_iterations: int = 200,
    ) -> None:
        """Fit the model on rows with ``terms`` and ``label``, and save it.

        ``penalty`` is the L2 regularization strength relative to the summed loss, so its effect shrinks as
        the training set grows. One dummy example per class keeps the model defined when some or all
        classes have no labels. Every term is hashed to one of ``num_features`` features, so none is dropped
        and the model's size does not depend on the corpus.
        """
        dummy_df = self.spark.range(len(self.classes), numPartitions=1).select(
            F.lit([""]).alias("terms"), "id"
        )
        train_df = examples_df.select(
            "terms", self.index_of(F.col("label")).alias("id")
        ).unionByName(dummy_df)
        regression = LogisticRegression(
            labelCol="id",
            regParam=penalty / train_df.count(),
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        )
        vectorizer = HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=num_features,
        )
        model = Pipeline(stages=[vectorizer, regression]).fit(train_df)
        publish(self.spark, f"{self.folder}/model", model.save)
        iterations = model.stages[-1].summary.totalIterations
        self._fit = {"iterations": iterations, "converged": iterations < max_iterations}
        if iterations >= max_iterations:
            log.warning(
                "The model in %s did not converge in %d iterations.",
                self.folder,
                iterations,
            )
        self._loaded = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add ``predicted`` and ``probabilities``, in the order of ``classes``."""
        if self._loaded is None:
            self._loaded = build_predictor(
                PipelineModel.load(
                    resolve_current_path(self.spark, f"{self.folder}/model")
                )
            )
        # The explode stops Spark from inlining the expression into the UDF's argument, where evaluation may fail.
        input_df = df.withColumn("terms", F.explode(F.array("terms")))
        return input_df.withColumn("_outcome", self._loaded(F.col("terms"))).select(
            *df.columns,
            F.lit(list(self.classes))[F.col("_outcome.winner")].alias("predicted"),
            "_outcome.probabilities",
        )

    def index_of(self, label: Column) -> Column:
        """Return the zero-based index of ``label`` in ``classes``."""
        return F.array_position(F.lit(list(self.classes)), label) - 1

    def report(self, predictions_df: DataFrame, *metrics: Column) -> None:
        """Save the ``accuracy`` of labelled predictions, the majority-class ``baseline``, and any extra ``metrics``.

        After :meth:`train`, the report also includes the number of ``iterations`` and whether the fit ``converged``.
        """
        label = F.col("label")
        summary_df = predictions_df.agg(
            F.count("*").alias("labelled"),
            rate(F.col("predicted") == label).alias("accuracy"),
            F.greatest(
                *(rate(label == class_label) for class_label in self.classes)
            ).alias("baseline"),
            *metrics,
            *(F.lit(value).alias(name) for name, value in self._fit.items()),
        )
        write_report(summary_df, self.folder)
