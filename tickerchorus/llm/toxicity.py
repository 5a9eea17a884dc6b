"""Train a toxicity classifier on labelled documents and score a corpus without shuffling it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerchorus.llm import batches, subwords
from tickerchorus.llm.frames import (
    broadcast_if_small,
    map_texts,
    iter_small_batches,
    text_or_empty,
    with_struct_fields,
)
from tickerchorus.llm.subwords import SubwordClassifier, TrainingConfig
from tickerchorus.runtime import materialize


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit a classifier on the full text of up to ``max_examples`` labelled documents, sampled by ``doc_id`` hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels other than 0 or 1, or with no matching document, are
    ignored. Examples are deduplicated by text, and label conflicts are resolved by majority vote (ties are toxic).
    N-grams are extracted and counted on the executors; only each example's informative n-grams are collected to
    the driver. With no training examples, every text gets the same low score.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic in (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    mean_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = broadcast_if_small(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        16 * max_examples,
    )
    texts = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(sampled, "doc_id")
    # Keep one text per doc_id so that max_examples holds even with duplicate IDs.
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(
        texts.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    )

    featurize = partial(
        _build_informative_bags, telling=_select_informative_buckets(examples, config)
    )
    features = examples.withColumn("order", F.xxhash64("text")).mapInArrow(
        featurize, "toxic int, order long, buckets array<int>, shares array<float>"
    )
    train_table = features.toArrow().sort_by("order")
    bags = [
        (buckets.values.to_numpy(), weights.values.to_numpy())
        for buckets, weights in zip(*train_table.columns[2:])
    ]
    return SubwordClassifier.fit(bags, train_table["toxic"].to_numpy(), config)


def score_toxicity(documents: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, based only on its full text.

    Null or empty text scores the same as text with no informative n-grams. An existing ``score`` column is
    replaced and all others are preserved. Empty input returns an empty DataFrame.
    """
    score = map_texts(classifier.scorer(), "double", slice_bytes=1 << 17)
    return with_struct_fields(documents, F.struct(score.alias("score")))


def _select_informative_buckets(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Return a mask of the hash buckets correlated with the label. Collects at most one row per bucket."""
    grouped_counts = examples.mapInArrow(
        _count_buckets, "bucket int, clean long, toxic long"
    ).groupBy("bucket")
    table = grouped_counts.sum("clean", "toxic").toArrow()
    buckets = table["bucket"].to_numpy()
    doc_freqs = np.column_stack(table.columns[1:])
    is_informative = np.zeros(1 << subwords.BUCKET_BITS, bool)
    label_totals = doc_freqs[buckets == 0].sum(axis=0)
    for chunk in batches.slice_by_weight(np.ones(len(buckets), int), 1 << 16):
        is_informative[buckets[chunk]] = config.is_telling(
            doc_freqs[chunk], label_totals
        )
    return is_informative


def _count_buckets(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency per label. No n-gram hashes to bucket 0, so it holds the totals."""
    counts = np.zeros((2, 1 << subwords.BUCKET_BITS), np.int64)
    for batch in iter_small_batches(rows, "text"):
        for (buckets, _), label in zip(
            subwords.build_ngram_bags(batch["text"]), batch["toxic"].to_pylist()
        ):
            counts[label, np.append(buckets, 0)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen.astype(np.int32),
            "clean": counts[0, seen],
            "toxic": counts[1, seen],
        }
    )


def _build_informative_bags(
    rows: Iterable[pa.RecordBatch], telling: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in iter_small_batches(rows, "text"):
        bags = subwords.build_ngram_bags(batch["text"])
        filtered_bags = [
            (buckets[telling[buckets]], weights[telling[buckets]])
            for buckets, weights in bags
        ]
        buckets, weights = map(np.concatenate, zip(*filtered_bags))
        sizes = [len(bag[0]) for bag in filtered_bags]
        batch = batch.drop_columns("text").append_column(
            "buckets", batches.to_list_array(buckets.astype(np.int32), sizes)
        )
        yield batch.append_column("shares", batches.to_list_array(weights, sizes))
