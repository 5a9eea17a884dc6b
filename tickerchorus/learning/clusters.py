"""Cluster communities by the tickers they mention."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerchorus import defaults
from tickerchorus.operators.symbols import explode_mentions
from tickerchorus.runtime import materialize
from tickerchorus.sources import schemas
from tickerchorus.sources.versions import publish_parquet

MAX_ATTEMPTS = 20


def cluster_communities(
    comments_df: DataFrame,
    folder: str,
    num_clusters: int = 8,
    min_mentions: int = defaults.MIN_MENTIONS,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on community profiles, which hold each ticker's share of a community's mentions.

    Returns each community's ``cluster`` and its squared ``distance`` from that cluster's centroid.
    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. The centroids
    are written to ``folder`` as ``profiles``, with ``cluster``, ``ticker`` and ``mean_share``.
    """
    share = F.col("share")
    mean_share = F.col("mean_share")
    shares_df = materialize(
        explode_mentions(comments_df)
        .groupBy("subreddit", "ticker")
        .count()
        .withColumn("mentions", F.sum("count").over(Window.partitionBy("subreddit")))
        .filter(F.col("mentions") >= min_mentions)
        .select(
            "subreddit",
            "mentions",
            "ticker",
            (F.col("count") / F.col("mentions")).alias("share"),
        )
    )
    clusters_df = _assign_clusters(shares_df, num_clusters, seed)
    members_df = shares_df.join(clusters_df, "subreddit")
    centroids_df = (
        members_df.groupBy("cluster", "ticker")
        .agg(F.sum(share).alias("share"))
        .join(clusters_df.groupBy("cluster").count(), "cluster")
        .select("cluster", "ticker", (share / F.col("count")).alias("mean_share"))
    )
    centroids_df = comments_df.sparkSession.read.schema(centroids_df.schema).parquet(
        publish_parquet(centroids_df, f"{folder}/profiles")
    )
    centroids_df = centroids_df.withColumn(
        "norm", F.sum(mean_share * mean_share).over(Window.partitionBy("cluster"))
    )
    unmentioned_ticker_distance = F.greatest(
        F.max("norm") - F.sum(mean_share * mean_share), F.lit(0.0)
    )
    return (
        members_df.join(centroids_df, ["cluster", "ticker"])
        .groupBy("subreddit", "mentions", "cluster")
        .agg(
            (F.sum(F.pow(share - mean_share, 2)) + unmentioned_ticker_distance).alias(
                "distance"
            )
        )
    )


def _assign_clusters(shares_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each community a ``cluster``, retrying with a new seed if k-means leaves a cluster empty."""
    # The sizes of the index and of each profile are bounded by the number of listed tickers.
    indexer = StringIndexer(
        inputCol="ticker", outputCol="index", stringOrderType="alphabetAsc"
    ).fit(shares_df)
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("index").cast("int").alias("index"), "share"))
    )
    profiles_df = materialize(
        indexer.transform(shares_df)
        .groupBy("subreddit")
        .agg(entries.alias("entries"))
        .withColumn(
            "features",
            _sparse_vector(
                len(indexer.labels), F.col("entries.index"), F.col("entries.share")
            ),
        )
        .sortWithinPartitions("subreddit")
    )
    k = min(num_clusters, profiles_df.select("entries").distinct().count())
    if k <= 1:
        return profiles_df.select("subreddit", F.lit(0).alias("cluster"))
    for attempt in range(MAX_ATTEMPTS):
        k_means = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=200, tol=1e-9
        )
        model = k_means.setPredictionCol("cluster").fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(profiles_df).select("subreddit", "cluster")
    raise RuntimeError(
        f"K-means did not find {k} non-empty groups in {MAX_ATTEMPTS} attempts."
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from the JSON form of its storage layout, avoiding a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        schemas.schema(vector=VectorUDT()),
    )["vector"]
