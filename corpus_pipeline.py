"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input always produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.llm import decontamination, pii, quality, simhash, tokenization
from tickerchorus.llm.frames import balanced, read_table
from tickerchorus.runtime import build_session, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    return quality.keep_good(balanced(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per SimHash cluster (smallest ID, nulls last)."""
    return simhash.drop_near_duplicates(balanced(docs), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item's word 10-gram, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        balanced(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. No rows are dropped; null texts stay null."""
    redacted_df = pii.redact(
        balanced(docs), pii.train_detector(pii.invented_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (no tokens for null text) and a ``round_trip`` flag for whether they decode to the text."""
    return tokenization.encode(balanced(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read back, so
    losing an executor only requires recomputing part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
