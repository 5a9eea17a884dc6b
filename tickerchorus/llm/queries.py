"""Run each corpus operator with its production settings on a folder of Parquet tables.

Queries return compact reports that summarize full texts and lists as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerchorus.llm import (
    decontamination,
    html,
    licenses,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    tokenization,
    toxicity,
)
from tickerchorus.llm.frames import balanced, read_table


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return balanced(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and report each document's removal counts and a digest of the rest."""
    return substrings.remove_repeats(
        _read_documents(spark, folder), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. Changing the shard count moves all boundaries."""
    return sharding.assign_shards(_read_documents(spark, folder), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, base rule result, filter decision and outlier distance."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.assess(_read_documents(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.mark_contamination(
        _read_documents(spark, folder), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: base span counts by kind, their digest, and all spans including model detections."""
    detector = pii.train_detector(pii.invented_examples(spark))

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        spans_by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in pii.KINDS))
        entries = F.transform(
            spans_by_kind,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.mark_personal_data(_read_documents(spark, folder), detector).select(
        "doc_id",
        *(
            F.size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = tokenization.encode(_read_documents(spark, folder))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses as a sorted, comma-separated string, along with each notice's position."""
    return licenses.scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.col("licenses").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels for the ``held_out`` quarter of the ids are excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _read_documents(spark, folder)
    classifier = toxicity.train_classifier(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores = toxicity.score_toxicity(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score"
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = html.extract_main_text(balanced(read_table(spark, folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
