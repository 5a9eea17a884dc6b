"""Look up comment tokens in a word list while preserving one row per comment."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tickerchorus.functions.arrays import evaluate_once

# Session config key for the maximum number of entries broadcast to executors.
BROADCAST_LIMIT_SETTING = "spark.tickerchorus.maxBroadcastWords"
DEFAULT_BROADCAST_LIMIT = 100_000


class StreamingNotSupportedError(ValueError):
    """Raised when an operation receives a stream but can only be applied per micro-batch."""


class WordLookup:
    """A lookup table keyed by a unique ``word`` column; the other columns form each word's entry.

    The table size is checked once. Up to the broadcast limit it is embedded in the query plan, so
    lookups avoid shuffles and skew and also work on streams. A larger table falls back to a join.
    With ``lower_case``, tokens are lower-cased for the lookup.
    """

    def __init__(self, words: DataFrame, lower_case: bool = False):
        fields = [name for name in words.columns if name != "word"]
        self._entries = words.select("word", F.struct(*fields).alias("entry"))
        self._lower_case = lower_case
        limit = int(
            words.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        rows = self._entries.selectExpr("word", "hash(word)", "to_json(entry)").head(
            limit + 1
        )
        self._constant = (
            _LiteralLookup(rows, self._entries.schema["entry"].dataType)
            if len(rows) <= limit
            else None
        )

    def with_listed(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add ``output_col``: the ``tokens`` found in the word list, in their original order."""
        if self._constant is None:
            return self._matches_by_join(df, tokens, output_col).withColumn(
                output_col, F.col(output_col)["token"]
            )
        return df.withColumn(
            output_col,
            F.filter(tokens, lambda token: self._entry_number(token).isNotNull()),
        )

    def with_matches(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add ``output_col``: the ``position``, ``token`` and ``entry`` of each matched token, in order."""
        if self._constant is None:
            return self._matches_by_join(df, tokens, output_col)

        def find_matches(tokens: Column) -> Column:
            def build_match(entry_index: Column, position: Column) -> Column:
                entry = self._constant.entries[entry_index]
                match = F.struct(
                    position.alias("position"),
                    tokens[position].alias("token"),
                    entry.alias("entry"),
                )
                return F.when(entry_index.isNotNull(), match)

            return F.array_compact(
                F.transform(F.transform(tokens, self._entry_number), build_match)
            )

        return df.withColumn(output_col, evaluate_once(tokens, find_matches))

    def _word(self, token: Column) -> Column:
        return F.lower(token) if self._lower_case else token

    def _entry_number(self, token: Column) -> Column:
        return self._constant.entry_number(self._word(token))

    def _matches_by_join(
        self, df: DataFrame, tokens: Column, output_col: str
    ) -> DataFrame:
        """Look up each distinct token sequence once, so heavily duplicated text does not skew the aggregation."""
        if df.isStreaming:
            raise StreamingNotSupportedError(
                "A word list this long is joined; apply it through streaming.running.annotated."
            )
        keyed = df.withColumn("_sequence", tokens).withColumn(
            "_digest", F.sha2(F.to_json("_sequence"), 256)
        )
        matches = (
            keyed.select("_digest", "_sequence")
            .distinct()
            .select("_digest", F.posexplode("_sequence").alias("position", "token"))
            .join(self._entries, self._word(F.col("token")) == F.col("word"))
            .groupBy("_digest")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "token", "entry"))
                ).alias("_found")
            )
        )
        return (
            keyed.join(matches, "_digest", "left")
            .withColumn(output_col, F.coalesce("_found", F.array()))
            .drop("_digest", "_sequence", "_found")
        )


class _LiteralLookup:
    """A small word list encoded as two literals: its distinct ``entries`` and a word-to-entry index.

    Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
    """

    def __init__(self, rows: list[Row], entry_type: DataType):
        self._mask = (1 << (len(rows) // 4).bit_length()) - 1
        buckets: list[dict[str, int]] = [{} for _ in range(self._mask + 1)]
        entry_indices: dict[str, int] = {}
        for word, word_hash, entry_json in rows:
            buckets[word_hash & self._mask][word] = entry_indices.setdefault(
                entry_json, len(entry_indices)
            )
        self._maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
        self.entries = F.from_json(
            F.lit(f"[{','.join(entry_indices)}]"), ArrayType(entry_type)
        )

    def entry_number(self, word: Column) -> Column:
        """Return the word's index into ``entries``, or null if the word is not found."""
        return self._maps[F.hash(word).bitwiseAND(self._mask)][word]
