"""Coverage and false-positive reports for symbol lists and lexicons.

The corpus is aggregated to word counts map-side. Only those counts are joined to the lookup tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.operators.ranking import top_per_group
from tickerchorus.operators.sentiment import MODELS
from tickerchorus.operators.sentiment.dictionary import (
    expand_inflections,
    get_tone_words,
)
from tickerchorus.runtime import materialize


def symbol_candidates(
    comments: DataFrame, universe: DataFrame, excluded_symbols: DataFrame
) -> DataFrame:
    """Count each candidate ticker symbol and classify it as ``listed``, ``excluded`` or ``unlisted``."""
    symbols_by_metric = {
        "occurrences": F.col("found"),
        "comments": F.array_distinct("found"),
        "cashtag_comments": F.array_distinct(text.extract_cashtags(F.col("body"))),
    }
    counts_df = (
        comments.withColumn("found", text.extract_symbol_candidates(F.col("body")))
        .select(
            F.posexplode(F.array(*symbols_by_metric.values())).alias("tally", "symbols")
        )
        .select("tally", F.explode("symbols").alias("symbol"))
        .groupBy("symbol")
        .agg(
            *(
                F.count_if(F.col("tally") == index).alias(name)
                for index, name in enumerate(symbols_by_metric)
            )
        )
    )
    statuses_df = (
        universe.select("ticker", F.lit("listed").alias("status"))
        .unionByName(
            excluded_symbols.select("ticker", F.lit("excluded").alias("status"))
        )
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(F.bool_or(F.col("status") == "excluded").alias("excluded"))
    )
    status = (
        F.when(F.col("excluded"), "excluded")
        .when(~F.col("excluded"), "listed")
        .otherwise("unlisted")
    )
    return counts_df.join(statuses_df, "symbol", "left").select(
        "symbol", status.alias("status"), *symbols_by_metric
    )


def ambiguous_symbols(
    comments: DataFrame, universe: DataFrame, min_uses: int = 10
) -> DataFrame:
    """Count each ticker's cashtag, uppercase and plain-word uses, flagging it ``suspect`` if most are plain words."""
    token = F.col("spelling")
    is_cashtag = token.startswith("$")
    is_uppercase = token == F.upper(token)
    plain_uses = _count_where(~is_cashtag & ~is_uppercase)
    total_uses = F.sum("count")
    return (
        comments.select(
            F.explode(text.extract_short_words(F.col("body"))).alias("spelling")
        )
        .groupBy("spelling")
        .count()
        .withColumn("ticker", F.upper(F.replace(token, F.lit("$"))))
        .join(universe.select("ticker"), "ticker")
        .groupBy("ticker")
        .agg(
            _count_where(is_cashtag).alias("cashtag_uses"),
            _count_where(~is_cashtag & is_uppercase).alias("capital_uses"),
            plain_uses.alias("plain_uses"),
            (plain_uses / total_uses).alias("plain_share"),
            ((total_uses >= min_uses) & (2 * plain_uses > total_uses)).alias("suspect"),
        )
    )


def dictionary_word_hits(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count stemmed matches, exact matches and exact matches lost to stemming for each dictionary word."""
    token_counts_df = (
        comments.select(
            F.explode(text.extract_letter_runs(F.col("body"))).alias("token")
        )
        .groupBy("token")
        .count()
    )
    is_stem_match = F.col("stem") == F.col("word")
    is_exact_match = F.col("token") == F.col("word")
    return (
        expand_inflections(get_tone_words(dictionary))
        .join(token_counts_df.withColumn("token", F.upper("token")), "token", "left")
        .groupBy("word", "is_positive", "is_negative")
        .agg(
            _count_where(is_stem_match).alias("stem_hits"),
            _count_where(is_exact_match).alias("exact_hits"),
            _count_where(is_exact_match & ~is_stem_match).alias("lost_hits"),
        )
    )


def get_known_words(
    lexicons: Mapping[str, DataFrame], universe: DataFrame
) -> DataFrame:
    """Return every lowercase ``word`` that is recognized by a model or matches a ticker."""
    tickers_df = universe.filter(
        text.is_full_match(F.col("ticker"), text.LETTER_RUN_PATTERN)
    ).select(F.lower("ticker").alias("word"))
    vocabulary_dfs = (
        MODELS[model].entries(lexicon).select("word")
        for model, lexicon in lexicons.items()
    )
    return reduce(DataFrame.unionByName, vocabulary_dfs, tickers_df)


def top_unknown_words(
    comments: DataFrame, known_words: DataFrame, min_comments: int = 10, top_k: int = 50
) -> DataFrame:
    """Return each community's top out-of-vocabulary words, ranked by lift.

    ``lift`` is the share of the community's comments containing the word divided by that share across all communities.
    """
    # Append an empty-string sentinel to each comment's tokens to count total comments in the same pass.
    words = F.array_append(
        F.array_distinct(
            text.lowercase_tokens(text.extract_letter_runs(F.col("body")))
        ),
        "",
    )
    word_counts_df = materialize(
        comments.select("subreddit", F.explode(words).alias("word"))
        .groupBy("subreddit", "word")
        .agg(F.count("*").alias("comments"))
    )
    community_sizes_df = word_counts_df.filter("word = ''").select(
        "subreddit", F.col("comments").alias("community_size")
    )
    corpus_counts_df = word_counts_df.groupBy("word").agg(
        F.sum("comments").alias("overall")
    )
    corpus_size = community_sizes_df.agg(F.sum("community_size")).scalar()
    lift = (F.col("comments") / F.col("community_size")) / (
        F.col("overall") / corpus_size
    )
    candidates_df = (
        word_counts_df.filter(
            (F.col("word") != "") & (F.col("comments") >= min_comments)
        )
        .join(known_words, "word", "left_anti")
        .join(corpus_counts_df, "word")
        .join(community_sizes_df, "subreddit")
        .withColumn("lift", F.round(lift, 8))
    )
    ranked_df = top_per_group(
        candidates_df,
        ["subreddit"],
        [F.desc("lift"), F.desc("comments"), "word"],
        top_k,
    )
    return ranked_df.select("subreddit", "word", "rank", "comments", "lift")


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
