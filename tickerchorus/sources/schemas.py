"""Schemas for all inputs and for the intermediate datasets passed between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
EXACT_SUM = DecimalType(38, 18)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Comments
ARCHIVE_RECORD = schema(
    archived=BOOLEAN,
    author=STRING,
    body=STRING,
    score=LONG,
    created_utc=STRING,
    subreddit=STRING,
    year=INT,
    month=INT,
)
ARCHIVE = schema(schema(comment_id=LONG), ARCHIVE_RECORD)
COMMENTS = schema(ARCHIVE, retrieved_at=TIMESTAMP)
ARCHIVE_LINES = schema(
    line_id=LONG, comment_id=LONG, retrieved_at=TIMESTAMP, line=STRING
)
INGESTED_LINES = schema(
    schema(line_id=LONG, comment_id=LONG, retrieved_at=TIMESTAMP), ARCHIVE_RECORD
)
EXTRACT_RECORD = schema(
    subreddit=STRING, body=STRING, created_utc=STRING, score=LONG, year=INT, month=INT
)
EXTRACT = schema(schema(comment_id=LONG), EXTRACT_RECORD)
DELIVERIES = schema(schema(comment_id=LONG, retrieved_at=TIMESTAMP), EXTRACT_RECORD)
ANNOTATIONS = schema(
    comment_id=LONG, reviewer=STRING, symbol=STRING, is_stock=BOOLEAN, stance=INT
)

# Symbols and word lists
LISTINGS = schema(symbol=STRING, exchange=STRING)
EXCLUDED_SYMBOLS = schema(ticker=STRING)
TONE_DICTIONARY = schema(word=STRING, positive=INT, negative=INT)
VALENCE_LEXICON = schema(
    word=STRING, valence=DOUBLE, boost=DOUBLE, negator=BOOLEAN, contrast=BOOLEAN
)
POLARITY_LEXICON = schema(
    word=STRING, polarity=DOUBLE, intensity=DOUBLE, negator=BOOLEAN
)
LEXICONS = {
    "dictionary": TONE_DICTIONARY,
    "valence": VALENCE_LEXICON,
    "polarity": POLARITY_LEXICON,
}

# Market data
PRICES = schema(date=DATE, ticker=STRING, close=DOUBLE)
HELD_PRICES = schema(PRICES, portfolios=LONG, benchmark=BOOLEAN)
PRICE_DOWNLOADS = schema(
    download_id=LONG,
    fetched_at=TIMESTAMP,
    date=DATE,
    quotes=ArrayType(schema(ticker=STRING, close=DOUBLE)),
)

# Per-model files. The model is in the name of the file or folder, not in a column.
SIGNAL_KEY = schema(subreddit=STRING, year=INT, month=INT, ticker=STRING)
TOTALS = schema(
    total_mentions_sub=LONG,
    total_sentiment_sub=DOUBLE,
    total_mentions_all=LONG,
    total_sentiment_all=DOUBLE,
)
PANEL = schema(SIGNAL_KEY, schema(mentions=LONG, sentiment=DOUBLE), TOTALS)
PICKS = schema(
    SIGNAL_KEY,
    schema(rank=INT, monthly_mentions=LONG, monthly_sentiment=DOUBLE),
    TOTALS,
    monthly_mention_sentiment_score=DOUBLE,
)
WEIGHTS = schema(
    SIGNAL_KEY, monthly_mention_sentiment_score=DOUBLE, weight=DOUBLE, weight_pct=DOUBLE
)
TARGET_WEIGHTS = schema(SIGNAL_KEY, weight=DOUBLE)
ALLOCATIONS = schema(schema(model=STRING), TARGET_WEIGHTS)
COMPARISON = schema(kind=STRING, series=STRING, date=DATE, level=DOUBLE, rebased=DOUBLE)

# Incrementally updated tables
MERGED_COMMENTS = schema(COMMENTS, action=STRING, line_id=LONG)
MERGED_PRICES = schema(
    PRICES, previous_close=DOUBLE, action=STRING, fetched_at=TIMESTAMP, download_id=LONG
)
CURVES = schema(model=STRING, subreddit=STRING, date=DATE, value=DOUBLE)
MONTHLY_SUMS = schema(SIGNAL_KEY, mentions=LONG, scored=LONG, score_sum=EXACT_SUM)
MALFORMED_LINES = schema(ARCHIVE_LINES, reason=STRING)
QUOTES = schema(
    ticker=STRING, date=DATE, close=DOUBLE, fetched_at=TIMESTAMP, download_id=LONG
)
REJECTED_QUOTES = schema(QUOTES, reason=STRING, digest=STRING)
MENTION_WINDOWS = schema(
    ticker=STRING,
    window_start=TIMESTAMP,
    mentions=LONG,
    positive=LONG,
    negative=LONG,
    sentiment=DOUBLE,
)
MENTION_SESSIONS = schema(
    subreddit=STRING,
    ticker=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    mentions=LONG,
    last_second=LONG,
)
AUTHOR_SKETCHES = schema(
    ticker=STRING, year=INT, month=INT, mentions=LONG, sketch=BINARY
)
