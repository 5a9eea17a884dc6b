"""Expressions for tokenization, stemming and ticker candidate extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters, used to detect symbol boundaries. Java's \b treats combining marks
# and superscripts differently, so the class is explicit. The bold A is already a letter, but
# Java's lookbehind only uses whole code points if the pattern contains one beyond U+FFFF.
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_" + "\N{MATHEMATICAL BOLD CAPITAL A}]"

MAX_SYMBOL_LENGTH = 5
WORD_PATTERN = "[a-zA-Z']+"
LETTER_RUN_PATTERN = "[A-Za-z]{2,}"
# Suffixes removed by stemming.
SUFFIXES = ("ING", "ES", "ED", "S")


def standalone_pattern(char_class: str = "[A-Z]") -> str:
    """Build a regex for a symbol-length run of ``char_class`` with no adjacent word characters.

    It matches the first letter before the lookbehind, so most positions fail after one comparison.
    """
    return f"{char_class}(?<!{_WORD_CHAR_PATTERN}.){char_class}{{0,{MAX_SYMBOL_LENGTH - 1}}}+(?!{_WORD_CHAR_PATTERN})"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of a constant regex, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_symbol_candidates(text: Column) -> Column:
    """Extract standalone uppercase tokens that could be symbols, with or without a ``$`` prefix."""
    return find_all(text, standalone_pattern())


def extract_cashtags(text: Column) -> Column:
    """Extract the symbol candidates that directly follow ``$``."""
    return find_all(text, rf"\$({standalone_pattern()})", 1)


def extract_short_words(text: Column) -> Column:
    """Extract symbol-length words regardless of case, keeping any leading ``$``."""
    return find_all(text, r"\$?" + standalone_pattern("[A-Za-z]"))


def normalize_symbol(symbol: Column) -> Column:
    """Trim Unicode whitespace and convert to uppercase."""
    return F.upper(
        F.regexp_replace(symbol, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    )


def words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters and apostrophes, preserving case."""
    return find_all(text, WORD_PATTERN)


def extract_letter_runs(text: Column) -> Column:
    """Extract runs of two or more ASCII letters, preserving case."""
    return find_all(text, LETTER_RUN_PATTERN)


def extract_apostrophe_parts(text: Column) -> Column:
    """Extract runs of letters adjacent to an apostrophe, which :func:`words` does not split on."""
    parts = find_all(text, "(?<=')[A-Za-z]++|(?<![A-Za-z])[A-Za-z]++(?=')")
    return F.when(text.contains("'"), parts).otherwise(F.array())


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase each token. Lowercasing before tokenization would map some non-ASCII characters to ASCII."""
    return F.transform(tokens, lambda token: F.lower(token))


def strip_suffix(token: Column) -> Column:
    """Strip the longest matching suffix from an uppercase token, unless it is the entire token."""
    stem = F.regexp_replace(token, rf"(?:{'|'.join(SUFFIXES)})\z", "")
    return F.when(token.isin(*SUFFIXES), token).otherwise(stem)
