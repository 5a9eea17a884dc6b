"""Exact substring deduplication using a depth-limited suffix sort."""

from tickerchorus.llm.substrings.dedup import remove_repeats

__all__ = ["remove_repeats"]
