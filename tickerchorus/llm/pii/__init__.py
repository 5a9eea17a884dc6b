"""Detect and redact PII. Text is processed row by row using only native Spark expressions."""

from tickerchorus.llm.pii.candidates import BASE_KINDS, KINDS
from tickerchorus.llm.pii.detector import (
    Detector,
    mark_personal_data,
    redact,
    train_detector,
)
from tickerchorus.llm.pii.examples import invented_examples

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "Detector",
    "invented_examples",
    "mark_personal_data",
    "redact",
    "train_detector",
]
