"""High-recall generation of candidate PII spans and feature extraction for the classifier.

Unbounded quantifiers are possessive and match only from the start of a run. This keeps matching linear and avoids
recursion on pathological input such as a million consecutive digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerchorus.functions.arrays import evaluate_once
from tickerchorus.llm.frames import array_prefix_scan
from tickerchorus.llm.pii import checks

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of ``pattern`` in texts that match the ``hint`` prefilter.

    A match from a ``base`` generator that passes ``check`` is always treated as PII, regardless of the model score.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] = checks.always
    base: bool = False


_DIGIT = "[0-9]"
_AT = r"(?: ?[\[({]at[\])}] ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?i)[\[({]at| dot ",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++| at [\w-]++(?:{_DOT}[\w-]++)++)",
        lambda value: value.rlike(r"(?i)\W(?:com|org|net|edu|gov|info|[a-z]{2})$"),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", checks.is_ipv4, base=True
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        checks.is_ipv6,
    ),
    CandidateGenerator(
        "card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", checks.is_card, base=True
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<!\w)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)",
        checks.is_card,
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", checks.is_phone, base=True
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w|[.-]\d)",
        checks.is_phone,
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"(?<![\w-])\d{3}([ -])\d\d\1\d{4}(?![\w-])", checks.is_ssn
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        checks.is_iban,
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{16,}+",
        lambda value: value.rlike("^(?:AKIA|ASIA|AIza|gh[pousr]_|[sr]k[_-]|xox[abp]-)"),
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
BASE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.base)

# Context keywords for each PII kind (English, German, French and Spanish), then keywords that indicate non-PII.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|kontakt|write|courriel|correo",
    "ip": r"\bip|addr|adresse|host|client|server",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobil|cell|fax|\bruf|appel|llam",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "passw|pwd|token|secret|key|bearer|passe|clave",
}
_NON_PII_CONTEXT_PATTERN = "order|invoice|serial|isbn|version|build|commit|sha|md5|sum|total|price|part|ticket|track|date|file"


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans may overlap.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``base`` flag and ``features``.
    """
    match_arrays = [
        F.when(
            text.rlike(hint),
            F.concat(*(_matches(text, generator) for generator in group)),
        ).otherwise(F.array())
        for hint, group in groupby(GENERATORS, attrgetter("hint"))
    ]

    def build_candidate(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(
            *span_fields,
            (match["base"] & match["valid"]).alias("base"),
            _build_features(match).alias("features"),
        )

    return F.transform(F.concat(*match_arrays), build_candidate)


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches with their offsets and surrounding context.

    Spark does not return match offsets, so they are computed from the cumulative lengths of matches and gaps.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = array_prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(generator.base).alias("base"),
                generator.check(values[i]).alias("valid"),
                values[i].alias("value"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, generator.pattern))
        return evaluate_once(
            F.struct(values.alias("values"), gaps.alias("gaps")), build_matches
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches
    )


def _build_features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    format_features = [
        *(kind == name for name in KINDS),
        match["valid"],
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in (r"\d", r"\d+", "[A-Z]", "[a-z]", r"\.", "-", " ")
        ),
        value.rlike(r"^[+(0]"),
        value.rlike(r"^(?:(?:19|20)\d\d\D\d\d\D\d\d|\d\d\D\d\d\D(?:19|20)\d\d)"),
        value.rlike(r"^\D?\d{3}\D{1,2}\d{3}\D\d{4}$"),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, before.rlike(pattern))
                for name, pattern in _CONTEXT_PATTERNS.items()
            )
        ),
        before.rlike(_NON_PII_CONTEXT_PATTERN),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w#$€£/.-]\z"),
        after.rlike(r"^(?:[\w/%-]|[.,:]\w| ?(?:€|eur|usd|km|kg|bytes)\b)"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
