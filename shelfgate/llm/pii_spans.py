"""Spark SQL expressions that extract PII spans: certain matches and candidates for model scoring.

Offsets are in code points and end-exclusive. Every pattern uses possessive or bounded quantifiers
and cannot restart inside a run it just failed to match, so matching is linear in the text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    when,
)

from shelfgate.llm.columns import let, record, prefix_scan

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "bank_account",
    "birth_date",
    "secret",
)
_BEFORE, _AFTER = 32, 12
_OBFUSCATED_AT = r"(?i: ?[\[(]at[\])] ?| at | @ )"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


class PiiDetector(NamedTuple):
    """A regex and its validator, run only on texts matching the prefilter `needs` (default: a digit)."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    needs: str | None = None


CERTAIN_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    PiiDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiDetector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count_validator(9, 15), needs=r"\+"
    ),
)
# These favor recall and may overlap: nine digits may be a phone number, a national id or neither.
CANDIDATE_DETECTORS = (
    PiiDetector(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+"
        + _OBFUSCATED_AT
        + r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}",
        needs=_OBFUSCATED_AT,
    ),
    PiiDetector(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?!\w|:\w)"
    ),
    PiiDetector("card", r"\d(?<!\w\d)(?:[ .-]?\d){11,18}(?!\w)"),
    PiiDetector(
        "phone",
        r"[\d(+](?<![\w+].)[\d ()./-]{5,22}\d(?!\w)",
        _digit_count_validator(7, 15),
    ),
    PiiDetector("national_id", r"\d(?<![\w-]\d)\d\d[ -]?\d\d[ -]?\d{4}(?!-?\w)"),
    PiiDetector(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    PiiDetector(
        "birth_date", r"\d(?<![\w./-]\d)\d{0,3}[./-]\d\d?[./-]\d{2,4}(?![./-]?\w)"
    ),
    PiiDetector("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}"),
)

# Context keywords that indicate each PII kind, and those that indicate non-PII numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|cc|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|contact|telefon|handy|tél|teléfono",
    "national_id": "ssn|social security|national id|tax id|passport|tin",
    "bank_account": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "token|key|apikey|secret|password|passwd|bearer|auth|credentials?",
}
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|part|version|build|ticket|ref|reference|total|price"
    "|commit|checksum|sha1|sha256|md5|hash|uuid|request|published|updated|released"
)
# Format features that distinguish PII kinds, as regexes matched against a candidate's text.
_FORMATS = {
    "parenthesised": r"\(\d+\)",
    "international": r"^(?:\+|00)",
    "three_three_four": r"^(?:1[ .-])?\(?\d{3}\)?[ .-]?\d{3}[.-]\d{4}$",
    "three_two_four": r"^\d{3}-\d\d-\d{4}$",
    "date": r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})\b",
    "hexadecimal": r"^[\p{XDigit}-]++$",
    "bracketed_at": r"(?i)[\[(]at[\])]",
    "spelled_domain": r"(?i)dot[\])]? ?(?:com|org|net|edu|gov|info|[a-z]{2})$",
    "long_hex_groups": r"\p{XDigit}{4}:.*:",
    "key_prefix": r"^(?:[a-z]{2}_(?:live|test)_|gh[pousr]_|xox[abp]-|sk-|AKIA|AIza)",
}
_COUNTED_CHARACTERS = (r"\d", "[A-Z]", "[a-z]", r"\.", " ")


def find_spans(
    text: Column, has_digit: Column, detectors: tuple[PiiDetector, ...]
) -> Column:
    """Return the valid, leftmost non-overlapping matches of each detector, with their context.

    Each match has start, rank (its kind's index in `PII_KINDS`), end, kind, value, before and after.
    """

    def run_detector(detector: PiiDetector) -> Column:
        passes_prefilter = text.rlike(detector.needs) if detector.needs else has_digit
        matches = F.filter(
            _find_matches(text, detector), lambda match: detector.valid(match.value)
        )
        return when(passes_prefilter, matches).otherwise(array())

    return concat(*map(run_detector, detectors))


def extract_features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature array."""
    value, before = candidate.value, candidate.before

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    kind_flags = [candidate.kind == kind for kind in PII_KINDS]
    has_keyword = coalesce(
        *(
            when(is_kind, is_preceded_by(_CONTEXT_KEYWORDS[k]))
            for k, is_kind in zip(PII_KINDS, kind_flags)
        )
    )
    features = [
        *kind_flags,
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNTED_CHARACTERS),
        *(value.rlike(pattern) for pattern in _FORMATS.values()),
        has_keyword,
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?$"""),
        candidate.after.rlike(r"^ ?(?:%|€|USD|EUR|km|kg|bytes|units|people)"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _find_matches(text: Column, detector: PiiDetector) -> Column:
    """Find regex matches, computing offsets from the cumulative lengths of matches and gaps."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return record(
                start=end - length(values[i]),
                rank=lit(PII_KINDS.index(detector.kind)),
                end=end,
                kind=lit(detector.kind),
                value=values[i],
                before=right(gaps[i], lit(_BEFORE)),
                after=left(gaps[i + 1], lit(_AFTER)),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_values(values: Column) -> Column:
        matches = let(
            split(text, detector.pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_values)
