"""Candidate span generation and feature extraction for PII detection.

Each generator is a regex that favors recall over precision, so spans from different generators may
overlap. All patterns run in linear time and without recursion on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rlike,
    split,
    struct,
    transform,
    when,
)

from statline.llm.columns import bind, prefix_scan

# Context keywords for each PII kind, in English, German, French and Spanish. The order of the
# kinds determines the sort order of spans with the same start.
KIND_CUES = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|host|server|client|address|mac|device",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|cell|handy|tél|móvil",
    "national_id": "ssn|social security|tax|passport|steuer|dni",
    "bank_account": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|dob|gebo|geburt|née? le|naissance|naci",
    "address": "live|address|ship|home|wohn|adresse|direcci",
    "secret": "passw|pwd|secret|token|key|bearer|kennwort|mot de passe|contrase",
}
KINDS = tuple(KIND_CUES)

# Keywords that precede or follow non-PII numbers and codes.
NON_PII_CUES = (
    "order|invoice|version|isbn|sku|serial|commit|checksum|sha|md5|ticket|price|total|page|score|"
    "published|released|model|part|build"
)
_UNITS = "km|kg|ms|mb|eur|usd|people|views|items|units|points"

_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from `value`."""
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            when(i % 2 == 0, value).when(value < 5, 2 * value).otherwise(2 * value - 9)
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10)


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return length(digits).between(14, 19) & (luhn_remainder(digits) == 0)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind, run only on texts containing the `trigger` every match requires.

    Matches that satisfy `is_certain` are treated as PII regardless of the model's score.
    """

    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


_TRIGGERS = {
    "digit": list("0123456789"),
    "at": ["@"],
    "spelt": ["(at)", "[at]", " dot ", "(dot)", "[dot]"],
    "colon": [":"],
    "assignment": ["=", ":"],
    "key": ["AKIA"],
}
_OBFUSCATED_AT = r"(?: ?[(\[]at[)\]] ?| at (?=[\w-]++ ?[ (\[]dot[ )\]]))"
_OBFUSCATED_DOT = r"(?: ?[(\[]dot[)\]] ?| dot |\.)"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way"

GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", "digit", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _is_ip),
    CandidateGenerator("card", "digit", r"\d(?:[ -]?\d)++", _is_card),
    CandidateGenerator("phone", "digit", r"\+\d[ ().0-9-]+\d", _is_phone),
    CandidateGenerator(
        "email",
        "spelt",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}\w++)++",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card", "digit", r"[2-6](?<![\d-].)\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "phone", "digit", r"[(\d](?<!\w.)\d{1,4}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", "digit", r"\d(?<!\w.)\d\d([ -]?)\d\d\1\d{4}(?!\w)"
    ),
    CandidateGenerator(
        "bank_account",
        "digit",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    ),
    CandidateGenerator(
        "birth_date", "digit", r"\d(?<!\w.)\d{0,3}([./-])\d\d?\1\d{1,4}(?!\w)"
    ),
    CandidateGenerator(
        "address",
        "digit",
        rf"\d(?<!\w.)\d{{0,4}} (?:[A-Za-z]++ ){{1,3}}(?i:{_STREET_SUFFIXES})\b",
    ),
    CandidateGenerator(
        "secret", "digit", r"(?<![\w+-])(?=[\w+-]{20})[A-Za-z_+-]*+\d[\w+-]*+"
    ),
    CandidateGenerator("secret", "key", r"AKIA[A-Z0-9]{16}"),
    CandidateGenerator(
        "secret", "assignment", r"""[^\s"'](?<=[=:] ?["']?.)[^\s"']{5,}+"""
    ),
)


def triggers(text: Column) -> Column:
    """Return a struct of flags indicating which generator triggers occur in `text`."""
    return struct(
        *[
            exists(lit(substrings), lambda substring: text.contains(substring)).alias(
                name
            )
            for name, substrings in _TRIGGERS.items()
        ]
    )


def candidates(text: Column, trigger_flags: Column) -> Column:
    """Return all generator matches with `kind`, `start`, `end`, `certain`, `value` and context."""
    return concat(
        *[
            when(trigger_flags[gen.trigger], _find_matches(text, i, gen)).otherwise(
                array()
            )
            for i, gen in enumerate(GENERATORS)
        ]
    )


def _find_matches(
    text: Column, generator_idx: int, generator: CandidateGenerator
) -> Column:
    """Find one generator's matches in `text`.

    Offsets and context come from the gaps between matches, to avoid rescanning the text per match.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, i: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[i]).alias("certain"),
                lit(generator_idx).alias("generator"),
                values[i].alias("value"),
                lower(F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)).alias(
                    "before"
                ),
                lower(F.substring(gaps[i + 1], 1, _CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), to_candidate
        )

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    inputs = struct(
        values.alias("values"), split(text, generator.pattern).alias("gaps")
    )
    return bind(
        inputs, lambda fields: build_candidates(fields["values"], fields["gaps"])
    )


def features(candidate: Column) -> Column:
    """Return a candidate's feature vector: format features followed by context features."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    cues = lit([rf"(?s)^.*\b(?:{KIND_CUES[gen.kind]})" for gen in GENERATORS])

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def count_chars_since(cue: Column) -> Column:
        distance = length(regexp_replace(before, cue, lit("")))
        return when(rlike(before, cue), distance).otherwise(2 * _CONTEXT_CHARS)

    feature_cols = [
        candidate["generator"],
        candidate["certain"],
        length(value),
        *map(
            count_matches,
            [r"\d", "[A-Z]", "[a-z]", "[g-zG-Z]", " ", "-", r"\.", "/", ":", r"[(\[]"],
        ),
        count_matches(r"\d++"),
        length(regexp_extract(value, r"\d++", 0)),
        length(regexp_extract(reverse(value), r"\d++", 0)),
        F.ascii(value),
        _is_card(value),
        count_chars_since(cues[candidate["generator"]]),
        count_chars_since(lit(rf"(?s)^.*\b(?:{NON_PII_CUES})")),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\w/.#$+-]|\d[ )]{1,2})\z"),
        after.rlike(r"^[ ./-]?\d"),
        after.rlike(rf"^ ?(?:{_UNITS})\b"),
    ]
    return array(*[feature.cast("double") for feature in feature_cols])
