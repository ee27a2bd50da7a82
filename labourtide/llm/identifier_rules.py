"""Rules for detecting personal data (PII) by format alone, implemented as native column expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class IdentifierRule(NamedTuple):
    """The regex and validator for one kind of identifier. ``sign`` is a cheap prefilter that any matching text passes."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    sign: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum (every second digit from the right is doubled and digit-summed)."""
    luhn_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        luhn_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear and avoid stack overflows.
EMAIL_PATTERN = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
RULES = (
    IdentifierRule("email", EMAIL_PATTERN, lambda _: F.lit(True), "@"),
    IdentifierRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        r"\.[0-9]++\.",
    ),
    IdentifierRule(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number, "[0-9][ 0-9-]{11}"
    ),
    IdentifierRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, r"\+[0-9]"),
)

# Credentials have no distinctive format, so they are detected by the name they are assigned to.
_CREDENTIAL_NAME_PATTERN = r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[ _-]?key)["']? ?[:=] ?["']?\z"""
_MIN_CREDENTIAL_LENGTH = 8


def classify_identifier(value: Column) -> Column:
    """Return the kind of the first rule that fully matches and validates the value, or null if none does."""
    matched_kinds = (
        F.when(
            value.rlike(rf"\A(?:{rule.pattern})\z") & rule.is_valid(value), rule.kind
        )
        for rule in RULES
    )
    return F.coalesce(*matched_kinds)


def matches_rule_pattern(value: Column) -> Column:
    """Check whether the value fully matches any rule's pattern, without validating it."""
    return value.rlike(rf"\A(?:{'|'.join(rule.pattern for rule in RULES)})\z")


def is_credential(value: Column, preceding_text: Column) -> Column:
    """Check whether the value meets the minimum length and is assigned to a name such as ``token`` or ``password``."""
    return (F.length(value) >= _MIN_CREDENTIAL_LENGTH) & preceding_text.rlike(
        _CREDENTIAL_NAME_PATTERN
    )
