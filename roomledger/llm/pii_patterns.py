"""High-confidence PII patterns, high-recall candidate patterns, and feature extraction for scoring candidates.

Patterns use possessive quantifiers and match only from the start of a character run, which avoids quadratic
backtracking and deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from roomledger.llm.columns import let
from roomledger.llm.spans import slice_utf32, find_match_spans

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date", "secret")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# Every match of the patterns below contains or follows one of these characters.
PREFILTER_PATTERN = r"[0-9@=:\[(]"

# Matches are always treated as PII if they pass validation.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# High-recall patterns. Their matches may overlap each other and the high-confidence matches.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[\[(]at[\])] ?)"
        r"[\p{L}\p{N}-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)++",
    ),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("card", r"[0-9](?<!\w.)[0-9]{12,18}(?!\w)"),
    (
        "card",
        r"[0-9](?<![\w.-].)[0-9]{3}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?!\w)",
    ),
    (
        "phone",
        r"(?=[+(0-9])(?<![\w.+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
    ),
    (
        "phone",
        r"(?=[+(0])(?<![\w.+-])(?:\+|\(?0)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,5}(?!\w)",
    ),
    (
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    ("national_id", r"[0-9](?<![\w.-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    (
        "birth_date",
        r"[0-9](?<![\w.].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
    ),
    ("secret", r"""(?<=[=: "'])(?<=[=:] ?["']?)[\w+/!#$%&*@-]{8,}+"""),
    ("secret", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"),
)

# Context features: preceding keywords that suggest each kind, keywords that suggest non-PII, and trailing units.
POSITIVE_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|correo|courriel",
    "ip": r"\bip|host|client|address|adresse",
    "card": "card|visa|amex|paid|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|fax|reach|handy|móvil",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "national_id": r"\bssn|social security|taxpayer",
    "birth_date": r"born|birth|\bdob|geboren|\bnée? |naci",
    "secret": r"(?:token|secret|key|passw\w*|pwd|bearer|auth\w*|passe|contraseña)(?: is)?\W*$",
}
NEGATIVE_CONTEXT_PATTERN = (
    r"order|invoice|serial|isbn|\bean|\bsku|tracking|version|build|commit|\bsha|md5|checksum|hash|"
    r"time|total|price|ticket|\bref|\bid\b|publish|updated|\bpart|model|page"
)
UNIT_PATTERN = r"^ ?(?:usd|eur|km|kg|ms|bytes|items|people)\b"
# API key prefixes of widely used services.
KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return length(digits).between(13, 19) & (total % 10 == 0)


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return (
            acc * when(char >= "A", 100).otherwise(10) + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return value.rlike("^[A-Z]{2}[A-Z0-9 ]{10,42}$") & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def certain_spans(text: Column, utf32: Column) -> Column:
    """Return the high-confidence matches that pass validation, sorted by kind, then start."""
    validators = {
        "email": lambda _: lit(True),
        "ip": lambda value: concat(value, lit(".")).rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\.){4}$"
        ),
        "card": lambda value: let(_extract_digits(value), _passes_luhn),
        "phone": lambda value: length(_extract_digits(value)).between(9, 15),
    }

    def find_valid_spans(kind: str) -> Column:
        spans = find_match_spans(text, kind, HIGH_CONFIDENCE_PATTERNS[kind])
        return F.filter(
            spans,
            lambda span: validators[kind](
                slice_utf32(utf32, span["start"], span["end"])
            ),
        )

    return concat(*map(find_valid_spans, HIGH_CONFIDENCE_PATTERNS))


def find_candidate_spans(text: Column) -> Column:
    return concat(
        *(find_match_spans(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS)
    )


def extract_features(utf32: Column, candidate: Column) -> Column:
    """Return the format and context features of a candidate span as an array of doubles."""
    kind = candidate["kind"]
    start = candidate["start"]
    end = candidate["end"]

    def build_features(parts: Column) -> Column:
        left_context = parts[0]
        value = parts[1]
        right_context = parts[2]
        char_patterns = (
            "[0-9]",
            "[a-z]",
            "[A-Z]",
            " ",
            "-",
            r"\.",
            ":",
            "/",
            "[!#$%&*@+]",
            "[0-9][A-Za-z]",
        )
        format_patterns = (
            "^[0-9a-fA-F]+$",
            r"^\+",
            "^[(0]",
            "^[3-6]",
            r"\(",
            r"\p{L}{2}$",
            KEY_PREFIX_PATTERN,
        )
        features = [
            *(kind == name for name in KINDS),
            length(value),
            *(regexp_count(value, lit(pattern)) for pattern in char_patterns),
            *(value.rlike(pattern) for pattern in format_patterns),
            let(_extract_digits(value), _passes_luhn),
            _passes_iban_check(value),
            coalesce(
                *(
                    when(kind == name, left_context.rlike(pattern))
                    for name, pattern in POSITIVE_CONTEXT_PATTERNS.items()
                )
            ),
            *(
                left_context.rlike(pattern)
                for pattern in (
                    NEGATIVE_CONTEXT_PATTERN,
                    """= ?["']?$""",
                    "[/#$€]$|[0-9][.,]$",
                )
            ),
            right_context.rlike(UNIT_PATTERN),
        ]
        return array(*(feature.cast("double") for feature in features))

    left_context = lower(
        slice_utf32(utf32, greatest(start - CONTEXT_BEFORE, lit(0)), start)
    )
    return let(
        array(
            left_context,
            slice_utf32(utf32, start, end),
            lower(slice_utf32(utf32, end, end + CONTEXT_AFTER)),
        ),
        build_features,
    )
