"""Synthetic sentences with labelled PII and hard negatives, for users who have no labelled spans.

In a format string, ``#`` is a digit, ``~`` a hexadecimal digit, ``^`` an uppercase letter or digit, ``*`` a
letter or digit, and ``%`` a word. All values are randomly generated, not taken from real people.
"""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from roomledger.llm.spans import SPANS_TYPE

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = """the and with for please today here about from our was this then message information available
    something und der für nicht gestern le avec pour été el con para mañana""".split()

_PLAIN_CARDS = (
    "4###############",
    "5###############",
    "37#############",
    "################",
)
_CARDS = (
    *_PLAIN_CARDS,
    "4### #### #### ####",
    "5###-####-####-####",
    "4###.####.####.####",
    "37## ###### #####",
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "0# ## ## ## ##",
    "+## ### #######",
)
_PLAIN_PHONES = ("##########", "### ### ####", "0### ######", "0##/#######")
_DATES = ("19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "0#/2#/20##", "#/#/19##")
_HEX = tuple("~" * length for length in (16, 18, 24, 32, 40, 64))
_OPAQUE_TOKENS = (*_HEX, "*" * 24, "*" * 32, "^" * 40)
_REFERENCE_PREFIXES = (
    "order ",
    "Order no. ",
    "invoice #",
    "serial number ",
    "tracking ",
    "SKU: ",
    "ticket ",
    "ref=",
    "part ",
)

# Each entry is (kind, value formats, context prefixes). A kind of None marks a hard negative.
TEMPLATES = (
    (
        "email",
        (
            "% [at] % [dot] com",
            "%.%(at)%.org",
            "%é@%.de",
            "%ü.##@%#.%.com",
            "%.%@%.net",
        ),
        ("", "", "mail "),
    ),
    (
        "ip",
        ("2###:~~~:~~~~::~~~~", "2###" + ":~~~~" * 7, "fe80::~~~~:~~~:~~~~:~~~~"),
        ("", "client ", "IP: "),
    ),
    ("card", _CARDS, ("", "", "", "card ", "Visa: ", "paid with ", "Karte ")),
    ("card", _PLAIN_CARDS, ("",)),
    ("phone", _PHONES, ("", "", "call ", "Tel. ", "phone: ")),
    ("phone", _PLAIN_PHONES, ("call me on ", "Tel: ", "mobile ", "fax ")),
    (
        "iban",
        ("DE00" + "#" * 18, "FR00" + " ####" * 5 + " ###", "ES00" + " ####" * 5),
        ("", "", "IBAN ", "account "),
    ),
    ("national_id", ("###-##-####",), ("", "SSN ", "social security number ")),
    (
        "national_id",
        ("#########", "### ## ####"),
        ("SSN: ", "social security no. ", "taxpayer number "),
    ),
    (
        "birth_date",
        _DATES,
        ("born on ", "date of birth: ", "DOB ", "geboren am ", "né le ", "nacido el "),
    ),
    (
        "secret",
        _OPAQUE_TOKENS,
        ('token = "', "api_key=", "secret: ", "Bearer ", "password=", "access key: '"),
    ),
    (
        "secret",
        ("%##!**", "*" * 9, "*" * 14, "%%#"),
        ("password=", "password: ", 'passwd = "', "Passwort: "),
    ),
    (
        "secret",
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 40, "AIza" + "*" * 35),
        ("", "", "key="),
    ),
    (None, ("%@#.#.#", "%@##.##"), ("", "install ")),
    (None, ("1#:3#:0#", "0#:1#:5#", "#:#:#", "#:##:##:##"), ("", "at ", "time ")),
    (
        None,
        ("#" * 13, "#" * 14, "#" * 16, "#" * 18, "####-####-####", "####-######-####"),
        _REFERENCE_PREFIXES,
    ),
    (
        None,
        ("978" + "#" * 10, "16" + "#" * 11, "17" + "#" * 17, "#### #### ####"),
        ("", "", "ISBN ", "timestamp "),
    ),
    (None, ("#" * 14, "#" * 15, "#" * 16, "#" * 17), ("0.", "3.", "example.com/")),
    (
        None,
        ("###-###-####", "###-##-####", "0###-#####", "##########", "#########"),
        _REFERENCE_PREFIXES,
    ),
    (
        None,
        ("##########", "#########", "0#.##", "0#-##", "0## ##", "+## ##", "+#.##"),
        ("", "", "total ", "$"),
    ),
    (
        None,
        ("AB##" + "^" * 12, "XK## #### ####", "RF" + "#" * 14),
        ("", *_REFERENCE_PREFIXES),
    ),
    (None, _DATES, ("", "", "on ", "published ", "updated: ", "since ", "am ")),
    (
        None,
        (*_HEX, "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"),
        ("", "commit ", "sha256: ", "id=", "checksum = ", "/"),
    ),
    (
        None,
        ("%%", "%_%", "%-%-%", "//%/%", "%%##"),
        ("Note: ", 'class="', "name = ", "https:", "said: ", "mode="),
    ),
    (None, ("%-%-%-%-20##", "%_%_%_v#", "%%%%#"), ("", "", "/", "file ")),
)


def _with_check_digits(kind: str | None, value: str) -> str:
    """Set valid check digits for cards (Luhn) and IBANs (mod 97). Other kinds are returned unchanged."""
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value


def _generate_example(rng: random.Random) -> dict:
    kind, formats, prefixes = rng.choice(TEMPLATES)
    value = "".join(
        rng.choice(_FILLER_WORDS if char == "%" else _ALPHABETS.get(char, char))
        for char in rng.choice(formats)
    )
    # Leave some check digits uncorrected, since mistyped numbers are still PII.
    if rng.random() < 0.7:
        value = _with_check_digits(kind, value)
    left_context = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6))
    ) + rng.choice(prefixes)
    suffix = rng.choice(
        ("", ".", ",", "") if kind else ("", ".", ",", "", " USD", " items")
    )
    right_context = " ".join([suffix, *rng.choices(_FILLER_WORDS, k=rng.randrange(4))])
    spans = (
        [
            {
                "kind": kind,
                "start": len(left_context),
                "end": len(left_context) + len(value),
            }
        ]
        if kind
        else []
    )
    return {"text": left_context + value + right_context, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` with labelled PII ``spans``."""
    rng = random.Random(seed)
    examples_json = lit(
        json.dumps([_generate_example(rng) for _ in range(num_examples)])
    )
    return spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                examples_json, f"array<struct<text: string, spans: {SPANS_TYPE}>>"
            )
        )
    )
