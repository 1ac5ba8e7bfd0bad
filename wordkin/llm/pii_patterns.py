"""Regex patterns and validators for detecting PII in standard formats."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordkin.llm.crf import Span


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


class PiiPattern(NamedTuple):
    """The regex ``lead + rest``, with a ``check`` function that validates each match.

    The search skips the whole ``lead`` prefix when ``rest`` does not follow. This finds the same
    matches as the plain regex, without retrying from every character of a long prefix.
    """

    lead: str
    rest: str
    check: Callable[[str], bool]


PII_PATTERNS = {
    "email": PiiPattern(
        "[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": PiiPattern("[0-9]+", r"(?:\.[0-9]+){3}", _is_ip_address),
    "card": PiiPattern("[0-9]", "(?:[ -]?[0-9])+", _is_card_number),
    "phone": PiiPattern(
        r"\+",
        "[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pattern_spans(texts: pa.Array) -> Sequence[list[Span]]:
    """Return each text's leftmost, non-overlapping matches per kind that pass validation."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (lead, rest, is_valid) in PII_PATTERNS.items():
        has_match = pc.match_substring_regex(texts, lead + rest).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            matches = re.finditer(f"{lead}({rest})?", texts[row].as_py())
            spans[row] += [
                Span(kind, *m.span()) for m in matches if m[1] and is_valid(m[0])
            ]
    return spans
