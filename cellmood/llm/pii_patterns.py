"""High-confidence PII detection with regexes and checksums, plus validation for other spans."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn")


class Span(NamedTuple):
    """A PII span of a given kind, with code point offsets ``start`` and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# To keep the search linear, the email domain is optional and matches never start mid-number.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_MATCH_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": lambda value: _are_ipv4_octets(value.split(".")),
    "card": lambda value: 16 <= len(_extract_digits(value)) <= 19
    and passes_luhn(_extract_digits(value)),
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}

_OBFUSCATED_EMAIL = re.compile(
    r"\w.*(@|\Wat\W).*\w(\.|\W+dot\W+)[a-z]{2,}", re.IGNORECASE
)
_PLAUSIBILITY_CHECKS = {
    "email": _OBFUSCATED_EMAIL.fullmatch,
    "ip": lambda value: _are_ipv4_octets(re.findall("[0-9]+", value)),
    "card": lambda value: 13 <= len(_extract_digits(value)) <= 19
    and passes_luhn(_extract_digits(value)),
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15
    and not re.search("[A-Za-z]", value),
    "ssn": re.compile(
        r"(?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"
    ).fullmatch,
}


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _MATCH_VALIDATORS[kind](match[0])
    ]


def is_plausible(text: str, span: Span) -> bool:
    """Check that a span splits no word or number and has a valid format and checksum for its kind."""
    splits_token = any(
        0 < pos < len(text) and text[pos - 1 : pos + 1].isalnum() for pos in span[1:]
    )
    return not splits_token and bool(
        _PLAUSIBILITY_CHECKS[span.kind](text[span.start : span.end])
    )


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _are_ipv4_octets(parts: list[str]) -> bool:
    return len(parts) == 4 and all(
        int(part.lstrip("0")[:4] or 0) <= 255 for part in parts
    )
