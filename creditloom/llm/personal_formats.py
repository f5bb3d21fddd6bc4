"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format maps its valid values to integers. Given ``permute(index, domain_size)``, its handler returns the
value at the permuted index, formatted like the original, or None if the match fails validation.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

Permute = Callable[[int, int], int]

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_DIGITS = (string.digits,)
_LETTERS_AND_DIGITS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEXADECIMAL = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)

# Secrets can be any length, so they are permuted in chunks of this many characters to keep the integers small.
_SECRET_CHUNK_SIZE = 512
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _permute_fields(
    values: Sequence, domains: Sequence[Sequence], permute: Permute
) -> list:
    """Permute several fields as one mixed-radix integer, keeping each field within its domain."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = permute(number, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(text: str, alphabets: Sequence[str], permute: Permute) -> str:
    """Permute characters within their own alphabets, leaving all other characters unchanged."""
    targets = [
        (i, alphabet)
        for i, character in enumerate(text)
        for alphabet in alphabets
        if character in alphabet
    ]
    permuted = _permute_fields(
        [text[i] for i, _ in targets], [alphabet for _, alphabet in targets], permute
    )
    characters = list(text)
    for (i, _), character in zip(targets, permuted):
        characters[i] = character
    return "".join(characters)


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for the digits in ``payload``."""
    digits = [int(character) for character in reversed(payload) if character.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number + '00') % 97:02d}"


def _pseudonymize_card(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the check digit."""
    number = match[0]
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(number[1:-1], _DIGITS, permute)
    return payload + luhn_check_digit(payload)


def _pseudonymize_iban(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, _LETTERS_AND_DIGITS, permute)
    return country + iban_check_digits(country, account) + account


def _pseudonymize_ssn(match: re.Match, permute: Permute) -> str | None:
    fields = [int(field) for field in match[0].split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELD_RANGES)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_fields(fields, _SSN_FIELD_RANGES, permute)
    )


def _pseudonymize_ipv4(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    octets = match[0].split(".")
    domains = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(int(octet) in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(
        map(str, _permute_fields([int(octet) for octet in octets], domains, permute))
    )


def _pseudonymize_phone(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize only the national number, so it maps consistently with or without a country code."""
    national = match["national"]
    if not 7 <= sum(map(str.isdigit, national)) <= 14:
        return None
    return match[0].removesuffix(national) + _permute_characters(
        national, _DIGITS, permute
    )


def _pseudonymize_date(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize a date by permuting its ordinal, so it maps consistently across date formats."""
    try:
        parsed = date(*(int(match[field]) for field in ("year", "month", "day")))
    except ValueError:
        return None
    if not FIRST_DAY <= parsed <= LAST_DAY:
        return None
    permuted = date.fromordinal(
        FIRST_DAY.toordinal()
        + permute((parsed - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1)
    )
    fields = sorted(("year", "month", "day"), key=match.start)
    return match["mark"].join(
        str(getattr(permuted, field)).zfill(len(match[field])) for field in fields
    )


def _pseudonymize_email(match: re.Match, permute: Permute) -> str:
    """Pseudonymize an email address case-insensitively, preserving its casing and top-level domain."""
    address, dot, tld = match[0].rpartition(".")
    normalized = "".join(
        character.lower() if character.isascii() else character for character in address
    )
    permuted = _permute_characters(normalized, _LETTERS_AND_DIGITS, permute)
    return (
        "".join(
            new.upper() if old != lower else new
            for old, lower, new in zip(address, normalized, permuted)
        )
        + dot
        + tld
    )


def _pseudonymize_secret(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize a secret's value, preserving its key name. Hexadecimal values stay hexadecimal."""
    value = match["value"]
    if not any(map(str.isdigit, value)):
        return None
    chunks = (
        value[start : start + _SECRET_CHUNK_SIZE]
        for start in range(0, len(value), _SECRET_CHUNK_SIZE)
    )
    return match[0].removesuffix(value) + "".join(
        _permute_characters(chunk, _HEXADECIMAL, permute) for chunk in chunks
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a word or a longer number."""
    return re.compile(rf"(?<!\w)(?<!\d[./-]){pattern}(?!\w|[./-]\d)", re.ASCII)


_EMAIL_PATTERN = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,254}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}"
)
_SECRET_PATTERN = re.compile(
    r"""(?ai)(?:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?(?P<value>[\w+/-]{16,})"""
)

# (kind, pattern, handler) for each format, in priority order with the strictest first.
PII_FORMATS = (
    ("email", _EMAIL_PATTERN, _pseudonymize_email),
    ("secret", _SECRET_PATTERN, _pseudonymize_secret),
    (
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2}|[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    ("card", _compile_with_boundaries(r"[1-9]\d{12,18}"), _pseudonymize_card),
    (
        "card",
        _compile_with_boundaries(
            r"[1-9]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    (
        "social_security",
        _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymize_ssn,
    ),
    (
        "ipv4",
        re.compile(r"(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", re.ASCII),
        _pseudonymize_ipv4,
    ),
    (
        "date",
        re.compile(
            r"(?<![\w-])(?P<year>\d{4})(?P<mark>-)(?P<month>\d\d)-(?P<day>\d\d)(?!-?\d)",
            re.ASCII,
        ),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(
            r"(?P<day>\d\d?)(?P<mark>\.)(?P<month>\d\d?)\.(?P<year>\d{4})"
        ),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(
            r"(?P<month>\d\d?)(?P<mark>/)(?P<day>\d\d?)/(?P<year>\d{4})"
        ),
        _pseudonymize_date,
    ),
    (
        "date",
        _compile_with_boundaries(
            r"(?P<day>\d\d?)(?P<mark>/)(?P<month>\d\d?)/(?P<year>\d{4})"
        ),
        _pseudonymize_date,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?P<national>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})"
        ),
        _pseudonymize_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"\+(?:\d{1,3}(?=[ .(-])|\d)(?P<national>(?:[ .-]?(?:\(\d{1,4}\)|\d)){5,14})"
        ),
        _pseudonymize_phone,
    ),
)
