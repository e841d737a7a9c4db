"""Format-preserving pseudonymization of personally identifiable information (PII).

Each match that passes validation for its kind is mapped to another valid value of the same format by a permutation
with a secret key. For a given key, a value gets the same pseudonym regardless of document or formatting, distinct
values never collide, and no value maps to itself. There is no lookup table, so no shuffle is needed. Names and postal
addresses are not detected.
"""

from __future__ import annotations

import datetime
import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import text_or_empty
from tickloom.llm.feistel import FeistelCipher

FIRST_DATE = datetime.date(1900, 1, 1)
LAST_DATE = datetime.date(2099, 12, 31)

# The English month names.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Match boundaries. Strict: no adjacent letters or digits, except that the time part of a timestamp may follow.
# Loose, for distinctive formats: may touch a word, but not be part of a longer number, hex string or version.
_STRICT_BOUNDARY_TEMPLATE = (
    r"(?<![0-9A-Za-z])(?<!\d\.)(?:{})(?=T\d\d:|(?![0-9A-Za-z]|\.\d))"
)
_LOOSE_BOUNDARY_TEMPLATE = (
    r"(?=[\d+(])(?<!\d)(?<!\d[.A-Fa-f])(?<!\b[Vv])(?:{})(?![.A-Fa-f]?\d)"
)

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@cache
def _lowercase_letters(page: int) -> str:
    """Return the lowercase letters with a reversible uppercase in a page of 128 code points. Page 0 gives a to z."""
    letters = filter(str.isalpha, map(chr, range(128 * page, 128 * (page + 1))))
    return "".join(
        letter
        for letter in letters
        if letter.upper().lower() == letter != letter.upper()
    )


def _alphabet(symbol: str) -> str:
    """Return a symbol's substitution alphabet: digits, the letters of its Unicode page, or empty if it is preserved."""
    if symbol in string.digits:
        return string.digits
    letters = _lowercase_letters(ord(symbol.lower()[0]) // 128)
    return letters if symbol.lower() in letters else ""


def _extract_symbols(value: str) -> str:
    return "".join(symbol.lower() for symbol in value if _alphabet(symbol))


def _restore_format(template: str, symbols: Iterable[str]) -> str:
    """Replace the letters and digits of `template` with `symbols`, preserving separators and case."""
    replacements = iter(symbols)
    filled = (next(replacements) if _alphabet(old) else old for old in template)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(template, filled)
    )


def _permute_symbols(cipher: FeistelCipher, symbols: str, tweak: str) -> str:
    """Encrypt the symbols, mapping digits to digits and letters to letters."""
    return "".join(
        cipher.substitute_symbols(symbols, list(map(_alphabet, symbols)), tweak)
    )


def _pseudonymize_email(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymize an email address, preserving the top-level domain. Addresses on the same host still share a host.

    Caseless letters are also preserved: in scripts without spaces they are the text preceding the address.
    """
    mailbox, domain = value.split("@")
    host, tld = domain.rsplit(".", 1)
    new_mailbox = _restore_format(
        mailbox,
        _permute_symbols(
            cipher, _extract_symbols(mailbox), f"mailbox at {domain.lower()}"
        ),
    )
    return f"{new_mailbox}@{_restore_format(host, _permute_symbols(cipher, _extract_symbols(host), 'host'))}.{tld}"


def _luhn_check_digit(digits: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def _pseudonymize_card(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_symbols(value)
    if digits[0] not in "23456" or _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + _permute_symbols(cipher, digits[1:-1], f"card {digits[0]}")
    return _restore_format(value, body + _luhn_check_digit(body))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02d}"


def _pseudonymize_iban(cipher: FeistelCipher, value: str) -> str | None:
    symbols = _extract_symbols(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if (
        not 15 <= len(symbols) <= 34
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_symbols(cipher, account, f"account in {country}")
    return _restore_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(cipher: FeistelCipher, value: str) -> str | None:
    valid_ranges = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, valid_ranges)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.substitute_symbols(parts, valid_ranges, "social security")
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    raw_octets = value.split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    octets = cipher.substitute_symbols(
        octets, [ranges_by_length[len(str(octet))] for octet in octets], "address"
    )
    return ".".join(
        str(octet).zfill(len(raw)) for octet, raw in zip(octets, raw_octets)
    )


def _pseudonymize_ipv6(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IPv6 address. Groups keep their significant digit count, so shortened forms map consistently."""
    try:
        groups = [
            int(group, 16) for group in ipaddress.IPv6Address(value).exploded.split(":")
        ]
    except ValueError:
        return None
    if not any(map(str.isdigit, value)) or not groups[0]:
        return None
    alphabets = [
        range(16 ** (len(f"{group:x}") - 1), 16 ** len(f"{group:x}")) if group else [0]
        for group in groups
    ]
    replacements = filter(
        None, cipher.substitute_symbols(groups, alphabets, "long address")
    )
    pseudonym = re.sub(
        "[1-9a-f][0-9a-f]*", lambda _: f"{next(replacements):x}", value.lower()
    )
    return pseudonym.upper() if value.isupper() else pseudonym


def _pseudonymize_phone(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize at most the last ten digits, so a number maps consistently with or without its country code."""
    digits = _extract_symbols(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, int(value.startswith("+")))
    return _restore_format(
        value,
        digits[:prefix_len] + _permute_symbols(cipher, digits[prefix_len:], "phone"),
    )


def _make_date_pseudonymizer(
    *field_orders: str,
) -> Callable[[FeistelCipher, str], str | None]:
    """Build a date pseudonymizer that uses the first year/month/day order giving a valid, in-range date."""
    field_pattern = re.compile("[0-9]+|[A-Za-z]+")

    def pseudonymize_date(cipher: FeistelCipher, value: str) -> str | None:
        for order in field_orders:
            old = dict(zip(order, field_pattern.findall(value)))
            has_month_name = old["m"] in MONTHS
            month = MONTHS.index(old["m"]) + 1 if has_month_name else int(old["m"])
            try:
                date = datetime.date(int(old["y"]), month, int(old["d"]))
            except ValueError:
                continue
            if FIRST_DATE <= date <= LAST_DATE:
                day_offset = cipher.substitute(
                    (date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
                )
                date = FIRST_DATE + datetime.timedelta(day_offset)
                new = {
                    "y": date.year,
                    "m": MONTHS[date.month - 1] if has_month_name else date.month,
                    "d": date.day,
                }
                width = (
                    2
                    if min(len(old["m"]), len(old["d"])) == 2 and not has_month_name
                    else 1
                )
                return field_pattern.sub("{}", value).format(
                    *(str(new[part]).zfill(width) for part in order)
                )
        return None

    return pseudonymize_date


class PiiFormat(NamedTuple):
    """A detectable PII format. `replace` returns the pseudonym for a `pattern` match, or None if it is invalid."""

    kind: str
    pattern: str
    replace: Callable[[FeistelCipher, str], str | None]
    surroundings: str = _STRICT_BOUNDARY_TEMPLATE


_MONTH = f"(?:{'|'.join(MONTHS)})"
_HEX = "[0-9A-Fa-f]"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?u:[\w.%+-]){1,64}+@(?:[0-9A-Za-z][0-9A-Za-z-]{0,62}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?=[A-Z]{0,3}\d)[0-9A-Z]{1,4}){2,7})",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
        _LOOSE_BOUNDARY_TEMPLATE,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4, _LOOSE_BOUNDARY_TEMPLATE
    ),
    PiiFormat(
        "ip",
        rf"(?<!\b{_HEX}{{4}}:){_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{1,8}}+",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", _make_date_pseudonymizer("ymd")
    ),
    PiiFormat("date", r"\d\d?/\d\d?/\d{4}", _make_date_pseudonymizer("mdy", "dmy")),
    PiiFormat(
        "date",
        rf"\d\d?\.\d\d?\.\d{{4}}|\d\d? {_MONTH} \d{{4}}",
        _make_date_pseudonymizer("dmy"),
    ),
    PiiFormat("date", rf"{_MONTH} \d\d?, \d{{4}}", _make_date_pseudonymizer("mdy")),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        _pseudonymize_phone,
        _LOOSE_BOUNDARY_TEMPLATE,
    ),
    PiiFormat("phone", r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}", _pseudonymize_phone),
)


class Pseudonymizer:
    """Replaces PII using a single key. Overlapping valid matches resolve to the leftmost, then the first format."""

    def __init__(self, key: bytes, kinds: Iterable[str] | None = None):
        supported = {fmt.kind for fmt in PII_FORMATS}
        requested = supported if kinds is None else set(kinds)
        if not requested or not requested <= supported:
            raise ValueError(f"choose among the kinds {sorted(supported)}")
        self._cipher = FeistelCipher(key)
        formats = [fmt for fmt in PII_FORMATS if fmt.kind in requested]
        self._formats = [(fmt, self._compile([fmt])) for fmt in formats]
        self._any = self._compile(formats)

    @staticmethod
    def _compile(formats: Iterable[PiiFormat]) -> re.Pattern:
        patterns: dict[str, list[str]] = {}
        for fmt in formats:
            patterns.setdefault(fmt.surroundings, []).append(fmt.pattern)
        return re.compile(
            "|".join(
                boundary.format("|".join(group)) for boundary, group in patterns.items()
            ),
            re.ASCII,
        )

    def _replacements(self, text: str) -> Iterator[tuple[str, re.Match, str]]:
        position = 0
        while candidate := self._any.search(text, position):
            position = candidate.start() + 1
            for fmt, pattern in self._formats:
                match = pattern.match(text, candidate.start())
                if match and (pseudonym := fmt.replace(self._cipher, match[0])):
                    yield fmt.kind, match, pseudonym
                    position = match.end()
                    break

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymized text and the kind, start and end (in code points) of each pseudonym in it."""
        parts = []
        findings = []
        last_end = 0
        output_len = 0
        for kind, match, pseudonym in self._replacements(text):
            parts += [text[last_end : match.start()], pseudonym]
            output_len += match.start() - last_end + len(pseudonym)
            findings.append((kind, output_len - len(pseudonym), output_len))
            last_end = match.end()
        return "".join([*parts, text[last_end:]]), findings


def _pseudonymize_column(key: bytes, kinds: Iterable[str] | None) -> Column:
    """Return a struct column of the pseudonymized `text` and its `findings`, or null if no PII is found."""
    pseudonymizer = Pseudonymizer(key, kinds)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        results = (pseudonymizer.rewrite(text.as_py() or "") for text in texts)
        changed = [(text, findings) if findings else None for text, findings in results]
        return pa.array(
            changed,
            pa.struct({"text": pa.string(), "findings": pa.list_(finding_type)}),
        )

    # Every format contains a digit or "@", so other texts need not be sent from the JVM to Python.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), text_or_empty())
    return F.arrow_udf(pseudonymize_batch, f"text string, findings {_FINDINGS_TYPE}")(
        candidate_text
    )


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Replace PII in `text` with pseudonyms. Null texts, duplicate rows and all other columns are preserved.

    `kinds` defaults to all of email, iban, card, ssn, ip, date and phone. Anyone with `key` can reverse the pseudonyms.
    """
    return docs.withColumn(
        "text", F.coalesce(_pseudonymize_column(key, kinds)["text"], "text")
    )


def pseudonymize_with_findings(
    docs: DataFrame, key: bytes, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text` and `findings`: the kind, start and end of each pseudonym in it."""
    rewritten_df = docs.select(
        "doc_id", "text", _pseudonymize_column(key, kinds).alias("new")
    )
    findings = F.coalesce("new.findings", F.array().cast(_FINDINGS_TYPE))
    return rewritten_df.select(
        "doc_id",
        F.coalesce("new.text", "text").alias("text"),
        findings.alias("findings"),
    )
