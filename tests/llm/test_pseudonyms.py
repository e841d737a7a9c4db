"""Test that pseudonymization is a permutation that preserves format and validity. All keys and PII are synthetic."""

from __future__ import annotations

import datetime
import ipaddress
import re

import pytest

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    read_texts,
)
from tickloom.llm.feistel import FeistelCipher
from tickloom.llm.pseudonyms import (
    Pseudonymizer,
    pseudonymize,
    pseudonymize_with_findings,
)
from tickloom.llm.queries import PSEUDONYM_SECRET, pseudonymized_texts
from tickloom.session import temporary_conf

KEY = b"made-up key"
PSEUDONYMIZER = Pseudonymizer(KEY)


def pseudonym(value: str) -> str:
    return PSEUDONYMIZER.rewrite(value)[0]


def format_mask(value: str) -> str:
    for char_class, placeholder in {
        "0-9": "9",
        "A-Z": "A",
        "a-z": "a",
        "à-öø-ÿ": "à",
        "а-ѿ": "а",
    }.items():
        value = re.sub(f"[{char_class}]", placeholder, value)
    return value


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def is_valid_card(value: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (2 - index % 2)) for index, digit in enumerate(value)
    )
    return value[0] in "23456" and sum(map(int, luhn_digits)) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 256, 1000])
def test_substitution_is_a_permutation_without_fixed_points(size):
    outputs = [
        FeistelCipher(KEY).substitute(value, size, "test") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )


@pytest.mark.parametrize(
    "kind, value",
    [
        ("email", "Ann.Lee+news42@mail7.example.com"),
        ("email", "müller@example.org"),
        ("email", "иван.петров@example.org"),
        ("card", "4111111111111111"),
        ("card", "5500-0000-0000-0004"),
        ("card", "3782 822463 10005"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000"),
        ("ssn", "123-45-6789"),
        ("ip", "192.0.2.17"),
        ("date", "2024-02-29"),
        ("date", "31.12.1999"),
        ("phone", "+1 (202) 555-0143"),
        ("phone", "202-555-0143"),
        ("phone", "+44 20 7946 0958"),
    ],
)
def test_replaces_values_and_preserves_format(kind, value):
    text, findings = PSEUDONYMIZER.rewrite(f"Écris à {value}. THE {value}### end")
    replacement = pseudonym(value)
    assert (
        text == f"Écris à {replacement}. THE {replacement}### end"
        and replacement != value
        and format_mask(replacement) == format_mask(value)
    )
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in findings
    ] == [(kind, replacement)] * 2
    assert Pseudonymizer(b"another made-up key").rewrite(value)[0] != replacement


def test_pseudonyms_pass_validation():
    card, iban, address, date = (
        "4111111111111111",
        "GB82WEST12345698765432",
        "203.0.113.99",
        "1980-05-17",
    )
    for _ in range(50):
        card, iban, address, date = map(pseudonym, (card, iban, address, date))
        assert is_valid_card(card)
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        assert (
            ipaddress.ip_address(address)
            and 1900 <= datetime.date.fromisoformat(date).year < 2100
        )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonym("4111 1111 1111 1111")) == pseudonym(
        "4111111111111111"
    )
    assert extract_digits(pseudonym("+1 (202) 555-0143")) == "1" + extract_digits(
        pseudonym("202.555.0143")
    )
    assert pseudonym("ANN@EXAMPLE.COM").lower() == pseudonym("ann@example.com")
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT%H:%M",
    ]
    date = datetime.datetime(1980, 5, 17)
    assert (
        len(
            {
                datetime.datetime.strptime(pseudonym(date.strftime(fmt)), fmt)
                for fmt in formats
            }
            - {date}
        )
        == 1
    )


@pytest.mark.parametrize("name", ["Иван", "Ελένη", "Åsa"])
def test_non_ascii_emails_are_replaced_consistently_across_letter_case(name):
    local_part = pseudonym(f"{name}@example.org").partition("@")[0]
    assert local_part != name and len(local_part) == len(name) and local_part.istitle()
    assert pseudonym(f"{name}@example.org".upper()).startswith(f"{local_part.upper()}@")


def test_preserves_unspaced_text_before_email():
    assert pseudonym("連絡先はtaro@example.jp") == "連絡先は" + pseudonym(
        "taro@example.jp"
    )


@pytest.mark.parametrize(
    "value", ["2001:db8::8a2e:370:7334", "2001:db8:1:20:300:4000:a:b", "fe80::1"]
)
def test_equivalent_ipv6_notations_map_to_same_valid_pseudonym(value):
    address = ipaddress.IPv6Address(value)
    notations = [value, value.upper(), address.exploded]
    assert [len(pseudonym(notation)) for notation in notations] == list(
        map(len, notations)
    )
    [replacement] = {
        ipaddress.IPv6Address(pseudonym(notation)) for notation in notations
    }
    assert (
        replacement != address
        and pseudonym(f"host:{value}, [{value}]:443")
        == f"host:{replacement}, [{replacement}]:443"
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 and DE88370400440532013000",
        "000-12-3456, 666-12-3456 and 123-00-4567",
        "256.1.1.1, 1.2.3.4.5 and v1.2.3.4",
        "12:30:45, 2024:01:05, face::add, 0000::0 and 1a2b:3c4d:5e6f:1a2b:3c4d:5e6f:1a2b:3c4d:5e6f",
        "2023-02-29, 13/13/2020 and 1850-01-01",
        "Version 2.0. costs 1,234.56 in 2024, @handle, 9b4111111111111111c7, +1 2",
        "a" * 200_000 + "@" + "1" * 200_000,
    ],
    ids=lambda text: text[:12],
)
def test_invalid_and_non_pii_values_are_unchanged(text):
    assert PSEUDONYMIZER.rewrite(text) == (text, [])


@pytest.mark.parametrize(
    "value", ["4111111111111111", "192.0.2.17", "+1 (202) 555-0143"]
)
def test_detects_numbers_concatenated_with_words_by_passage_removal(value):
    assert pseudonym(f"call{value}Then") == f"call{pseudonym(value)}Then"


def test_invalid_candidate_does_not_hide_valid_match_and_pii_types_are_configurable():
    assert pseudonym("1234 4111 1111 1111 1111") == "1234 " + pseudonym(
        "4111 1111 1111 1111"
    )
    assert Pseudonymizer(KEY, ["ip"]).rewrite("2024-01-05 192.0.2.1")[
        0
    ] == "2024-01-05 " + pseudonym("192.0.2.1")


def test_replaces_only_pii_in_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (70, "call 202-555-0143"),
        (70, "call 202-555-0143"),
        (None, "x " * 99_999 + "a@example.com"),
    ]
    docs = make_documents(spark, rows)
    expected = [(doc_id, text and pseudonym(text)) for doc_id, text in rows]
    result_df = pseudonymize(docs, KEY)
    assert result_df.columns == docs.columns and to_multiset(
        result_df.select("doc_id", "text")
    ) == to_multiset(expected)
    annotated = pseudonymize_with_findings(docs, KEY).collect()
    assert (
        to_multiset(row[:2] for row in annotated) == to_multiset(expected)
        and sum(len(row.findings) for row in annotated) == 3
    )
    assert pseudonymize(make_documents(spark, []), KEY).collect() == []


def test_replaces_all_pii_in_sample_corpus(spark, market):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    with temporary_conf(spark, PSEUDONYM_SECRET, KEY.decode()):
        actual = {
            row.doc_id: (row.text, row.n_replaced)
            for row in pseudonymized_texts(spark, market).collect()
        }
    for doc_id, text in read_texts(market).items():
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or is_valid_card(value)
        ]
        assert actual[doc_id] == (
            pii_pattern.sub(lambda value: pseudonym(value[0]), text),
            len(pii_values),
        )
        assert not any(value in actual[doc_id][0] for value in pii_values)
    assert sum(count for _, count in actual.values()) > 20
