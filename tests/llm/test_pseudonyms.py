"""Test that pseudonyms preserve format, validity and referential integrity. All PII and keys here are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import col

from creditloom.llm.feistel import FeistelCycle
from creditloom.llm.pseudonyms import (
    SECRET_CONF_KEY,
    get_pseudonym_key,
    pseudonymize_documents,
    pseudonymize_text,
)
from creditloom.session import default_settings
from tests.comparison import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_colliding_columns

SECRET_KEY = b"made up for the test"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "123-45-6789": "social_security",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Ann.Lée7@mail.example.com": "email",
    "ann.lée7@mail.example.com": "email",
    "token = 0123456789abcdef0123": "secret",
}
NON_PII_TEXT = "4111111111111112 DE88370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 1983-02-29 version 4.0, +5 a@b"


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    rows = (
        documents(spark, texts)
        .select("doc_id", pseudonymize_text(col("text"), key))
        .collect()
    )
    return [result for _, result in sorted(rows)]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return {
        value: result.text
        for value, result in zip(PII_SAMPLES, pseudonymize_texts(spark, PII_SAMPLES))
    }


@pytest.mark.parametrize("size", [1, 2, 3, 10, 997, 1024])
def test_feistel_cycle_is_invertible_permutation_without_fixed_points(size):
    cycle = FeistelCycle(SECRET_KEY, "test", size)
    permuted = [cycle.step(value) for value in range(size)]
    assert (
        sorted(permuted)
        == [cycle.step(value, -1) for value in permuted]
        == list(range(size))
    )
    assert size == 1 or all(new != old for old, new in enumerate(permuted))


def test_replaces_every_value_and_preserves_format(pseudonyms):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))

    assert all(
        new != old and to_format_mask(new) == to_format_mask(old)
        for old, new in pseudonyms.items()
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    card = pseudonyms["4111111111111111"]
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert pseudonyms["4111-1111-1111-1111"].replace("-", "") == card
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ip_address(pseudonyms["192.0.2.17"]).version == 4
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        pseudonyms["Ann.Lée7@mail.example.com"].lower()
        == pseudonyms["ann.lée7@mail.example.com"]
    )


def test_detects_adjacent_pii_and_pii_at_end_of_long_text(spark, pseudonyms):
    pairs = [(left, right) for left in PII_SAMPLES for right in PII_SAMPLES]
    for pair, result in zip(
        pairs,
        pseudonymize_texts(spark, [f"é {left} {right}!!" for left, right in pairs]),
    ):
        assert result.text == "é {} {}!!".format(*map(pseudonyms.get, pair))
        assert [
            (pii_type, result.text[start:end]) for pii_type, start, end in result.spans
        ] == [(PII_SAMPLES[value], pseudonyms[value]) for value in pair]
    filler = "x1." * 100_000 + " "
    assert (
        pseudonymize_texts(spark, [filler + "123-45-6789"])[0].text
        == filler + pseudonyms["123-45-6789"]
    )


def test_detects_iban_followed_by_ambiguous_suffix(spark, pseudonyms):
    iban = "BE68 5390 0754 7034"
    suffixes = [" 250 euros", " BANK", " 2024 2025 7"]
    results = pseudonymize_texts(spark, [iban + suffix for suffix in suffixes])
    assert [result.text for result in results] == [
        pseudonyms[iban] + suffix for suffix in suffixes
    ]


def test_preserves_non_pii_text_and_other_columns(spark):
    docs_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_TEXTS, NON_PII_TEXT, NON_PII_TEXT]),
        "spans",
        "result",
    )
    assert_rows_equal(pseudonymize_documents(docs_df, SECRET_KEY), docs_df)
    empty_df = documents(spark, [])
    assert pseudonymize_documents(empty_df, get_pseudonym_key(empty_df)).collect() == []


def test_n_chars_matches_pseudonymized_text_length(spark):
    docs_df = pseudonymize_documents(
        documents(spark, [f"born {day}.3.1990" for day in range(1, 10)]), SECRET_KEY
    )
    assert {row.n_chars - len(row.text) for row in docs_df.collect()} == {0}


def test_key_is_read_from_config_or_derived_from_corpus(spark, pseudonyms):
    docs_df = documents(spark, ["a", "b", None])
    assert (
        get_pseudonym_key(docs_df)
        == get_pseudonym_key(docs_df.coalesce(1))
        != get_pseudonym_key(documents(spark, ["a", "c", None]))
    )
    with default_settings(spark, {SECRET_CONF_KEY: "another made-up key"}):
        assert get_pseudonym_key(docs_df) == b"another made-up key"
    assert (
        pseudonymize_texts(spark, ["123-45-6789"], b"another made-up key")[0].text
        != pseudonyms["123-45-6789"]
    )
