"""Tests that pseudonyms are format-preserving, consistent and reversible. All numbers, addresses and keys are synthetic."""

import random
import re
import tracemalloc
from datetime import datetime

import pytest

from chainmart.llm.corpus import read_table
from chainmart.llm.feistel import FeistelCipher
from chainmart.llm.pseudonyms import Pseudonymiser, pseudonymise
from chainmart.llm.queries import pseudonymised_documents
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)

KEY = b"made up for the tests"
FORWARD = Pseudonymiser(FeistelCipher(KEY))
BACKWARD = Pseudonymiser(FeistelCipher(KEY, -1))

VALUES = {
    "email": ["Jo.Doe+7@mail.example.com", "a@b.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "5500 0000 0000 0004", "3782-822463-10005"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (212) 555-0100",
        "212.555.0100",
        "+12125550100",
        "+44 20 7946 0958",
        "(123) 555-0100",
    ],
    "ipv4": ["192.0.2.17", "0.0.0.0"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1999/12/31"],
}


def pseudonymize_text(text: str, pseudonymiser: Pseudonymiser = FORWARD) -> str:
    return pseudonymiser.rewrite(text.encode())[0].decode()


def passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


def format_mask(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 101, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [FeistelCipher(KEY).permute(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [
        FeistelCipher(KEY, -1).permute(output, size, "test") for output in outputs
    ] == list(range(size))


@pytest.mark.parametrize("kind", VALUES)
def test_pseudonyms_are_valid_and_reversible_for_any_key(kind):
    for value in VALUES[kind]:
        text = f"Grüße 😀 ({value})."
        for key in range(1, 40):
            result, spans = Pseudonymiser(FeistelCipher(bytes([key]))).rewrite(
                text.encode()
            )
            assert spans == [(kind, 9, 9 + len(value))]
            assert result.decode() != text and format_mask(
                result.decode()
            ) == format_mask(text)
            assert Pseudonymiser(FeistelCipher(bytes([key]), -1)).rewrite(result) == (
                text.encode(),
                spans,
            )


def test_pseudonyms_are_consistent_across_input_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonymize_text(phone))[-10:]
                for phone in VALUES["phone"][:3]
            }
        )
        == 1
    )
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )
    assert (
        pseudonymize_text("jo@example.com").split("@")[1]
        == pseudonymize_text("alex@example.com").split("@")[1]
    )
    formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y")
    assert (
        len(
            {
                datetime.strptime(pseudonymize_text(date_str), fmt)
                for date_str, fmt in zip(VALUES["date"], formats)
            }
        )
        == 1
    )
    assert pseudonymize_text("192.0.2.17") != pseudonymize_text(
        "192.0.2.17", Pseudonymiser(FeistelCipher(b"another key"))
    )


def test_invalid_values_are_left_unchanged():
    text = "4111111111111112, 2023-02-29, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, 000-12-3456, 111-555-0100"
    text += ", DE00370400440532013000"
    assert FORWARD.rewrite(text.encode()) == (text.encode(), [])


@pytest.mark.parametrize("first", range(10))
def test_replaces_card_number_with_any_leading_digit(first):
    # The card numbers are synthetic test data.
    [number] = filter(
        passes_luhn,
        (f"{first}12345678901234{check_digit}" for check_digit in range(10)),
    )
    pseudonym = pseudonymize_text(number)
    assert pseudonym != number and pseudonym[0] == number[0] and passes_luhn(pseudonym)
    assert pseudonymize_text(pseudonym, Pseudonymiser(FeistelCipher(KEY, -1))) == number


def test_detects_values_adjacent_to_other_numbers():
    text = "order 2024 4111 1111 1111 1111 2024-02-29T10:00 192.0.2.17:80"
    assert [span[0] for span in FORWARD.rewrite(text.encode())[1]] == [
        "card",
        "date",
        "ipv4",
    ]


def test_round_trip_with_edge_case_rows(spark):
    pii_text = ", ".join(value for values in VALUES.values() for value in values)
    long_text = f"{generate_prose(random.Random(1), 200_000)} {pii_text} {'7' * 100_000} {'a@' * 50_000}"
    rows = [
        (1, pii_text, None),
        (1, pii_text, None),
        (None, "", "x"),
        (2, None, "x"),
        (3, long_text, "x"),
    ]
    pseudonymised_df = pseudonymise(with_conflicting_columns(table(spark, rows)), KEY)
    assert sorted(len(row.spans) for row in pseudonymised_df.collect()) == [
        0,
        0,
        19,
        19,
        19,
    ]
    assert_same_rows(
        pseudonymise(pseudonymised_df, KEY, undo=True).drop("spans").collect(),
        [row[:2] for row in rows],
    )
    assert pseudonymise(create_documents_df(spark, []), KEY).collect() == []


def test_sample_documents(spark, sample_dir):
    results_by_id = collect_by_id(pseudonymised_documents(spark, sample_dir))
    total_replaced = 0
    for doc in read_table(spark, sample_dir, "documents").collect():
        values = re.findall(r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", doc.text)
        values += filter(passes_luhn, re.findall(r"\b\d{16}\b", doc.text))
        result = results_by_id[doc.doc_id]
        assert result.n_replaced == len(values) and not any(
            value in result.text for value in values
        )
        assert values or result.text == doc.text
        total_replaced += len(values)
    assert total_replaced


def test_peak_memory_is_bounded_for_long_digit_sequence():
    text = b"3" * 200_000 + b" a@b.org"
    tracemalloc.start()
    try:
        _, spans = FORWARD.rewrite(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert spans == [("email", 200_001, len(text))]
    assert peak < 10 * len(text)
