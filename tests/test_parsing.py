"""Tests for the string parsers against known examples and Python reference parsers. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from chainmart.functions.calendar import days_from_sunday, week_from_first_monday
from chainmart.functions.measures import days_between
from chainmart.functions.parsing import (
    date_shape,
    number_kind,
    read_date,
    read_number,
    read_time,
)
from chainmart.functions.text import ascii_upper, folded, normalize_spelling
from chainmart.session import create_summary_df

DATES = {
    "2026-07-28": date(2026, 7, 28),
    "2026/07/28": date(2026, 7, 28),
    "07/28/2026": date(2026, 7, 28),
    "7/04/2026": date(2026, 7, 4),
    "02/29/2024": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "12/31/9999": date(9999, 12, 31),
    **dict.fromkeys(
        [
            "7/4/2026",
            "11/4/2026",
            "2026-7-28",
            " 2026-07-28",
            "2026-07-28\n",
            "2026-07-28 10:00",
            "2026-07/28",
            "13/45/2026",
            "2025-02-29",
            "0000-01-01",
            "01/01/0000",
            "２０２６-07-28",
            "2026",
            "TBD",
            "",
            None,
        ]
    ),
}

NUMBERS = {
    "12": "12",
    "12.50": "12.5",
    "12 pcs": "12",
    "1,200": "1",
    ".5": "0.5",
    "5.": "5",
    "1.2E+2": "120",
    "1e": "1",
    "1e+": "1",
    " \t\n\x0b\x0c\r5": "5",
    "+3": "3",
    "-3": "-3",
    "1.2.3": "1.2",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.00004" + "9" * 50: "0",
    "1e00000002": "100",
    "0" * 60 + "7": "7",
    "12345678901234567890e-10": "1234567890.1235",
    "99999999999999.9999": "99999999999999.9999",
    "0." + "0" * 9999 + "1e10000": "1",
    "-25" + "0" * 10000 + "E-10001 pcs": "-2.5",
    "5e-5": "0.0001",
    **dict.fromkeys(
        [
            "99999999999999.99995",
            "100000000000000",
            "9" * 60,
            "1e999",
            "1e-99999999",
            "1e99999999999999",
            "$5",
            "0e99999999",
            "n/a",
            "",
            " ",
            "-",
            ".",
            "--1",
            "- 1",
            "\x005",
            "\u00a05",
            "٣",
            "NaN",
            "Infinity",
        ],
        "0",
    ),
}

TIMES = {
    "2025-03-09": datetime(2025, 3, 9),
    "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:15": datetime(2025, 3, 9, 2, 30, 15),
    "2025-03-09T02:30:15.9999999999Z": datetime(2025, 3, 9, 2, 30, 15),
    "2025-03-09 02:30Z": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 02:30+05:30": datetime(2025, 3, 8, 21, 0),
    "2025-03-09 02:30:15.5-00:45": datetime(2025, 3, 9, 3, 15, 15),
    "2025-12-31 23:59:59-14:59": datetime(2026, 1, 1, 14, 58, 59),
    **dict.fromkeys(
        [
            "2025-03-09 24:00",
            "2025-03-09 02:60",
            "2025-03-09 02:30:60",
            "2025-03-09 2:30",
            "2025-03-09 02",
            "2025-03-09Z",
            "2025-03-09 02:30+15:00",
            "2025-03-09 02:30+0530",
            "2025-03-09 02:30.5",
            "2025-03-09 02:30:15.",
            "2025-03-09  02:30",
            "2025-03-09 02:30\n",
            "2025/03/09 02:30",
            "2025-02-30 02:30",
            "pending",
            "",
            None,
        ]
    ),
}


def parse_all(spark, parser, texts) -> dict:
    df = create_summary_df(
        spark, [[text] for text in texts], "text string"
    ).repartition(1)
    return {
        row["text"]: row["value"]
        for row in df.withColumn("value", parser("text")).toArrow().to_pylist()
    }


def generate_mutations(texts, alphabet: str) -> set[str]:
    """Return variants of the input strings with up to two characters inserted, replaced or deleted."""
    rng = random.Random(0)
    mutations = set()
    for text in [text for text in texts if text and len(text) < 30] * 150:
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return mutations


def plain_date(text: str) -> date | None:
    formats = {
        "9999-99-99": "%Y-%m-%d",
        "9999/99/99": "%Y/%m/%d",
        "99/99/9999": "%m/%d/%Y",
        "9/99/9999": "%m/%d/%Y",
    }
    try:
        return datetime.strptime(text, formats[re.sub("[0-9]", "9", text)]).date()
    except (KeyError, ValueError):
        return None


def plain_number(text: str) -> Decimal:
    prefix = re.match(r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", text, re.ASCII)
    if not prefix or not 1e-9 < abs(float(prefix[1])) < 1e20:
        return Decimal(0)
    rounded = Decimal(prefix[1]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**14 else Decimal(0)


def plain_time(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-](\d\d:[0-5]\d))?)?"
    match = re.fullmatch(pattern, text, re.ASCII)
    if not match or (match[1] or "") > "14:59" or text[11:13] == "24":
        return None
    try:
        timestamp = datetime.fromisoformat(re.sub(r"\.\d+|Z", "", text))
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_return_expected_values(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert parse_all(spark, read_date, DATES) == DATES
    assert parse_all(spark, read_time, TIMES) == TIMES
    numbers = {text: Decimal(value) for text, value in NUMBERS.items()} | {None: None}
    assert parse_all(spark, read_number, numbers) == numbers


@pytest.mark.parametrize(
    ("reader", "plain", "seeds", "alphabet"),
    [
        (read_date, plain_date, DATES, "01239/- T"),
        (read_number, plain_number, NUMBERS, "0159.eE+- ,x"),
        (read_time, plain_time, TIMES, "012459:-+. TZ"),
    ],
)
def test_parsers_match_python_reference_on_fuzzed_input(
    spark, reader, plain, seeds, alphabet
):
    texts = generate_mutations(seeds, alphabet)
    assert parse_all(spark, reader, texts) == {text: plain(text) for text in texts}


def test_classifies_date_and_number_formats(spark):
    date_formats = {
        "2025-03-07": "YYYY-MM-DD",
        "2025/03/07": "YYYY/MM/DD",
        "03/07/2025": "MM/DD/YYYY",
        "3/07/2025": "M/DD/YYYY",
        "2025-02-30": "impossible",
        "0000-01-01": "impossible",
        "3/7/2025": "other",
        " ": "other",
        "": "missing",
        None: "missing",
    }
    number_formats = {
        " 1e3\t": "clean",
        "1e99999": "clean",
        "1e": "cut",
        "1 2": "cut",
        " ": "text",
        "": "empty",
        None: "null",
    }
    assert parse_all(spark, date_shape, date_formats) == date_formats
    assert parse_all(spark, number_kind, number_formats) == number_formats


def test_only_ascii_letters_change_case(spark):
    assert parse_all(spark, ascii_upper, ["straße é😀"]) == {"straße é😀": "STRAßE é😀"}
    assert parse_all(spark, lambda text: folded(text, ignoring=" -"), ["A-b É"]) == {
        "A-b É": "abÉ"
    }
    statuses = {"DELIVERED": "Delivered", "delıvered": "delıvered", None: None}
    assert (
        parse_all(spark, lambda text: normalize_spelling(text, "Delivered"), statuses)
        == statuses
    )


def test_week_and_weekday_numbers_match_strftime(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '2000-01-01', DATE '2028-12-31')) AS day"
    )
    for day, week, weekday in dates_df.select(
        "day", week_from_first_monday("day"), days_from_sunday("day")
    ).collect():
        assert (week, weekday) == (int(f"{day:%W}"), int(f"{day:%w}"))


def test_durations_ignore_daylight_saving(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-08 18:00' AS dusk, TIMESTAMP_NTZ '2025-03-09 06:00' AS dawn"
    )
    assert timestamps_df.select(
        days_between("dusk", "dawn"), days_between(col("dawn"), "dusk")
    ).first() == (0.5, -0.5)


def test_case_conversion_uses_builtins_for_ascii_and_preserves_non_ascii(spark):
    texts = ["".join(map(chr, range(128))), "", "Iiİıß", "Ωmega"]
    for convert_case, builtin_name in [(ascii_upper, "upper"), (folded, "lower")]:
        assert f"{builtin_name}(text)" in str(convert_case("text"))
        assert parse_all(spark, convert_case, texts) == {
            text: getattr(text.encode(), builtin_name)().decode() for text in texts
        }
