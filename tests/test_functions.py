"""Test column expressions against their plain Python equivalents."""

import hashlib
import hmac
import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from tests.awkward_data import EDGE_CASE_AMOUNTS
from tests.comparison import get_query_plan
from tillworks.functions.dates import calendar_months_between, utc_date, utc_hour
from tillworks.functions.money import (
    MONEY,
    PRECISE_PRICE,
    line_total,
    mean_in_cents,
    to_money,
)
from tillworks.functions.pseudonyms import hmac_sha256
from tillworks.functions.text import (
    FALSE_WORDS,
    TRUE_WORDS,
    capitalize_words,
    is_email,
    parse_flag,
)
from tillworks.operators.frames import create_local_df


def evaluate(spark, expression: Column, schema: str, rows: list) -> list:
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_local_df(spark, tuples, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("decimal", [MONEY, PRECISE_PRICE], ids=str)
def test_to_money_rounds_shortest_decimal_repr_half_up(spark, decimal):
    rng = random.Random(1)
    random_amounts = [
        round(
            rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), rng.choice([0, 2, 2, 3, 7])
        )
        for _ in range(3000)
    ]
    amounts = [
        *EDGE_CASE_AMOUNTS,
        999_999_999_999.99,
        1e12,
        9_999_999_999_999_998.0,
        *random_amounts,
    ]

    def reference_to_money(amount: float | None) -> Decimal | None:
        if amount is None or math.isnan(amount) or abs(amount) >= 1e16:
            return None
        return Decimal(repr(amount)).quantize(
            Decimal(10) ** -decimal.scale, ROUND_HALF_UP
        )

    assert evaluate(
        spark, to_money("amount", decimal), "amount double", amounts
    ) == list(map(reference_to_money, amounts))


def test_mean_in_cents_avoids_double_rounding(spark):
    cases = {
        ("0.05", 2): "0.03",
        ("-0.05", 2): "-0.03",
        ("10.00", 3): "3.33",
        ("49999999999999.99", 10**16): "0.00",
        ("19999999999999999.98", 2): "9999999999999999.99",
    }
    rows = [(Decimal(amount), count) for amount, count in cases]
    means = evaluate(
        spark,
        mean_in_cents(col("amount"), col("count")),
        "amount decimal(28, 2), count long",
        rows,
    )
    assert means == [Decimal(mean) for mean in cases.values()]


def test_line_total_requires_positive_quantity_and_non_negative_price(spark):
    rows = [
        (3, Decimal("12.25")),
        (3, Decimal("4.115")),
        (1, Decimal(0)),
        (0, Decimal(1)),
        (1, Decimal(-1)),
        (1, None),
    ]
    totals = evaluate(
        spark,
        line_total(col("units"), col("price")),
        "units int, price decimal(22, 6)",
        rows,
    )
    assert totals == [Decimal("36.75"), Decimal("12.35"), 0, None, None, None]


def test_dates_and_hours_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
        None,
    ]
    assert evaluate(spark, utc_date("at"), "at timestamp", timestamps) == [
        date(2025, 3, 1),
        date(1969, 12, 31),
        None,
    ]
    expected_hours = [
        ts and ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert evaluate(spark, utc_hour("at"), "at timestamp", timestamps) == expected_hours


def test_calendar_months_between_counts_month_boundaries(spark):
    rows = [
        (date(2024, 12, 31), date(2025, 1, 1)),
        (date(2025, 1, 1), date(2025, 1, 31)),
    ]
    assert evaluate(
        spark,
        calendar_months_between("earlier", "later"),
        "earlier date, later date",
        rows,
    ) == [1, 0]


def test_capitalize_words_splits_only_on_spaces(spark):
    cases = {
        "oAK  tray": "Oak  Tray",
        "o'neil-x\ty": "O'neil-x\ty",
        "éCRU ü ǆ": "Écru ü ǅ",
        "": "",
        None: None,
    }
    cases |= {"ßig ẞIG ﬁr": "Ssig Ssig Fir", "ΟΔΟΣ Σ": "Οδος Σ"}
    assert evaluate(
        spark, capitalize_words("text"), "text string", list(cases)
    ) == list(cases.values())


def test_parse_flag_ignores_case_and_surrounding_spaces(spark):
    cases = {
        f" {word.upper()} ": word in TRUE_WORDS for word in TRUE_WORDS + FALSE_WORDS
    }
    cases |= dict.fromkeys(["maybe", "yes\t", "", None])
    assert evaluate(spark, parse_flag(col("flag")), "flag string", list(cases)) == list(
        cases.values()
    )
    assert evaluate(spark, parse_flag(col("flag")), "flag boolean", [True, False]) == [
        True,
        False,
    ]


def test_is_email_requires_single_at_sign_with_text_on_both_sides(spark):
    cases = {
        "a@b": True,
        "a\n@\nb": True,
        "@b": False,
        "a@": False,
        "a@b@c": False,
        "none": False,
        None: None,
    }
    assert evaluate(spark, is_email(col("text")), "text string", list(cases)) == list(
        cases.values()
    )


# Both secrets are fake; the second exceeds the SHA-256 block size.
@pytest.mark.parametrize("secret", ["sesame-ü", "sesame" * 20])
def test_pseudonyms_match_standard_hmac_and_do_not_leak_key_in_plan(spark, secret):
    pseudonyms_df = create_local_df(spark, [("é@x",), (None,)], "text string").select(
        hmac_sha256(spark, col("text"), secret)
    )
    expected = hmac.new(secret.encode(), "é@x".encode(), hashlib.sha256).hexdigest()
    assert [row[0] for row in pseudonyms_df.collect()] == [expected, None]
    assert "sesame" not in get_query_plan(pseudonyms_df) and "0x" not in get_query_plan(
        pseudonyms_df
    )
