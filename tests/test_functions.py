"""Table-driven tests for column functions. All names and malformed JSON are synthetic."""

import hashlib
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from pricetrail.functions import formats, numbers, parsing, text, times
from tests.builders import make_df
from tests.comparison import rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, data_type: str, cases: dict):
        values = [
            Decimal(value) if value and data_type.startswith("decimal") else value
            for value in cases
        ]
        input_df = make_df(
            spark, f"position int, value {data_type}", list(enumerate(values))
        )
        results = rows(input_df.select("position", column_fn(col("value"))))
        assert dict(zip(cases, (result for _, result in results), strict=True)) == cases

    return assert_cases


def test_money_text(check):
    cases = {
        "2345678.90": "$ 2.345.679",
        "-4321.60": "-$ 4.322",
        "-0.01": "-$ 0",
        "2.50": "$ 2",
        "3.50": "$ 4",
    }
    check(
        formats.money_text,
        numbers.MONEY,
        {**cases, "999999999999.99": "$ 1.000.000.000.000", None: "—"},
    )


def test_percent_text(check):
    signed_cases = {
        "7.26": "+7,3 %",
        "-0.05": "0,0 %",
        "0.05": "0,0 %",
        "-0.15": "-0,2 %",
        "12345.65": "+12345,6 %",
    }
    check(
        lambda value: formats.percent_text(value, signed=True),
        numbers.PERCENT,
        signed_cases,
    )
    check(formats.percent_text, numbers.PERCENT, {"12.34": "12,3 %", None: "—"})


def test_truncate_text_counts_code_points(check):
    cases = {
        "🙂🙂🙂🙂🙂": "🙂🙂🙂🙂🙂",
        "🙂🙂🙂🙂🙂🙂": "🙂🙂🙂🙂…",
        "ab \tcdef": "ab…",
        None: None,
    }
    check(lambda value: formats.truncate_text(value, 5), "string", cases)


def test_clean_name(check):
    cases = {
        " Tab_X\t, 8gb_256 Gb  2tb 5g ": "Tab X, 8 GB 256 GB 2 TB 5G",
        "IPHONE iphone, PLAYSTATION": "iPhone iPhone, PlayStation",
        "iphoneñ éiphone 8gbé 5gs 5 g": "iphoneñ éiphone 8gbé 5gs 5 g",
        "one\ttab": "one\ttab",
        None: None,
    }
    check(text.clean_name, "string", cases)


def test_words(check):
    check(
        text.words,
        "string",
        {"Añil, AÑIL anil_8GB 🔥": ["añil", "anil", "8gb"], "--": [], None: None},
    )


def test_row_hash_distinguishes_null_from_empty_string(spark):
    terms_df = make_df(
        spark,
        "price decimal(14,2), flag boolean, kind string",
        [(Decimal(5), None, "")],
    )
    assert rows(terms_df.select(text.row_hash(*terms_df.columns))) == [
        (hashlib.md5("5.00|∅|".encode()).hexdigest(),)
    ]


def test_is_json(check):
    valid = ['{"a": [1]}', " null ", '"text"', "5"]
    invalid = [
        '{"a": 1} more',
        "{}{}",
        "1,2",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":',
        "",
        None,
    ]
    check(
        parsing.is_json,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_strip_escaped_nul(check):
    check(
        parsing.strip_escaped_nul,
        "string",
        {r"a\u0000\u0000b": "ab", r"\\u0000": r"\\u0000", r"\\\u0000": r"\\"},
    )


def test_as_instant_requires_time_zone(check):
    noon = datetime(2026, 1, 5, 12, tzinfo=UTC)
    valid = [
        f"2026-01-05T{time_text}"
        for time_text in ("12:00:00Z", "09:00:00.000-03:00", "12:00Z", "13:00:00+0100")
    ]
    invalid = ["2026-01-05T12:00:00", "2026-01-05", "2026-02-30T12:00:00Z", "now", None]
    check(
        parsing.as_instant,
        "string",
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid),
    )


def test_local_date_rolls_over_at_0300_utc(check):
    before_midnight = datetime(2026, 10, 6, 2, 59, 59, tzinfo=UTC)
    midnight = datetime(2026, 10, 6, 3, tzinfo=UTC)
    check(
        times.local_date,
        "timestamp",
        {before_midnight: date(2026, 10, 5), midnight: date(2026, 10, 6), None: None},
    )
    check(formats.local_minute_text, "timestamp", {before_midnight: "05/10/2026 23:59"})


def test_percent_of_rounds_half_away_from_zero(check):
    cases = {"0.01": Decimal("0.01"), "-0.01": Decimal("-0.01"), None: None}
    check(lambda _: numbers.percent_of("value", "200.00"), numbers.MONEY, cases)


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    rng = random.Random(3)
    max_cents = 10**14 - 1
    cents = [(max_cents - k, max_cents - k - 1) for k in range(20)] + [
        (1, 3),
        (2, 6),
        (1, max_cents),
        (max_cents, 1),
        (max_cents, max_cents),
        (7, 7),
    ]
    cents += [
        (rng.randrange(1, max_cents), rng.randrange(1, 10 ** rng.randint(1, 14)))
        for _ in range(100)
    ]
    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    ratios_df = make_df(spark, f"a {numbers.MONEY}, b {numbers.MONEY}", amounts)
    keyed_df = ratios_df.withColumn("key", numbers.ratio_sort_key("a", "b"))
    pairs = {
        (Fraction(row.a) / Fraction(row.b), tuple(row.key))
        for row in keyed_df.collect()
    }
    keys = [key for _, key in sorted(pairs)]
    assert keys == sorted(set(keys))
    assert len(pairs) == len({ratio for ratio, _ in pairs})
