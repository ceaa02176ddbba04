"""Tests for column expressions: parsing, bands, rates, exact totals and formatting."""

import math
import random
import re
from datetime import UTC, date, datetime, time
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loanbook.functions import parsing, rates
from loanbook.functions.aggregates import sum_if, weighted_average
from loanbook.functions.bands import BANDS
from loanbook.functions.dates import calendar_months, utc_day
from loanbook.functions.exact import exact_total
from loanbook.functions.formatting import format_count, format_money, format_percent

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def apply(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": list(values)})).select(expression("x"))
    return [row[0] for row in df.collect()]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, apply(spark, expression, cases))) == cases


def evaluate(spark, expression, *args):
    return spark.range(1).select(expression(*map(F.lit, args))).first()[0]


def generate_fuzz_strings(tokens, max_tokens, count=6_000):
    """Generate distinct, mostly malformed strings from random token sequences."""
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))
            for _ in range(count)
        }
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "12d",
        "1,250.00",
        "0x1p3",
        "1e999",
        "\t5",
        "5\n",
        "٥",
    ]
    cases = {
        "+30": 30.0,
        ".5": 0.5,
        " 1.2E3 ": 1200.0,
        "7.": 7.0,
        "-0.001": -0.001,
        "1e300": 1e300,
    }
    assert_maps(
        spark, parsing.parse_number, {**cases, **dict.fromkeys([*invalid, "", None])}
    )


def test_parse_number_matches_regex_reference_on_fuzzed_input(spark):
    def parse_with_regex(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    texts = generate_fuzz_strings(
        [*"01199..+-eE  ", "d", "f", "0x", "p", "\t", "\n", ",", "NaN", "inf"], 6
    )
    assert_maps(
        spark, parsing.parse_number, {text: parse_with_regex(text) for text in texts}
    )


def test_parse_month_matches_regex_reference_on_fuzzed_input(spark):
    def parse_with_regex(text):
        match = re.fullmatch(r" *([A-Za-z]{3})-([0-9]{2}|(?!0000)[0-9]{4}) *", text)
        if not match or match[1].lower() not in MONTHS:
            return None
        year = int(match[2])
        if len(match[2]) == 2:
            year += 1900 if year >= 69 else 2000
        return date(year, MONTHS.index(match[1].lower()) + 1, 1)

    years = generate_fuzz_strings(
        [*"0169", "20", "68", "69", "00", *"+- T\t.é"], 4, 2_000
    )
    texts = [
        month + year
        for month in ("Feb-", " dEC-", "Sept-", "Foo-", "Jan ")
        for year in years
    ]
    assert_maps(
        spark, parsing.parse_month, {text: parse_with_regex(text) for text in texts}
    )


def test_two_digit_years_map_to_1969_through_2068(spark):
    cases = {
        "Feb-11": date(2011, 2, 1),
        "Feb-69": date(1969, 2, 1),
        "FEB-68": date(2068, 2, 1),
    }
    assert_maps(spark, parsing.parse_month, {**cases, "2011-02": None, None: None})


def test_parse_term_extracts_first_36_or_60(spark):
    cases = {
        " 36 months": 36,
        "term: 60m": 60,
        "360 months": 36,
        "6036": 60,
        "48 months": None,
    }
    assert_maps(spark, parsing.parse_term, {**cases, None: None})


def test_parse_percent_strips_percent_sign_without_scaling(spark):
    assert_maps(
        spark, parsing.parse_percent, {"13.5%": 13.5, " 7 % ": 7.0, "%": None, "9": 9.0}
    )


def test_text_parsers_trim_only_spaces(spark):
    assert_maps(
        spark, parsing.parse_text, {" a ": "a", "  ": "", "": None, "a\t": "a\t"}
    )
    assert_maps(spark, parsing.parse_code, {" b2": "B2", "é": "É"})
    assert_maps(spark, parsing.parse_label, {"CAFÉ ": "café"})
    assert_maps(
        spark, parsing.is_blank, {None: True, "": True, "  ": True, "\t": False}
    )


@pytest.mark.parametrize("band", BANDS.values(), ids=BANDS)
def test_band_lower_bounds_are_inclusive(spark, band):
    cases = {None: None, -1.0: band.labels[0]}
    for boundary, lower_label, upper_label in zip(
        band.cuts, band.labels, band.labels[1:]
    ):
        cases.update(
            {math.nextafter(boundary, 0): lower_label, float(boundary): upper_label}
        )
    assert_maps(spark, lambda name: band._replace(measure=name).label(), cases)


def test_calendar_months_counts_month_boundaries(spark):
    assert evaluate(spark, calendar_months, date(2019, 1, 31), date(2019, 2, 1)) == 1
    assert evaluate(spark, calendar_months, date(2020, 1, 1), date(2019, 4, 30)) == -9


def test_utc_day_ignores_session_time_zone(spark):
    days = [date(2019, 4, 1), date(1969, 12, 31)]
    assert (
        apply(spark, utc_day, [datetime.combine(day, time.max, UTC) for day in days])
        == days
    )


def test_rate_comparison(spark):
    assert tuple(evaluate(spark, rates.compare_rates, 0.15, 0.20)) == pytest.approx(
        (0.15, 0.20, 5.0, 1 / 3)
    )
    assert evaluate(spark, rates.safe_rate, 1, 0) is None
    assert evaluate(spark, rates.relative_change, 0.0, 0.2) is None


def test_expected_loss_multiplies_exposure_pd_and_lgd(spark):
    assert evaluate(spark, rates.expected_loss, 100_000, 0.10, 0.60) == pytest.approx(
        6_000
    )


@pytest.mark.parametrize(
    ("inputs", "complaint"),
    [
        ((-1, 0.1, 0.5), "negative exposure"),
        ((1, 1.1, 0.5), "PD"),
        ((1, 0.1, math.nan), "LGD"),
    ],
)
def test_expected_loss_rejects_invalid_inputs(spark, inputs, complaint):
    with pytest.raises(PySparkException, match=complaint):
        evaluate(spark, rates.expected_loss, *inputs)


@pytest.mark.parametrize(
    ("pd", "multiplier", "in_default", "stressed"),
    [
        (0.2, 1.5, False, 0.3),
        (0.8, 2.0, False, 1),
        (0.2, 0.5, True, 1),
        (None, 0.5, False, 1),
    ],
)
def test_stressed_pd(spark, pd, multiplier, in_default, stressed):
    assert evaluate(
        spark, rates.stressed_pd, pd, multiplier, in_default
    ) == pytest.approx(stressed)


def test_null_values_keep_their_weight_and_empty_sums_are_null(spark):
    df = spark.createDataFrame(pa.table({"value": [10.0, None], "weight": [1.0, 3.0]}))
    totals = df.agg(
        weighted_average("value", "weight"), sum_if(F.col("weight") > 5, "value")
    )
    assert tuple(totals.first()) == (2.5, None)


def test_exact_total_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(10**14)) / 100 for _ in range(5_000)]
    df = spark.createDataFrame(pa.table({"x": [float(amount) for amount in amounts]}))
    totals = {
        df.repartition(num_partitions).agg(exact_total("x")).first()[0]
        for num_partitions in (1, 3, 17)
    }
    assert totals == {float(sum(amounts))}


@pytest.mark.parametrize(
    "amounts", [[1e-12, 2e-12], [1e200, 5.0, None], [0.1, 0.2, -0.3], [None]]
)
def test_exact_total_preserves_precision(spark, amounts):
    df = spark.createDataFrame(pa.table({"x": pa.array(amounts, pa.float64())}))
    non_null = [Decimal(repr(amount)) for amount in amounts if amount is not None]
    expected = (
        pytest.approx(float(sum(non_null)), rel=1e-12, abs=0) if non_null else None
    )
    assert df.agg(exact_total("x")).first()[0] == expected


def test_format_money_selects_unit_before_rounding(spark):
    small = {
        0.0: "$0",
        2.5: "$2",
        999.6: "$1,000",
        1_250.0: "$1.2K",
        999_999.0: "$1,000.0K",
    }
    large = {-1_234_567.0: "$-1.2M", 1e9: "$1.00B", 1.2345e12: "$1,234.50B"}
    assert_maps(spark, format_money, {**small, **large, None: None})


def test_format_money_rounds_half_to_even(spark):
    ties = {
        1_050.0: "$1.0K",
        1_150.0: "$1.2K",
        2_450_000.0: "$2.4M",
        -1.015e9: "$-1.02B",
    }
    assert_maps(spark, format_money, {**ties, 1_050.01: "$1.1K"})


def test_percent_and_count_formats(spark):
    cases = {
        0.1487: "14.87%",
        0.00125: "0.12%",
        12.5: "1250.00%",
        -0.15: "-15.00%",
        None: None,
    }
    assert_maps(spark, format_percent, cases)
    assert_maps(spark, format_count, {2_260_701: "2,260,701", 0: "0"})
