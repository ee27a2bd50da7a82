"""Tests of column expressions against hand-calculated values and exact arithmetic."""

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labourtide.functions import labels, numbers
from labourtide.plans.rules import SCHEDULED_RULES, SCRIPT_RULES
from labourtide.session import create_small_dataframe

MAX_INT64 = 2**63 - 1
COUNTS = (
    st.integers(-2000, 2000)
    | st.integers(-(10**15), 10**15)
    | st.integers(-MAX_INT64, MAX_INT64)
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_maps(spark, column_fn, data_type, cases):
    assert evaluate(
        spark, column_fn("x"), f"x {data_type}", [(case,) for case in cases]
    ) == list(cases.values())


def test_parse_year(spark):
    valid_cases = {
        "2019": 2019,
        " 2019\t": 2019,
        "+2019": 2019,
        "02019": 2019,
        "-5": -5,
        " 123": 123,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "2019p", "2019.0", "20 19", "\x01123", "2019\xa0", "٢٠١٩", "9" * 10]
    )
    assert_maps(spark, labels.parse_year, "string", {**valid_cases, **invalid_cases})


def test_year_start(spark):
    assert_maps(spark, labels.year_start, "int", {2026: date(2026, 1, 1), None: None})


def test_region_name_parsers_differ_only_in_whitespace_trimming(spark):
    common_cases = {
        "Upper Vale <X31>": "Upper Vale",
        "  A<1> <2>": "A",
        "No code ": "No code",
        "<X>": "",
        None: None,
    }
    assert_maps(
        spark,
        labels.region_name,
        "string",
        {**common_cases, "A\t<X>": "A\t", "A\xa0 <X>": "A\xa0"},
    )
    assert_maps(
        spark,
        labels.stripped_region_name,
        "string",
        {**common_cases, "A\t<X>": "A", "A\xa0 <X>": "A"},
    )


def test_region_code(spark):
    cases = {
        "A < X1>": " X1",
        "A> <B<C> <D>": "B<C",
        "A <>": None,
        "A <X": None,
        "A": None,
        None: None,
    }
    assert_maps(spark, labels.region_code, "string", cases)


@pytest.mark.parametrize(
    ("feed", "label", "scheduled", "script"),
    [
        ("sectors", "Section C \x96 manufacturing", "manufacturing", "manufacturing"),
        ("sectors", "Manufacture of food", "manufacturing", "other"),
        ("sectors", "HEALTH MANUFACTURING", "manufacturing", "manufacturing"),
        ("sectors", "Human health and social work", "healthcare", "healthcare"),
        ("sectors", None, "other", "other"),
        ("ages", "Under 15 years", "under_15", "under_15"),
        ("ages", "UNDER 15 YEARS", "working_age", "under_15"),
        ("ages", "65 years and older", "over_65", "over_65"),
        ("ages", "55 to 65 years", "working_age", "over_65"),
        ("ages", None, "working_age", "working_age"),
    ],
)
def test_label_classification_under_both_rule_sets(
    spark, feed, label, scheduled, script
):
    df = create_small_dataframe(spark, [(label,)], "label string")
    actual = [
        getattr(rules, feed).classify(df, "label", "kind").first().kind
        for rules in (SCHEDULED_RULES, SCRIPT_RULES)
    ]
    assert actual == [scheduled, script]


def test_parse_figure(spark):
    valid_cases = {"12.5": 12.5, "-3": -3.0, ".5": 0.5, "7.": 7.0, "1.0E7": 1e7}
    invalid_cases = dict.fromkeys(
        [None, "-", "(x)", "NaN", "Infinity", " 1.5", "1,5", "1.5d", "0x1p3", "."]
    )
    assert_maps(spark, numbers.parse_figure, "string", {**valid_cases, **invalid_cases})


def test_round_and_truncate_to_integer(spark):
    invalid_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf, 2.0**63])
    assert_maps(
        spark,
        numbers.round_whole,
        "double",
        {0.5: 0, 1.5: 2, -2.5: -2, 64.1 * 1000: 64100, **invalid_cases},
    )
    assert_maps(
        spark,
        numbers.truncate_whole,
        "double",
        {1.9: 1, -1.9: -1, 64.1 * 1000: 64099, **invalid_cases},
    )


def test_exact_and_float_percent_round_ties_differently(spark):
    pairs = [
        (1, 800),
        (23, 160),
        (-1, 800),
        (18500, 136600),
        (5, 0),
        (None, 1),
        (1, None),
    ]
    exact_results, float_results = (
        evaluate(spark, percent_fn("a", "b"), "a bigint, b bigint", pairs)
        for percent_fn in (numbers.exact_percent, numbers.float_percent)
    )
    assert exact_results == [0.13, 14.38, -0.13, 13.54, None, None, None]
    assert float_results == [0.12, 14.37, -0.12, 13.54, None, None, None]


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(st.tuples(COUNTS, COUNTS, COUNTS.filter(bool)), min_size=30, max_size=100)
)
def test_exact_percent_matches_rational_arithmetic(spark, triples):
    def expected_percent(current, previous, base):
        hundredths = Fraction((current - previous) * 10000, base)
        return (
            math.copysign(math.floor(abs(hundredths) + Fraction(1, 2)), hundredths)
            / 100
        )

    triples += [
        (MAX_INT64, -MAX_INT64, 1),
        (23 * 10**16, 0, 160 * 10**16),
        (23 * 10**16, 1, 160 * 10**16),
    ]
    percent_col = numbers.exact_percent(numbers.difference_sql("a", "b"), "c")
    assert evaluate(spark, percent_col, "a bigint, b bigint, c bigint", triples) == [
        expected_percent(*t) for t in triples
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([0.14, 0.15, None], 0.15), ([-1.0, -1.01], -1.01), ([None], None)],
)
def test_mean_percent_rounds_ties_away_from_zero(spark, values, mean):
    assert evaluate(
        spark, numbers.mean_percent("x"), "x double", [(value,) for value in values]
    ) == [mean]
