"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import by_hand
from tests.support.odd_clinic import EDGE_CASE_STRINGS, VALUE_POOLS
from tests.support.results import assert_rows_equal, configured, create_df, collect_rows
from wardgate.functions.cells import cell_names, cell_text, has_cell, is_malformed
from wardgate.functions.convert import convert, fails_to_convert
from wardgate.functions.dates import age_in_years, truncate_to_hour
from wardgate.functions.flags import flag_label, names_where
from wardgate.functions.text import (
    normalise_text,
    has_text,
    text_length,
    unigrams_and_bigrams,
)

CONVERSION_CASES = {
    "int": {
        "2147483647": 2147483647,
        " -1 ": -1,
        "+007": 7,
        "2147483648": None,
        "1.5": None,
        "": None,
    },
    "bigint": {"2147483648": 2147483648, "9223372036854775808": None, "1\n": None},
    "boolean": {
        "0": False,
        "2": True,
        "TRUE": True,
        "false": False,
        "-0.0": False,
        "yes": None,
        "": None,
    },
    "decimal(10,2)": {
        "99999999.99": Decimal("99999999.99"),
        "0.005": Decimal("0.01"),
        "-1.005": Decimal("-1.01"),
        "0.004": Decimal("0.00"),
        "99999999.995": None,
        "abc": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2024": None,
        "0000-01-01": None,
    },
    "time": {
        "09:30": 34200000000,
        "23:59:59.9999999": 86399999999,
        "00:00:00.5": 500000,
        "24:00:00": None,
        "": None,
    },
}


@pytest.mark.parametrize("kind", CONVERSION_CASES)
def test_conversions(spark, kind):
    input_df = create_df(
        spark, "text string", [(text,) for text in [*CONVERSION_CASES[kind], None]]
    )
    converted_df = input_df.select(
        "text", convert(col("text"), kind), fails_to_convert(col("text"), kind)
    )
    expected = [
        (text, value, value is None) for text, value in CONVERSION_CASES[kind].items()
    ]
    assert_rows_equal(converted_df, [*expected, (None, None, False)])


@given(
    st.lists(
        st.from_regex(r" ?[+-]?[0-9]{1,9}([-:.][0-9]{1,3}){0,3}[ \n]?", fullmatch=True),
        min_size=30,
    )
)
def test_conversions_match_python_reference(spark, random_texts):
    def convert_or_none(text: str, kind: str) -> object:
        try:
            return by_hand.convert(text, kind)
        except ValueError:
            return None

    texts = [
        *random_texts,
        *VALUE_POOLS["appointment_time"][1],
        *(text for edge_cases in EDGE_CASE_STRINGS.values() for text in edge_cases),
    ]
    converted_cols = (convert(col("text"), kind) for kind in CONVERSION_CASES)
    converted_df = create_df(spark, "text string", zip(texts)).select(
        "text", *converted_cols
    )
    assert_rows_equal(
        converted_df,
        [
            (text, *(convert_or_none(text, kind) for kind in CONVERSION_CASES))
            for text in texts
        ],
    )


def test_normalisation_ignores_only_case_and_trailing_spaces(spark):
    input_df = create_df(spark, "text string", zip([" ÄB  ", "a\t", "𐐀", "  ", None]))
    assert_rows_equal(
        input_df.select(normalise_text("text"), text_length("text"), has_text("text")),
        [
            (" äb", 3, True),
            ("a\t", 2, True),
            ("𐐨", 1, True),
            ("", 0, False),
            (None, None, False),
        ],
    )


def test_bigrams_overlap_and_do_not_span_punctuation(spark):
    terms_df = spark.range(1).select(
        unigrams_and_bigrams(lit("Very sore knee, sore Knee"))
    )
    assert collect_rows(terms_df) == [
        (["very", "sore", "knee", "very sore", "sore knee"],)
    ]


def test_flag_labels_and_names(spark):
    expected = [
        (True, True, None, "multiple", ["a", "b"]),
        (True, False, None, "unknown", ["b"]),
        (False, False, True, "c", ["c"]),
        (False, False, False, "none", []),
    ]
    flags_df = create_df(
        spark, "b boolean, a boolean, c boolean", [row[:3] for row in expected]
    )
    names = names_where({name: col(name) for name in flags_df.columns})
    assert_rows_equal(
        flags_df.select("*", flag_label(flags_df.columns), names), expected
    )


def test_cell_lookup_and_validation(spark):
    expected = [
        ([("A", "1"), ("b", None)], True, "1", False),
        ([("a", None)], True, None, False),
        ([("a", "1"), ("A", "2")], True, "1", True),
        ([("a ", "1")], False, None, True),
        ([None, ("a", "1")], True, "1", True),
        (None, False, None, False),
    ]
    requests_df = create_df(
        spark,
        "cells array<struct<col:string,raw:string>>",
        [row[:1] for row in expected],
    )
    names = cell_names(col("cells"))
    result_df = requests_df.select(
        has_cell(names, "a"),
        cell_text(col("cells"), names, "a"),
        is_malformed(names, ["a", "b"]),
    )
    assert collect_rows(result_df) == [row[1:] for row in expected]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dates_df = create_df(
        spark, "day date", zip([date(2022, 2, 28), date(2022, 3, 1), date(2024, 2, 29)])
    )
    assert collect_rows(
        dates_df.select(age_in_years(lit(date(2004, 2, 29)), "day"))
    ) == [(17,), (18,), (20,)]


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamps_df = create_df(
            spark, "moment timestamp_ntz", [(datetime(2024, 3, 31, 2, 30),)]
        )
        assert collect_rows(timestamps_df.select(truncate_to_hour("moment"))) == [
            (datetime(2024, 3, 31, 2),)
        ]
