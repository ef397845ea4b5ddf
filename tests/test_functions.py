"""Edge case tests for column functions. All addresses and corrupted values are synthetic."""

import math
import re
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.functions import masks, parsing, text, times
from tests import made_up
from tests.compare import to_sorted_tuples


def evaluate(spark, column, inputs):
    df = made_up.create_dataframe(spark, "v string", [(value,) for value in inputs])
    return dict(to_sorted_tuples(df.withColumn("result", column)))


CASES = {
    parsing.parse_number: {
        " +1.5e2 ": 150.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0.1": -0.1,
        "007": 7.0,
    }
    | dict.fromkeys(
        [
            "NaN",
            "inf",
            "Infinity",
            "0,5",
            "1e999",
            "1.5d",
            "0x1p3",
            "1\n",
            "\t1",
            ".",
            "",
            "٣",
        ]
    ),
    parsing.parse_whole_number: {
        " -12 ": -12,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    | dict.fromkeys([str(2**63), "5.0", "1e3", "£5", "1 2", ""]),
    parsing.parse_date: {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "2024-02-29T", "0000-01-01"]
    ),
    parsing.parse_timestamp: {"2024-10-06 02:15:59": datetime(2024, 10, 6, 2, 15, 59)}
    | dict.fromkeys(
        [
            "2024-10-06 24:00:00",
            "2024-10-06 23:59:60",
            "2024-10-06T02:15:00",
            "1729000800",
        ]
    ),
    text.place_name: {
        " ASH-ON-DRELL": "Ash-on-drell",
        "éskerry  ISLES ": "Éskerry  Isles",
        "\tWEST": "\twest",
    },
    text.email_address: {" Ab@X.test ": "ab@x.test", "  ": None},
    masks.mask_email: {
        "ab@x.test": "a***@x.test",
        "a@x.test": "a***@x.test",
        "𝒳y@x@y": "𝒳***@x@y",
    }
    | {"@a@b": "@***@b", "@x.test": "***", "noat": "***", "": "***"},
    masks.mask_postcode: {"Q1 2ZZ": "Q1 ***", " Q1 2ZZ": " ***", "Q12ZZ": "***"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_edge_cases(harsh_spark, function):
    expected = CASES[function] | {None: None}
    assert evaluate(harsh_spark, function("v"), expected) == expected


def test_parses_day_first_timestamps(harsh_spark):
    expected = {
        "03/04/2024 09:30": datetime(2024, 4, 3, 9, 30),
        "06/10/2024 02:15": datetime(2024, 10, 6, 2, 15),
    }
    expected |= dict.fromkeys(
        [
            "31/11/2024 09:00",
            "3/4/2024 09:30",
            "03/04/2024 24:00",
            "03/04/2024 09:30:00",
        ]
    )
    assert (
        evaluate(
            harsh_spark, parsing.parse_timestamp("v", parsing.DAY_FIRST_TIME), expected
        )
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE d", max_size=6), min_size=200, max_size=200))
def test_parse_number_matches_python_float(spark, inputs):
    def reference_parse(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert evaluate(spark, parsing.parse_number("v"), inputs) == {
        value: reference_parse(value) for value in inputs
    }


def test_numeric_parsers_match_grammar_for_all_short_strings(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("01+-.e xpd\t", repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    integer_pattern = re.compile(r" *[+-]?\d+ *")
    df = made_up.create_dataframe(spark, "v string", [(value,) for value in inputs])
    for parse, pattern, python_type in (
        (parsing.parse_number, decimal_pattern, float),
        (parsing.parse_whole_number, integer_pattern, int),
    ):
        actual = dict(
            to_sorted_tuples(
                df.withColumn("number", parse("v")).filter("number IS NOT NULL")
            )
        )
        assert actual == {
            value: python_type(value) for value in inputs if pattern.fullmatch(value)
        }


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
@pytest.mark.parametrize(
    ("layout", "python_layout"),
    [
        (parsing.ISO_DATE, "%Y-%m-%d"),
        (parsing.ISO_TIME, "%Y-%m-%d %H:%M:%S"),
        (parsing.DAY_FIRST_TIME, "%d/%m/%Y %H:%M"),
    ],
)
def test_mutated_datetime_parses_only_if_still_valid(
    request, session, layout, python_layout
):
    valid_input = datetime(2024, 2, 21, 13, 45, 16).strftime(python_layout)
    typos = [
        "".join(chars)
        for length in range(4)
        for chars in product("039-/:. +TZ\t", repeat=length)
    ]
    inputs = {
        valid_input[:pos] + typo + valid_input[pos + width :]
        for pos in range(len(valid_input))
        for width in (2, 3)
        for typo in typos
    }

    def reference_parse(value):
        try:
            parsed = datetime.strptime(value, python_layout)
        except ValueError:
            return None
        if re.sub(r"\d", "0", value) != re.sub(r"\d", "0", valid_input):
            return None
        return parsed.date() if layout == parsing.ISO_DATE else parsed

    spark = request.getfixturevalue(session)
    column = (
        parsing.parse_date("v")
        if layout == parsing.ISO_DATE
        else parsing.parse_timestamp("v", layout)
    )
    assert evaluate(spark, column, inputs) == {
        value: reference_parse(value) for value in inputs
    }


def test_dates_and_slots_use_utc_regardless_of_session_time_zone(harsh_spark):
    timestamps = [
        "1969-12-31 23:59:59",
        "2024-10-05 00:00:00",
        "2024-10-06 02:29:59",
        "2024-10-07 23:30:00",
    ]
    df = made_up.create_dataframe(
        harsh_spark,
        "t timestamp",
        [(made_up.utc(timestamp),) for timestamp in timestamps],
    )
    slots_df = df.withColumns(
        {"day": times.utc_day("t"), "slot": times.slot_of_day("t")}
    )
    actual_df = slots_df.select(
        times.format_utc("t", parsing.ISO_TIME),
        times.date_key("day"),
        "slot",
        times.slot_start("day", "slot"),
        times.is_weekend("day"),
    )
    assert to_sorted_tuples(actual_df) == [
        (timestamps[0], 19691231, 47, datetime(1969, 12, 31, 23, 30), False),
        (timestamps[1], 20241005, 0, datetime(2024, 10, 5), True),
        (timestamps[2], 20241006, 4, datetime(2024, 10, 6, 2), True),
        (timestamps[3], 20241007, 47, datetime(2024, 10, 7, 23, 30), False),
    ]


def test_masks_can_be_called_from_sql(spark):
    masks.register_mask_functions(spark)
    actual_df = spark.sql(
        "SELECT mask_email('ab@x.test'), mask_postcode('Q1 2ZZ'), mask_email(NULL)"
    )
    assert to_sorted_tuples(actual_df) == [("a***@x.test", "Q1 ***", None)]
