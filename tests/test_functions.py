"""Test row-level expressions. All input strings, including the malformed ones, are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.functions import fields, parsing, sql, text
from tests.brute_force import values


@pytest.fixture(scope="module")
def on_texts(frame):
    def evaluate(expression, texts):
        df = frame("id int, text string", enumerate(texts))
        return dict(
            zip(texts, values(df.selectExpr("id", f"{expression} AS result"), "result"))
        )

    return evaluate


def test_literals_and_identifiers_preserve_special_characters(spark):
    texts = ["it's", "a\\b", "${env:HOME}", "line\nbreak", "🚗 `x`", ""]
    numbers = [0.1, -1e-320, 1e300, float("inf"), -(2**63)]
    actual = list(spark.range(1).selectExpr(*map(sql.literal, texts + numbers)).first())
    assert actual == texts + numbers
    df = sql.add_columns(
        spark.range(1), {"a.b `c`": sql.constant(texts, "array<string>")}
    )
    assert df.first()["a.b `c`"] == texts


def test_parse_number_is_strict(on_texts):
    expected = {"815.": 815.0, " -1.2e3 ": -1200.0, "+.5": 0.5}
    expected |= dict.fromkeys(
        ["12d", "1,204.50", "NaN", "1e999", "9" * 400, "12\n", "１２", "", ".", None]
    )
    assert on_texts(parsing.parse_number("text"), list(expected)) == expected


def test_decimal_comma_is_parsed_only_in_plain_numbers(on_texts):
    expected = {
        "249,50": 249.5,
        "-0,5": -0.5,
        "2.5": 2.5,
        "1,2,3": None,
        "1,204.50": None,
        " 1,5": None,
    }
    assert on_texts(parsing.parse_comma_number("text"), list(expected)) == expected


def test_dates_must_be_valid_and_zero_padded(on_texts):
    expected = dict.fromkeys(
        ["2024-02-29", "2024/02/29", "02/29/2024"], date(2024, 2, 29)
    )
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-29",
            "2023",
            "1677-12-31",
            "2262-01-01",
            " 2024-02-29",
            None,
        ]
    )
    assert on_texts(parsing.parse_separated_date("text"), list(expected)) == expected


def test_text_normalization(on_texts):
    expected = {
        "They're NOT at the café!": "they not at caf",
        "The": "the",
        "the.": "",
        "a\tthe b": "a\tthe b",
        "n'm't": "",
        "-1,5": "-1.5",
        "": "",
        None: None,
    }
    assert on_texts(text.normalized("text", ["the", "a"]), list(expected)) == expected


def test_lengths_count_code_points_and_empty_tokens(on_texts):
    lengths_expr = f"array({text.count_characters('text')}, {text.count_space_separated_tokens('text')})"
    expected = {"🚗  é ": [5, 4], "": [0, 1], None: [3, 1]}
    assert on_texts(lengths_expr, list(expected)) == expected


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.sampled_from(",;\t"),
    st.lists(
        st.lists(st.text(',;\t" a🚗', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=40,
    ),
)
def test_csv_fields_round_trip(on_texts, delimiter, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    expected = {
        line: (record, len(record))
        for line, record in zip(buffer.getvalue().splitlines(), records)
    }
    fields_and_count_expr = f"struct({fields.split_fields('text', delimiter)}, {fields.count_fields('text', delimiter)})"
    assert on_texts(fields_and_count_expr, list(expected)) == expected


def test_split_fields_preserves_long_quoted_field(on_texts):
    content = 'say ""x"", ' * 50_000
    (actual,) = on_texts(
        fields.split_fields("text", ", "), [f'1, "{content}", 2']
    ).values()
    assert actual == ["1", content.replace('""', '"'), "2"]


def test_parse_loose_date_accepts_unpadded_dates_and_optional_time(on_texts):
    valid_dates = [
        "2024-2-29",
        "2024/02/29 23:59:59",
        "2/29/2024",
        "02/29/2024T00:00:00",
    ]
    invalid_dates = [
        "2023-2-29",
        "2024-2/29",
        "29/2/2024",
        "2024-2-29 24:00:00",
        "2024-2-29 10:00",
        "1/1/1677",
        "2024",
    ]
    actual = on_texts(parsing.parse_loose_date("text"), valid_dates + invalid_dates)
    assert actual == dict.fromkeys(valid_dates, date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates
    )
    timestamps = ["2024-2-29 10:00", "2024-02-29T23:30:00.123-05:00"]
    assert set(
        on_texts(parsing.parse_loose_date("text", any_time=True), timestamps).values()
    ) == {date(2024, 2, 29)}


def test_parse_cleaned_number_strips_symbols(on_texts):
    expected = {
        "$700": 700,
        "7€0 %": 70,
        "[1e3]\\": 1000,
        "$-5": 5,
        "$7.5": None,
        "1e999": None,
        "$": None,
    }
    assert on_texts(parsing.parse_cleaned_number("text"), list(expected)) == expected
