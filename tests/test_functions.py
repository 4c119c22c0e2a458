"""Test column functions on literal values. The edge-case strings are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from twinshelf.functions import similarity, text, values
from twinshelf.operators.frames import local_table


def assert_function_results(spark, column_fn, cases: dict, schema: str = "x string"):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = local_table(spark, rows, schema)
    results = [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]
    assert dict(zip(cases, results)) == cases


def test_null_if_missing_matches_only_exact_markers(spark):
    unchanged = {
        value: value for value in ["  ", " x ", "-", "none", " N/A", "NAN", "Null"]
    }
    assert_function_results(
        spark,
        values.null_if_missing,
        dict.fromkeys([None, "", "NA", "n/a", "#N/A N/A", "-1.#QNAN"]) | unchanged,
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid_cases = {
        "12.5": 12.5,
        " 12\t": 12.0,
        "1e3": 1000.0,
        "+.5": 0.5,
        "7.": 7.0,
        "-3": -3.0,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "$12",
        "12d",
        "12f",
        "0x10",
        "1_000",
        "1,000",
        "NaN",
        "inf",
        "1e999",
        "\xa05",
        "5\xa0",
    ]
    assert_function_results(
        spark, values.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_preserves_finite_doubles(spark):
    assert_function_results(
        spark,
        values.parse_number,
        {1e-12: 1e-12, 3e20: 3e20, float("inf"): None, None: None},
        "x double",
    )


def test_parse_integer_is_strict(spark):
    invalid_inputs = ["1.0", " 1", "1\n", "1234567890", "", None]
    assert_function_results(
        spark, values.parse_integer, {"2": 2, "-01": -1} | dict.fromkeys(invalid_inputs)
    )


def test_normalize_keeps_only_ascii_words(spark):
    cases = {
        "AB-É 12\xa0X": "ab 12 x",
        " \ta  ": "a",
        "\u0130x": "i x",
        "\u212am": "km",
        " N/A": "n a",
        "a_b": "a b",
    }
    assert_function_results(
        spark, text.normalize, cases | dict.fromkeys(["!!!", "N/A", None])
    )


def test_tidy_checks_null_markers_before_trimming(spark):
    assert_function_results(
        spark,
        text.tidy,
        {"\u3000a b\xa0\n": "a b", "  ": "", " N/A": "N/A", " nan ": None, "NA": None},
    )


def test_word_count_splits_on_unicode_whitespace(spark):
    assert_function_results(
        spark, text.word_count, {"a\xa0b\u3000c\n": 3, "  ": 0, "a-b": 1, None: None}
    )


def test_preview_counts_code_points(spark):
    emoji = "\U0001f50c"
    assert_function_results(
        spark,
        lambda x: text.preview(x, 2, "..."),
        {emoji * 3: emoji * 2 + "...", emoji * 2: emoji * 2, None: None},
    )


def test_drops_single_character_tokens_before_building_bigrams(spark):
    df = local_table(
        spark, [("big 2 cable x",), ("a b",), ("one",), (None,)], "x string"
    )
    terms_df = df.select(text.extract_word_tokens("x").alias("words")).select(
        text.with_bigrams("words")
    )
    assert [row[0] for row in terms_df.collect()] == [
        ["big", "cable", "big cable"],
        [],
        ["one"],
        None,
    ]


def test_word_overlap_uses_distinct_words(spark):
    cases = {
        ("a a b", "b c"): 1 / 3,
        ("b a", "a b"): 1.0,
        (None, None): 0.0,
        ("a", None): 0.0,
    }
    assert_function_results(spark, similarity.word_overlap, cases, "a string, b string")


def test_exact_match_treats_nulls_as_unequal(spark):
    cases = {(None, None): 0, ("x", None): 0, ("x", "y"): 0, ("x", "x"): 1}
    assert_function_results(spark, similarity.exact_match, cases, "a string, b string")


def test_price_features_are_finite_or_null(spark):
    ratios = {
        (1.0, 0.0): pytest.approx(1e8),
        (1.0, -1e-8): None,
        (1e308, 0.0): None,
        (None, 1.0): None,
    }
    assert_function_results(spark, similarity.price_ratio, ratios, "a double, b double")
    assert_function_results(
        spark,
        similarity.price_difference,
        {(1.0, 4.0): 3.0, (1e308, -1e308): None},
        "a double, b double",
    )


def test_rounds_ties_to_even(spark):
    assert_function_results(
        spark,
        lambda x: values.round_half_even(x, 4),
        {0.03125: 0.0312, 0.09375: 0.0938},
        "x double",
    )
