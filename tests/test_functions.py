from decimal import Decimal

from pyspark.sql.functions import col, struct

from pawledger.functions import amounts, feed_values, tags, times
from pawledger.functions.json_nodes import nullify_empty_properties
from pawledger.functions.text import first_matching_label
from pawledger.operators.frames import create_literal_df
from tests.support import at


def check(spark, schema: str, expression, expected: dict) -> None:
    """Assert that the expression maps each input in ``expected`` (a scalar or row tuple) to its expected output."""
    df = create_literal_df(
        spark, schema, [key if isinstance(key, tuple) else (key,) for key in expected]
    )
    assert (
        dict(zip(expected, (row[0] for row in df.select(expression).collect())))
        == expected
    )


def test_parse_feed_number_returns_numeric_prefix_or_zero(spark):
    cases = {
        "12.5kg": "12.5",
        "1,200.50": "1",
        "1e3": "1000",
        ".5": "0.5",
        "3.": "3",
        "\t+7": "7",
        "1e": "1",
        "2e+x": "2",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "1.e2": "100",
        "999999999999.99": "999999999999.99",
        "999999999999.995": "0",
        "1e0002": "100",
        "12e-999999999": "0",
        "12e999999999": "0",
        "Rs 40": "0",
        "-": "0",
        ".": "0",
        "NaN": "0",
        "{}": "0",
        None: "0",
    }
    expected = {text: Decimal(number) for text, number in cases.items()}
    check(
        spark,
        "text string",
        feed_values.parse_feed_number("text", amounts.MONEY),
        expected,
    )


def test_parse_feed_timestamp_is_month_first_and_preserves_local_time(spark):
    valid_cases = {
        "4/1/2025 10:49:07": at("2025-04-01T10:49:07"),
        " 04/01/2025\n": at("2025-04-01"),
        "3/8/2026 2:30": at("2026-03-08T02:30"),
        "2/29/2024": at("2024-02-29"),
    }
    invalid_inputs = [
        "2025-04-01",
        "2/29/2025",
        "13/1/2025",
        "4/1/25",
        "4/1/2025 24:00",
        "4/1/2025 9:60",
        "4/1/2025 9:00:60",
        "4/1/2025  9:00",
        "4/1/2025 9:5",
        "4/1/2025 9:00 AM",
        "00/00/0000",
        "1/1/0000",
        "",
        None,
    ]
    check(
        spark,
        "text string",
        feed_values.parse_feed_timestamp("text"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_feed_boolean_matches_only_true_ignoring_case(spark):
    expected = {
        "TRUE": True,
        "true": True,
        "TRUE ": False,
        "1": False,
        "{}": False,
        None: False,
    }
    check(spark, "text string", feed_values.parse_feed_boolean("text"), expected)


def test_first_non_empty_treats_zero_as_non_empty(spark):
    expected = {
        ("0", "5"): "0",
        ("", "5"): "5",
        ("{}", "5"): "5",
        (" ", "5"): " ",
        (None, "{}"): None,
    }
    check(spark, "a string, b string", feed_values.first_non_empty("a", "b"), expected)


def test_day_shift_includes_9am_and_excludes_9pm(spark):
    cases = {
        "08:59:59": False,
        "09:00": True,
        "20:59:59": True,
        "21:00": False,
        "00:00": False,
    }
    check(
        spark,
        "t timestamp_ntz",
        tags.in_day_shift("t"),
        {at(f"2026-01-01T{time}"): is_day for time, is_day in cases.items()},
    )


def test_standardize_category_uses_first_rule_with_substring_match(spark):
    expected = {
        "Injectable": "Prescription",
        "CT Scan": "Laboratory",
        "Boarding": "Hospitalization",
        "Treatment": "Food",
        "Spay": "Grooming",
        "DIET TABLETS": "Prescription",
        "Toys": "Others",
        None: "Others",
    }
    check(spark, "plan_category_name string", tags.standardize_category(), expected)


def test_custom_rules_match_special_characters_literally(spark):
    rules = {"owner's": ("it's", "50%"), "path": ("a\\b",)}
    expected = {
        "IT'S": "owner's",
        "50% off": "owner's",
        "500": None,
        "a\\b": "path",
        "ab": None,
    }
    check(spark, "text string", first_matching_label("text", rules), expected)


def test_species_group_trims_whitespace_and_is_case_sensitive(spark):
    expected = {
        " Canine\t": "Canine",
        "Feline": "Feline",
        "canine": "Others",
        "Avian": "Others",
        None: "Others",
    }
    check(spark, "patient_species string", tags.species_group(), expected)


def test_stock_status_and_reorder_point_differ_at_boundaries(spark):
    expected = {
        (-1, 5): ("negative", True),
        (0, 5): ("out", True),
        (4, 5): ("low", True),
        (5, 5): ("low", False),
        (6, 5): ("adequate", False),
        (1, 0): ("adequate", False),
        (-1, 0): ("negative", False),
    }
    check(
        spark,
        "onhand_qty int, threshold_qty int",
        struct(tags.stock_status(), tags.below_reorder_point()),
        expected,
    )


def test_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (1, 16): "6.3",
        (-1, 16): "-6.3",
        (1, 0): "0",
        (1235 * 10**13 - 1, 10**17): "12.3",
    }
    expected = {inputs: Decimal(percentage) for inputs, percentage in cases.items()}
    check(
        spark,
        "a decimal(24,2), b decimal(24,2)",
        amounts.percent(col("a"), col("b")),
        expected,
    )


def test_round_to_whole_units_rounds_half_toward_positive_infinity(spark):
    expected = {Decimal("2.5"): 3, Decimal("-2.5"): -2, Decimal("-2.51"): -3}
    check(spark, "a decimal(24,2)", amounts.round_to_whole_units(col("a")), expected)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    expression = struct(
        times.hour_start("t"), times.format_timestamp("t"), times.format_year_month("t")
    )
    expected = {
        at("2026-03-08T02:30:00.5"): (
            at("2026-03-08T02:00"),
            "2026-03-08 02:30:00",
            "2026-03",
        )
    }
    check(spark, "t timestamp_ntz", expression, expected)


def test_nullify_empty_properties_ignores_string_contents(spark):
    long_text = '\\":{}' * 200_000
    expected = {
        '{"a":{},"b":[{},{"c":{}}],"d":{"e":{}}}': '{"a":null,"b":[{},{"c":null}],"d":{"e":null}}',
        r'{"a":":{}","b\\":{},"c":"\":{}"}': r'{"a":":{}","b\\":null,"c":"\":{}"}',
        '{"a":"' + long_text + '","b":{}}': '{"a":"' + long_text + '","b":null}',
    }
    check(spark, "text string", nullify_empty_properties("text"), expected)
