"""Tests for the cleaning functions, using hand-computed expected values and synthetic malformed strings."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelhouse.functions import dates, money, numbers, text
from reelhouse.silver.movies import release_date, status_label
from tests.support import create_df, march_timestamp, settings, collect_tuples


def assert_parses_to(spark, parser, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(value,) for value in expected])
    assert (
        dict(
            collect_tuples(input_df.select("text", parser(col("text")).alias("value")))
        )
        == expected
    )


def test_clean_text_nulls_placeholders_and_trims_other_values(spark):
    null_cases = dict.fromkeys(
        [
            "unknown",
            " n/a ",
            "  ",
            "",
            "Não Informado",
            "nao informado",
            "None",
            "NULL",
            None,
        ]
    )
    valid_cases = {
        "  Mar  Alto ": "Mar  Alto",
        "Unknown Soldier": "Unknown Soldier",
        "\tNULL": "\tNULL",
    }
    assert_parses_to(spark, text.clean_text, null_cases | valid_cases)


def test_clean_text_accepts_custom_placeholders(spark):
    assert_parses_to(
        spark,
        lambda value: text.clean_text(value, ["tbd"]),
        {"TBD": None, "": None, "N/A": "N/A"},
    )


def test_status_label_translates_spelling_variants(spark):
    expected = {
        "RELEASED": "Lançado",
        " Post-Production ": "Pós-Produção",
        "post - \tproduction": "Pós-Produção",
        "in-production": "Em Produção",
        "planned": "Planejado",
        "Rumored": "Rumores",
        "Canceled": "Cancelado",
    }
    assert_parses_to(
        spark,
        status_label,
        expected | dict.fromkeys(["Released-", "weird", "", None], "Não Informado"),
    )


def test_ambiguous_release_dates_are_parsed_day_first(spark):
    expected = {
        **dict.fromkeys(
            ["2020-04-03", "2020/04/03", "03/04/2020", "03-04-2020"], date(2020, 4, 3)
        ),
        **dict.fromkeys(["12/31/2020", "12-31-2020", "31-12-2020"], date(2020, 12, 31)),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2020-1-5",
                "30/02/2020",
                "1500-02-29",
                " 2020-01-05",
                "2020-01-05 10:00",
                "20200105",
                None,
            ]
        ),
    }
    assert_parses_to(spark, release_date, expected)


def test_parses_date_prefix_of_quote_timestamp(spark):
    valid_cases = dict.fromkeys(
        ["2026-03-02", " 2026-03-02 13:00:01.5", "2026-03-02T25"], date(2026, 3, 2)
    )
    assert_parses_to(
        spark,
        dates.opening_date,
        valid_cases | dict.fromkeys(["2026-03-02x", "2026-02-30 13:00", "", None]),
    )


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_time_zone(spark):
    timestamps_df = create_df(
        spark, "at timestamp", [(march_timestamp(2, 0),), (march_timestamp(2, 23, 59),)]
    )
    result_df = timestamps_df.select(
        dates.to_utc_date("at"), dates.format_utc_timestamp("at", "dd HH:mm")
    )
    assert collect_tuples(result_df) == [
        (date(2026, 3, 2), "02 00:00"),
        (date(2026, 3, 2), "02 23:59"),
    ]


def test_utc_formatting_is_unaffected_by_session_dst_gap(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamps_df = create_df(
            spark, "at timestamp", [(march_timestamp(29, 2, 30),)]
        )
        assert collect_tuples(
            timestamps_df.select(dates.format_utc_timestamp("at", "HH:mm"))
        ) == [("02:30",)]


def test_repair_prose_strips_escape_artifacts_and_one_trailing_number(spark):
    expected = {
        'tail ""45.002': "tail",
        "Ends in 1984": "Ends in",
        "year 1984.": "year 1984.",
        "1 2 3": "1 2",
        "1984": "1984",
        'x""y\\z': 'x"yz',
        ' "He said \\"no\\", twice"\n': 'He said "no", twice',
        "two\nlines": "two\nlines",
    }
    assert_parses_to(
        spark, text.repair_prose, expected | dict.fromkeys(['"\\"', "n/a", " ", None])
    )


def test_repair_prose_can_keep_valid_trailing_numbers(spark):
    expected = {"Ends in 1984": "Ends in 1984", 'tail ""45.002': "tail"}
    assert_parses_to(
        spark,
        lambda value: text.repair_prose(value, keep_closing_numbers=True),
        expected,
    )


def test_repair_prose_handles_long_text(spark):
    whitespace = " " * 200_000
    assert_parses_to(
        spark,
        text.repair_prose,
        {f'start{whitespace}end""7.5': f"start{whitespace}end"},
    )


def test_dollar_amount_parses_exact_decimals(spark):
    expected = {
        "$1,234,567": "1234567",
        "10.0M": "10000000",
        "18.0k": "18000",
        "1.2B": "1200000000",
        "usd 500": "500",
        "1,5M": "15000000",
        " 12.345 ": "12.35",
        "1.005": "1.01",
        "0.004": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_inputs = [
        "0",
        "0.0M",
        "-800",
        "-5M",
        "1.5E8",
        "1.2.3",
        "R$ 10",
        "Unknown",
        "10000000B",
        "M",
        "",
        None,
    ]
    amounts = {raw_value: Decimal(amount) for raw_value, amount in expected.items()}
    assert_parses_to(
        spark, money.dollar_amount, amounts | dict.fromkeys(invalid_inputs)
    )


def test_dollar_amount_supports_decimal_comma(spark):
    assert_parses_to(
        spark,
        lambda value: money.dollar_amount(value, decimal_comma=True),
        {"1,5M": Decimal(1_500_000)},
    )


def test_currency_conversion_uses_full_rate_precision(spark):
    rate = lit(Decimal("5.1569")).cast(money.RATE)
    expected = {
        "2320250281.00": Decimal("11965298674.09"),
        "50": Decimal("257.85"),
        "9" * 16: None,
        None: None,
    }
    assert_parses_to(
        spark,
        lambda amount: money.convert_currency(amount.cast(money.MONEY), rate),
        expected,
    )


def test_percentage_requires_positive_denominator(spark):
    numerator = lit(-50).cast(money.MONEY)
    expected = {
        "200": Decimal(-25),
        "25": Decimal(-200),
        "1600": Decimal("-3.13"),
        "0": None,
        "-1": None,
        None: None,
    }
    assert_parses_to(
        spark,
        lambda denominator: money.percentage(numerator, denominator.cast(money.MONEY)),
        expected,
    )


def test_format_usd_formats_only_positive_amounts(spark):
    expected = {
        "1234567.5": "US$ 1,234,567.50",
        "0.5": "US$ 0.50",
        "0": None,
        None: None,
    }
    assert_parses_to(
        spark, lambda amount: money.format_usd(amount.cast(money.MONEY)), expected
    )


def test_number_parsing_is_stricter_than_cast(spark):
    expected = {"7.5": 7.5, "\t-1e3\n": -1000.0, ".5": 0.5, "+5.": 5.0}
    assert_parses_to(
        spark,
        numbers.number,
        expected | dict.fromkeys(["NaN", "Infinity", "7d", "0x1p3", "7,5", ".", ""]),
    )


def test_integer_parsing_rejects_decimals_and_overflow(spark):
    expected = {" 12 ": 12, "-3": -3, "2147483647": 2**31 - 1}
    assert_parses_to(
        spark,
        numbers.integer,
        expected | dict.fromkeys(["12.0", "1,234", "2147483648", "1e3", None]),
    )


def test_whole_value_truncates_with_and_without_ansi_mode(spark):
    expected = {
        "0012": 12,
        "12.0": 12,
        " 12.7": 12,
        "-1.9": -1,
        ".5": 0,
        "4294967297": 2**32 + 1,
    }
    expected |= dict.fromkeys(
        ["1e1", "9223372036854775808", "104 min", "1.2.3", "", None]
    )
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert_parses_to(spark, numbers.whole_value, expected)


def test_range_bounds_are_inclusive_and_optional(spark):
    input_df = create_df(spark, "value int", [(-1,), (0,), (10,), (11,)])
    value = col("value")
    result_df = input_df.select(
        numbers.within(value, 0, 10),
        numbers.within(value, 0),
        numbers.within(value, high=10),
    )
    assert collect_tuples(result_df) == [
        (None, None, -1),
        (0, 0, 0),
        (10, 10, 10),
        (None, 11, None),
    ]


def test_exact_mean_avoids_float_rounding_error(spark):
    ratings_df = create_df(spark, "rating double", [(1.0,), (1.01,), (None,)])
    assert collect_tuples(ratings_df.agg(F.round(numbers.exact_mean("rating"), 2))) == [
        (Decimal("1.01"),)
    ]


def test_spelling_keys_ignore_accents_case_and_punctuation(spark):
    variants = dict.fromkeys(
        ["João D. Sá-2", "joao dsa2", "Joa\u0303o Dsa\u0301 2"], "joaodsa2"
    )
    assert_parses_to(
        spark, text.spelling_key, variants | {"Łuk ﬁn": "łukﬁn", "??": "", None: None}
    )


def test_fingerprints_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a:1", "b"),
        ("a", "1:b"),
        (None, None),
        ("", ""),
    ]
    digests = collect_tuples(
        create_df(spark, "a string, b string", pairs).select(text.fingerprint("a", "b"))
    )
    assert len(set(digests)) == len(pairs)
