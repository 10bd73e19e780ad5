from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import DecimalType, ShortType

from swapmeet.functions import dates, parsing
from swapmeet.functions.numbers import exact_mean, percent, safe_divide
from swapmeet.functions.text import with_bigrams, words
from tests.support import collect_as_text, parse_timestamp, collect_rows


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each string and return a dict mapping inputs to results."""
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(collect_rows(df.select("text", column_fn(col("text")))))


def time(text):
    return lit(text).cast("timestamp_ntz")


def test_safe_divide_rounds_half_away_from_zero(spark):
    cases = [(1, 200), (-1, 200), (1, -200), (1, 201), (-1, 201), (2, 3), (1, 0)]
    result = spark.range(1).select(*[safe_divide(lit(a), lit(b)) for a, b in cases])
    assert collect_as_text(result) == ["0.01,-0.01,-0.01,0.00,0.00,0.67,"]


def test_exact_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(20_001).select(
        ((col("id") % 2) * Decimal("0.01")).alias("amount")
    )
    assert collect_as_text(amounts_df.agg(exact_mean("amount"))) == ["0.00"]


def test_percent_of_large_total_avoids_double_rounding(spark):
    amount = lit(Decimal("4999999999999.99"))
    total = lit(Decimal("100000000000000000.00"))
    assert collect_as_text(spark.range(1).select(percent(amount, total))) == ["0.00"]


def test_parse_number_rounds_to_scale_and_rejects_invalid_input(spark):
    expected = {"4.85": "4.9", "-4.85": "-4.9", " 8. ": "8.0", "+.5": "0.5"}
    expected["9.94" + "9" * 60] = "9.9"
    invalid = ["9.95", "1e0", "4,5", "", ".", "4\n", "\t4", "٤"]
    parsed = apply_to_texts(
        spark,
        lambda text: parsing.parse_number(text, DecimalType(2, 1)),
        [*expected, *invalid],
    )
    assert parsed == {
        **dict.fromkeys(invalid),
        **{k: Decimal(v) for k, v in expected.items()},
    }


def test_parse_number_rounds_to_integer_before_range_check(spark):
    expected = {"4.5": 5, "-0.5": -1, "32767.4": 32767, "32767.5": None}
    assert (
        apply_to_texts(
            spark, lambda text: parsing.parse_number(text, ShortType()), expected
        )
        == expected
    )


def test_invalid_or_incomplete_timestamps_parse_to_null(spark):
    valid = ["2024-02-29", "0001-01-01T23:59:59.999999", "1582-10-10 00:00:00.5"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01Z",
    ]
    parsed = apply_to_texts(spark, parsing.read_time, valid + invalid)
    assert parsed == {
        **dict.fromkeys(invalid),
        **{text: parse_timestamp(text) for text in valid},
    }


def test_trims_only_trailing_spaces_beyond_max_length(spark):
    expected = {
        "ab   ": "ab ",
        "🙂🙂🙂 ": "🙂🙂🙂",
        "abc\t": "abc\t",
        " abc": " abc",
        "a ": "a ",
    }
    assert (
        apply_to_texts(
            spark, lambda text: parsing.trim_excess_padding(text, 3), expected
        )
        == expected
    )


def test_date_arithmetic_ignores_dst_in_session_time_zone(spark):
    dst_gap_time = time("2024-03-10 00:30:00")
    result = spark.range(1).select(
        dates.truncate_to_hour(dst_gap_time),
        dates.seconds_between(dst_gap_time, time("2024-03-10 02:30:00.9")),
        dates.fractional_days_between(time("2024-03-09 12:30:00"), dst_gap_time),
        dates.format_month(dates.month_index(time("0999-12-31 23:59:59.999999"))),
        dates.days_since(dst_gap_time, date(2024, 3, 9)),
    )
    assert collect_as_text(result) == ["2024-03-10,7200,0.5,0999-12,-1"]


def test_extracts_words_and_bigrams_from_unicode_text(spark):
    expected = {
        "Très DÉÇU, увы!": ["très", "déçu", "увы", "très déçu", "déçu увы"],
        "🙂": [],
    }
    assert (
        apply_to_texts(spark, lambda text: with_bigrams(words(text)), expected)
        == expected
    )
