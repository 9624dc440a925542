"""Tests for exact arithmetic, strict parsing and text tokenization."""

import json
import random
import statistics
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json

from tests.support import collect_by_key, collect_single_row, collect_records
from wardlens.functions import dates, exact, strict_json, text
from wardlens.sources.literals import from_rows


def apply_to_values(spark, function, values, data_type="string"):
    df = from_rows(spark, [(value,) for value in values], f"value {data_type}")
    return collect_by_key(
        df.withColumn("result", function(col("value"))), "value", "result"
    )


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    divisors = [2, 8, 20, 200, 2000, 20_000, 160_000, -200, 3, 7, 999_983]
    pairs = [(rng.randint(-(10**9), 10**9), rng.choice(divisors)) for _ in range(2000)]
    df = from_rows(spark, [*pairs, (201, 200), (-201, 200)], "n long, d long")

    for row in collect_records(
        df.withColumn("ratio", exact.rounded_ratio("n", "d", places))
    ):
        expected = (Decimal(row["n"]) / row["d"]).quantize(
            Decimal(10) ** -places, ROUND_HALF_UP
        )
        assert row["ratio"] == float(expected), row


def test_handles_division_by_zero_and_negative_zero(spark):
    result = from_rows(spark, [(-1, 0, 1000)], "n long, zero long, big long").select(
        exact.rounded_ratio("n", "zero", 1).alias("undefined"),
        exact.divide_or_zero("n", "zero").alias("rate"),
        exact.rounded_ratio("n", "big", 1).cast("string").alias("unsigned"),
    )
    assert collect_single_row(result) == {
        "undefined": None,
        "rate": 0.0,
        "unsigned": "0.0",
    }


def test_money_sum_is_exact(spark):
    amounts_df = from_rows(
        spark, [(0.1,)] * 1000 + [(1e12,), (-1e12,), (None,)], "amount double"
    )
    assert collect_single_row(
        amounts_df.agg(exact.money_sum("amount").alias("total"))
    ) == {"total": 100.0}


@pytest.mark.parametrize("values", [(100.0, 3.4e38), (6e16, 6e16), (-1e30, 0.01)])
def test_huge_amounts_are_summed_without_overflow(spark, values):
    amounts_df = from_rows(
        spark, [(value,) for value in (*values, float("nan"))], "amount double"
    )
    percent_expr = exact.percent(F.sum(exact.to_cents("amount")), lit(100))
    total, percentage = amounts_df.agg(exact.money_sum("amount"), percent_expr).first()
    assert (total, percentage) == pytest.approx((sum(values), 100 * sum(values)))


def test_rounded_stddev_rounds_half_up(spark):
    groups = {
        "tie": [1] * 15 + [2],
        "equal": [4, 4],
        "single": [3],
        "wide": [1, 9, 30, 67],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    grouped = from_rows(spark, rows, "name string, days int").groupBy("name")
    assert collect_by_key(
        grouped.agg(exact.rounded_stddev("days", 1).alias("sd")), "name", "sd"
    ) == {
        "tie": 0.3,
        "equal": 0.0,
        "single": None,
        "wide": round(statistics.stdev(groups["wide"]), 1),
    }


def test_strict_date_parses_only_valid_iso_dates(spark):
    malformed = [
        "2025-02-30",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 10:00:00",
        "03/07/2024",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    parsed = apply_to_values(spark, dates.strict_date, ["2024-02-29", *malformed])
    assert parsed == {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(malformed)}


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = "2024-03-10 02:30:00"
    malformed = ["2024-03-10 24:00:00", "2024-03-10 02:30", "2024-03-10T02:30:00"]
    parsed = apply_to_values(
        spark, dates.strict_timestamp, [dst_gap_timestamp, *malformed]
    )
    assert parsed == {
        dst_gap_timestamp: datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(malformed),
    }

    utc_dates = apply_to_values(
        spark, lambda t: dates.utc_date(dates.strict_timestamp(t)), list(parsed)[:1]
    )
    assert utc_dates == {dst_gap_timestamp: date(2024, 3, 10)}


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    assert apply_to_values(
        spark, text.words, ["Beled-É 2µg, SpO2_low (通訳)", "--", None]
    ) == {
        "Beled-É 2µg, SpO2_low (通訳)": ["beled", "é", "2µg", "spo2", "low", "通訳"],
        "--": [],
        None: None,
    }


def test_sentences_split_on_newlines_and_punctuation_before_whitespace(spark):
    note = "  Temp 98.6F.Stable! Eats well?\tYes\r\n\n \nDr. Who "
    assert apply_to_values(spark, text.sentences, [note]) == {
        note: ["Temp 98.6F.Stable!", "Eats well?", "Yes", "Dr.", "Who"]
    }


def test_strip_handles_very_long_internal_whitespace(spark):
    expected = "a" + " " * 500_000 + "b"
    assert list(
        apply_to_values(spark, text.strip, [f"\t\n {expected} \r\n"]).values()
    ) == [expected]


def test_with_json_requires_exactly_one_valid_value(spark):
    valid = ['{"a": 1}', ' [1, {"b": null}]\n', '"text"', "5"]
    invalid = [
        '{"a": 1} thanks',
        '{"a": 1} {"a": 2}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        '{"a": 1}, 2] and more',
        '{"a": [1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        '{"a": 1}]}',
        '{"a": 1}],"x":[1',
        '{"a": 1}],"closed":true} junk',
        '1],"values":[{"a": 1}',
        '{"a": 1},"closed":true} junk',
        "",
        None,
    ]
    df = from_rows(spark, [(body,) for body in valid + invalid], "body string")
    parsed_df = strict_json.with_json(df, "value", col("body"), "variant")
    actual = collect_by_key(
        parsed_df.withColumn("value", to_json("value")), "body", "value"
    )
    assert [json.loads(actual[body]) for body in valid] == [
        json.loads(body) for body in valid
    ]
    assert [actual[body] for body in invalid] == [None] * len(invalid)


def test_fuzzed_json_validity_matches_python_parser(spark):
    # Generate synthetic replies by randomly mutating a valid JSON object.
    rng = random.Random(11)
    valid_json = (
        '{"names": ["a", "b\\n"], "n": 12, "other": {"x": [1, null]}, "text": "c"}'
    )
    bodies = set()
    for _ in range(5000):
        position = rng.randrange(len(valid_json))
        random_chars = rng.choices("{}[],:\"\\\n'1e- ", k=2)
        inserted = "".join(random_chars[: rng.randint(0, 2)])
        bodies.add(
            valid_json[:position]
            + inserted
            + valid_json[position + rng.randint(0, 6) :]
        )

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    df = from_rows(spark, [(body,) for body in bodies], "body string")
    schema = "struct<names: array<string>, n: int, text: string>"
    parsed = collect_by_key(
        strict_json.with_json(df, "value", col("body"), schema), "body", "value"
    )
    assert {body for body in bodies if parsed[body]} == set(
        filter(is_json_object, bodies)
    )


def test_sentences_handles_very_long_sentence(spark):
    long_sentence = "word " * 200_000 + "end"
    assert list(apply_to_values(spark, text.sentences, [long_sentence]).values()) == [
        [long_sentence]
    ]
