"""Unit tests for column functions. The malformed JSON and timestamps are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import TIER_FIELD
from ticketloom import ReportConfig
from ticketloom.functions import clock, formatting, ticket_fields
from ticketloom.functions.custom_fields import custom_field_pairs, custom_field_value


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    actual = evaluate(spark, column_fn, expected, data_type)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_satisfaction_score_requires_json_object_with_string_value(spark):
    invalid = [
        '"good"',
        "{}",
        "null",
        None,
        '{"score":5}',
        '[{"score":"bad"}]',
        '{"score":"go',
    ]
    invalid += ['{"score":"good"}x', '{"Score":"good"}', '{"a":{"score":"good"}}']
    valid = {
        '{"score":"good"}': "good",
        '{"score":""}': "",
        ' {"score" : "b\\u0061d"}\n': "bad",
        '{"score":"good","score":"bad"}': "bad",
        '{"score": "good", "score": "bad"}': "bad",
    }
    invalid += ['{"score":"good","score":null}']
    assert_maps(spark, ticket_fields.satisfaction_score, valid | dict.fromkeys(invalid))


def test_business_minutes_requires_json_object_with_numeric_value(spark):
    invalid = [
        "90",
        '{"business":null}',
        '{"business":"5"}',
        '{"business":true}',
        "",
        None,
    ]
    invalid += [
        '{"business":05}',
        '{"business":5,}',
        '{"business":NaN}',
        '{"business":"NaN"}',
    ]
    invalid += ['{"business":5,"business":"x"}']
    valid = {
        '{"a":9,"business":5}': 5.0,
        '{"business":-1.5}': -1.5,
        '{"business":1e2}': 100,
    }
    assert_maps(spark, ticket_fields.business_minutes, valid | dict.fromkeys(invalid))


def test_custom_field_value_uses_first_matching_numeric_id(spark):
    tier = {"id": TIER_FIELD, "value": "teams"}
    cases = [
        ([{"id": 1, "value": "x"}, tier], "teams"),
        (tier, "teams"),
        ([7, "j", None, [tier | {"value": "nested"}], tier], "teams"),
        ([tier | {"id": str(TIER_FIELD), "value": "quoted"}, tier], "teams"),
        ([tier | {"id": float(TIER_FIELD)}], "teams"),
        ([{"value": "teams", "id": TIER_FIELD}], "teams"),
        ([tier, tier | {"value": "pro"}], "teams"),
        ([tier | {"value": None}, tier], None),
        ([tier | {"value": 7}], None),
        ([], None),
        ("junk", None),
    ]
    expected = {
        json.dumps(fields, separators=separators): value
        for fields, value in cases
        for separators in ((",", ":"), (", ", ": "))
    }
    assert_maps(spark, lambda col: custom_field_value(col, TIER_FIELD), expected)


JSON_VALUES = st.recursive(
    st.sampled_from(
        [None, True, 0, -7, 1.5, TIER_FIELD, "", "good", 'a"b', "\\", "}", "é,]"]
    ),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(
        st.sampled_from(["id", "value", "score", "business", "a b"]), inner
    )
    | st.fixed_dictionaries({"id": st.sampled_from([1, TIER_FIELD]), "value": inner}),
    max_leaves=8,
)
JSON_TEXTS = st.builds(
    lambda value, span: json.dumps(value, separators=(",", ":"), ensure_ascii=False)[
        span
    ],
    JSON_VALUES,
    st.sampled_from([slice(None)] * 6 + [slice(-1), slice(1, None)]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_TEXTS, min_size=60, max_size=60))
def test_json_extraction_matches_stdlib_parser(spark, texts):
    def get_field(value, name, *types):
        field = value.get(name) if isinstance(value, dict) else None
        return field if type(field) in types else None

    def parse(text):
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        items = doc if isinstance(doc, list) else [doc]
        tiers = (
            get_field(e, "value", str)
            for e in items
            if get_field(e, "id", int) == TIER_FIELD
        )
        return (
            get_field(doc, "score", str),
            get_field(doc, "business", int, float),
            next(tiers, None),
        )

    def extract_fields(col):
        tier = custom_field_value(col, TIER_FIELD)
        return F.struct(
            ticket_fields.satisfaction_score(col),
            ticket_fields.business_minutes(col),
            tier,
        )

    assert [tuple(row) for row in evaluate(spark, extract_fields, texts)] == list(
        map(parse, texts)
    )


def test_parse_wall_clock_ignores_utc_offset(spark):
    ten_am = datetime(2024, 1, 1, 10)
    valid = {
        "2024-01-01T10:00:00+02:00": ten_am,
        "2024-01-01T10:00:00-0800": ten_am,
        "2024-01-01 10:00": ten_am,
        "2024-01-01T10:00:00.250Z": ten_am + timedelta(milliseconds=250),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "",
        None,
        "unknown",
        "2024",
        "now",
        "2024-13-40T25:61:00Z",
        "2024-02-30T10:00:00Z",
    ]
    assert_maps(spark, clock.parse_wall_clock, valid | dict.fromkeys(invalid))


def test_parse_wall_clock_strict_mode_raises_only_on_malformed_input(spark):
    def parse(col):
        return clock.parse_wall_clock(col, strict=True)

    assert evaluate(spark, parse, ["", None, "2024-01-01"]) == [
        None,
        None,
        datetime(2024, 1, 1),
    ]
    with pytest.raises(PySparkException, match="unreadable timestamp: soon"):
        evaluate(spark, parse, ["soon"])


def test_parse_utc_applies_offset(spark):
    expected = {
        "2024-01-01T10:00:00Z": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00+05:30": datetime(2024, 1, 1, 4, 30),
        "2024-01-01T10:00:00+99:00": None,
        "later": None,
    }
    assert_maps(spark, clock.parse_utc, expected)


def test_calendar_helpers_ignore_session_time_zone(spark):
    new_york_dst_gap = [datetime(2024, 3, 10, 2, 30)]
    hours = evaluate(spark, clock.hour_start, new_york_dst_gap, "timestamp_ntz")
    weeks = evaluate(spark, clock.week_start, new_york_dst_gap, "timestamp_ntz")
    assert (hours, weeks) == ([datetime(2024, 3, 10, 2)], [date(2024, 3, 4)])


def test_business_time_excludes_nights_and_weekends(spark):
    friday_afternoon = clock.instant(datetime(2024, 1, 5, 16))
    expected_hours = {
        "05 16:30": 0.5,
        "07 12:00": 1,
        "08 09:00": 1,
        "08 23:00": 9,
        "19 16:00": 80,
    }
    assert_maps(
        spark,
        lambda end: clock.business_seconds_between(friday_afternoon, end) / 3600,
        {
            datetime.fromisoformat(f"2024-01-{end}"): hours
            for end, hours in expected_hours.items()
        },
        "timestamp_ntz",
    )


def test_number_formatting_matches_python_float_rounding(spark):
    values = [0.125, 2.675, 0.025, 0.005, 1234.5, -0.001]
    values += [
        count / total * 100 for total in range(1, 161) for count in range(total + 1)
    ]
    values += [minutes / 20 / 60 for minutes in range(5000)]
    formatted = evaluate(spark, formatting.format_hours, values, "double")
    assert formatted == [f"{value:.2f}" for value in values]
    assert_maps(
        spark,
        formatting.format_percentage,
        {3.125: "3.12%", None: "Not Rated"},
        "double",
    )
    assert_maps(spark, formatting.format_hours, {None: "Not Rated"}, "double")


def test_html_is_escaped_exactly_once(spark):
    assert_maps(
        spark, formatting.escape_html, {"A & <B> &lt;": "A &amp; &lt;B&gt; &amp;lt;"}
    )


def test_assignee_group_matches_bot_name_exactly(spark):
    non_bot_cases = dict.fromkeys(["bot", "Bot ", "", None], "Support Team")
    assert_maps(spark, ticket_fields.assignee_group, {"Bot": "Bot"} | non_bot_cases)


def test_report_config_rejects_empty_period():
    with pytest.raises(ValueError, match="at least one day"):
        ReportConfig(days=0)


def test_custom_field_values_preserve_source_representation(spark):
    cases = {
        "12345678901234567890.123456789": "12345678901234567890.123456789",
        "12500000.5": "12500000.5",
        '["😀"]': '["😀"]',
        '[ "😀" , " a, ]\\"b " ]': '["😀"," a, ]\\"b "]',
        '{"z": 1e3, "value": {"a": [null]}}': '{"z":1e3,"value":{"a":[null]}}',
        '" \\u00e9 "': " é ",
        '"null"': "null",
        " null ": None,
    }
    templates = (
        '[{"id":1,"value":%s}]',
        '{"value": %s, "id": 1}',
        '[7, {"id":2}, {"value":%s}]',
    )
    expected = {
        template % text: value
        for template in templates
        for text, value in cases.items()
    }

    def get_last_value(fields):
        return F.element_at(custom_field_pairs(fields), -1)["field_value"]

    assert_maps(spark, get_last_value, expected)
