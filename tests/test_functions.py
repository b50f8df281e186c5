"""Tests for column expressions against hand-computed values and the Python standard library."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from clipledger.functions import bodies, csv_text, durations, times, urls, values
from tests.comparing import collect_dicts
from tests.rows import SITE


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="string") -> dict:
        input_df = spark.createDataFrame(
            [(value,) for value in inputs], f"value {data_type}"
        ).coalesce(1)
        result_rows = collect_dicts(
            input_df.select(expression(F.col("value")).alias("result"))
        )
        return dict(zip(inputs, [row["result"] for row in result_rows]))

    return evaluate_expression


def test_full_and_clock_duration_parsing(evaluate):
    cases = {
        "PT1H2M3S": (3723, 3723),
        "PT26H": (93600, 93600),
        "P1DT2H3M4S": (93784, 0),
        "P1W": (604800, 0),
        "P1Y2M3DT4S": (259204, 0),
        "PT1M1.5S": (61, 60),
        "PT0.1H": (360, 0),
        "PT0.35M": (21, 0),
        "PT0.5M0.5S": (30, 0),
        "PT0.99999999999999S": (0, 0),
        "PT0.0166666666667M": (1, 0),
        "PT0.3333333333334H": (1200, 0),
        f"PT0.{'3' * 200}H": (1199, 0),
        f"PT0.{'3' * 200}H0.{'0' * 196}12S": (1200, 0),
        "PT5Sjunk": (0, 5),
        "PT5S\n": (0, 5),
        "PT3S2M": (0, 3),
        **dict.fromkeys(
            ["P0D", "PT", "pt5m", " PT5S", "PT５S", f"PT{'9' * 30}H", "", None], (0, 0)
        ),
    }
    assert evaluate(durations.full_seconds, cases) == {
        text: full for text, (full, _) in cases.items()
    }
    assert evaluate(durations.clock_seconds, cases) == {
        text: clock for text, (_, clock) in cases.items()
    }


def test_duration_labels_select_unit_before_rounding_half_to_even(evaluate):
    cases = {
        None: None,
        -1.0: "-1000.00 milliseconds",
        0.0: "0.00 milliseconds",
        0.5: "500.00 milliseconds",
        1.0: "1.00 seconds",
        59.999: "60.00 seconds",
        60.0: "1.00 minutes",
        3600.0: "1.00 hours",
        3618.0: "1.00 hours",
        4050.0: "1.12 hours",
        44_444_444.0: "12345.68 hours",
    }
    assert evaluate(durations.duration_label, cases, "double") == cases


def test_duration_labels_match_python_rounding_near_ties(evaluate):
    seconds = [float(value) for value in range(3618, 200_000, 36)]
    expected = {value: f"{value / 3600:.2f} hours" for value in seconds}
    assert evaluate(durations.duration_label, seconds, "double") == expected


def test_integer_parsing_requires_plain_digits_within_int64_range(evaluate):
    valid_cases = {"12": 12, "-3": -3, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys(
        [str(2**63), "12.00", "1,204", "1.2E+07", " 5", "5\n", "", None]
    )
    assert evaluate(values.parse_integer, [*valid_cases, *invalid_cases, "12.0"]) == {
        **valid_cases,
        **invalid_cases,
        "12.0": None,
    }
    assert evaluate(csv_text.cell_integer, [*valid_cases, *invalid_cases, "12.0"]) == {
        **valid_cases,
        **invalid_cases,
        "12.0": 12,
    }


def test_timestamps_parse_as_utc_regardless_of_session_timezone(evaluate):
    morning = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    midnight = datetime(2024, 5, 6, tzinfo=UTC)
    cases = {
        "2024-05-06T07:08:09Z": (morning, morning, date(2024, 5, 6)),
        "2024-05-05T23:08:09-08:00": (morning, morning, date(2024, 5, 5)),
        "2024-05-06T07:08:09": (None, morning, date(2024, 5, 6)),
        "2024-05-06 07:08:09": (None, morning, None),
        "2024-05-06": (None, midnight, date(2024, 5, 6)),
        **dict.fromkeys(
            ["2024-02-30T00:00:00Z", "05/06/2024", "2024", "", None], (None, None, None)
        ),
    }
    for index, parse in enumerate(
        [times.parse_instant, times.parse_utc_time, times.parse_leading_date]
    ):
        assert evaluate(parse, cases) == {
            text: expected[index] for text, expected in cases.items()
        }


def test_timestamps_format_as_utc_across_session_dst_transitions(evaluate):
    cases = {
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00Z",
        "2024-11-03T04:45:00.999Z": "2024-11-03T04:45:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
        None: None,
    }
    assert (
        evaluate(
            lambda text: times.format_utc_timestamp(times.parse_instant(text)), cases
        )
        == cases
    )


URL_RULES = [
    urls.source_by_pattern,
    urls.source_by_marker,
    urls.source_by_host,
    urls.canonical_source,
]
URL_CASES = {
    f"{SITE}/watch?v=a_1&t=5": ["video a_1", "video a_1", "video a_1", "video a_1"],
    f"{SITE}/watch?t=5&v=a_1": [None, None, "video a_1", "video a_1"],
    f"{SITE}/watch?v=a_1&list=PL1": [
        "video a_1",
        "video a_1",
        "video a_1",
        "video a_1",
    ],
    f"{SITE}/watch?v=": [None, "video ", None, None],
    "https://rl.example/a_1?si=x": [None, "video a_1", "video a_1?si=x", "video a_1"],
    f"{SITE}/shorts/a_1?si=x": [None, "video a_1", None, "video a_1"],
    f"{SITE}/v/a_1": ["video a_1", None, None, "video a_1"],
    f"{SITE}/playlist?list=PL1&si=x": [
        "playlist PL1",
        "playlist PL1&si=x",
        "playlist PL1",
        "playlist PL1",
    ],
    f"{SITE}/channel/UC1/videos": [
        "channel UC1",
        "channel UC1/videos",
        "channel UC1/videos",
        "channel UC1",
    ],
    f" {SITE}/channel/UC1 ": [
        "channel UC1 ",
        "channel UC1 ",
        "channel UC1 ",
        "channel UC1",
    ],
    f"{SITE}/@name/videos": [
        "handle name",
        "handle name/videos",
        "channel name/videos",
        "handle name",
    ],
    "user@example.com": ["handle example.com", "handle example.com", None, None],
    f"{SITE}/WATCH?V=a_1": [None, None, None, None],
    "": [None, None, None, None],
}


def _format_source(source):
    return F.concat(source["kind"], F.lit(" "), source["identifier"])


@pytest.mark.parametrize("rules", URL_RULES)
def test_url_rules(evaluate, rules):
    expected = {
        url: sources[URL_RULES.index(rules)] for url, sources in URL_CASES.items()
    }
    assert evaluate(lambda url: _format_source(rules(url)), URL_CASES) == expected


@pytest.mark.parametrize("rules", URL_RULES[1:])
def test_url_rules_use_custom_site(evaluate, rules):
    site = urls.Site("clips.test", "c.test")
    cases = {
        "https://c.test/a": "video a",
        "https://clips.test/watch?v=b": "video b",
        "https://rl.example/c": None,
    }
    assert evaluate(lambda url: _format_source(rules(url, site)), cases) == cases


def _parse_ids_with_python(body: str | None) -> list | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    items = parsed["items"] if isinstance(parsed.get("items"), list) else []
    return [entry.get("id") if isinstance(entry, dict) else None for entry in items]


def test_body_parsing_matches_python_json_parser(evaluate):
    # Synthetic data: one valid body, plus every truncation and single-character deletion of it.
    valid_body = '{"items": [{"id": "a\\u00e9"}, null, {"id": "b", "x": [1.5, true]}], "nextPageToken": "t"}'
    texts = [valid_body[:end] for end in range(len(valid_body) + 1)]
    texts += [
        valid_body[:index] + valid_body[index + 1 :] for index in range(len(valid_body))
    ]
    texts += [
        valid_body + "}",
        valid_body + " x",
        valid_body * 2,
        f"[{valid_body}]",
        f" {valid_body}\n",
        valid_body.replace('"', "'"),
        None,
        "null",
    ]
    texts += [
        '{"items":[5,"x",[],{"id":"c"}]}',
        '{"items":"none"}',
        '{"items":[oops]}',
        '{"a":NaN}',
        '{"items":[],}',
    ]
    texts += [
        valid_body + suffix
        for suffix in (',"x":1', ',"closed":true}', ",{}", '],"x":[{}', "]}", ",")
    ] + ['{"a":[{}']

    expected = {text: _parse_ids_with_python(text) for text in texts}
    assert (
        evaluate(
            lambda body: bodies.parse_body_items(body, "id STRING")["id"], expected
        )
        == expected
    )
    assert evaluate(bodies.is_json_object, expected) == {
        text: ids is not None for text, ids in expected.items()
    }


def test_bracketed_lists_round_trip_python_repr(evaluate):
    rng = random.Random(0)
    lists = [
        [
            "".join(rng.choices("ab,'\" \\[]é", k=rng.randrange(6)))
            for _ in range(rng.randrange(4))
        ]
        for _ in range(300)
    ]
    parse_cases = {repr(terms): terms for terms in lists}
    parse_cases |= {r"['a\nb']": [r"a\nb"]} | dict.fromkeys(
        ["['a'", "['a','b']", "['a', ]", "[a]", " []", "a, b", None]
    )
    assert evaluate(csv_text.bracketed_list, parse_cases) == parse_cases

    format_cases = {json.dumps([None, *terms]): repr(terms) for terms in lists} | {
        None: "[]"
    }
    assert (
        evaluate(
            lambda text: csv_text.bracketed_text(F.from_json(text, "ARRAY<STRING>")),
            format_cases,
        )
        == format_cases
    )
