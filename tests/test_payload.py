"""Tests for payload field parsing. The malformed payloads are synthetic test data."""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import ROUND_DOWN, Decimal
from random import Random

import pytest

from ludomart.quality.jobs import payload_field_census
from ludomart.sources.event_log import read_log
from ludomart.sources.payload import parse_log
from tests.support import make_event, collect_sorted_tuples, write_data_dir

CASES = [
    ('{"platform":"ios"}', "platform", "ios"),
    ('{"platform":""}', "platform", ""),
    (' {\n"platform" : " iOS " } ', "platform", " iOS "),
    ('{"platform":17}', "platform", "17"),
    ('{"platform":1.50}', "platform", "1.50"),
    ('{"note":"7 \\" 8", "platform": 17.0 }', "platform", "17.0"),
    ('{"heroines":[1e3,-0]}', "heroines", ["1e3", "-0"]),
    ('{"platform":"ios","x":1,"x":2}', "platform", "ios"),
    ('{"platform": "ios","x":1,"x":{"y":1,"y":2}}', "platform", "ios"),
    ('{"platform":"ios","platform":"web"}', "platform", "web"),
    ('{"platform": "ios","platform":"web"}', "platform", "web"),
    ('{"platform":"ios"},{"end_of_the_clients_text":1}] junk', "payload_ok", False),
    ('{"platform":"ios"},42] junk', "payload_ok", False),
    ('{"amount":0.' + "9" * 45 + "}", "amount", Decimal("0.9999")),
    ("{1:2}", "payload_ok", False),
    ('{"platform":true}', "platform", "true"),
    ('{"platform":null}', "platform", None),
    ('{"platform":{"a":1}}', "platform", None),
    ('{"platform":["ios"]}', "platform", None),
    ('{"platform": "[ios]"}', "platform", "[ios]"),
    (r'{"platform":"café\n"}', "platform", "café\n"),
    ('{"Platform":"ios","x_platform":"web","platforms":"tv"}', "platform", None),
    ('{"extra":{"platform":"ios"}}', "platform", None),
    ('{"note":"platform","tags":["platform",":"]}', "platform", None),
    ('{"platform":"ios","country":"U', "platform", None),
    ('{"platform":"ios"} junk', "platform", None),
    ('{"get_request":{"utm_campaign":"a"}}', "utm_campaign", "a"),
    ('{"get_request.utm_campaign":"a","get_request":"b"}', "utm_campaign", None),
    ('{"utm_campaign":"a","get_request":{}}', "utm_campaign", None),
    ('{"ab_tests":{"utm_campaign":"a"}}', "utm_campaign", None),
    ('{"get_request":{"platform":"ios"}}', "platform", None),
    ('{"note":"é😀","country":"日本"}', "country", "日本"),
    ('{"amount":4.99}', "amount", Decimal("4.99")),
    ('{"amount":4.99999}', "amount", Decimal("4.9999")),
    ('{"amount":-4.99999}', "amount", Decimal("-4.9999")),
    ('{"amount":0.999999999999999999999999999}', "amount", Decimal("0.9999")),
    ('{"amount":"7.5"}', "amount", Decimal("7.5")),
    ('{"amount":1.5e2}', "amount", Decimal("150")),
    ('{"amount":"free"}', "amount", None),
    ('{"amount":true}', "amount", None),
    ('{"final_level":"12"}', "final_level", 12),
    ('{"final_level":2147483647}', "final_level", 2147483647),
    ('{"final_level":2147483648}', "final_level", None),
    ('{"final_level":2.5}', "final_level", None),
    ('{"heroines":["a","","a"]}', "heroines", ["a", "", "a"]),
    ('{"heroines":[""]}', "heroines", [""]),
    ('{"heroines":["a,b","]",null,7]}', "heroines", ["a,b", "]", None, "7"]),
    ('{"heroines":[]}', "heroines", []),
    ('{"heroines":"a"}', "heroines", None),
    ('{"round_results":[true,false]}', "round_results", [True, False]),
    ('{"round_results":[true,null]}', "round_results", [True, None]),
    ('{"round_results":[1,0]}', "round_results", None),
    ("{}", "payload_ok", True),
    ('{"a":01}', "payload_ok", False),
    ('{"a":1,}', "payload_ok", False),
    ('{"a":1},{"b":2}', "payload_ok", False),
    ("{'a':1}", "payload_ok", False),
    ("[]", "payload_ok", False),
    ("", "payload_ok", False),
    (None, "payload_ok", False),
]


def parse_with_spark(spark, directory, payloads) -> list[dict]:
    """Parse each payload into typed fields, asserting that the result is the same for every event name."""
    event_names = [
        "registered",
        "tutorial",
        "battle_start",
        "battle_finish",
        "heroine_upgrade",
        "payment_started",
        None,
    ]
    rows = [
        make_event(1, 0, name, event_id=event_id, raw=payload)
        for event_id, payload in enumerate(payloads)
        for name in event_names
    ]
    parsed = (
        parse_log(read_log(spark, write_data_dir(directory, rows)))
        .drop("event_name")
        .distinct()
        .toArrow()
    )
    assert len(parsed) == len(payloads)
    return parsed.sort_by("event_id").to_pylist()


@pytest.fixture(scope="module")
def typed_cases(spark, tmp_path_factory):
    payloads = [payload for payload, _, _ in CASES]
    return dict(
        zip(
            payloads,
            parse_with_spark(spark, tmp_path_factory.mktemp("payloads"), payloads),
        )
    )


@pytest.mark.parametrize(("payload", "column", "expected"), CASES)
def test_field_is_parsed_strictly(typed_cases, payload, column, expected):
    assert typed_cases[payload][column] == expected


def parse_with_python(payload: str) -> dict:
    try:
        document = json.loads(payload, parse_float=str, parse_int=str)
    except ValueError:
        document = None
    fields = document if isinstance(document, dict) else {}

    def scalar_to_string(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return value if isinstance(value, str) else None

    amount_match = re.fullmatch(
        r"-?\d+(\.\d+)?", scalar_to_string(fields.get("amount")) or ""
    )
    level_match = re.fullmatch(
        r"-?\d+", scalar_to_string(fields.get("final_level")) or ""
    )
    request, heroines, round_results = map(
        fields.get, ("get_request", "heroines", "round_results")
    )
    is_boolean_array = isinstance(round_results, list) and all(
        isinstance(result, bool | None) for result in round_results
    )
    return {
        "payload_ok": isinstance(document, dict),
        "utm_campaign": (
            scalar_to_string(request.get("utm_campaign"))
            if isinstance(request, dict)
            else None
        ),
        "item_id": scalar_to_string(fields.get("id")),
        "amount": amount_match
        and Decimal(amount_match[0]).quantize(Decimal("0.0001"), ROUND_DOWN),
        "final_level": level_match and int(level_match[0]),
        "heroines": (
            [scalar_to_string(heroine) for heroine in heroines]
            if isinstance(heroines, list)
            else None
        ),
        "round_results": round_results if is_boolean_array else None,
    }


@pytest.fixture(scope="module")
def damaged_payloads() -> list[str]:
    rng = Random(3)
    members = [
        '"id":"a"',
        '"amount":-4.25',
        '"final_level":31',
        '"heroines":["a","b"]',
        '"round_results":[true,false]',
    ]
    members += ['"get_request":{"x":1,"utm_campaign":"c"}', '"x":[1,"id"]']

    def make_fuzzed_payload() -> str:
        payload = "{" + ",".join(rng.sample(members, rng.randint(1, 3))) + "}"
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *'"{}[]:,.-\\ \t7xé'])
                + payload[pos + rng.randint(0, 1) :]
            )
        return payload

    return sorted({make_fuzzed_payload() for _ in range(20_000)})


def test_spark_parser_matches_python_parser_on_fuzzed_payloads(
    spark, tmp_path, damaged_payloads
):
    for payload, row in zip(
        damaged_payloads,
        parse_with_spark(spark, tmp_path, damaged_payloads),
        strict=True,
    ):
        expected = parse_with_python(payload)
        assert {column: row[column] for column in expected} == expected, payload


def test_field_profile_reports_paths_and_types_of_fuzzed_payloads(
    spark, tmp_path, damaged_payloads
):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }

    def iter_field_types(document: dict, prefix: str = ""):
        for key, value in document.items():
            yield prefix + key, json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_field_types(value, f"{prefix}{key}.")

    counts = Counter()
    for payload in damaged_payloads:
        counts.update(
            iter_field_types(json.loads(payload))
            if parse_with_python(payload)["payload_ok"]
            else [("", "unreadable")]
        )
    profile = payload_field_census(
        spark,
        write_data_dir(
            tmp_path, [make_event(1, raw=text) for text in damaged_payloads]
        ),
    )
    assert collect_sorted_tuples(profile, "path", "json_type", "events") == sorted(
        (*field, count) for field, count in counts.items()
    )


def test_field_profile_handles_deep_nesting_and_duplicate_keys(spark, tmp_path):
    payloads = ['{"a":' * 200 + "1" + "}" * 200, '{"x":1,"x":2}', '{"x": 1,"x":2}']
    profile = payload_field_census(
        spark, write_data_dir(tmp_path, [make_event(1, raw=text) for text in payloads])
    )
    nested_fields = [
        (".".join("a" * depth), "object" if depth < 200 else "number", 1)
        for depth in range(1, 201)
    ]
    assert collect_sorted_tuples(profile, "path", "json_type", "events") == [
        *nested_fields,
        ("x", "number", 2),
    ]


def test_large_values_are_not_truncated(spark, tmp_path):
    fields = {"result": "x" * 500_000, "round_results": [True, False] * 50_000} | {
        f"k{n}": n for n in range(20_000)
    }
    for row in parse_with_spark(
        spark, tmp_path, [json.dumps(fields), json.dumps(fields, separators=(",", ":"))]
    ):
        assert (row["result"], row["round_results"]) == (
            fields["result"],
            fields["round_results"],
        )


def test_fields_are_populated_only_for_applicable_event_types(events_of):
    events = events_of(
        [
            make_event(1, name=name, amount=2, platform="ios")
            for name in ("login", "payment_completed")
        ]
    )
    assert collect_sorted_tuples(events, "event_name", "platform", "amount") == [
        ("login", "ios", None),
        ("payment_completed", "ios", 2),
    ]
