"""A small synthetic event log, backlog and JSON Lines dump consisting mostly of edge cases.

One hot user accounts for a third of the rows. Timestamps cluster around midnight, the window
boundaries and a daylight-saving gap, and gaps between events often fall exactly on a threshold.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import make_event

HOT_USER = 77

_random = Random(20)
_USER_IDS = [*range(1, 34), 0, -5, 2**63 - 1, None]
_START_TIMES = [
    datetime(2026, 1, 31, 23, 30),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 1, 59, 59),
    datetime(2026, 5, 31, 23, 55),
    datetime(2026, 11, 1, 0, 30, 1),
    datetime(2026, 12, 17, 23),
    datetime(2026, 12, 24, 23, 30),
    datetime(2026, 12, 31, 23, 30),
]
_EVENT_GAPS = [
    0,
    0,
    1,
    1,
    20,
    59,
    60,
    299,
    300,
    1741,
    1799,
    1800,
    1800,
    1801,
    1860,
    3600,
]
_ARRIVAL_DELAYS = [0, 0, 0, 1, 60, 61, 3600, 86400, 86401, -1, -3600, -3601]
_VERSIONS = ["0.31.0"] * 12 + [
    "0.30.3",
    "0.4.0",
    "0.31.0 ",
    "0.30.10",
    "0.100.0",
    "dashboards_test",
    "",
    None,
]
_EVENT_SEQUENCE = (
    "registered login tutorial tutorial battle_start battle_finish heroine_upgrade battle_start battle_finish "
    "scene_unlock new_photo payment_started payment_completed battle_start battle_finish new_video battlepass_gain"
).split()
_EDGE_CASE_EVENT_NAMES = ["Login", "", "shop_open", None]
_INVALID_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "17",
    '"text"',
    '{"platform":"ios"',
    '{"platform":"ios"} junk',
    "{'platform':'ios'}",
]
_HEROINES = ["ash", "Ash", "bo", "dúne", "ey,e", "fir", ""]


def _generate_payload(event_name: str | None) -> str | None:
    pick = _random.choice
    if _random.random() < 0.05:
        return pick(_INVALID_PAYLOADS)
    campaign = pick(["spring", "spring", "Spring", 'it\'s, "q"', "весна", "", None, 17])
    event_fields = {
        "registered": {
            "get_request": {"utm_campaign": campaign},
            "ab_tests": {"no_jokers": pick(["on", "off", True])},
        },
        "tutorial": {
            "step": pick(
                [
                    "t_001_a",
                    "t_002_b",
                    "a_010_b_02_c",
                    "_3_4_",
                    "x\n_07_y",
                    "t_9999999999_x",
                    "no",
                ]
            )
        },
        "battle_start": {
            "heroines": pick(
                [_random.choices([*_HEROINES, None], k=pick([0, 1, 2, 3, 9]))] * 6
                + ["bo"]
            )
        },
        "battle_finish": {
            "result": pick(["win", "win", "lose", "lose", "Win", "", None]),
            "round_results": _random.choices(
                [True] * 9 + [False] * 9 + [None], k=pick([0, 3, 19, 25])
            ),
        },
        "heroine_upgrade": {
            "id": pick([*_HEROINES, None, 5]),
            "final_level": pick([2, 3, 4, "5", -1, "max", None]),
        },
    }.get(
        event_name,
        {
            "amount": pick(
                [0.99, 4.99, 20, -1.99, 2.999999, -0.00019, "9.99", "free", None]
            )
        },
    )
    common_fields = {
        "platform": pick(["ios", "ios", "web", "", None]),
        "country": pick(["US", "US", "us", "DE ", ""]),
    }
    separators = pick([(",", ":")] * 4 + [(", ", ": ")])
    return json.dumps(
        pick(
            [common_fields | event_fields, event_fields | common_fields, event_fields]
        ),
        separators=separators,
        ensure_ascii=pick([True, False]),
    )


def _generate_visit() -> list[dict]:
    user_id = HOT_USER if _random.random() < 1 / 3 else _random.choice(_USER_IDS)
    timestamp = _random.choice(_START_TIMES) + timedelta(
        days=_random.choice([0, 0, 0, 1, 3, 7, 14, 30])
    )
    rows = []
    for default_name in _EVENT_SEQUENCE[
        _random.choice([0, 0, 1, 4]) : _random.randint(2, 22)
    ]:
        event_name = (
            default_name
            if _random.random() < 0.85
            else _random.choice(_EVENT_SEQUENCE + _EDGE_CASE_EVENT_NAMES * 2)
        )
        timestamp += timedelta(seconds=_random.choice(_EVENT_GAPS))
        received_at = timestamp + timedelta(seconds=_random.choice(_ARRIVAL_DELAYS))
        event_time = (
            timestamp
            if _random.random() < 0.98
            else _random.choice([None, datetime(1970, 1, 1)])
        )
        rows.append(
            make_event(
                user_id,
                event_time,
                event_name,
                _random.choice(_VERSIONS),
                received=received_at,
                raw=_generate_payload(event_name),
            )
        )
    return rows


def _rows(visits: int, first_id: int) -> list[dict]:
    rows = [row for _ in range(visits) for row in _generate_visit()]
    rows += _random.sample(rows, len(rows) // 20)
    _random.shuffle(rows)
    rows_with_ids = [
        row | {"event_id": event_id} for event_id, row in enumerate(rows, first_id)
    ]
    return rows_with_ids + _random.choices(rows_with_ids, k=len(rows) // 10)


def _generate_line(row: dict) -> str | None:
    fields = {
        name: row[name] for name in ("event_id", "user_id", "event_name", "app_version")
    }
    fields |= {
        "event_time": str(row["event_time"]),
        "parameters": _random.choice([{"platform": "web"}, {}, 3, None]),
    }
    invalid_overrides = [
        {"event_id": "7"},
        {"user_id": 2**63},
        {"user_id": 1.5},
        {"event_time": "2026-02-30 10:00:00"},
    ]
    text = json.dumps(fields | _random.choice([{}] * 12 + invalid_overrides))
    return _random.choice(
        [text] * 15 + [f"  {text} ", text[:-3], f"{text}x", f"[{text}]", "", None]
    )


LOG = _rows(visits=260, first_id=1)
BACKLOG = [
    *_rows(visits=25, first_id=100_000),
    *(row | {"received_at": datetime(2027, 1, 5)} for row in _random.sample(LOG, 30)),
    make_event(
        500, "2026-12-21 10:00:00", "registered", event_id=200_000, platform="tv"
    ),
]
LINES = [_generate_line(row) for row in LOG[:400]]
ERASED_USER_IDS = [3, 3, 11, 20, -5, None, 404]
