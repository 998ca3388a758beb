"""A small edge-case dataset covering nulls, duplicates, ties, skewed keys and boundary values.

All data is synthetic, including the deliberately malformed payloads and IDs.
"""

import random

from tests.support import utc_datetime, encode_payload
from tieweave.functions.time import DAY_MS, HOUR_MS, MAX_BIGINT, MINUTE_MS
from tieweave.jobs.common import (
    HISTORY_END_MS,
    OVERLAP_START_MS,
    RETENTION_START_MS,
    TRAINING_END_MS,
)

HUB = 7929
USERS = [HUB, 0, -1, 2**32 + 5, MAX_BIGINT, *range(1, 41)]
LANGUAGES = ["en", "en", "EN", " de ", "de", "fr", "", " ", None]

BAD_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"{}",
    b"null",
    b"\x80\xfe",
    b'[{"user_id_1":1,"user_id_2":2,"timestamp":3}]',
    b'{"user_id_1":1,"user_id_2":2,"times',
    b'{"user_id_1":1,"user_id_2":2,"timestamp":3} and more',
    b'{"user_id_1":"1","user_id_2":2,"timestamp":3}',
    b'{"user_id_1":1,"user_id_2":2.5,"timestamp":3}',
    b'{"user_id_1":1,"user_id_2":9223372036854775808,"timestamp":3}',
    b'{"USER_ID_1":1,"user_id_2":null,"timestamp":3}',
    b'{"user_id_1":4,"user_id_2":5}',
]

EDGE_CASE_IDS = [
    None,
    "",
    " 7",
    "7\n",
    "+7",
    "-1",
    "7.0",
    "x",
    "４２",
    "9" * 30,
    str(2**63),
    "0" * 40 + "7",
    "0",
    "777",
]


def generate_tables():
    rng = random.Random(7)
    edges = _edges(rng)
    return {
        "initial_edges": edges,
        "edge_messages": _generate_messages(rng, edges),
        "stored_connections": _generate_connections(rng),
        "user_features": _generate_features(rng),
        "feature_changes": _generate_feature_changes(rng),
        "lookup_requests": _generate_requests(rng),
        "node_selections": list(enumerate([HUB, 0, 3, 3, None, None, 777, 500, 601])),
        "view_filters": [(filter_id, *row) for filter_id, row in enumerate(_FILTERS)],
    }


_FILTERS = [
    ("node", "lang", ["en", "en", None]),
    ("node", "lang", [" de ", ""]),
    ("node", "lang", []),
    ("node", "display_name", ["é", "name"]),
    ("node", "view_count", ["0", "5", "05"]),
    ("node", "is_partner", ["true"]),
    ("node", "is_mature", ["false"]),
    ("node", "bio", ["plain"]),
    ("node", "kind", ["chat"]),
    ("edge", "kind", ["gift", ""]),
    ("edge", "coins", ["0", "100"]),
    ("edge", "coins", None),
    ("Edge", "kind", ["chat"]),
    (None, None, ["chat"]),
]


def _random_user(rng):
    return HUB if rng.random() < 1 / 3 else rng.choice(USERS)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _edges(rng):
    cutoffs = (HISTORY_END_MS, OVERLAP_START_MS, RETENTION_START_MS, TRAINING_END_MS)
    edge_case_times = [
        None,
        -1,
        0,
        1_743_000_000,
        *(cutoff + delta for cutoff in cutoffs for delta in (-1, 0, 1)),
    ]
    pairs = [(rng.choice(USERS), _random_user(rng)) for _ in range(320)]
    pairs += [
        (None, 1),
        (2, None),
        (None, None),
        (None, 90),
        (91, 91),
        (92, 93),
        (93, 92),
    ]
    pairs += [(user, user + 1) for user in range(100, 106)]
    rows = []
    for pair in pairs:
        event_ms = (
            rng.choice(edge_case_times)
            if rng.random() < 0.25
            else HISTORY_END_MS - rng.randrange(60 * DAY_MS)
        )
        rows.append(
            (
                *pair,
                event_ms,
                rng.choice(["chat", "gift", "GIFT ", "", None]),
                rng.choice([0, 0, 100, None]),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_messages(rng, edges):
    start = HISTORY_END_MS
    events = [
        (
            rng.choice(USERS),
            _random_user(rng),
            start + rng.randrange(-24, 200) * 10 * MINUTE_MS,
        )
        for _ in range(200)
    ]
    events += [
        edge[:3]
        for edge in edges[:150]
        if None not in edge[:3] and edge[2] >= OVERLAP_START_MS - 1
    ]
    events += [(1, 2, -1), (1, 2, 1_743_000_000), (70, 71, start), (71, 70, start)]
    # Session gaps of exactly and just over 30 minutes; replies after 1 ms, 10 minutes, and just past the reply window.
    events += [
        (60, 61 + step % 2, start + step * 30 * MINUTE_MS + (step > 5))
        for step in range(9)
    ]
    for hour, delay in enumerate((1, 10 * MINUTE_MS, 10 * MINUTE_MS + 1)):
        events += [
            (65, 66, start + hour * HOUR_MS - 1),
            (66, 65, start + hour * HOUR_MS - 1 + delay),
        ]
    events += [
        (*rng.sample((67, 68), 2), start + rng.randrange(HOUR_MS)) for _ in range(30)
    ]
    # Senders with receiver counts on either side of the burst threshold and the drawing limit.
    for sender, receiver_count in ((80, 9), (81, 10), (82, 30), (83, 31), (84, 50)):
        events += [
            (sender, 200 + i, start + rng.randrange(MINUTE_MS))
            for i in range(receiver_count)
        ]
    events += [(200 + i, 84, start - rng.randrange(HOUR_MS)) for i in range(0, 50, 3)]

    noncanonical_payload = b' {\n "via": {"user_id_1": 9}, "timestamp": -1, "user_id_2": 2, "user_id_1": 1}\n'
    offsets, rows = [0, 2**20 - 40, 500], []
    for i, value in enumerate(
        _with_duplicates(
            rng,
            [
                *(encode_payload(*edge) for edge in events),
                noncanonical_payload,
                *BAD_PAYLOADS,
            ],
        )
    ):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 9 + [4])
        arrival_time = utc_datetime(
            start - 3 * HOUR_MS + i // 4 * 95_000, rng.randrange(2000)
        )
        rows.append((offsets[partition], partition, arrival_time, None, value))
    return rows


def _generate_connections(rng):
    rows = [
        (
            rng.choice(USERS),
            _random_user(rng),
            rng.choice([1, 1, 2, 9]),
            rng.randrange(8),
        )
        for _ in range(260)
    ]
    rows += [(500, 1000 + i, 1, 9) for i in range(30)] + [
        (1000 + i, 501, 1, 9) for i in range(31)
    ]
    rows += [(user, user + 1, 0, 10) for user in range(600, 606)] + [
        (700, 700, 3, 11)
    ] * 2
    return _with_duplicates(rng, rows)


def _random_feature_values(rng):
    flags = [True, False, None]
    return (
        rng.choice(LANGUAGES),
        rng.choice([0, 5, 5, 70, 2**33, None]),
        *rng.choices(flags, k=2),
    )


def _random_change_time(rng):
    return utc_datetime(
        HISTORY_END_MS + rng.randrange(-2, 5) * 5 * HOUR_MS, rng.choice([0, 0, 0, 1])
    )


def _generate_features(rng):
    rows = []
    for user in [*USERS[:-6], 800, 801]:
        name = rng.choice(["name", "Name ", "é", "é", "", None])
        bio = rng.choice(["plain", 'say "hi",\n\tthen\r  \\ \U0001f3b2', "", None])
        signup_times = (
            utc_datetime(HISTORY_END_MS - weeks * 7 * DAY_MS - weeks % 2)
            for weeks in range(9)
        )
        created_at = rng.choice([None, *signup_times])
        updated_at = rng.choice(
            [None, _random_change_time(rng), _random_change_time(rng)]
        )
        rows.append(
            (
                user,
                name,
                *_random_feature_values(rng),
                bio,
                created_at,
                updated_at,
                rng.choice([True, False, None]),
            )
        )
    return rows


def _generate_feature_changes(rng):
    feature_values = [_random_feature_values(rng) for _ in range(3)]
    rows = [
        (
            change_id,
            _random_user(rng),
            _random_change_time(rng),
            rng.random() < 0.25,
            *rng.choice(feature_values),
        )
        for change_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_requests(rng):
    requested_ids = [
        *EDGE_CASE_IDS,
        "500",
        "501",
        "700",
        *(str(_random_user(rng)) for _ in range(180)),
    ]
    rows = [
        (
            request_id,
            rng.choice([1, 1, 1, 2, 3, 4, None]),
            utc_datetime(HISTORY_END_MS + rng.randrange(40) * 1000),
            raw_id,
        )
        for request_id, raw_id in enumerate(requested_ids)
    ]
    return _with_duplicates(rng, rows)
