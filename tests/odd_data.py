"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from decimal import Decimal

from seclog.schemas import THREAT_LABELS
from tests.helpers import at

SECONDS_PER_DAY = 86_400

COLUMN_VALUES = {
    "index_name": ["web", "Web", "", None],
    "sourcetype": ["http", "http", "HTTP ", "idp", "", None],
    "host": ["a", "A", "b", " b", "École", "ÉCOLE", "unlisted", "", None],
    "source": ["/var/log/a", "\t", None],
    "event": [
        "Wrong passphrase for user=ann from 10.0.0.1",
        "PASSPHRASE was WRONG, wrongly",
        "Kennwort UNGÜLTIG",
        "Upstream 10.0.0.2 answered in 5 ms",
        "upstream-closed; the rootkey",
        "Root  key\tmade\nby user= user=bo k=v=w 9x=1 é=1 _a=1 k= k=v k=v",
        '[2025-03-09 02:05:00.000] 1234.5.6.7.8 100% $1 \\ "quoted"',
        "Session closed, charge held for review",
        "refund for worker\x0bqueue full now",
        "📦 sent",
        "�sent",
        "long " + "x" * 25_000 + " root key",
        " \t ",
        "",
        None,
    ],
    "src_ip": [
        *["10.0.0.1"] * 8,
        *[
            "10.0.0.2",
            "10.0.1.255",
            "255.255.255.255",
            "0.0.0.0",
            "10.0.0.1:8080",
            "10.0.0.1:",
        ],
        *[
            "010.0.0.1",
            "10.0.0.256",
            " 10.0.0.1",
            "10.0.0.1\n",
            "2001:DB8::1",
            "a:b",
            "::",
        ],
        *["ann", "📦", "�", "", None],
    ],
    "user_name": ["ann", "ann", "ann", "Ann ", "bo", "ip:x", "10.0.0.1", "", None],
    "action": [
        "sign_in",
        "sign_in",
        "sign_in",
        "role_change",
        "Sign_In",
        "second_factor",
        None,
    ],
    "http_status": [200, 200, 401, 401, 401, 403, 429, 0, None],
    "uri": ["/a", "/a?x=1?y", "?only", "/B", "/../etc", "", None],
    "bytes_out": [0, 7, 10, 12, -5, 9_999_999_999, None],
    "latency_ms": [-1, 0, 5, 80, 900, 120_000, None],
    "severity": ["high", " HIGH\n", "medium", "low", "urgent", "", None],
}

PHRASES = [
    ("credential_attack", "Wrong Passphrase", 4),
    ("credential_attack", "wrong passphrase", 1),
    ("credential_attack", "ungültig", 4),
    ("credential_attack", "status=401", 1),
    ("mfa_failure", "status=401", 1),
    ("waf_block", "/../", 1),
    ("waf_block", "100% $1 \\", 9),
    ("admin_risk", "root key", 4),
    ("payment_fraud", "held for review", 4),
    ("benign", "status=0", -2),
    ("bot_or_rate_abuse", "📦", 3),
    ("not_a_label", "sent", 50),
]

JSON_NUMBERS = [
    *[
        "401",
        '"403"',
        "428.5",
        '"429.4"',
        "4.01e2",
        "-2.5",
        '"-0.5"',
        "200",
        '"0000000000401"',
    ],
    *[
        "9999999999.4",
        "9999999999.5",
        '"4e2"',
        '"+401"',
        '" 401"',
        '"401\\n"',
        '".5"',
        '"5."',
    ],
    *['""', '"n/a"', "true", "null", "[401]", '{"code":401}'],
]
JSON_TIMESTAMPS = [
    *[
        "1741485599.499",
        "1741485599.500",
        '"1741487400.25"',
        "1741487400",
        "1741564799.5",
    ],
    *["1741487400250", '"2025-03-09T02:30:00Z"', "-1.5", "null"],
]
JSON_TEXT_VALUES = [
    *['"http"', '"HTTP "', '""', '"caf\\u00e9\\n"'],
    *["17", "true", "null", '{"b":[1,"}"],"a":null}'],
]
EDGE_CASE_DOCUMENTS = [
    *[
        "{}",
        "17",
        '"keep-alive"',
        "null",
        "true",
        '{"fields":"cut off"}',
        '{"Host":"a"}',
    ],
    '{"tags":[],"fields":{"geo":{"zone":7,"asn":"7"},"hops":[]}}',
    '{"tags":[1,"a"],"fields":{"geo":{"zone":"z","asn":7.5},"hops":[3,{"via":"x","ms":4}]}}',
    '{"tags":"a","fields":{"geo":{"zone":"z","asn":7},"hops":{"via":"x","ms":4}}}',
    '{"tags":["a"],"fields":{"hops":[{"via":"x","ms":4},{"ms":"5"},{"ms":1.5},{"ms":-1},null]}}',
    ' { "a.b" : [ [ { "": "x\\":", "1e5": -1E-2 } ], [ false, null ] ], "a": {"b": "\\\\"} } ',
]
# Intentionally malformed.
MALFORMED_DOCUMENTS = [
    *[
        '{"time":17',
        "stray text",
        '{"a":1} junk',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "1] [2",
    ],
    *['{"a":1,"a":2}', '{"x":{"a":1,"a":1}}', "{'a':1}", '{"a":NaN}', '{"a":1,}', "01"],
]


def generate_tables():
    rng = random.Random(7)
    history = _generate_event_history(rng)
    return {
        "event_history": history,
        "source_events": [_to_source_event(rng, row) for row in history[:300]],
        "landed_events": _generate_landed_events(rng),
        "stage_files": _stage(rng),
        "analyst_labels": [
            {
                **row,
                "review_id": n,
                "reviewed_ts": at(n % 15 * SECONDS_PER_DAY),
                "label": rng.choice([*THREAT_LABELS[:3], None]),
            }
            for n, row in enumerate(history[:200])
        ],
        "threat_phrases": PHRASES,
        "ip_watchlist": _generate_watchlist(rng),
        "host_inventory": [
            (1, "a", at(0), "red", "prod"),
            (3, "A", at(7200), None, "prod"),
            (2, "a", at(7200), "blue", "test"),
            (4, "a", at(SECONDS_PER_DAY), "red", None),
            (5, "B", at(SECONDS_PER_DAY), None, None),
            (6, "école", at(-SECONDS_PER_DAY), "red", "prod"),
            (7, "silent", at(0), "blue", "prod"),
        ],
    }


def _generate_event(rng, seconds, **overrides):
    sampled_values = {
        name: rng.choice(values) for name, values in COLUMN_VALUES.items()
    }
    return {
        "event_ts": None if seconds is None else at(seconds),
        **sampled_values,
        **overrides,
    }


def _random_time_offset(rng):
    """Return an offset in seconds around midnight or the DST gap, at or near common thresholds."""
    anchor = rng.choice(
        [
            0,
            7200,
            7200,
            SECONDS_PER_DAY,
            7 * SECONDS_PER_DAY,
            8 * SECONDS_PER_DAY,
            29 * SECONDS_PER_DAY,
            31 * SECONDS_PER_DAY,
        ]
    )
    delta = rng.choice([0, 1, 59, 60, 300, 301, 600, 900, 1800, 1801]) * rng.choice(
        [-1, 1]
    )
    return anchor + delta + rng.choice([0, 0, 0, 0.000001, 0.9995])


def _generate_event_history(rng):
    rows = [
        _generate_event(rng, None if n % 40 == 0 else _random_time_offset(rng))
        for n in range(1500)
    ]
    failed_sign_in = {"action": "sign_in", "http_status": 401}
    for target_count, start in ((10, 7200), (9, 10_800)):
        rows += [
            _generate_event(
                rng, start + n, src_ip="sprayer", user_name=f"u{n}", **failed_sign_in
            )
            for n in range(target_count)
        ]
        rows += [
            _generate_event(
                rng, start + n, src_ip="scanner", uri=f"/{n // 2}?{n}", http_status=404
            )
            for n in range(2 * target_count)
        ]
    for src_ip, intervals in (
        ("steady", [9000, 11_000] * 5),
        ("shaky", [8999, 11_001] * 5),
    ):
        rows += [
            _generate_event(rng, sum(intervals[:n]), src_ip=src_ip, host="a")
            for n in range(11)
        ]
    rows += [
        _generate_event(
            rng,
            n * SECONDS_PER_DAY,
            src_ip=f"hop{n // 2}",
            user_name=f"hopper{(n + 1) // 2}",
            **failed_sign_in,
        )
        for n in range(12)
    ]
    for n, day in enumerate((0, 7 - 1e-6, 7, 7, 9)):
        rows.append(
            _generate_event(
                rng,
                day * SECONDS_PER_DAY,
                src_ip=f"new{n}",
                user_name="cy",
                http_status=200,
            )
        )
    rows.append(
        _generate_event(
            rng, 31 * SECONDS_PER_DAY + 5, event="Never seen before", sourcetype="quiet"
        )
    )
    rows.append(_generate_event(rng, 0, event=None, sourcetype="mute", latency_ms=None))
    return rows + rng.sample(rows, 100)


def _to_source_event(rng, row):
    epoch_times = ["1741485599.499", "1741485599.500", "1741487400.000", "-0.500", None]
    epoch_time = rng.choice(epoch_times)
    return {**row, "time_epoch": epoch_time and Decimal(epoch_time)}


def _generate_document(rng):
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_DOCUMENTS)
    numeric_keys = ("http_status", "bytes_out", "latency_ms")
    numeric_fields = (f'"{key}":{rng.choice(JSON_NUMBERS)}' for key in numeric_keys)
    nested_fields = ",".join(
        [*numeric_fields, f'"user":{rng.choice(JSON_TEXT_VALUES)}']
    )
    text_fields = ",".join(
        f'"{key}":{rng.choice(JSON_TEXT_VALUES)}' for key in ("sourcetype", "event")
    )
    return f'{{"time":{rng.choice(JSON_TIMESTAMPS)},{text_fields},"fields":{{{nested_fields}}}}}'


def _generate_landed_events(rng):
    loads = [
        ("a/x.json", 0, 60),
        ("a/x.json", 3 * SECONDS_PER_DAY, 20),
        ("b/x.json", SECONDS_PER_DAY, 80),
    ]
    loads += [
        ("gone.json", 2 * SECONDS_PER_DAY, 50),
        ("gone.json", 2 * SECONDS_PER_DAY + 0.000001, 60),
    ]
    loads += [("A/X", 4 * SECONDS_PER_DAY, 3)]
    rows = [
        (at(seconds), filename, position + 1, _generate_document(rng))
        for filename, seconds, row_count in loads
        for position in range(row_count)
    ]
    edge_cases = [*MALFORMED_DOCUMENTS, *EDGE_CASE_DOCUMENTS, "[1,2]", "", None]
    return rows + [
        (at(7200.5), "odd.json", n + 1, raw) for n, raw in enumerate(edge_cases)
    ]


def _stage(rng):
    def generate_lines(count, separator="\n"):
        return separator.join(_generate_document(rng) for _ in range(count))

    pretty_json = json.dumps(
        [{"event": 'a},"b', "time": 1.25}, {"event": "\\"}, [{}], None], indent=2
    )
    files = {
        "a/x.json": generate_lines(30),
        "b/x.json": generate_lines(30, "\r\n") + "\r\n",
        "c/x.json": "\n \t\n" + generate_lines(10, "\n\n") + "\n\x0b\n",
        "c/x (1) + 100%20.json": f"[{generate_lines(20, ',')}]",
        "k=v/it's [ü]{1}*?#.json": "\n" + pretty_json,
        "broken lines.json": "\n".join(
            [
                generate_lines(2),
                *MALFORMED_DOCUMENTS,
                '{"a":\r1}',
                "[1,2]",
                generate_lines(2),
            ]
        ),
        "cut array.json": f"[{generate_lines(3, ',')}",
        "two arrays.json": "[1]\n[2]\n",
        "repeated key.json": '[{"a":1},{"a":1,"a":2}]',
        "empty.json": "",
        "blank.json": " \n\n",
        "no elements.json": " [ ] ",
        "_hidden/.x.json": generate_lines(2),
        "12:00.json": generate_lines(2),
        "not really.json.gz": generate_lines(2),
        "../outside.json": generate_lines(2),
    }
    return [
        (filename, at(n * 40_000 + 7200.75), text)
        for n, (filename, text) in enumerate(files.items())
    ]


def _generate_watchlist(rng):
    cidrs = [
        "10.0.0.1",
        "10.0.0.1/32",
        "10.0.0.77/24",
        "10.0.0.0/23",
        "0.0.0.0/0",
        "128.0.0.0/1",
    ]
    cidrs += ["10.0.0.0/33", "10.0.0.0/", "10.0.0/8", " 10.0.0.1", "010.0.0.1"]
    cidrs += ["2001:db8::/32", ""]
    return [
        (
            n,
            cidr,
            rng.choice(["bot", None]),
            at(_random_time_offset(rng)),
            rng.choice([None, at(_random_time_offset(rng))]),
        )
        for n, cidr in enumerate(cidrs * 6)
    ]


def random_json(rng, depth=4):
    """Return a random JSON value whose keys and strings contain JSON syntax characters."""

    def random_string():
        return "".join(rng.choices('"\\{}[],:1e- é\n', k=rng.randrange(5)))

    member_indices = range(rng.randrange(4))
    kind = rng.randrange(6 if depth else 2)
    if kind == 0:
        return random_string()
    if kind == 1:
        return rng.choice([None, True, False, 0, -17, 2.5, 1e-9, 10**25])
    if kind == 2:
        return [random_json(rng, depth - 1) for _ in member_indices]
    return {random_string(): random_json(rng, depth - 1) for _ in member_indices}
