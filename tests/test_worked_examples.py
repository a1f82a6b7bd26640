"""Boundary tests for detections, using synthetic events and hand-computed expected results."""

from seclog.plans import hunting, labels
from tests.helpers import at, write_tables


def test_mfa_fatigue(spark, tmp_path):
    def make_auth_events(user, *attempts, action="second_factor"):
        base_event = {"user_name": user, "src_ip": "a", "action": action}
        return [
            {**base_event, "event_ts": at(s), "http_status": status}
            for s, status in attempts
        ]

    history = [
        *make_auth_events("mixed", (0, 401), (1, 403), (599, 403), (600, 200)),
        *make_auth_events("repeated", (5, 403), (5, 403), (5, 403), (6, 200), (6, 200)),
        *make_auth_events("too slow", (0, 401), (1, 401), (2, 401), (601, 200)),
        *make_auth_events("not before", (0, 401), (1, 401), (2, 401), (2, 200)),
        *make_auth_events("throttled", (0, 429), (1, 401), (2, 403), (3, 200)),
        *make_auth_events(
            "password", (0, 401), (1, 401), (2, 401), (3, 200), action="sign_in"
        ),
        *make_auth_events(None, (0, 401), (1, 401), (2, 401), (3, 200)),
    ]
    result_df = hunting.mfa_fatigue(
        spark, write_tables(tmp_path, event_history=history)
    )
    assert sorted(result_df.collect()) == [
        ("mixed", at(600), "a", 3, 1, at(0)),
        ("repeated", at(6), "a", 3, 1, at(5)),
    ]


def test_path_scans(spark, tmp_path):
    def make_scan_events(src_ip, seconds, status, uri):
        probes = [(n, 404, f"/{n}") for n in range(9)] + [
            (9, 404, "/0"),
            (seconds, status, uri),
        ]
        return [
            {"src_ip": src_ip, "event_ts": at(s), "http_status": code, "uri": path}
            for s, code, path in probes
        ]

    history = [
        *make_scan_events("scanner", 3599, 403, "/admin"),
        *make_scan_events("next hour", 3600, 404, "/admin"),
        *make_scan_events("same path", 10, 404, "/0?again=1"),
        *make_scan_events("refused", 10, 401, "/admin"),
        *make_scan_events("no path", 10, 404, None),
        *make_scan_events(None, 10, 404, "/admin"),
    ]
    result_df = hunting.path_scans(spark, write_tables(tmp_path, event_history=history))
    assert result_df.collect() == [("scanner", at(0), 10, 11)]


def test_phrase_suggestions(spark, tmp_path):
    def make_reviews(message, **label_counts):
        event = {
            "http_status": 200,
            "uri": "/",
            "sourcetype": "s",
            "action": "a",
            "severity": "l",
        }
        assigned_labels = [
            label for label, count in label_counts.items() for _ in range(count)
        ]
        return [
            {**event, "event": message, "label": label} for label in assigned_labels
        ]

    reviews = [
        *make_reviews("Card Testing", payment_fraud=4, benign=1),
        *make_reviews("stolen wallet", payment_fraud=3),
        *make_reviews("mostly fraud", payment_fraud=3, benign=1),
        *make_reviews("too rare", payment_fraud=2),
        *make_reviews("known chargeback", payment_fraud=5),
    ]
    phrases = [("payment_fraud", "chargeback", 4)]
    data_dir = write_tables(tmp_path, analyst_labels=reviews, threat_phrases=phrases)
    assert sorted(labels.suggest_threat_phrases(spark, data_dir).collect()) == [
        ("payment_fraud", 1, "card testing", 4, 4, 0.8),
        ("payment_fraud", 2, "stolen wallet", 3, 3, 1.0),
    ]


def test_watchlist_matches(spark, tmp_path):
    watchlist = [
        (1, "10.0.0.77/24", "range", at(10), at(20)),
        (2, "10.0.0.255", None, at(0), None),
        (3, "0.0.0.0/0", "all", at(20), None),
        (4, "10.0.0.0/33", "malformed", at(0), None),
    ]
    requests = [
        ("10.0.0.0", 9),
        ("10.0.0.0", 10),
        ("10.0.0.255", 19),
        ("10.0.0.255", 20),
    ]
    requests += [
        ("10.0.0.0", 10),
        ("10.0.1.0", 15),
        ("10.0.0.01", 15),
        ("10.0.0.1:80", 25),
    ]
    history = [{"src_ip": src_ip, "event_ts": at(s)} for src_ip, s in requests]
    history.append({"src_ip": "10.0.0.255"})
    data_dir = write_tables(tmp_path, event_history=history, ip_watchlist=watchlist)
    assert sorted(hunting.watchlist_matches(spark, data_dir).collect()) == [
        (1, "10.0.0.77/24", "range", 3, 2, at(10), at(19)),
        (2, "10.0.0.255", None, 2, 1, at(19), at(20)),
        (3, "0.0.0.0/0", "all", 1, 1, at(20), at(20)),
    ]


def test_events_are_attributed_to_team_as_of_event_time(spark, tmp_path):
    inventory = [
        (1, "Web", at(10), "shop", "prod"),
        (3, "web", at(20), "platform", None),
        (2, "WEB", at(20), "overruled", "prod"),
    ]
    requests = [
        ("web", 9, 401),
        ("web", 10, 403),
        ("WEB", 19, 200),
        ("web", 20, 429),
        (" web", 20, 0),
    ]
    history = [
        {"host": host, "event_ts": at(s), "http_status": code}
        for host, s, code in requests
    ]
    history += [{"host": "web"}, {"event_ts": at(30)}]
    data_dir = write_tables(tmp_path, event_history=history, host_inventory=inventory)
    assert set(hunting.suspicious_by_team(spark, data_dir).collect()) == {
        (True, "shop", "prod", 2, 1, 1),
        (True, "platform", None, 1, 1, 1),
        (False, None, None, 4, 1, 2),
    }
