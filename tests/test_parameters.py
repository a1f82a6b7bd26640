"""Test operator correctness with window durations and thresholds far from the defaults."""

from collections import Counter

import pytest

from seclog.functions.events import is_auth_failure, is_role_change, is_sign_in
from seclog.operators import accounts, addresses, cleaning, messages, reports
from seclog.plans import sql
from seclog.sources.datasets import read_table
from seclog.streaming import alerts
from seclog.streaming.replay import replay_rows
from tests.helpers import at, to_multiset, events, run_sql


@pytest.fixture
def history(spark, odd_dir):
    return read_table(spark, odd_dir, "event_history")


@pytest.fixture
def expected(odd_dir):
    """Return a function that runs a query's reference SQL with the given constants replaced."""

    def run_reference_sql(name, replacements):
        statement = sql.statements()[name]
        for old, new in replacements.items():
            assert statement.count(old) == 1
            statement = statement.replace(old, str(new))
        rows = to_multiset(run_sql(odd_dir, statement))
        assert rows
        return rows

    return run_reference_sql


@pytest.mark.parametrize("seconds", [1, 61, 200_000])
class TestSpans:
    def test_sessions(self, history, expected, seconds):
        actual_df = accounts.sessionize(history, seconds)
        assert to_multiset(actual_df) == expected("user_sessions", {"1800": seconds})

    def test_peak_rates(self, history, expected, seconds):
        actual_df = addresses.compute_peak_rates(history, seconds)
        assert to_multiset(actual_df) == expected(
            "peak_request_rate", {"59999999": seconds * 10**6 - 1}
        )

    def test_brute_force_successes(self, history, expected, seconds):
        actual_df = accounts.detect_brute_force_successes(
            history, seconds, min_failures=1
        )
        assert to_multiset(actual_df) == expected(
            "guessing_then_success", {"600": seconds, ">= 5": ">= 1"}
        )

    def test_bursts(self, spark, history, expected, tmp_path, seconds):
        job = alerts.AttackBursts(spark, str(tmp_path), seconds)
        replay_rows(history, job.start, waves=3)
        assert to_multiset(job.read()) == expected(
            "stream_attack_bursts", {"300": seconds}
        )

    def test_role_changes(self, spark, history, expected, tmp_path, seconds):
        job = alerts.RoleChangeAlerts(spark, str(tmp_path), seconds)
        sign_in_failed = is_sign_in() & is_auth_failure()
        role_changed = is_role_change()
        replay_rows(
            history,
            lambda df: job.start(df.where(sign_in_failed), df.where(role_changed)),
        )
        assert to_multiset(job.read()) == expected(
            "stream_failure_then_role_change", {"900": seconds}
        )


@pytest.mark.parametrize("minutes", [1, 7])
def test_rate_windows(spark, history, expected, tmp_path, minutes):
    job = alerts.RateAlerts(spark, str(tmp_path), min_events=2, minutes=minutes)
    replay_rows(history, job.start)
    replacements = {
        "5 MINUTE": f"{minutes} MINUTE",
        "range(5)": f"range({minutes})",
        ">= 20": ">= 2",
    }
    assert to_multiset(job.read()) == expected("stream_rate_alerts", replacements)


@pytest.mark.parametrize("minutes, min_events", [(1, 1), (5, 0), (5, 3), (23, 1)])
def test_rate_windows_count_duplicates_and_skip_null_ip_or_timestamp(
    spark, minutes, min_events
):
    seconds = (-301, -300, -0.000001, 0, 0, 59.999999, 60, 299.999999, 300, 600, 5000)
    rows = [
        {"event_ts": ts, "src_ip": address, "http_status": status}
        for ts in (None, *map(at, seconds))
        for address, status in (("a", 429), ("", None), (None, 429))
    ]
    counts = Counter(
        second // 60 - offset for second in seconds for offset in range(minutes)
    )
    assert to_multiset(
        addresses.generate_rate_alerts(events(spark, *rows), min_events, minutes)
    ) == {
        (address, at(60 * start), at(60 * (start + minutes)), count, throttled): 1
        for start, count in counts.items()
        if count >= min_events
        for address, throttled in (("a", count), ("", 0))
    }
    assert addresses.generate_rate_alerts(events(spark), min_events, minutes).isEmpty()


def test_beaconing_with_custom_thresholds(history, expected):
    actual_df = addresses.detect_beaconing(history, min_gaps=2, max_jitter=0.5)
    assert to_multiset(actual_df) == expected(
        "beaconing_pairs", {">= 10": ">= 2", "// 100": "// 4"}
    )


def test_status_spikes_with_custom_statuses(history, expected):
    actual_df = reports.status_spikes(history, statuses=(0, 200), factor=1)
    assert to_multiset(actual_df) == expected(
        "status_spikes", {"401, 403, 429": "0, 200", "8 *": "24 *"}
    )


def test_search_matches_whole_words_case_insensitively(spark):
    df = events(
        spark, *({"event": text} for text in ("Sign-in: ÉCHEC", "signing in", "", None))
    )
    matches_df = messages.search(df.select("event"), ["échec SIGN", "sign-in", "-in"])
    assert set(matches_df.collect()) == {
        ("échec SIGN", "Sign-in: ÉCHEC"),
        ("sign-in", "Sign-in: ÉCHEC"),
        ("-in", ""),
    }


def test_standardize_is_idempotent(history):
    standardized_df = cleaning.standardize(history)
    assert to_multiset(cleaning.standardize(standardized_df)) == to_multiset(
        standardized_df
    )
