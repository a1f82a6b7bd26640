"""Test model inputs and response handling using stub models."""

import json
import re
import uuid
from collections import Counter, defaultdict
from datetime import date
from zlib import crc32

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from seclog import models
from seclog.operators.inference import classify_with_model, summarize_with_model
from seclog.operators.language import classify_zero_shot, generate_narratives
from seclog.plans import sql
from seclog.plans.labels import zero_shot_threat_labels
from seclog.plans.summaries import (
    incident_narrative,
    model_incident_briefing,
    render_event_texts,
)
from seclog.schemas import THREAT_LABELS
from seclog.session import override_settings
from tests.helpers import at, to_multiset, events, run_sql, read_parquet_rows


def with_call_recording(model, log_dir):
    def record_call(texts, *args):
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(texts))
        return model(texts, *args)

    return record_call


def read_recorded_calls(log_dir):
    return [json.loads(file.read_text()) for file in log_dir.iterdir()]


def create_messages_df(spark, texts):
    return events(spark, *({"event": text} for text in texts)).select("event")


def test_classifies_distinct_texts_once_and_rejects_invalid_labels(spark, tmp_path):
    model = with_call_recording(
        lambda texts, labels: [text or None for text in texts], tmp_path
    )
    df = create_messages_df(spark, ["a"] * 500 + ["b", "c", "", None])
    labeled_df = classify_with_model(df, col("event"), ["a", "b"], model, batch_size=2)
    expected = {
        ("a", "a"): 500,
        ("b", "b"): 1,
        ("c", "rejected"): 1,
        ("", "rejected"): 1,
    }
    assert (
        to_multiset(labeled_df)
        == to_multiset(labeled_df)
        == expected | {(None, None): 1}
    )
    calls = read_recorded_calls(tmp_path)
    assert sorted(sum(calls, [])) == ["", "a", "b", "c"] and max(map(len, calls)) <= 2


def test_missing_model_response_raises(spark):
    with pytest.raises(PythonException, match="0 answers for 1 texts"):
        classify_with_model(
            create_messages_df(spark, ["a"]), col("event"), ["a"], lambda *_: []
        )


def test_summary_calls_respect_max_chars_and_group_boundaries(spark, tmp_path):
    texts = {
        "a": [f"a{n:03}" for n in range(300)] + ["a" * 99],
        None: ["b2", "b1"],
        "c": [None],
    }
    rows = [
        {"sourcetype": key, "event": text} for key in texts for text in texts[key] * 2
    ]
    model = with_call_recording(lambda batch: min(batch)[:4], tmp_path)
    summaries_df = summarize_with_model(
        events(spark, *rows),
        col("event"),
        model,
        ["sourcetype"],
        max_chars=20,
        calls_per_task=2,
    )
    assert set(summaries_df.collect()) == {
        ("a", 602, "a000"),
        (None, 4, "b1"),
        ("c", 0, None),
    }
    calls = read_recorded_calls(tmp_path)
    assert set(sum(calls, [])) >= {*texts["a"], *texts[None]}
    assert all(len(call) == 1 or len("\n".join(call)) <= 20 for call in calls)
    assert all(len({text[0] for text in call}) == 1 for call in calls)


@pytest.mark.parametrize(
    "texts, expected", [([], (0, None)), (["b", "a", None], (2, "a"))]
)
def test_ungrouped_summary_returns_single_row(spark, texts, expected):
    assert summarize_with_model(
        create_messages_df(spark, texts), col("event"), min
    ).collect() == [expected]


def test_raises_when_summarizer_does_not_shorten_input(spark):
    df = create_messages_df(spark, ["a" * 9, "b" * 9])
    with pytest.raises(PythonException, match="too long"):
        summarize_with_model(df, col("event"), "".join, max_chars=10)


def test_language_model_is_resolved_from_config(spark):
    assert models.configured_language_model(spark) is None
    with override_settings(spark, {models.LANGUAGE_MODEL_SETTING: "json:dumps"}):
        assert models.configured_language_model(spark) is json.dumps


@pytest.fixture
def night(spark):
    auth_failure = {
        "sourcetype": "idp",
        "http_status": 401,
        "src_ip": "10.0.0.9",
        "user_name": "ann",
    }
    auth_failures = [
        {**auth_failure, "event_ts": at(7200 + n), "event": f"DENIED try {n}"}
        for n in range(3)
    ]
    return events(spark, *auth_failures, {"event": "SERVED"})


def test_fallback_narrative_includes_key_facts(night):
    narratives = {
        (row.scope, row.sourcetype): row.narrative
        for row in generate_narratives(night).collect()
    }
    assert narratives.keys() == {
        ("all", None),
        ("sourcetype", "idp"),
        ("sourcetype", None),
    }
    for fact in (
        "4 events",
        "3 were refused",
        "from 2025-03-09 02:00:00",
        "10.0.0.9",
        "ann",
    ):
        assert fact in narratives["all", None]
    assert (
        "SERVED" in narratives["sourcetype", None]
        and "address" not in narratives["sourcetype", None]
    )


def test_narrative_prompts_include_every_pattern_in_scope(night):
    def extract_uppercase_words(prompts):
        return [
            " ".join(sorted(set(re.findall("[A-Z]{4,}", prompt)))) for prompt in prompts
        ]

    assert set(generate_narratives(night, extract_uppercase_words).collect()) == {
        ("all", None, 4, "DENIED SERVED", "model"),
        ("sourcetype", "idp", 3, "DENIED", "model"),
        ("sourcetype", None, 1, "SERVED", "model"),
    }


def test_narratives_cover_all_events(spark, data_dir):
    counts = Counter(
        row["sourcetype"] for row in read_parquet_rows(data_dir, "event_history")
    )
    narratives = incident_narrative(spark, data_dir).collect()
    assert {
        row.sourcetype: row.events for row in narratives if row.scope == "sourcetype"
    } == counts
    assert sum(row.events for row in narratives if row.scope == "all") == counts.total()


def test_zero_shot_classification_uses_label_descriptions(night):
    def choose_labels(prompts):
        assert all("waf_block: a WAF" in prompt for prompt in prompts)
        return [
            " Credential_Attack." if "DENIED" in prompt else "no idea"
            for prompt in prompts
        ]

    labeled_df = classify_zero_shot(night, choose_labels).select("top_label", "method")
    assert to_multiset(labeled_df) == {
        ("credential_attack", "model"): 3,
        (None, "no_answer"): 1,
    }


def test_builtin_queries_send_all_event_texts_to_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    def succeed_on_retry(prompts):
        return ["benign" if "must be exactly" in prompt else "hm" for prompt in prompts]

    model = with_call_recording(succeed_on_retry, tmp_path)
    monkeypatch.setattr(models, "configured_language_model", lambda _: model)
    labeled_df = zero_shot_threat_labels(spark, odd_dir).select("top_label", "method")
    assert set(labeled_df.collect()) == {("benign", "model")}
    assert {row.method for row in incident_narrative(spark, odd_dir).collect()} == {
        "model"
    }

    prompts = sum(read_recorded_calls(tmp_path), [])
    prompt_counts = Counter(prompt.partition("\nEvent: ")[2] for prompt in prompts)
    narrative_prompts = "\n".join(
        prompt for prompt in prompts if "next shift" in prompt
    )
    for line, context in set(render_event_texts(spark, odd_dir).collect()):
        assert (line is None or line in narrative_prompts) and (
            context is None or prompt_counts[context] == 2
        )


def test_retries_only_texts_with_invalid_labels(spark, tmp_path):
    def succeed_on_single_text(texts, _labels):
        return ["b" if len(texts) == 1 else text for text in texts]

    model = with_call_recording(succeed_on_single_text, tmp_path)
    df = create_messages_df(spark, ["a", "x"])
    labeled_df = classify_with_model(df, col("event"), ["a", "b"], model, attempts=2)
    assert to_multiset(labeled_df) == {("a", "a"): 1, ("x", "b"): 1}
    assert sorted(sum(read_recorded_calls(tmp_path), [])) == ["a", "x", "x"]


def test_keep_repeats_preserves_duplicates_across_model_calls(spark):
    summary_df = summarize_with_model(
        create_messages_df(spark, ["[x]"] * 3000),
        col("event"),
        models.line_checksum,
        max_chars=100,
        calls_per_task=2,
        keep_repeats=True,
    )
    assert summary_df.collect() == [
        (3000, f"3000 lines, check {3000 * crc32(b'[x]') % 2**32}")
    ]


def test_briefing_includes_each_line_once_per_scope(spark, data_dir):
    checksums_by_group = defaultdict(list)
    for row in run_sql(data_dir, sql.statements()["render_event_texts"]).to_pylist():
        if line := row["log_line"]:
            size = row["context"] and len(row["context"].encode())
            label = size and [*THREAT_LABELS, "rejected"][size % 8]
            day = date.fromisoformat(line[1:11])
            for group in (
                ("day", day, None),
                ("label", None, label),
                ("all", None, None),
            ):
                checksums_by_group[group].append(crc32(line.encode()))
    assert to_multiset(model_incident_briefing(spark, data_dir)) == {
        (
            *group,
            len(checksums),
            f"{len(checksums)} lines, check {sum(checksums) % 2**32}",
        ): 1
        for group, checksums in checksums_by_group.items()
    }
