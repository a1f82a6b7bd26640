"""Tests for phrase-based, supervised and zero-shot classification."""

from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from seclog.errors import ModelError
from seclog.functions.events import context
from seclog.operators import learning
from seclog.operators.classification import (
    MAX_INLINE_PHRASES,
    classify,
    classify_events,
)
from seclog.operators.language import classify_zero_shot
from seclog.plans import labels
from seclog.schemas import ANALYST_LABELS, THREAT_LABELS, THREAT_PHRASES
from seclog.sources.datasets import read_table
from tests.helpers import (
    to_multiset,
    events,
    create_df,
    read_parquet_rows,
    write_tables,
)


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.mark.parametrize("max_inline_phrases", [256, 0])
def test_classify_handles_ties_and_labels_without_phrases(spark, max_inline_phrases):
    phrases_df = create_df(
        spark, THREAT_PHRASES, [("b", "Ü", 2), ("b", "a.c\nde", 1), ("c", "ü", 2)]
    )
    expected = {
        "ü ü": ("b", 2, ["b", "c"]),
        "A.C\nDE full DISK": ("disk_full", 2, ["disk_full", "b"]),
        "a.c\nd abc\nde": ("other", 0, ["other"]),
        None: (None, None, None),
    }
    events_df = events(spark, *({"event": text} for text in expected)).select("event")
    label_names = ["other", "b", "c", "disk_full"]
    actual = classify(
        events_df, col("event"), label_names, phrases_df, max_inline_phrases
    ).collect()
    assert {row.event: row[1:] for row in actual} == expected


def test_threat_label_without_phrases_scores_zero(spark):
    event = dict.fromkeys(
        ["event", "uri", "sourcetype", "action", "severity"], "waf block"
    )
    events_df = events(spark, event | {"http_status": 403})
    (row,) = classify_events(events_df, create_df(spark, THREAT_PHRASES, [])).collect()
    assert (row.top_label, row.score, row.labels) == ("benign", 0, ["benign"])


@pytest.mark.parametrize("count", [MAX_INLINE_PHRASES, MAX_INLINE_PHRASES + 1])
def test_scores_phrase_lists_at_and_above_inline_limit(spark, count):
    phrases_df = create_df(
        spark, THREAT_PHRASES, [("a", f"<{n}>", 2**31 - 1) for n in range(count)]
    )
    events_df = events(spark, {"event": f"<0> <7> <{count - 1}> <{count}>"})
    assert classify(events_df, col("event"), ["a"], phrases_df).first().score == 3 * (
        2**31 - 1
    )


def test_joined_and_inlined_phrases_produce_same_scores(spark, data_dir):
    history_df, phrases_df = (
        read_table(spark, data_dir, name)
        for name in ("event_history", "threat_phrases")
    )
    phrases_df = phrases_df.union(
        create_df(spark, THREAT_PHRASES, [("waf_block", "", 1)])
    )
    joined_df = classify(
        history_df, context(), THREAT_LABELS, phrases_df, max_inline_phrases=0
    )
    assert to_multiset(joined_df) == to_multiset(
        classify(history_df, context(), THREAT_LABELS, phrases_df)
    )


def test_trained_classifier_beats_baseline_on_holdout_week(spark, sample_dir):
    result_df = labels.train_threat_classifier(spark, sample_dir)
    predictions = {row.review_id: row for row in result_df.collect()}
    reviews = [
        row for row in read_parquet_rows(sample_dir, "analyst_labels") if row["label"]
    ]
    latest_review_ts = max(row["reviewed_ts"] for row in reviews)
    holdout_rows = [
        row for row in reviews if (latest_review_ts - row["reviewed_ts"]).days < 7
    ]
    assert predictions.keys() == {row["review_id"] for row in holdout_rows}

    training_labels = defaultdict(list)
    for row in reviews:
        if row["review_id"] not in predictions:
            training_labels[row["action"], row["http_status"]].append(row["label"])
    baseline_errors = sum(
        most_common_value(
            training_labels[row["action"], row["http_status"]] or ["benign"]
        )
        != row["label"]
        for row in holdout_rows
    )
    model_errors = sum(row.predicted != row.label for row in predictions.values())
    assert model_errors <= 0.5 * baseline_errors


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before_df = labels.train_threat_classifier(spark, odd_dir).drop("label")
    holdout_ids = {row.review_id for row in before_df.collect()}
    reviews = read_parquet_rows(odd_dir, "analyst_labels")
    relabelled = [
        row | {"label": "leaked"} if row["review_id"] in holdout_ids else row
        for row in reviews
    ]
    after_df = labels.train_threat_classifier(
        spark, write_tables(tmp_path, analyst_labels=relabelled)
    )
    assert to_multiset(after_df.drop("label")) == to_multiset(before_df)


@pytest.mark.parametrize(
    "known", [[], ["benign"], ["waf_block", "waf_block", "benign"]]
)
def test_training_handles_empty_and_tiny_datasets(spark, known):
    reviews = [{"label": label} for label in known]
    model = learning.train_classifier(create_df(spark, ANALYST_LABELS, reviews))
    (row,) = learning.predict(events(spark, {"event": "unseen"}), model).collect()
    assert row.predicted == (known[0] if known else None)
    assert 0.5 <= row.confidence <= 1 if known else row.confidence is None


def test_large_vocabulary_is_not_truncated(spark):
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 70_000)
    ]
    filler_texts = [" ".join(words[start::700]) for start in range(700)]
    reviews = [
        {"event": text, "label": label}
        for text in filler_texts
        for label in THREAT_LABELS[:2]
    ]
    predictive_terms = {"harmless": "benign", "guessing": "credential_attack"}
    reviews += [
        {"event": word, "label": label} for word, label in predictive_terms.items()
    ] * 30
    model = learning.train_classifier(create_df(spark, ANALYST_LABELS, reviews))
    predictions_df = learning.predict(
        events(spark, *({"event": word} for word in predictive_terms)), model
    )
    assert {
        row.event: row.predicted for row in predictions_df.collect()
    } == predictive_terms


def test_training_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(ModelError, match="converge"):
        learning.train_classifier(
            read_table(spark, sample_dir, "analyst_labels"), max_passes=2
        )


def test_scored_history_agrees_with_analyst_consensus(spark, sample_dir):
    votes_by_key = defaultdict(list)
    for row in read_parquet_rows(sample_dir, "analyst_labels"):
        if row["label"]:
            votes_by_key[row["event"], row["http_status"], row["action"]].append(
                row["label"]
            )
    consensus_labels = {
        key: most_common_value(votes)
        for key, votes in votes_by_key.items()
        if len(votes) >= 5 and votes.count(most_common_value(votes)) >= 0.8 * len(votes)
    }
    scored_df = labels.score_history_with_trained_model(spark, sample_dir)
    inputs_df = scored_df.drop("predicted", "confidence")
    assert to_multiset(inputs_df) == to_multiset(
        read_table(spark, sample_dir, "event_history").select(inputs_df.columns)
    )
    matches_by_class = defaultdict(list)
    for row in scored_df.collect():
        assert row.predicted in THREAT_LABELS and 0 <= row.confidence <= 1
        if label := consensus_labels.get((row.event, row.http_status, row.action)):
            matches_by_class[label == "benign"].append(row.predicted == label)
    assert len(matches_by_class) == 2 and all(
        sum(matches) >= 0.95 * len(matches) for matches in matches_by_class.values()
    )


def test_zero_shot_labels_mostly_match_unseen_analyst_labels(spark, sample_dir):
    reviews_df = read_table(spark, sample_dir, "analyst_labels").withColumnRenamed(
        "label", "verdict"
    )
    rows = classify_zero_shot(reviews_df).where("verdict IS NOT NULL").collect()
    assert sum(row.top_label == row.verdict for row in rows) >= 0.75 * len(rows)


def test_zero_shot_labelling_preserves_row_count(spark, data_dir):
    labelled_rows = (
        labels.zero_shot_threat_labels(spark, data_dir).select("top_label").collect()
    )
    assert len(labelled_rows) == len(read_parquet_rows(data_dir, "event_history"))
    assert {row.top_label for row in labelled_rows} <= set(THREAT_LABELS)
