"""Test that training converges to Spark ML's optimum at a cost independent of the event count.

All events and labels are synthetic.
"""

import random
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector

from seclog.operators import language, learning, regression
from seclog.schemas import ANALYST_LABELS, NUMBER, THREAT_LABELS, build_schema
from tests.helpers import events, create_df


def create_small_training_df(spark):
    rng, rows = random.Random(3), []
    for n in range(60):
        feature_indices = {n % 3, rng.randrange(6), rng.randrange(6)}
        rows.append(
            (
                SparseVector(8, dict.fromkeys(feature_indices, 1)),
                n % 4 % 3,
                rng.randint(1, 9),
            )
        )
    return spark.createDataFrame(rows, ["features", "label", "count"])


def test_fit_logistic_matches_spark_ml_coefficients(spark):
    training_df = create_small_training_df(spark)
    actual = regression.fit_logistic(
        training_df, 8, 3, penalty=0.05, tolerance=1e-5, max_passes=50
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.05, standardization=False
    )
    expected = estimator.fit(training_df.coalesce(1))
    for attr in ("coefficientMatrix", "interceptVector"):
        assert np.allclose(
            *(getattr(m, attr).toArray() for m in (actual, expected)), atol=1e-3
        )


def test_training_converges_quickly_with_rare_terms_and_large_weights(spark):
    rng = random.Random(5)
    words = ["".join(w) for w in product("abcdefg", repeat=3)]
    common_rows = [
        {"event": word, "label": label, "weight": 10**9}
        for word, label in zip(words, THREAT_LABELS)
    ]
    rare_rows = [
        {"event": word, "label": rng.choice(THREAT_LABELS), "weight": int(1.06**n)}
        for n, word in enumerate(words[len(common_rows) :])
    ]
    training_df = create_df(
        spark, build_schema(*ANALYST_LABELS, weight=NUMBER), common_rows + rare_rows
    )
    model = learning.train_classifier(training_df, "weight", max_passes=60)
    predictions = learning.predict(training_df.where("weight = 1e9"), model).collect()
    assert sorted((row.label, row.predicted) for row in predictions) == sorted(
        zip(THREAT_LABELS, THREAT_LABELS)
    )


def test_zero_shot_classifier_converges_quickly_on_long_tail_messages(
    spark, monkeypatch
):
    monkeypatch.setattr(
        language, "train_classifier", partial(learning.train_classifier, max_passes=60)
    )
    label_by_word = {
        "accepted": "benign",
        "password": "credential_attack",
        "firewall": "waf_block",
    }
    messages = [
        f"{word} {''.join(suffix)}"
        for suffix in product("qxzj", repeat=3)
        for word in label_by_word
    ]
    rows = (
        {"event": text, "bytes_out": int(1.055**n)} for n, text in enumerate(messages)
    )
    history_df = events(spark, *rows).selectExpr(
        "*", "explode(sequence(1, bytes_out)) AS copy"
    )
    labeled_rows = language.classify_zero_shot(history_df).where("copy = 1").collect()
    assert len(labeled_rows) == len(messages)
    assert all(
        row.top_label == label_by_word[row.event.split()[0]] for row in labeled_rows
    )
