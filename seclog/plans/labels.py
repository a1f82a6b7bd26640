"""Threat classification using phrases, a supplied model, or a model trained on analyst reviews."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from seclog import models
from seclog.functions.events import context
from seclog.operators import classification, inference, language, learning, threats
from seclog.schemas import THREAT_LABELS
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder
from seclog.sources.tables import Table

log = logging.getLogger(__name__)

CUSTOM_LABELS = (
    "other",
    "payment_fraud",
    "charge_refund",
    "session_closed",
    "upstream_worker",
)

_CLASSIFIER_INPUT_COLUMNS = (
    "event_ts",
    "event",
    "http_status",
    "uri",
    "sourcetype",
    "action",
    "severity",
)


def _read_and_classify(
    spark: SparkSession, data_dir: str, table: str = "event_history"
) -> DataFrame:
    return classification.classify_events(
        read_table(spark, data_dir, table, spread=True),
        read_table(spark, data_dir, "threat_phrases"),
    )


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every event with its ranked threat categories."""
    columns = (
        "event_ts",
        "sourcetype",
        "host",
        "src_ip",
        "user_name",
        "http_status",
        "uri",
        "event",
    )
    return _read_and_classify(spark, data_dir).select(
        *columns, "top_label", "score", "labels"
    )


def latest_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest events with their threat label."""
    return threats.latest_classified(
        read_table(spark, data_dir, "event_history"),
        read_table(spark, data_dir, "threat_phrases"),
    )


def threat_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by threat label."""
    return threats.threat_mix(_read_and_classify(spark, data_dir))


def threat_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top message patterns for each label and how widespread they are."""
    return threats.threat_digest(_read_and_classify(spark, data_dir))


def daily_handoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shift handoff report, with one summary row per day."""
    return threats.daily_handoff(_read_and_classify(spark, data_dir))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the phrase classifier's labels with the analyst labels."""
    return threats.label_agreement(
        _read_and_classify(spark, data_dir, "analyst_labels")
    )


def suggest_threat_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten phrases per label from analyst-labelled events that the classifier missed."""
    return threats.phrase_suggestions(
        _read_and_classify(spark, data_dir, "analyst_labels")
    )


def classify_custom_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by sourcetype and custom label. Most of these labels have no phrases."""
    events = read_table(spark, data_dir, "event_history")
    phrases = read_table(spark, data_dir, "threat_phrases")
    classified = classification.classify(events, col("event"), CUSTOM_LABELS, phrases)
    return threats.label_counts(classified, "sourcetype")


def classify_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every event with the dry-run model and return counts by label."""
    events = read_table(spark, data_dir, "event_history").select(
        context().alias("context")
    )
    classified = inference.classify_with_model(
        events, col("context"), THREAT_LABELS, models.label_by_length
    )
    return classified.groupBy(col("top_label").alias("label")).agg(
        count("*").alias("events"), count_distinct("context").alias("contexts")
    )


def zero_shot_threat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run zero-shot classification on every event, using the language model if configured."""
    events = read_table(spark, data_dir, "event_history", spread=True).select(
        *_CLASSIFIER_INPUT_COLUMNS
    )
    return language.classify_zero_shot(events, models.configured_language_model(spark))


def train_threat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reviews, score the held-out last week, and save the model and accuracy."""
    training, test = learning.split_by_review_time(
        read_table(spark, data_dir, "analyst_labels")
    )
    folder = output_folder(spark, "classifier")
    model = learning.train_classifier(training)
    if model:
        model.save(f"{folder}/model")
    predictions = learning.predict(test, model).select(
        "review_id", "label", "predicted"
    )
    learning.accuracy(predictions).write.parquet(f"{folder}/accuracy")
    log.info(
        "Classifier in %s: %s", folder, spark.read.parquet(f"{folder}/accuracy").first()
    )
    return predictions


def score_history_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all reviews, save and reload the model, and write the scored event history."""
    folder = output_folder(spark, "scored-history")
    model = learning.train_classifier(read_table(spark, data_dir, "analyst_labels"))
    if model:
        model.save(f"{folder}/model")
        model = PipelineModel.load(f"{folder}/model")
    events = read_table(spark, data_dir, "event_history", spread=True).select(
        *_CLASSIFIER_INPUT_COLUMNS
    )
    scored = learning.predict(events, model)
    table = Table(spark, f"{folder}/events", scored.schema)
    table.overwrite(scored)
    return table.read()
