"""Log text analysis: summaries, patterns, template mining and keyword search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from seclog import models
from seclog.functions.events import context, log_line
from seclog.operators import inference, language, messages, templates
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder
from seclog.sources.tables import Table

SAVED_SEARCHES = ("wrong passphrase", "root key", "ungültig", "upstream -answered")


def render_event_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the summariser and classifier input text for each event."""
    events = read_table(spark, data_dir, "event_history")
    return events.select(log_line().alias("log_line"), context().alias("context"))


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single summary of the most frequent patterns across all log lines."""
    events = read_table(spark, data_dir, "event_history", spread=True)
    return messages.summarize(events, log_line()).withColumnRenamed(
        "summary", "incident_summary"
    )


def summary_by_sourcetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise messages by sourcetype to identify noisy sources."""
    events = read_table(spark, data_dir, "event_history", spread=True)
    summaries = messages.summarize(events, col("event"), ["sourcetype"])
    return summaries.orderBy(asc_nulls_last("sourcetype"))


def summarize_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sourcetype with the dry-run model, subject to an input size limit."""
    events = read_table(spark, data_dir, "event_history")
    return inference.summarize_with_model(
        events, col("event"), models.smallest_words, ["sourcetype"]
    )


def incident_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate overall and per-sourcetype narratives, using the language model if configured."""
    events = read_table(spark, data_dir, "event_history", spread=True)
    return language.generate_narratives(events, models.configured_language_model(spark))


def model_incident_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a briefing per day, per threat label and overall, using the dry-run models."""
    events = read_table(spark, data_dir, "event_history", spread=True)
    briefing = inference.build_briefing(
        events, models.label_by_length, models.line_checksum
    )
    table = Table(spark, output_folder(spark, "briefing"), briefing.schema)
    table.overwrite(briefing)
    return table.read()


def new_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue the message patterns and flag those first seen on the latest day."""
    return messages.pattern_catalogue(
        read_table(spark, data_dir, "event_history", spread=True)
    )


def message_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each ``name=value`` field in the messages."""
    return messages.field_values(
        read_table(spark, data_dir, "event_history", spread=True)
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved keyword searches over all messages."""
    events = read_table(spark, data_dir, "event_history", spread=True)
    hits = messages.search(events, SAVED_SEARCHES)
    return hits.select(
        "search_text", "event_ts", "sourcetype", "host", "src_ip", "event"
    )


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log template for each distinct message."""
    return templates.mine_templates(read_table(spark, data_dir, "event_history"))
