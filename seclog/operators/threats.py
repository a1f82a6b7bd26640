"""Reports over classified events. Most take labelled rows, so classification can run once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lower,
    posexplode_outer,
    when,
)

from seclog.functions.events import event_date, all_not_null
from seclog.functions.text import ADDRESS_MASK, USER_MASK, apply_masks, extract_bigrams
from seclog.functions.times import truncate_to_hour
from seclog.operators.classification import classify_events
from seclog.operators.ranking import most_frequent, top_n_per_group
from seclog.operators.reports import latest_events, sort_newest_first


def latest_classified(
    events: DataFrame, phrases: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest events with labels. The limit applies first to avoid classifying others."""
    classified = sort_newest_first(
        classify_events(latest_events(events, limit), phrases)
    )
    return classified.select(
        "event_ts", "sourcetype", "host", "http_status", "uri", "event", "top_label"
    )


def label_counts(classified: DataFrame, *by: Column | str) -> DataFrame:
    """Count rows by ``label`` and any additional grouping columns."""
    return classified.groupBy(*by, col("top_label").alias("label")).agg(
        count("*").alias("cnt")
    )


def threat_mix(classified: DataFrame) -> DataFrame:
    """Count events per label, in descending order of count."""
    return label_counts(classified).orderBy(desc("cnt"), "label")


def threat_digest(classified: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each label's most frequent message patterns, with distinct IP and user counts."""
    pattern = apply_masks(col("event"), (ADDRESS_MASK, USER_MASK)).alias("pattern")
    by_actor = classified.groupBy(
        col("top_label").alias("label"), pattern, "src_ip", "user_name"
    )
    patterns = (
        by_actor.count()
        .groupBy("label", "pattern")
        .agg(
            F.sum("count").alias("events"),
            count_distinct("src_ip").alias("addresses"),
            count_distinct("user_name").alias("users"),
        )
    )
    ranked = top_n_per_group(
        patterns, ["label"], [desc("events"), asc("pattern")], top_n
    )
    return ranked.where(all_not_null("label")).select(
        "label", "place", *patterns.columns[1:]
    )


def daily_handoff(classified: DataFrame, benign_label: str = "benign") -> DataFrame:
    """Return daily event and threat counts, with the top threat label, IP, user, host and hour.

    A single pass counts each threat under all five facets and each other event under a null facet.
    """
    facets = {
        "top_label": col("top_label"),
        "top_src_ip": col("src_ip"),
        "top_user": col("user_name"),
        "top_host": col("host"),
        "peak_hour": truncate_to_hour("event_ts").cast("string"),
    }
    facet_values = when(col("top_label") != benign_label, array(*facets.values()))
    counts = (
        classified.where(all_not_null("event_ts"))
        .select(event_date(), posexplode_outer(facet_values).alias("facet", "value"))
        .groupBy("event_date", "facet", "value")
        .count()
    )
    facet, row_count = col("facet"), col("count")
    daily = counts.groupBy("event_date").agg(
        F.sum(when(facet.isNull() | (facet == 0), row_count)).alias("events"),
        F.sum(when(facet == 0, row_count).otherwise(0)).alias("threats"),
        *(
            most_frequent(when(facet == i, col("value")), row_count).alias(name)
            for i, name in enumerate(facets)
        ),
    )
    return daily.withColumn("peak_hour", col("peak_hour").cast("timestamp_ntz"))


def label_agreement(classified_reviews: DataFrame) -> DataFrame:
    """Build the confusion matrix of the analysts' ``label`` against the predicted ``top_label``.

    Each cell includes its share of the actual and predicted totals. On the diagonal, these are
    recall and precision.
    """
    confusion_matrix = (
        classified_reviews.where(all_not_null("label"))
        .groupBy("label", col("top_label").alias("predicted"))
        .agg(count("*").alias("reviews"))
    )
    return confusion_matrix.withColumns(
        {
            f"share_of_{axis}": col("reviews")
            / F.sum("reviews").over(Window.partitionBy(axis))
            for axis in ("label", "predicted")
        }
    )


def phrase_suggestions(
    classified_reviews: DataFrame,
    top_n: int = 10,
    min_precision: float = 0.8,
    min_missed: int = 3,
) -> DataFrame:
    """Suggest bigrams to add to the phrase list, based on misclassified reviews.

    A bigram is suggested for a label if analysts assigned that label to at least ``min_precision``
    of the reviews containing it. Bigrams are ranked by how many of those the classifier ``missed``.
    """
    is_misclassified = col("top_label") != col("label")
    bigrams = classified_reviews.where(all_not_null("label", "top_label")).select(
        "label", "top_label", explode(extract_bigrams(lower("event"))).alias("phrase")
    )
    counts = bigrams.groupBy("phrase", "label").agg(
        count("*").alias("reviews"), count_if(is_misclassified).alias("missed")
    )
    # Each phrase's window partition has only one row per label.
    precision = col("reviews") / F.sum("reviews").over(Window.partitionBy("phrase"))
    candidates = counts.withColumn("precision", precision).where(
        (col("precision") >= min_precision) & (col("missed") >= min_missed)
    )
    ranked = top_n_per_group(
        candidates, ["label"], [desc("missed"), asc("phrase")], top_n
    )
    return ranked.select("label", "place", "phrase", "reviews", "missed", "precision")
