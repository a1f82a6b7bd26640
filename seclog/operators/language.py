"""Generate narrative summaries and zero-shot labels with a language model.

No model ships with the library. Without one, each operator falls back to a simpler Spark-only
method, and the ``method`` column of the result records which was used.
"""

import re
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, when

from seclog.errors import ModelError
from seclog.functions.events import context, is_suspicious, log_line, render_template
from seclog.functions.text import mask_tokens_with_digits, normalize_for_search
from seclog.functions.times import truncate_to_hour
from seclog.models import LanguageModel
from seclog.operators.classification import classify
from seclog.operators.inference import (
    REJECTED,
    classify_with_model,
    summarize_with_model,
)
from seclog.operators.joins import lookup_join
from seclog.operators.learning import predict, train_classifier
from seclog.operators.profiles import profile
from seclog.schemas import THREAT_PHRASES
from seclog.sources.folders import materialize

LABEL_DESCRIPTIONS = {
    "benign": "normal activity: accepted, allowed, approved, confirmed, passed or successful",
    "credential_attack": "guessing of logins: a wrong, invalid or leaked password or passphrase, "
    "an unknown or locked account, a bad reputation",
    "mfa_failure": "an MFA challenge, code or prompt that was rejected, dismissed or timed out",
    "bot_or_rate_abuse": "a bot, crawler or headless client with excessive calls, throttled or "
    "exhausted",
    "waf_block": "a WAF or firewall blocked, stopped or dropped an injection or traversal attempt",
    "admin_risk": "admin, root or owner privilege, an audit trail disabled, a safeguard skipped",
    "payment_fraud": "fraud with a payment or card: flagged, held, disputed or of high risk",
}

_NARRATIVE_PROMPT = (
    "These are lines of security logs, or accounts of such lines. In one short paragraph, tell "
    "the next shift what happened and what needs attention. Use only what is given.\n\n"
)
_RETRY_PROMPT = (
    "Your answer must be exactly one of the labels below, and nothing else.\n"
)
# Placeholder for null fields in a prompt, so that the rest of the event still reaches the model.
_MISSING = "-"
# A sentence is omitted if a value in its template is null.
_FACT_TEMPLATES = (
    "{events} events were logged, of which {suspicious} were refused, forbidden or throttled.",
    "They run from {first_seen} to {last_seen} UTC.",
    'The commonest message was "{top_message}".',
    "Suspicious responses peaked in the hour from {top_hour}.",
    "The address with the most of them was {top_address}.",
    "The account most affected was {top_account}.",
    'Their commonest message was "{top_warning}".',
)
_SCOPE_COLUMNS = ["scope", "sourcetype"]
_CLASSIFIER_INPUT_COLUMNS = [
    "event",
    "http_status",
    "uri",
    "sourcetype",
    "action",
    "severity",
]


def generate_narratives(
    events: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Summarise events in prose, with one row for scope ``all`` and one per ``sourcetype``.

    The model summarises each sourcetype from all its log lines, without truncation or
    deduplication, and then combines those summaries for ``all``. Without a model, the narrative is
    a templated list of key facts.
    """
    if model is None:
        facts = _summarize_key_facts(
            events.withColumn("pattern", mask_tokens_with_digits("event"))
        )
        return facts.withColumn("method", lit("key_facts"))

    def summarize_texts(texts: list[str]) -> str:
        return model([_NARRATIVE_PROMPT + "\n".join(texts)])[0]

    line = log_line(_MISSING)
    summaries = summarize_with_model(
        events, line, summarize_texts, ["sourcetype"], keep_repeats=True
    )
    summaries = materialize(summaries).withColumn("scope", lit("sourcetype"))
    rescoped = summaries.withColumn("scope", lit("all"))
    combined = summarize_with_model(
        rescoped, col("summary"), summarize_texts, ["scope"], keep_repeats=True
    )
    totals = rescoped.groupBy("scope").agg(F.sum("messages").alias("messages"))
    overall = lookup_join(totals, combined.drop("messages"), ["scope"])
    return summaries.unionByName(overall, allowMissingColumns=True).select(
        *_SCOPE_COLUMNS,
        col("messages").alias("events"),
        col("summary").alias("narrative"),
        lit("model").alias("method"),
    )


def _expand_scopes(rows: DataFrame) -> DataFrame:
    scoped = rows.withColumn("scope", explode(lit(["all", "sourcetype"])))
    return scoped.withColumn(
        "sourcetype", when(col("scope") != "all", col("sourcetype"))
    )


def _summarize_key_facts(events: DataFrame) -> DataFrame:
    facts = profile(
        _expand_scopes(events),
        _SCOPE_COLUMNS,
        message="pattern",
        hour=when(is_suspicious(), truncate_to_hour("event_ts").cast("string")),
        address=when(is_suspicious(), col("src_ip")),
        account=when(is_suspicious(), col("user_name")),
        warning=when(is_suspicious(), col("pattern")),
    )
    narrative = concat_ws(" ", *map(render_template, _FACT_TEMPLATES))
    return facts.select(*_SCOPE_COLUMNS, "events", narrative.alias("narrative"))


def classify_zero_shot(
    events: DataFrame,
    model: LanguageModel | None = None,
    descriptions: Mapping[str, str] = LABEL_DESCRIPTIONS,
) -> DataFrame:
    """Add a ``top_label`` to every event, using only a short description of each label.

    Each distinct context is sent to the model once, untruncated and unmasked. An invalid answer is
    retried with a stricter prompt; if that also fails, the label is null and ``method`` is
    ``no_answer``. Without a model, events are pseudo-labelled by word overlap between their message
    and the descriptions, and a classifier trained on them labels all events.
    """
    if model is None:
        examples = events.groupBy(*_CLASSIFIER_INPUT_COLUMNS).count()
        labelled = predict(
            events,
            train_classifier(_label_by_word_overlap(examples, descriptions), "count"),
        )
        labelled = labelled.drop("confidence").withColumnRenamed(
            "predicted", "top_label"
        )
        return labelled.withColumn("method", lit("self_training"))

    label_options = "".join(
        f"{label}: {description}\n" for label, description in descriptions.items()
    )
    prompt = f"Which label fits the log event? Answer with the label alone.\n{label_options}\nEvent: "

    def query_model(texts: list[str], prefix: str) -> list[str]:
        answers = model([prefix + prompt + text for text in texts]) if texts else []
        if len(answers) != len(texts):
            raise ModelError(f"{len(answers)} completions for {len(texts)} prompts")
        return [answer.strip(" \n.'\"`").lower() for answer in answers]

    def classify_batch(texts: list[str], labels: list[str]) -> list[str]:
        answers = dict(zip(texts, query_model(texts, "")))
        retry_texts = [text for text in texts if answers[text] not in labels]
        answers |= zip(retry_texts, query_model(retry_texts, _RETRY_PROMPT))
        return [answers[text] for text in texts]

    labelled = classify_with_model(
        events, context(_MISSING), list(descriptions), classify_batch
    )
    is_answered = col("top_label") != REJECTED
    return labelled.withColumns(
        {
            "top_label": when(is_answered, col("top_label")),
            "method": when(is_answered, "model").otherwise("no_answer"),
        }
    )


def _label_by_word_overlap(
    events: DataFrame, descriptions: Mapping[str, str]
) -> DataFrame:
    """Label events by description word overlap; unmatched 2xx/3xx events get the first label."""
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    keywords = {
        (label, f" {word}", 1)
        for label, description in descriptions.items()
        for word in set(re.findall(r"\w+", description.lower())) - stop_words
    }
    phrases = events.sparkSession.createDataFrame(sorted(keywords), THREAT_PHRASES)
    classified = classify(
        events, normalize_for_search("event"), list(descriptions), phrases
    )
    is_confident = (col("score") > 0) | col("http_status").between(200, 399)
    return classified.withColumn("label", when(is_confident, col("top_label")))
