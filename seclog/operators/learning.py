"""Train, apply and evaluate a Spark ML threat classifier."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, lit, try_divide

from seclog.functions.events import all_not_null
from seclog.functions.times import HOUR, to_micros
from seclog.operators.regression import fit_logistic
from seclog.sources.folders import materialize

# Features are the message tokens, the context fields and some feature crosses. Tokens with digits
# are identifiers or measurements and are excluded. Written in SQL so that feature extraction is
# saved with the model, which prevents training/serving skew.
_FEATURES = r"""
    SELECT * EXCEPT (_words), concat(_words, array(
        concat_ws(' ', 'status:', http_status),
        concat_ws(' ', 'action:', action),
        concat_ws(' ', 'sourcetype:', lower(sourcetype)),
        concat_ws(' ', 'severity:', lower(severity)),
        concat_ws(' ', 'path:', regexp_replace(lower(substring_index(uri, '?', 1)), r'\d+', '0')),
        concat_ws(' ', 'outcome:', action, http_status),
        concat_ws(' ', 'message:', _words),
        concat_ws(' ', 'case:', _words, action, http_status)
    )) AS _terms
    FROM (
        SELECT *, regexp_extract_all(
            lower(regexp_replace(concat_ws(' ', '', event), ' [^ 0-9]*+[0-9][^ ]*+', '')),
            r'\p{L}+', 0
        ) AS _words
        FROM __THIS__
    )
"""


def split_by_review_time(
    reviews: DataFrame, test_hours: int = 168
) -> tuple[DataFrame, DataFrame]:
    """Split labelled reviews into (training, test), holding out the latest ``test_hours``."""
    labelled = reviews.where(all_not_null("label"))
    latest_micros = labelled.agg(to_micros(F.max("reviewed_ts"))).first()[0]
    is_test = lit(latest_micros) - to_micros("reviewed_ts") < test_hours * HOUR
    return labelled.where(~is_test), labelled.where(is_test)


def train_classifier(
    labelled: DataFrame,
    weight: str | None = None,
    features: int = 1 << 15,
    max_passes: int = 500,
) -> PipelineModel | None:
    """Fit a logistic regression on events that have a ``label``, or return None if there are none.

    The optional ``weight`` column gives the number of events a row represents (default 1). Events
    with identical features and label are aggregated into one weighted row, so each optimiser pass
    scans far fewer rows. Terms are hashed into ``features`` buckets, so none is dropped. Raises
    ``ModelError`` if the fit does not converge within ``max_passes``.
    """
    extractor = SQLTransformer(statement=_FEATURES)
    terms = extractor.transform(labelled.where(all_not_null("label")))
    event_count = F.sum(weight) if weight else count("*")
    examples = materialize(
        terms.groupBy("_terms", "label").agg(event_count.alias("count"))
    )
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_x", binary=True, numFeatures=features
    )
    indexer_model = indexer.fit(examples)
    encoded = hashing_tf.transform(indexer_model.transform(examples)).select(
        "_x", "_class", "count"
    )
    lr_model = fit_logistic(
        encoded,
        features,
        len(indexer_model.labels),
        penalty=0.001,
        tolerance=1e-4,
        max_passes=max_passes,
    )
    lr_model.setFeaturesCol("_x").setPredictionCol("_choice")
    lr_model.setProbabilityCol("_chances").setRawPredictionCol("_margins")
    decoder = IndexToString(
        inputCol="_choice", outputCol="predicted", labels=indexer_model.labels
    )
    return PipelineModel([extractor, hashing_tf, lr_model, decoder])


def predict(events: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``, both null without a model. No shuffle."""
    if model is None:
        null_col = lit(None)
        return events.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    confidence = array_max(vector_to_array(col("_chances"))).alias("confidence")
    return model.transform(events).select(*events.columns, "predicted", confidence)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``reviews`` and ``correct`` counts and the resulting ``accuracy``."""
    correct = count_if(col("label") == col("predicted"))
    return predictions.agg(
        count("*").alias("reviews"),
        correct.alias("correct"),
        try_divide(correct, count("*")).alias("accuracy"),
    )
