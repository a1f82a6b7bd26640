"""The operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains one ``<name>.parquet`` for each of these tables:

- ``documents (doc_id, text, lang, source, n_chars)``: the corpus.
- ``labels (doc_id, quality, toxic)``: binary (0 or 1) labels for a subset of the documents.
- ``benchmark (item_id, text)``: evaluation items that must be excluded from training.
- ``pages (page_id, url, html)``: crawled pages. Each URL path ends in the page's document id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, regexp_extract, sha2, size

from seclog.llm import (
    decontamination,
    extraction,
    masked_model,
    mixing,
    quality,
    substrings,
    urls,
)
from seclog.llm.columns import text_or_empty, split_words
from seclog.llm.lexicon import learn_lexicon
from seclog.llm.near_duplicates import find_duplicate_groups
from seclog.llm.token_counts import Vocabulary, count_tokens
from seclog.llm.toxicity import score_toxicity
from seclog.llm.urls import ALLOW, BLOCK, Rule

URL_POLICY = urls.Policy(
    rules=(
        Rule(ALLOW, "com", "/"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(BLOCK, "net", "/es/"),
        Rule(BLOCK, "net", "/fr/"),
    )
)
TOXIC_SCORE = 0.7
SOURCE_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deterministically repartition a table that is too small to give each core an input split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes >= parallelism * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism, key).sortWithinPartitions(key)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    return quality.evaluate_quality(spread(read_table(spark, data_dir, "documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(spread(docs), lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_hits",
        "n_mentions",
    )


def masked_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood under a model trained on the full corpus."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return masked_model.score_texts(docs, masked_model.train_masked_model(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default vocabulary."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return count_tokens(docs, Vocabulary.from_sentencepiece())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate and markup."""
    tree = extraction.train_tree(extraction.load_labelled_blocks(spark))
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return extraction.extract_text(pages, tree, keep=["page_id", "url"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A page is bad if its document is labelled low quality or toxic."""
    pages = read_table(spark, data_dir, "pages")
    raw_doc_id = regexp_extract(urls.extract_path("url"), r"/(\d+)(?:/|\.html)?\z", 1)
    url_doc_ids = pages.select("url", raw_doc_id.try_cast("long").alias("doc_id"))
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad)
    return urls.evaluate_urls(pages, url_doc_ids.join(labels, "doc_id"), URL_POLICY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 80% Jaccard similarity of five-word shingles."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    deduplicated = substrings.remove_repeats_with_stats(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2(concat_ws(" ", split_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word benchmark matches and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        spread(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix 1.5 times the corpus size."""
    return mixing.plan_mix(spread(read_table(spark, data_dir, "documents")), SOURCE_MIX)
