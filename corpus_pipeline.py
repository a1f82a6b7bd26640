"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the input columns, regardless of their names. Every stage handles
nulls in any column, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from seclog.llm import decontamination, mixing, near_duplicates, quality, substrings
from seclog.llm.queries import SOURCE_MIX, read_table, spread
from seclog.sources.folders import scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_quality(spread(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster.

    Documents with no words are kept as singleton clusters.
    """
    return near_duplicates.drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update ``n_chars``. Rows left empty are kept."""
    cleaned_df = substrings.remove_repeated_substrings(docs)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, excluding documents with no words."""
    return mixing.apply_mix(docs, SOURCE_MIX)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("decontamination", decontaminate_documents),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
