"""Extract the main text of web pages by classifying their text blocks.

Articles consist of long blocks with few links, whereas boilerplate is short and link-dense
(Kohlschütter, Fankhauser and Nejdl, WSDM 2010). A decision tree classifies each block using its
word count and link density, those of its neighbours, and features from the markup. The tree is
trained on a small labelled dataset and applied as a plain column expression, with no shuffle.
"""

from collections.abc import Callable, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from seclog.llm.batches import map_text_batches
from seclog.llm.columns import PassthroughColumns, let, text_or_empty
from seclog.llm.html_blocks import ARTICLE, MAIN, UNMARKED, Block, split_blocks

_COUNT_FIELDS = Block._fields[1:]


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans that are true for main text."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: hand-written outlines of common page layouts."""
    with (resources.files(__package__) / "labelled_blocks.csv").open("rb") as file:
        return spark.createDataFrame(csv.read_csv(file))


def extract_blocks(
    pages_df: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Explode ``html`` into one row per block. Add ``is_main`` labels to use the rows for training."""
    passthrough = PassthroughColumns(keep)
    blocks_df = passthrough.take(
        pages_df,
        posexplode(_parse_blocks(text_or_empty("html"))).alias("place", "block"),
    )
    return passthrough.restore(blocks_df, "place", "block.*")


def train_tree(labelled_df: DataFrame, max_depth: int = 8) -> Tree:
    """Fit a tree on complete pages of ``extract_blocks`` rows with a nullable ``is_main`` label."""
    sorted_blocks = sort_array(collect_list(struct("place", "is_main", *_COUNT_FIELDS)))
    pages_df = (
        labelled_df.dropna(subset=_COUNT_FIELDS)
        .groupBy("page_id")
        .agg(sorted_blocks.alias("blocks"))
    )

    def build_example(block: Column, features: dict[str, Column]) -> Column:
        feature_cols = (value.alias(name) for name, value in features.items())
        return struct(block["is_main"].cast("double").alias("label"), *feature_cols)

    examples_df = pages_df.select(
        inline(_map_blocks(col("blocks"), build_example))
    ).dropna()
    if examples_df.isEmpty():
        raise ValueError("a tree needs at least one labelled block")
    feature_names = examples_df.columns[1:]
    training_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples_df)
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, impurity="entropy", seed=0
    )

    def convert_node(node) -> Tree:
        if node.numDescendants() == 0:
            return node.prediction() == 1
        branches = convert_node(node.leftChild()), convert_node(node.rightChild())
        return Split(
            feature_names[node.split().featureIndex()],
            node.split().threshold(),
            *branches,
        )

    return convert_node(classifier.fit(training_df)._call_java("rootNode"))


def extract_text(
    pages_df: DataFrame, tree: Tree, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract the main ``text`` and its length, ``n_chars``, from each page's ``html``.

    Blocks are separated by blank lines. Malformed HTML is parsed on a best-effort basis. Null or
    empty pages, and pages with no main block, yield an empty string.
    """

    def get_main_text(block: Column, features: dict[str, Column]) -> Column:
        return when(_evaluate_tree(tree, features), block["text"])

    passthrough = PassthroughColumns(keep)
    parsed_df = passthrough.take(
        pages_df, _parse_blocks(text_or_empty("html")).alias("blocks")
    )
    text_df = parsed_df.withColumn(
        "text", array_join(_map_blocks(col("blocks"), get_main_text), "\n\n")
    )
    return passthrough.restore(
        text_df, "text", length("text").cast("long").alias("n_chars")
    )


def _parse_blocks(html: Column) -> Column:
    dtype = pa.list_(
        pa.struct({"text": pa.string()} | dict.fromkeys(_COUNT_FIELDS, pa.int64()))
    )

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array([split_blocks(page) for page in pages.to_pylist()], dtype)

    count_fields_ddl = ", ".join(f"{name}: long" for name in _COUNT_FIELDS)
    return map_text_batches(
        html, parse_batch, f"array<struct<text: string, {count_fields_ddl}>>"
    )


def _map_blocks(
    blocks: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply ``func(block, features)`` to each block of a page."""

    def count_prose_words(min_region: int) -> Column:
        region_blocks = F.filter(blocks, lambda block: block["region"] >= min_region)
        return aggregate(
            region_blocks, lit(0.0), lambda acc, b: acc + b["words"] - b["link_words"]
        )

    def build_features(
        block: Column, index: Column, region_ratios: Column
    ) -> dict[str, Column]:
        features = {
            "region": block["region"],
            "prominence": try_divide(lit(1), block["heading"]),
            # Fraction of the page's non-link words in regions ranked higher than this block's.
            "prose_elsewhere": get(region_ratios, block["region"].cast("int")),
        }
        for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
            context_block = get(blocks, index + offset)
            features[f"{prefix}words"] = context_block["words"]
            features[f"{prefix}link_density"] = try_divide(
                context_block["link_words"], context_block["words"]
            )
        return {name: coalesce(value, lit(0.0)) for name, value in features.items()}

    ratios = array(
        *(
            try_divide(count_prose_words(region), count_prose_words(UNMARKED))
            for region in (MAIN, ARTICLE)
        )
    )
    return let(
        ratios,
        lambda r: transform(blocks, lambda b, i: func(b, build_features(b, i, r))),
    )


def _evaluate_tree(tree: Tree, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    within_threshold = features[tree.feature] <= tree.threshold
    return when(within_threshold, _evaluate_tree(tree.up_to, features)).otherwise(
        _evaluate_tree(tree.above, features)
    )
