"""Main text extraction from web pages, using a decision tree on shallow block features (Kohlschütter et al., 2010).

Each page is flattened into text blocks. The features are the word count and link density of a block and its two
neighbours, the relative word count of its container, and hints from the page's semantic markup.
"""

from collections.abc import Callable
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas.llm.blocks import apply_in_blocks
from everwas.llm.decision_tree import Tree, classify, learn_decision_tree
from everwas.llm.frames import bind_once, safe_divide, unique_column_name
from everwas.llm.html_blocks import ARTICLE, FURNITURE, Block, extract_text_blocks

_BLOCK_SCHEMA = "text string, words int, link_words int, container_words int, heading boolean, region string"
_BLOCK_ARROW_TYPE = pa.struct(
    zip(
        Block._fields,
        (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.string()),
    )
)


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of synthetic, hand-labelled blocks from typical page layouts."""
    with files("everwas.llm").joinpath("labelled_blocks.csv").open("rb") as csv_file:
        return spark.createDataFrame(csv.read_csv(csv_file))


def train_block_classifier(labelled: DataFrame, max_labelled: int = 20_000) -> Tree:
    """Train a decision tree on at most `max_labelled` blocks, each with a `page`, `position` and `main` label.

    The remaining columns are the `Block` fields other than `text`, as produced by `with_blocks`.
    """
    block = F.struct("position", "main", *Block._fields[1:])
    pages = (
        labelled.dropna()
        .groupBy("page")
        .agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    )

    def build_example(block: Column, features: dict[str, Column]) -> Column:
        return F.struct(
            block["main"].alias("main"),
            *(value.alias(name) for name, value in features.items()),
        )

    examples = pages.select(F.inline(_transform_blocks(F.col("blocks"), build_example)))
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_labelled).toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names[1:]}
    return learn_decision_tree(features, np.array(sample["main"], bool))


def with_blocks(pages: DataFrame, output_col: str = "blocks") -> DataFrame:
    """Add an array column with the text blocks parsed from each page's `html`."""
    return pages.withColumn(
        output_col,
        apply_in_blocks(_parse_pages, F.col("html"), f"array<struct<{_BLOCK_SCHEMA}>>"),
    )


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Add a `text` column with the main content blocks of the full `html`, in order and separated by blank lines.

    Null or empty HTML and pages without main content yield an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently without a shuffle, so duplicates get the same text.
    """
    blocks_col = unique_column_name(pages, "blocks")
    main_texts = _transform_blocks(
        F.col(blocks_col),
        lambda block, features: F.when(classify(classifier, features), block["text"]),
    )
    return (
        with_blocks(pages, blocks_col)
        .withColumn("text", F.concat_ws("\n\n", main_texts))
        .drop(blocks_col)
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_text_blocks(html) for html in pages.to_pylist()],
        pa.list_(_BLOCK_ARROW_TYPE),
    )


def _transform_blocks(
    blocks: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply `func(block, features)` to each block. Missing neighbours at either end are treated as empty blocks."""

    def build_features(page_stats: Column, index: Column) -> dict[str, Column]:
        block, window_features = F.get(blocks, index), {}
        for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
            neighbour = F.get(blocks, index + offset)
            window_features[f"{prefix}link_density"] = safe_divide(
                neighbour["link_words"], neighbour["words"]
            )
            window_features[f"{prefix}words"] = F.coalesce(neighbour["words"], F.lit(0))
        in_article = block["region"] == ARTICLE
        in_boilerplate = (block["region"] == FURNITURE) | page_stats[
            "marks_article"
        ] & ~in_article
        return {
            "set_aside": in_boilerplate.cast("int"),
            "in_article": in_article.cast("int"),
            "heading": block["heading"].cast("int"),
            "container_share": safe_divide(
                block["container_words"], page_stats["fullest_container"]
            ),
            **window_features,
        }

    candidate_blocks = F.filter(blocks, lambda block: block["region"] != FURNITURE)
    page_stats = F.struct(
        F.array_contains(blocks["region"], ARTICLE).alias("marks_article"),
        F.array_max(candidate_blocks["container_words"]).alias("fullest_container"),
    )
    return bind_once(
        page_stats,
        lambda page_stats: F.transform(
            blocks, lambda block, index: func(block, build_features(page_stats, index))
        ),
    )
