"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the
last return the `documents` schema, with `n_chars` recomputed if the text changes. Null, empty and duplicate
rows are handled as documented by each stage's operator. Extra columns are dropped.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas import build_session
from everwas.llm.jaccard import drop_near_duplicates
from everwas.llm.packing import tokenize_into_pieces, pack_pieces
from everwas.llm.pii import replace_personal_data
from everwas.llm.quality import filter_quality, learn_quality_rules
from everwas.llm.queries import (
    TRAINING_TOKENIZER,
    read_table,
    get_surrogate_key,
    tokenizer_path,
)
from everwas.llm.substrings import remove_repeated_windows
from everwas.llm.vocabulary import Vocabulary
from everwas.plans.scratch import checkpoint_to_parquet, work_area
from everwas.plans.sizes import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or those learned from `labels`, including null or empty text."""
    docs = _select_document_columns(docs)
    return filter_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each cluster. Documents with no words are always kept."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 35-word windows. Drop a document only if this removes all of its words."""
    deduplicated_df = remove_repeated_windows(_select_document_columns(docs))
    return _recompute_char_counts(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values. No rows are dropped."""
    return _recompute_char_counts(
        replace_personal_data(_select_document_columns(docs), get_surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed 2048-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(
            _select_document_columns(docs),
            Vocabulary.from_tokenizer_file(tokenizer_path(TRAINING_TOKENIZER)),
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing intermediate results to Parquet in the shared directory.

    Only the packed output, which the last stage writes itself, is retained after the run.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with work_area(spark):
        for _, stage in cleaning_stages:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
