"""Predefined queries that apply each operator to a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `pages`
(page_id, url, html). Vocabularies are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from everwas.llm import (
    bpe,
    fingerprints,
    jaccard,
    language,
    main_text,
    packing,
    pii,
    quality,
    substrings,
)
from everwas.llm.frames import split_words
from everwas.llm.vocabulary import Vocabulary
from everwas.plans.sizes import repartition_if_small
from everwas.sources.tables import TableFolder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SURROGATE_SECRET_CONF = "spark.everwas.surrogateSecret"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, sf_dir).read(name)


def read_texts(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Read `doc_id`, `text` and any extra columns from the `documents` table."""
    return repartition_if_small(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", *extra_columns)
    )


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret. The default is public, so its surrogates are reversible."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "for trials only")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, holding a third of the documents out of training for evaluation."""
    docs = read_texts(spark, sf_dir, "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "mixture"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    classifier = main_text.train_block_classifier(main_text.labelled_blocks(spark))
    pages = main_text.extract_main_text(
        repartition_if_small(read_table(spark, sf_dir, "pages")), classifier
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.encode_and_decode(read_texts(spark, sf_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learnt from `labels`."""
    docs = read_texts(spark, sf_dir)
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return per-document word counts and a digest of the remaining words."""
    remaining_text = F.concat_ws(" ", split_words(F.col("text")))
    cleaned = substrings.remove_repeated_windows(read_texts(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def fingerprint_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well fingerprints distinguish a half-rewritten document from an unrelated one.

    Each document is compared with the next one, and with a copy whose second half is replaced by the start of the next.
    """
    half_length = F.floor(F.col("n_chars") / 2)
    edited = F.concat(
        F.left("text", F.col("n_chars") - half_length), F.left("next_text", half_length)
    )
    pairs = fingerprints.with_next_document(read_table(spark, sf_dir, "documents"))
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", edited
    )
    pairs = pairs.withColumn(
        "edited_fingerprint", fingerprints.fingerprint(F.col("edited"))
    )
    original_fp = F.col("fingerprint")
    edited_fp = F.col("edited_fingerprint")
    next_fp = F.col("next_fingerprint")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.format_fingerprint(original_fp).alias("fingerprint"),
        fingerprints.format_fingerprint(edited_fp).alias("edited_fingerprint"),
        fingerprints.estimate_jaccard_similarity(original_fp, edited_fp).alias(
            "near_edited"
        ),
        fingerprints.estimate_jaccard_similarity(original_fp, next_fp).alias(
            "near_next"
        ),
        fingerprints.estimate_containment(original_fp, edited_fp).alias(
            "contained_in_edited"
        ),
        fingerprints.estimate_containment(next_fp, edited_fp).alias(
            "next_contained_in_edited"
        ),
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogates."""
    return pii.replace_personal_data(
        read_texts(spark, sf_dir), get_surrogate_key(spark)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard.similarity_components(read_texts(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    vocabulary = Vocabulary.from_tokenizer_file(tokenizer_path(TRAINING_TOKENIZER))
    pieces = packing.tokenize_into_pieces(read_texts(spark, sf_dir), vocabulary)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
