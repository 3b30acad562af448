"""Quality filtering with two fixed base rules and a decision list trained on labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from everwas.llm.blocks import apply_in_blocks, make_struct_array
from everwas.llm.decision_list import DecisionList, learn_decision_list
from everwas.llm.frames import safe_divide, unique_column_name, with_struct_fields
from everwas.llm.words import TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_sentence_ends",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Train a decision list for quality filtering from `labels` (`doc_id`, `quality`: 1 is good, 0 is bad).

    At most `max_labelled` labelled documents are sampled by a hash of their id, and their features are collected
    to the driver. Documents that fail the base rules are excluded, since the decision list is never applied to
    them. Null ids and labels are ignored, and a document with conflicting labels counts as bad. With no labels,
    the resulting list keeps every document.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg((F.min("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    labelled_counts = labelled.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        "good",
        _text_counts_column().alias("counts"),
    )
    features = _build_features(F.col("counts"))
    sample = (
        labelled_counts.filter(~_fails_base_rules(F.col("counts")))
        .select(
            "draw", "good", *(value.alias(name) for name, value in features.items())
        )
        .orderBy("draw")
        .limit(max_labelled)
        .toArrow()
    )
    return learn_decision_list(
        {name: sample[name].to_numpy() for name in features},
        np.array(sample["good"], bool),
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `COUNT_COLUMNS` for the full text, `base_failed`, `kept` and the learned `rule` that matched, if any.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are in repeated
    trigrams. Null or empty text has all-zero counts and therefore fails. Rows are evaluated independently
    without a shuffle, so duplicates get the same result and other columns may be of any type.
    """
    counts_col = unique_column_name(docs, "counts")
    return with_struct_fields(
        docs.withColumn(counts_col, _text_counts_column()),
        _build_quality_result(F.col(counts_col), rules),
    ).drop(counts_col)


def filter_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, unchanged."""
    counts_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(counts_col, _text_counts_column())
        .filter(_build_quality_result(F.col(counts_col), rules)["kept"])
        .drop(counts_col)
    )


def _build_quality_result(counts: Column, rules: DecisionList) -> Column:
    features = _build_features(counts)
    base_failed = _fails_base_rules(counts)
    return F.struct(
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        (~base_failed & rules.verdict(features)).alias("kept"),
        F.when(~base_failed, rules.reason(features)).alias("rule"),
    )


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _build_features(counts: Column) -> dict[str, Column]:
    n_words = counts["n_words"]
    n_lines = counts["n_lines"]
    return {
        "symbols_per_word": safe_divide(counts["n_symbols"], n_words),
        "mean_word_length": safe_divide(counts["word_chars"], n_words),
        "repeated_word_share": safe_divide(counts["n_repeat_words"], n_words),
        "repeated_line_share": safe_divide(counts["n_dup_lines"], n_lines),
        "letter_word_share": safe_divide(counts["n_letter_words"], n_words),
        "upper_word_share": safe_divide(counts["n_upper_words"], n_words),
        "sentence_ends_per_word": safe_divide(counts["n_sentence_ends"], n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "words": n_words.cast("double"),
    }


def _text_counts_column() -> Column:
    return apply_in_blocks(
        _compute_text_counts,
        F.col("text"),
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return words.sum_by_text(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    return make_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        n_repeat_words=words.sum_by_text(_mark_repeated_windows(words)),
        n_lines=np.array([len(lines) for lines in lines_by_text]),
        n_letter_words=sum_per_text(pc.match_substring_regex(words.vocabulary, r"\pL")),
        n_upper_words=sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        n_sentence_ends=sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"[.!?]$")
        ),
    )


def _mark_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. N-grams are dictionary-encoded word by word, not hashed."""
    ngram_ids, starts = words.windows(REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        extended_ids = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        ngram_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
