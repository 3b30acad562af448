"""Exact substring deduplication: remove every repeated word window in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. A window's
anchor is its minimizer, the smallest hash among its word n-grams. Consecutive windows with the same anchor
form a passage. Identical windows have the same anchor, so each passage only queries its anchor's shard.

1. Split texts into passages. Drop those whose anchor occurs only once in the corpus, since they cannot match.
2. Deduplicate passages so that each is shuffled once. Windows with a skewed anchor, one shared by many distinct
   passages, are re-anchored on longer n-grams and ultimately on the whole window.
3. Index each shard's passages and run backward search on them. Matches at least one window long are joined
   back to every document that contains the passage.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from everwas.llm.blocks import blocks, rebatch_by_key, apply_in_blocks, enumerate_runs
from everwas.llm.fm_index import FMIndex
from everwas.llm.frames import (
    MAX_BROADCAST_KEYS,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from everwas.llm.words import TokenizedTexts
from everwas.plans.scratch import checkpoint_to_parquet

_ROW_KEY_COLUMNS = ["row_id", "row_hash"]
_PASSAGE_KEY_COLUMNS = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = "row_id long, row_hash long, start int, length int, anchor long, digest long, known boolean, lane int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


@dataclass(frozen=True)
class WindowConfig:
    """Deduplication settings. `width` is the window size in words; the rest affect performance only.

    Each shard indexes about `shard_bytes` of text. An anchor is skewed if more than `crowd` distinct passages
    share it. The `max_crowded` most skewed anchors are split, and any others result in larger shards.
    """

    width: int = 35
    anchor_words: int = 8
    shard_bytes: int = 2**20
    crowd: int = 500
    max_crowded: int = 1_000_000

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.width:
            raise ValueError(
                "an anchor needs at least one word and no more than a window"
            )

    @property
    def run_lengths(self) -> list[int]:
        """The anchor n-gram lengths in ascending order. Each is used when the previous one yields a skewed anchor."""
        return sorted(
            {self.anchor_words, (self.anchor_words + self.width) // 2, self.width}
        )


def remove_repeated_windows(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove from `text` every word in a window that also occurs at another position, in the same or any document.

    Duplicates are detected on the input text, and all occurrences are removed. Adds `n_words` (before removal),
    `n_removed` and `removed`, the spans of word indices (zero-based `start`, exclusive `end`). Each word is removed
    with its trailing whitespace; all other text is preserved. Null, empty and short texts are unchanged. Duplicate
    rows count as repeats, and ids may be null. Identical passages are identified by two 64-bit hashes.
    """
    texts = docs.select(
        *(key.alias(name) for key, name in zip(row_key(), _ROW_KEY_COLUMNS)), "text"
    )
    occurrences, passages = _find_candidate_passages(texts, windows)

    # Both joins read the same document rows on the same join keys, so Spark shuffles the texts only once.
    join_keys = [unique_column_name(docs, name) for name in _ROW_KEY_COLUMNS]
    list_column = unique_column_name(docs, "notes")
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key())))

    def collect_by_document(rows: DataFrame, *fields: str) -> DataFrame:
        return (
            rows.groupBy(*_ROW_KEY_COLUMNS)
            .agg(F.collect_list(F.struct(*fields)))
            .toDF(*join_keys, list_column)
        )

    candidate_docs = keyed_docs.join(
        collect_by_document(
            passages, *_PASSAGE_KEY_COLUMNS, "copied", "start", "length"
        ),
        join_keys,
    )
    passage_texts = candidate_docs.mapInArrow(
        partial(_extract_passage_words, list_column),
        "anchor long, digest long, copied boolean, text string",
    )
    matches = passage_texts.repartition("anchor").sortWithinPartitions("anchor")
    matches = matches.mapInArrow(
        partial(_match, windows), "anchor long, digest long, first int, last int"
    )
    spans = occurrences.join(matches, _PASSAGE_KEY_COLUMNS).selectExpr(
        *_ROW_KEY_COLUMNS, "start + first AS start", "start + last AS end"
    )
    docs_with_spans = keyed_docs.join(
        collect_by_document(spans, "start", "end"), join_keys, "left"
    )
    result_schema = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    return with_struct_fields(
        docs_with_spans,
        apply_in_blocks(
            _remove_spans,
            F.struct("text", F.col(list_column).alias("spans")),
            result_schema,
        ),
    ).drop(*join_keys, list_column)


def _find_candidate_passages(
    texts: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of passages that may contain a repeated window, and one row per distinct passage."""
    spark, skewed_by_level = texts.sparkSession, []
    occurrences = [_find_shared_anchor_occurrences(texts, windows, skewed_by_level)]
    passages = [checkpoint_to_parquet(_deduplicate_passages(occurrences[-1]))]
    for _ in windows.run_lengths[1:]:
        anchor_counts = (
            passages[-1]
            .groupBy("anchor")
            .count()
            .filter(F.col("count") > windows.crowd)
        )
        skewed_anchors = (
            anchor_counts.orderBy(F.desc("count"), "anchor")
            .limit(windows.max_crowded)
            .select("anchor")
            .toArrow()
        )
        if not len(skewed_anchors):
            break
        skewed_by_level.append(np.sort(skewed_anchors["anchor"].to_numpy()))
        skewed_df = F.broadcast(spark.createDataFrame(skewed_anchors))
        passages[-1] = passages[-1].join(skewed_df, "anchor", "left_anti")
        affected_keys = (
            occurrences[-1]
            .join(skewed_df, "anchor", "left_semi")
            .select(*_ROW_KEY_COLUMNS)
        )
        if affected_keys.count() <= MAX_BROADCAST_KEYS:
            texts = texts.join(
                F.broadcast(affected_keys), _ROW_KEY_COLUMNS, "left_semi"
            )
        occurrences.append(
            _find_shared_anchor_occurrences(texts, windows, skewed_by_level)
        )
        passages.append(checkpoint_to_parquet(_deduplicate_passages(occurrences[-1])))
    return reduce(DataFrame.unionByName, occurrences), reduce(
        DataFrame.unionByName, passages
    )


def _find_shared_anchor_occurrences(
    texts: DataFrame, windows: WindowConfig, crowds: list[np.ndarray]
) -> DataFrame:
    emit_occurrences = partial(
        _emit_passage_occurrences,
        windows,
        texts.sparkSession.sparkContext.broadcast(crowds),
    )
    # The salt (`lane`) depends on which texts share a block. Sort first to keep it deterministic across task retries.
    occurrences = texts.sortWithinPartitions(*_ROW_KEY_COLUMNS).mapInArrow(
        emit_occurrences, _OCCURRENCE_SCHEMA
    )
    is_shared = F.count("*").over(Window.partitionBy("anchor", "lane")) > 1
    return checkpoint_to_parquet(
        occurrences.withColumn("known", F.col("known") | is_shared)
        .filter("known")
        .drop("known", "lane")
    )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    any_occurrence = (
        F.first(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "start", "length")
    )
    return occurrences.groupBy(*_PASSAGE_KEY_COLUMNS).agg(
        (F.count("*") > 1).alias("copied"), *any_occurrence
    )


def _compute_anchors(
    words: TokenizedTexts, starts: np.ndarray, width: int, ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the hash of the window's first n-gram."""
    ngram_hashes = words.hashes(
        np.arange(len(words.ids) - ngram_length + 1), ngram_length
    )
    rolling_min, covered = ngram_hashes, 1
    while step := min(covered, width - ngram_length + 1 - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    anchors = rolling_min[starts]
    return anchors, ngram_hashes[starts] == anchors


def _split_into_passages(
    words: TokenizedTexts, windows: WindowConfig, crowds: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Group the windows whose anchors were skewed at every previous level into passages shorter than two windows.

    Returns each passage's text index, start, length, anchor and whether the anchor repeats in it (e.g. periodic text).
    """
    text_idx, starts = words.windows(windows.width)
    for ngram_length, skewed_anchors in zip(windows.run_lengths, crowds):
        anchors, _ = _compute_anchors(words, starts, windows.width, ngram_length)
        is_skewed = (
            skewed_anchors.take(skewed_anchors.searchsorted(anchors), mode="clip")
            == anchors
        )
        text_idx = text_idx[is_skewed]
        starts = starts[is_skewed]
    anchors, anchor_at_start = _compute_anchors(
        words, starts, windows.width, windows.run_lengths[len(crowds)]
    )
    continues_run = np.zeros(len(starts), bool)
    continues_run[1:] = (
        (text_idx[1:] == text_idx[:-1])
        & (np.diff(starts) == 1)
        & (anchors[1:] == anchors[:-1])
    )
    run_starts = np.flatnonzero(~continues_run)
    run_idx, chunk_idx = enumerate_runs(
        -(-np.diff(run_starts, append=len(starts)) // windows.width)
    )
    first_idx = run_starts[run_idx] + chunk_idx * windows.width
    anchor_repeats = np.logical_or.reduceat(
        continues_run & np.roll(anchor_at_start, 1), first_idx
    )
    return (
        text_idx[first_idx],
        starts[first_idx],
        np.diff(first_idx, append=len(starts)) + windows.width - 1,
        anchors[first_idx],
        anchor_repeats,
    )


def _emit_passage_occurrences(
    windows: WindowConfig, crowds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passage occurrences. Only an anchor's first passage in each block (`lane` 0) is compared across blocks.

    Anchors that repeat within a block are flagged as `known`, and their other passages are salted via `lane`.
    """
    for block in blocks(batches):
        words = TokenizedTexts(block["text"])
        text_idx, starts, lengths, anchors, anchor_repeats = _split_into_passages(
            words, windows, crowds.value
        )
        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        salts = np.arange(len(anchors), dtype=np.int32)
        salts[first_idx] = 0
        yield pa.record_batch(
            {
                **{name: block[name].take(text_idx) for name in _ROW_KEY_COLUMNS},
                "start": (starts - words.offsets[text_idx]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors,
                "digest": words.hashes(starts, lengths),
                "known": anchor_repeats | (counts[inverse] > 1),
                "lane": salts,
            }
        )


def _extract_passage_words(
    wanted: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each passage listed in the column named by `wanted`."""
    for block in blocks(batches):
        passages = block[wanted].flatten()
        bounds = zip(
            passages.field("start").to_numpy().tolist(),
            passages.field("length").to_numpy().tolist(),
        )
        passage_texts = []
        for text, count in zip(
            block["text"].cast(pa.large_binary()).to_pylist(),
            block[wanted].value_lengths(),
        ):
            words = text.split()
            passage_texts += [
                b" ".join(words[start : start + n])
                for _, (start, n) in zip(range(count.as_py()), bounds)
            ]
        metadata = {
            name: passages.field(name) for name in (*_PASSAGE_KEY_COLUMNS, "copied")
        }
        yield pa.record_batch(
            {**metadata, "text": pa.array(passage_texts, pa.binary()).view(pa.string())}
        )


def _match(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard and yield the passage spans that occur more than once and are at least one window long."""
    for shard in rebatch_by_key(batches, "anchor", windows.shard_bytes):
        words = TokenizedTexts(shard["text"])
        index = FMIndex(words.ids, words.offsets)
        # A passage always matches itself, which only counts if it was deduplicated from multiple copies.
        min_occurrences = np.where(shard["copied"].to_numpy(zero_copy_only=False), 1, 2)

        def find_matches(
            passage_idx: np.ndarray, ends: np.ndarray, limits: np.ndarray
        ) -> tuple[np.ndarray, pa.RecordBatch]:
            lengths = index.matching_statistics(
                words.ids,
                words.offsets[passage_idx] + ends,
                limits,
                min_occurrences[passage_idx],
            )
            bounds = {
                "first": (ends - lengths).astype(np.int32),
                "last": ends.astype(np.int32),
            }
            matches = pa.record_batch(
                {
                    **{
                        name: shard[name].take(passage_idx)
                        for name in _PASSAGE_KEY_COLUMNS
                    },
                    **bounds,
                }
            )
            return lengths, matches.filter(lengths >= windows.width)

        # One backward search from the end resolves most passages. Windows outside that match are searched individually.
        suffix_lengths, suffix_matches = find_matches(
            np.arange(len(shard)), words.counts, words.counts
        )
        passage_idx, starts = enumerate_runs(
            words.counts - np.maximum(suffix_lengths, windows.width - 1)
        )
        _, window_matches = find_matches(
            passage_idx,
            starts + windows.width,
            np.full(len(passage_idx), windows.width),
        )
        yield from (suffix_matches, window_matches)


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    texts = rows.field("text")
    spans = rows.field("spans")
    bounds = zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    results = []
    for text, count in zip(
        texts.to_pylist(), spans.value_lengths().fill_null(0).to_pylist()
    ):
        if not count:
            results.append((text, len((text or "").encode().split()), 0, []))
            continue
        removed = _merge_spans(sorted(next(bounds) for _ in range(count)))
        words = _WORD_AND_SPACE.findall(text)
        boundaries = [
            0,
            *(boundary for span in removed for boundary in span),
            len(words),
        ]
        remaining_text = "".join(
            "".join(words[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        leading_space = text[: _WORD_AND_SPACE.search(text).start()]
        results.append(
            (
                leading_space + remaining_text,
                len(words),
                sum(end - start for start, end in removed),
                removed,
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = spans[:1]
    for start, end in spans[1:]:
        if start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
