"""Pack tokenised documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is computed from the length histogram, which has
at most one entry per token of capacity. The result is as dense as packing the whole corpus on one machine.
On the executors, pieces are numbered within each length and joined to their slots by that number.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from everwas.llm.blocks import (
    bytes_to_binary_array,
    apply_in_blocks,
    enumerate_runs,
    make_list_array,
    lengths_to_offsets,
    broadcast_model,
    make_struct_array,
)
from everwas.llm.bpe import ENCODING_BLOCK_BYTES, encode_block
from everwas.llm.frames import persist_shared, unique_column_name
from everwas.llm.vocabulary import Vocabulary
from everwas.plans.scratch import checkpoint_to_parquet, work_area

# Number of salt buckets used when numbering pieces, so that a common length is spread across tasks to avoid skew.
_SLICES = 1024
_SLOT_FIELDS = (
    "length",
    "first",
    "count",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split into pieces of `capacity` tokens. Only the first can be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, and `ids` as little-endian unsigned 32-bit integers.
    Null or empty text yields one piece containing only the EOS token. Duplicate rows each produce their own
    pieces, `doc_id` may be null, and other columns are dropped.
    """
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    pieces = apply_in_blocks(
        lambda texts: _split_token_ids(
            encode_block(broadcast_vocabulary.value, texts), capacity, eos_id
        ),
        F.col("text"),
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
        ENCODING_BLOCK_BYTES,
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises a `ValueError`.
    Pieces of equal length are assigned slots by a hash of `doc_id` and `piece`. Duplicate rows each get a slot.
    """
    spark = pieces.sparkSession
    with work_area(spark):
        piece_hash = F.xxhash64("doc_id", "piece")
        salted = checkpoint_to_parquet(
            pieces.select(
                F.struct("*").alias("row"),
                "length",
                piece_hash.alias("draw"),
                F.pmod(piece_hash, F.lit(_SLICES)).alias("slice"),
            )
        )
        bucket_counts = checkpoint_to_parquet(salted.groupBy("length", "slice").count())
        length_or_zero = F.when(
            F.col("length").between(1, capacity), F.col("length")
        ).otherwise(0)
        histogram = np.zeros(capacity + 1, np.int64)
        for length, count in (
            bucket_counts.groupBy(length_or_zero).sum("count").collect()
        ):
            histogram[length] = count
        if histogram[0]:
            raise ValueError(
                f"{histogram[0]} pieces have no length from 1 to {capacity}"
            )

        bucket_offset = F.sum("count").over(
            Window.partitionBy("length").orderBy("slice")
        ) - F.col("count")
        index_in_bucket = (
            F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw"))
            - 1
        )
        numbered = salted.join(
            bucket_counts.select("length", "slice", bucket_offset.alias("earlier")),
            ["length", "slice"],
        )
        numbered = numbered.select(
            "row", "length", (F.col("earlier") + index_in_bucket).alias("number")
        )

        # Each packing pattern nearly exhausts one length, so the slot table scales with capacity, not corpus size.
        slots = F.broadcast(spark.createDataFrame(_build_slot_table(histogram)))
        assigned = numbered.join(slots, "length").filter(
            "number >= first AND number < first + count"
        )
        placement = F.struct(
            F.expr("first_sequence + (number - first) DIV per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (number - first) % per_sequence * length").alias(
                "offset"
            ),
        )
        placement_col = unique_column_name(pieces, "place")
        assigned = assigned.select("row.*", placement.alias(placement_col))
        return persist_shared(
            assigned.withColumns(
                {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
            ).drop(placement_col)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids` and their start `offsets`."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and the number of sequences that use each.

    `histogram[n]` is the number of pieces of length `n`, and its last index is the capacity. Each sequence is
    filled greedily with the longest piece that fits. Its shortest piece is then swapped for the best-fitting
    pair of unpacked pieces if that wastes less space. The pattern is repeated while enough pieces remain.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        available, free_space, pattern = remaining.copy(), capacity, Counter()
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            shortest = int(candidate_lengths[-1])
            pattern[shortest] = min(int(available[shortest]), free_space // shortest)
            available[shortest] -= pattern[shortest]
            free_space -= pattern[shortest] * shortest
        if (
            free_space
            and sum(pair := _find_best_pair(available, free_space + shortest))
            > shortest
        ):
            pattern = pattern - Counter([shortest]) + Counter(pair)
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _find_best_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths that best fill `free_space`. Ties favour balanced pairs to save short pieces."""
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(available[: free_space + 1], 2)
    )
    partner_indices = lengths.searchsorted(free_space - lengths, side="right") - 1
    shorter_indices = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return ()
    best_index = shorter_indices[
        (lengths[shorter_indices] + lengths[partner_indices[shorter_indices]]).argmax()
    ]
    return int(lengths[partner_indices[best_index]]), int(lengths[best_index])


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Map ranges of piece numbers to sequences and offsets, with one row per packing pattern and piece length."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )


def _split_token_ids(
    token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.ListArray:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    ids_with_eos = np.insert(
        token_ids.flatten().to_numpy(), lengths_to_offsets(doc_lengths - 1)[1:], eos_id
    ).astype("<u4")
    piece_counts = -(-doc_lengths // capacity)
    doc_index, piece_index = enumerate_runs(piece_counts)
    ends = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    piece_bytes = bytes_to_binary_array(
        ids_with_eos.view(np.uint8), 4 * lengths_to_offsets(ends - starts)
    ).cast(pa.binary())
    pieces = make_struct_array(
        piece=piece_index.astype(np.int32),
        start=starts,
        length=ends - starts,
        ids=piece_bytes,
    )
    return make_list_array(pieces, lengths_to_offsets(piece_counts))
