"""Byte-level BPE encoding and decoding, driven by a hierarchical-bitmap rank queue.

The distinct pre-tokens in a block of texts are stored as one linked list of bytes. The queue buckets the
position of every adjacent pair by merge rank and pops the entire lowest-rank bucket, which is merged in one
vectorized step. Pre-tokens are never rescanned for their best pair, so a million-byte pre-token costs no more
than a million bytes of short ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from everwas.llm.blocks import (
    bytes_to_binary_array,
    apply_in_blocks,
    strings_to_bytes,
    make_list_array,
    lengths_to_offsets,
    broadcast_model,
    make_struct_array,
)
from everwas.llm.frames import with_struct_fields
from everwas.llm.rank_queue import RankQueue
from everwas.llm.vocabulary import NO_TOKEN, Vocabulary

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Each distinct pre-token is merged once per block, so larger blocks benefit more from deduplication.
ENCODING_BLOCK_BYTES = 8 * 2**20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the untruncated token `ids` of each `text`. Null and empty texts produce an empty array.

    Special tokens are treated as plain text. Encoding is row-wise with no shuffle, so duplicate rows get the same IDs.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)
    ids = apply_in_blocks(
        lambda texts: encode_block(broadcast_vocab.value, texts),
        F.col("text"),
        "array<int>",
        ENCODING_BLOCK_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, which is null if `ids` is null or has a null or unknown ID."""
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    return df.withColumn(
        "decoded",
        apply_in_blocks(
            lambda ids: _decode_block(broadcast_tokens.value, ids),
            F.col("ids"),
            "binary",
        ),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode_block(broadcast_vocab.value, texts)
        return make_struct_array(
            ids=ids, decoded=_decode_block(broadcast_vocab.value.tokens, ids)
        )

    return_type = "ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        apply_in_blocks(round_trip, F.col("text"), return_type, ENCODING_BLOCK_BYTES),
    )


def encode_block(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return each text's token IDs. Each distinct segment is split once, and each distinct pre-token merged once."""
    segments, text_offsets = _split_into_segments(texts)
    pre_tokens, segment_offsets = _pre_tokenize(segments.dictionary)
    ids = _merge_byte_pairs(vocabulary, pre_tokens.dictionary)
    return _joined(
        _joined(ids, pre_tokens.indices, segment_offsets),
        segments.indices,
        text_offsets,
    )


def _split_into_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries.

    A segment starts at a space not followed by whitespace, or at an ASCII non-letter after an ASCII letter.
    """
    data, offsets = strings_to_bytes(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = np.isin(
        data[space_positions + 1], list(_WHITESPACE_LEAD_BYTES), invert=True
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _pre_tokenize(segments: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split segments with `SPLIT_PATTERN`. Most are single words, which skip the per-segment Python call."""
    data, offsets = strings_to_bytes(segments)
    segments = segments.cast(pa.large_string())
    indices_to_split = pc.indices_nonzero(
        pc.invert(pc.match_substring_regex(segments, r"^ ?\pL+$"))
    ).to_numpy()
    # This regex engine uses the same Unicode version as the standard tokenizers, so it classifies letters identically.
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    inner_boundaries = []
    for boundary, segment in zip(
        offsets[indices_to_split].tolist(),
        segments.take(indices_to_split).to_numpy(zero_copy_only=False),
    ):
        for pre_token, _ in split(segment)[:-1]:
            boundary += len(pre_token.encode())
            inner_boundaries.append(boundary)
    boundaries = np.sort(
        np.concatenate([offsets, np.array(inner_boundaries, np.int64)])
    )
    return bytes_to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _merge_byte_pairs(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.ListArray:
    """Apply BPE merges, lowest rank first, then leftmost. Pre-tokens in the vocabulary map directly to their ID."""
    data, offsets = strings_to_bytes(pre_tokens)
    # NO_TOKEN sentinels before, between and after the pre-tokens prevent pairs from crossing a boundary.
    sentinel_positions = offsets + np.arange(len(offsets))
    padded_bytes = np.insert(data, offsets, 0)
    tokens = vocabulary.of_byte[padded_bytes]
    exact_match_ids = (
        pc.index_in(pre_tokens, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
    )
    tokens[:-1][
        np.repeat(exact_match_ids != NO_TOKEN, np.diff(sentinel_positions))
    ] = NO_TOKEN
    tokens[sentinel_positions] = NO_TOKEN

    queue = RankQueue(len(vocabulary.tokens))
    pair_positions = np.flatnonzero(
        (tokens[:-1] != NO_TOKEN) & (tokens[1:] != NO_TOKEN)
    ).astype(np.int32)
    queue.push_each(
        vocabulary.of_two_bytes[
            padded_bytes[pair_positions].astype(np.uint16) << 8
            | padded_bytes[pair_positions + 1]
        ],
        pair_positions,
    )
    _apply_queued_merges(queue, vocabulary, tokens, sentinel_positions)

    tokens[sentinel_positions[:-1]] = exact_match_ids
    token_positions = np.flatnonzero(tokens != NO_TOKEN)
    return make_list_array(
        tokens[token_positions], token_positions.searchsorted(sentinel_positions)
    )


def _apply_queued_merges(
    queue: RankQueue,
    vocabulary: Vocabulary,
    tokens: np.ndarray,
    sentinel_positions: np.ndarray,
) -> None:
    """Apply all merges to `tokens` in place. Tokens form a doubly linked list, each stored at its first byte's index."""
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos, next_pos[-1] = next_pos - 2, len(tokens) - 1
    token_lengths = pc.binary_length(vocabulary.tokens).to_numpy()
    while queue:
        rank, left = queue.pop()
        right = next_pos.take(left)
        pair_end = next_pos.take(right)
        # An entry is stale if either token in its pair has been merged since it was queued.
        is_valid = (pair_end - left == token_lengths[rank]) & (
            np.minimum(tokens.take(left), tokens.take(right)) != NO_TOKEN
        )
        left = left[is_valid]
        right = right[is_valid]
        pair_end = pair_end[is_valid]
        if not len(left):
            continue
        candidates = left
        if (overlaps := left[1:] == right[:-1]).any():
            non_overlapping = _position_in_run(overlaps) % 2 == 0
            left = left[non_overlapping]
            right = right[non_overlapping]
            pair_end = pair_end[non_overlapping]

        prev_tokens = tokens.take(prev_pos.take(left))
        prev_tokens[1:][left[1:] == pair_end[:-1]] = rank
        left_ranks = vocabulary.with_previous(rank, prev_tokens)
        right_ranks = vocabulary.with_next(rank, tokens.take(pair_end))
        # Viewed as unsigned, NO_TOKEN is greater than every rank.
        if (
            creates_lower_rank := np.minimum(
                left_ranks.view(np.uint32), right_ranks.view(np.uint32)
            )
            < rank
        ).any():
            # A merge creates a lower-rank pair that takes priority, so defer the later merges in its pre-token.
            first_in_pre_token = np.arange(len(left)) - _position_in_run(
                np.diff(sentinel_positions.searchsorted(left)) == 0
            )
            prior_lower_rank_counts = creates_lower_rank.cumsum() - creates_lower_rank
            can_merge = (
                prior_lower_rank_counts == prior_lower_rank_counts[first_in_pre_token]
            )
            left = left[can_merge]
            right = right[can_merge]
            pair_end = pair_end[can_merge]
            left_ranks = left_ranks[can_merge]
            right_ranks = right_ranks[can_merge]
            queue.push(rank, candidates)

        tokens[left], tokens[right], next_pos[left], prev_pos[pair_end] = (
            rank,
            NO_TOKEN,
            pair_end,
            left,
        )
        # When two merges in this step are adjacent, only the second enqueues the pair they form.
        right_ranks[:-1][left[1:] == pair_end[:-1]] = NO_TOKEN
        queue.push_each(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([prev_pos.take(left), left]),
        )


def _position_in_run(continues_run: np.ndarray) -> np.ndarray:
    """Return each element's position in its run. `continues_run[i]` is true if elements i and i + 1 share a run."""
    positions = np.arange(len(continues_run) + 1)
    return positions - np.maximum.accumulate(
        np.where(np.concatenate([[False], continues_run]), 0, positions)
    )


def _joined(
    lists: pa.ListArray, indices: pa.Array, group_offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each group defined by `group_offsets`."""
    gathered = lists.take(indices)
    return make_list_array(gathered.values, gathered.offsets.to_numpy()[group_offsets])


def _decode_block(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    token_bytes = make_list_array(
        tokens.cast(pa.binary()).take(valid_ids),
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)
