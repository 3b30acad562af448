from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from everwas.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from everwas.llm.vocabulary import Vocabulary
from tests.building import create_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def pack_and_expand_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements(), reverse=True)
        for pattern, bin_count in plan
        for _ in range(bin_count)
    ]


def assert_no_gaps(rows: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_replaces_shortest_piece_with_pair_when_fit_is_tighter():
    assert pack_and_expand_bins([5, 4, 3, 3, 3, 2], 10) == [[5, 3, 2], [4, 3, 3]]
    assert pack_and_expand_bins([5, 4, 2, 2], 10) == [[5, 4], [2, 2]]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=200))
def test_packs_each_piece_once_and_leaves_no_mergeable_bins(lengths):
    bins = pack_and_expand_bins(lengths, 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    totals = sorted(map(sum, bins))
    assert totals[-1] <= 30
    assert len(totals) == 1 or totals[0] + totals[1] > 30


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 10**9, 2048))
    assert sum(len(pattern) for pattern, _ in best_two_fit(histogram)) < 20_000


def test_packed_token_ids_match_reference_tokenizer(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>",
        " a" * 63,
        " a" * 64,
        generate_text(0, 3000),
        *(generate_text(n, n) for n in range(40)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts), Vocabulary.from_tokenizer_file(path), capacity=64
        ),
        capacity=64,
    )
    rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert_no_gaps(rows, 64)
    assert len(sequences) <= 2 + sum(row.length for row in rows) / 64
    for doc_id, text in enumerate(texts):
        expected = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.length for row in doc_rows] == [
            (len(expected) - 1) % 64 + 1,
            *[64] * ((len(expected) - 1) // 64),
        ]
        for row in doc_rows:
            assert (
                sequences[row.sequence_id][row.offset :][: row.length]
                == expected[row.start :][: row.length]
            )


def test_packing_handles_duplicate_rows_null_ids_and_column_name_collisions(strained):
    pieces_df = create_df(
        strained,
        [(None, None, 3)] * 50 + [(1, 0, 7)] * 40 + [(2, 0, 10)],
        PIECES_SCHEMA,
    )
    pieces_df = pieces_df.withColumns(
        {name: F.lit("mine") for name in ("row", "place", "first", "offset")}
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces_df.drop("offset")
    )
    assert_no_gaps(packed_df.collect(), 10)
    assert packed_df.select("sequence_id").distinct().count() == 45


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(create_df(spark, [], PIECES_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 1)], PIECES_SCHEMA
            )
        )
