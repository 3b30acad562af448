import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from everwas.llm.blocks import rebatch_by_key, lengths_to_offsets
from everwas.llm.fm_index import FMIndex
from everwas.llm.substrings import WindowConfig, remove_repeated_windows
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    create_documents_df,
    words,
)


def compute_expected_words(texts: list, width: int) -> list[list[str]]:
    tokenized_texts = [words(text) for text in texts]
    windows = [
        [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        for tokens in tokenized_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    repeated_positions = [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for doc_windows in windows
    ]
    return [
        [word for position, word in enumerate(tokens) if position not in removed]
        for tokens, removed in zip(tokenized_texts, repeated_positions)
    ]


def planted() -> list:
    passage = generate_text(1, 60)
    line = generate_text(2, 20)
    long_text = generate_text(3, 40_000)
    return [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(10 + n, n)}\n{passage}\t{generate_text(50 + n, 30 - n)}"
            for n in range(30)
        ],
        *[
            f"{generate_text(100 + n, 40)} {line} {generate_text(200 + n, 40)}"
            for n in range(30)
        ],
        *[
            f"{generate_text(seed, 9)} {generate_text(n, n)} {generate_text(-seed, 9)}x"
            for n in (34, 35, 36)
            for seed in (301, 302)
        ],
        *[
            f"{generate_text(4, 35)} between {generate_text(4, 35)}",
            "a " * 35,
            "b " * 36,
            "c d " * 400,
        ],
        *[long_text, edited(long_text, 1, 900)],
    ]


@pytest.mark.parametrize(
    ("texts", "windows"),
    [
        (planted(), WindowConfig()),
        (
            [generate_text(seed, 40, 3) for seed in range(60)],
            WindowConfig(8, 2, shard_bytes=2000, crowd=3, max_crowded=2),
        ),
    ],
    ids=["planted passages", "crowded anchors and tiny shards"],
)
def test_removes_only_repeated_windows(spark, texts, windows):
    rows = sorted(remove_repeated_windows(documents(spark, texts), windows).collect())
    assert [words(row.text) for row in rows] == compute_expected_words(
        texts, windows.width
    )
    for row, text in zip(rows, texts):
        assert row.n_words == len(words(text)) == row.n_removed + len(words(row.text))
        assert row.n_removed or row.text == text


def test_preserves_whitespace_ids_and_extra_columns(strained):
    rows = [
        (None, " x\ta b c\ny"),
        (None, "a b c z\n"),
        (1, "p q r"),
        (1, "p q r"),
        (1, "u v w"),
    ]
    docs_df = create_documents_df(strained, rows).withColumns(
        {name: F.lit("mine") for name in ("row_id", "NOTES", "n_words")}
    )
    cleaned_df = remove_repeated_windows(docs_df, WindowConfig(3, 2))
    assert cleaned_df.columns == [*docs_df.columns, "n_removed", "removed"]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "row_id", "notes", F.to_json("removed"))
    ) == {
        (None, " x\ty", "mine", "mine", '[{"start":1,"end":4}]'): 1,
        (None, "z\n", "mine", "mine", '[{"start":0,"end":3}]'): 1,
        (1, "", "mine", "mine", '[{"start":0,"end":3}]'): 2,
        (1, "u v w", "mine", "mine", "[]"): 1,
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert to_multiset(
        remove_repeated_windows(documents(spark, texts)).select("text", "n_words")
    ) == Counter(zip(texts, [0]))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=70), min_size=1, max_size=5
    ),
    st.integers(1, 3),
)
def test_matching_statistics_agree_with_brute_force(passages, min_occurrences):
    texts = ["".join(map(str, passage)) for passage in passages]
    counts = Counter(
        text[start:end]
        for text in texts
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        sum(counts[text[start:end]] >= min_occurrences for start in range(end))
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    symbols = np.concatenate(passages)
    max_lengths = np.concatenate([np.arange(len(passage)) + 1 for passage in passages])
    index = FMIndex(symbols, lengths_to_offsets([len(passage) for passage in passages]))
    ends = np.arange(len(symbols)) + 1
    assert (
        index.matching_statistics(
            symbols, ends, max_lengths, np.full(len(ends), min_occurrences)
        ).tolist()
        == expected
    )


def test_rebatching_never_splits_a_key_across_shards():
    rng = random.Random(0)
    keys = sorted(rng.choice([7, rng.randrange(100)]) for _ in range(500))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=33)
    shards = [
        shard["key"].to_pylist() for shard in rebatch_by_key(batches, "key", limit=160)
    ]
    assert sum(shards, []) == keys
    assert sum(len(set(shard)) for shard in shards) == len(set(keys))
    assert max(len(shard) for shard in shards if 7 not in shard) < 40
