import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from everwas.llm.bpe import SPLIT_PATTERN, decode, encode, encode_block
from everwas.llm.rank_queue import RankQueue
from everwas.llm.vocabulary import Vocabulary
from tests.building import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def build_tiktoken_encoder(ranks: dict):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> 1234  we'LL\n\n  go",
        "Привет, мир 你好",
        "one",
    ]
    texts += ["a" * 30_001, "thean" * 6000]
    docs_df = documents(spark, texts).withColumns(
        {"ids": F.lit("mine"), "other": F.lit(None).cast("int")}
    )
    rows = sorted(decode(encode(docs_df, vocabulary), vocabulary).collect())
    assert [row.ids for row in rows] == [expected_ids(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64, 65],)],
        "ids array<int>",
    ).coalesce(1)
    assert [row.decoded for row in decode(ids_df, vocabulary).collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\x1c\xa0　'aelsStv1.é日")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert encode_block(vocabulary, pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_across_unicode_scripts(
    vocabulary, expected_ids
):
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x10000, 0x34000, 17)]
    ]
    texts = [f"a{char}'s 1{char} {char}{char}  .{char}'t" for char in characters]
    assert encode_block(vocabulary, pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=120)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=25
    ),
    st.lists(st.text("aab ", min_size=10, max_size=60), min_size=3, max_size=10),
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(merges, texts):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(merge.encode() for merge in merges),
    ]
    reference_encoder = build_tiktoken_encoder(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = [*texts, *(text.replace(" ", "") for text in texts)]
    assert encode_block(Vocabulary(tokens), pa.array(texts)).to_pylist() == [
        reference_encoder(text) for text in texts
    ]


def test_million_byte_pre_token_round_trips(vocabulary):
    text = "".join(np.random.default_rng(0).choice(list("etaoinsh"), 10**6))
    ids = encode_block(vocabulary, pa.array([text])).flatten()
    assert b"".join(vocabulary.tokens.take(ids).to_pylist()) == text.encode()
    assert len(ids) < 0.6 * len(text)


def test_rank_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push_each(
        np.array([299_999, 64, -1, 64, 4096, 63]), np.array([0, 9, 2, 3, 4, 5])
    )
    popped = [queue.pop()]
    queue.push(0, np.array([7]))
    while queue:
        popped.append(queue.pop())
    assert [(rank, list(positions)) for rank, positions in popped] == [
        (63, [5]),
        (0, [7]),
        (64, [3, 9]),
        (4096, [4]),
        (299_999, [0]),
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_tokenizer_file(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary([b"a"])
