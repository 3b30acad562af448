import re

import pytest
from pyspark.sql import functions as F

from everwas.llm.fingerprints import (
    format_fingerprint,
    estimate_containment,
    fingerprint,
    merge,
    estimate_jaccard_similarity,
    with_next_document,
)
from tests.building import create_df
from tests.comparing import to_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
)


def compute_fingerprints(spark, rows: list[tuple], column_names: str):
    texts_df = create_df(
        spark, rows, ", ".join(f"{name} string" for name in column_names)
    )
    return texts_df.select(
        *(fingerprint(F.col(name)).alias(name) for name in column_names)
    )


def test_detects_containment_in_100x_longer_text(spark):
    short_text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    long_text = generate_text(3, 200_000)
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (f"{short_text} {other_text}", f"{other_text} {generate_text(4, 2000)}"),
        (short_text, other_text),
    ]
    a, b = F.col("a"), F.col("b")
    contained, half_overlap, disjoint = (
        compute_fingerprints(spark, pairs, "ab")
        .select(estimate_containment(a, b), estimate_jaccard_similarity(a, b))
        .collect()
    )
    assert tuple(contained) == (1, pytest.approx(0.01, abs=0.003))
    assert tuple(half_overlap) == pytest.approx((1 / 2, 1 / 3), abs=0.06)
    assert tuple(disjoint) == (0, 0)


def test_sketch_contains_all_hashes_below_threshold(spark):
    sketches = [fingerprint(F.col("text"), scale=scale)["sketch"] for scale in (1, 8)]
    all_hashes, sampled_hashes = (
        documents(spark, [generate_text(1, 504)]).select(*sketches).first()
    )
    assert len(all_hashes) == 500
    assert sampled_hashes == [value for value in all_hashes if value + 2**63 < 2**61]


def test_merged_sketches_equal_full_text_sketch(spark):
    prefix = generate_text(1, 300)
    overlap = generate_text(2, 4)
    suffix = generate_text(3, 300)
    fingerprints_df = compute_fingerprints(
        spark,
        [
            (
                f"{prefix} {overlap}",
                f"{overlap} {suffix}",
                f"{prefix} {overlap} {suffix}",
            )
        ],
        "abc",
    )
    merged_sketch, full_sketch = fingerprints_df.select(
        merge(F.col("a"), F.col("b"))["sketch"], "c.sketch"
    ).first()
    assert merged_sketch == full_sketch != []


def test_texts_too_short_to_sketch_match_only_on_equal_words(spark):
    pairs = [
        (None, ""),
        ("One\ttwo", "one two "),
        *((text, text) for text in EDGE_CASE_TEXTS),
        ("one", "two"),
        ("", "a"),
    ]
    a, b = F.col("a"), F.col("b")
    actual_rows = (
        compute_fingerprints(spark, pairs, "ab")
        .select(
            estimate_jaccard_similarity(a, b),
            format_fingerprint(a) == format_fingerprint(b),
        )
        .collect()
    )
    assert [tuple(row) for row in actual_rows] == [(1, True)] * (len(pairs) - 2) + [
        (0, False)
    ] * 2


@pytest.mark.parametrize(
    "ids",
    [[], [5], [None, None, -(2**62), 1, 1, 1, 2**62 + 1], [i**3 for i in range(700)]],
    ids=["empty", "alone", "null and repeated", "many ranges"],
)
def test_pairs_each_document_with_next_and_wraps_around(spark, ids):
    rows = [(doc_id, f"text {index:03}") for index, doc_id in enumerate(ids)]
    paired_df = with_next_document(
        create_documents_df(spark, reversed(rows)).withColumn("range", F.lit("mine"))
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(paired_df))
    fingerprint_matches = fingerprint(F.col("next_text")) == F.col("next_fingerprint")
    assert to_multiset(
        paired_df.select("doc_id", "text", "next_text", fingerprint_matches)
    ) == {
        (*row, next_row[1], True): 1 for row, next_row in zip(rows, rows[1:] + rows[:1])
    }
