import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from everwas.llm.components import connected_components
from everwas.llm.jaccard import JaccardJoin, drop_near_duplicates, similarity_components
from tests.building import create_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    create_documents_df,
    words,
)


def shingles(text: str | None) -> set:
    lowercase_words = [word.encode().lower() for word in words(text)]
    return {
        tuple(lowercase_words[start : start + 5])
        for start in range(max(len(lowercase_words) - 4, bool(lowercase_words)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts: list) -> Counter:
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    )


def test_similarity_components_match_brute_force(spark):
    template = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    footer = generate_text(3, 60)
    sliding_window_words = words(generate_text(4, 400))
    threshold_words = words(generate_text(5, 104))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "Two Words", "\xc9", "\xe9", "a " * 50, "a a a a a", "a a a a"],
        *[edited(template, seed, 1 + seed % 5) for seed in range(150)],
        *[
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 12)
        ],
        *[
            f"{generate_text(100 + num_words, num_words)} {footer}"
            for num_words in range(40)
        ],
        *[
            " ".join(threshold_words),
            " ".join(threshold_words[:79]),
            " ".join(threshold_words[26:]),
        ],
        *[long_text, edited(long_text, 1, 700), edited(long_text, 2, 1200)],
        *[generate_text(seed, 12, vocabulary=2) for seed in range(120)],
    ]
    random.Random(0).shuffle(texts)
    assert to_multiset(
        similarity_components(documents(spark, texts))
    ) == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(
    strained,
):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    null_id_text = generate_text(3, 100)
    rows = [
        (7, text),
        (3, edited(text, 1, 1)),
        (None, text),
        (3, other_text),
        (3, other_text),
        (8, None),
        (9, None),
    ]
    rows += [(None, null_id_text), (None, null_id_text)]
    docs_df = create_documents_df(strained, rows).withColumns(
        {name: F.lit(name) for name in ("row_id", "leads", "row")}
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, JaccardJoin(broadcast_keys=0, extra_orders=0)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == Counter(
        (*rows[index], "row_id", "leads", "row") for index in (1, 3, 5, 6, 7)
    )


def test_empty_input_has_no_components(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(1)
    nodes = list(range(-100, 200))
    rng.shuffle(nodes)
    edges = [*zip(nodes[:80], nodes[1:81]), *((999, node) for node in nodes[100:200])]
    edges += [(500, 500), (501, 502), (502, 501)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_df(spark, edges, "a long, b long"), edges_per_task=60
    )
    assert to_multiset(actual_df) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(percent=101)
