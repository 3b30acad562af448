import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from everwas.llm.decision_list import DecisionList, learn_decision_list
from everwas.llm.quality import filter_quality, evaluate_quality, learn_quality_rules
from tests.building import create_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\na b\r\na b\n \n \n\n",
        "#*$%&|<> a|b !",
        "x y z",
        "x y z",
        "x x x x",
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 200_000, vocabulary=90),
    ]
    texts += [
        f"{generate_text(3, 25)} {generate_text(4, gap_length)} {generate_text(3, 25)}"
        for gap_length in (49, 50)
    ]
    rows = sorted(
        evaluate_quality(documents(spark, texts), DecisionList())
        .select("doc_id", *BASE_METRIC_COLUMNS, "kept")
        .collect()
    )
    assert [row[1:-1] for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_sequential_covering_learns_two_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)

    def generate_samples(size):
        x = dict(zip("abcd", rng.random((4, size))))
        return x, ~((x["a"] > 0.7) & (x["b"] < 0.4) | (x["c"] > 0.9))

    features, labels = generate_samples(3000)
    model = learn_decision_list(features, labels ^ (rng.random(3000) < 0.02))
    assert model.default and len(model.rules) <= 5

    features, labels = generate_samples(1000)
    held_out_df = create_df(
        spark, zip(*features.values()), "a double, b double, c double, d double"
    )
    predictions = held_out_df.select(
        model.verdict({name: F.col(name) for name in features})
    ).collect()
    assert np.mean(np.ravel(predictions) == labels) > 0.98


def test_learned_rules_reject_unlabelled_low_quality_documents_and_report_matching_rule(
    spark,
):
    texts = [
        generate_text(seed, 80).replace(" ", "## " if seed % 4 == 0 else " ")
        for seed in range(80)
    ]
    docs_df = documents(spark, texts).withColumns(
        {"counts": F.lit("mine"), "kept": F.lit("mine")}
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)] + [
        (None, 0),
        (61, None),
        (1, 1),
        (999, 0),
    ]
    rules = learn_quality_rules(
        docs_df, create_df(spark, labels, "doc_id long, quality int"), max_labelled=50
    )
    assert to_multiset(filter_quality(docs_df, rules)) == to_multiset(
        docs_df.filter("doc_id % 4 > 0")
    )
    assert to_multiset(
        evaluate_quality(docs_df, rules).select("counts", "kept", "rule")
    ) == {
        ("mine", True, None): 60,
        ("mine", False, str(rules.rules[0])): 20,
    }


def test_applies_only_base_rules_without_labels(spark):
    empty_labels_df = create_df(spark, [], "doc_id long, quality int")
    empty_docs_df = documents(spark, [])
    rules = learn_quality_rules(empty_docs_df, empty_labels_df)
    assert rules == DecisionList()
    assert (
        filter_quality(
            create_documents_df(
                spark, [(None, generate_text(1, 60))] * 2 + [(None, None)]
            ),
            rules,
        ).count()
        == 2
    )
    assert evaluate_quality(empty_docs_df, rules).collect() == []
