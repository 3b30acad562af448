"""Tests for the built-in reports and corpus pipeline, using the sample tables and a small synthetic corpus."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from everwas.llm import queries
from everwas.plans.scratch import checkpoint_to_parquet
from tests.building import create_df
from tests.comparing import to_multiset
from tests.llm.corpus import edited, generate_text, words
from tests.llm.test_packing import assert_no_gaps
from tests.llm.test_substrings import compute_expected_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    """Return a column's values keyed by ID (the table's first column), in ascending ID order."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(small_tables) -> list[str]:
    return list(read_column_by_id(small_tables, "documents", "text").values())


def test_detects_language_of_held_out_documents(spark, small_tables):
    languages = read_column_by_id(small_tables, "documents", "lang")
    held_out = (
        queries.document_languages(spark, small_tables).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)


def test_extracts_exact_article_text_from_sample_pages(spark, small_tables):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(small_tables, "pages", "html").items()
    }
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, small_tables).collect()
    } == expected


def test_token_round_trip_preserves_sample_documents(spark, small_tables, texts):
    rows = sorted(queries.token_round_trip(spark, small_tables).collect())
    assert [row.decoded_sha256 for row in rows] == [digest(text) for text in texts]


def test_quality_predictions_match_labels(spark, small_tables):
    labels = read_column_by_id(small_tables, "labels", "quality")
    rows = (
        queries.quality_verdicts(spark, small_tables)
        .filter("NOT base_failed")
        .collect()
    )
    assert all(row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels)


def test_removes_only_repeated_windows_from_sample_documents(
    spark, small_tables, texts
):
    rows = sorted(queries.repeated_passages(spark, small_tables).collect())
    assert [row.kept_sha256 for row in rows] == [
        digest(" ".join(expected_words))
        for expected_words in compute_expected_words(texts, 35)
    ]


def test_document_is_more_similar_to_half_edited_copy_than_to_next_document(
    spark, small_tables, texts
):
    rows = sorted(queries.fingerprint_similarity(spark, small_tables).collect())
    pairs = zip(texts, texts[1:] + texts[:1])
    edited_texts = [
        text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        for text, next_text in pairs
    ]
    assert [row.edited_sha256 for row in rows] == [
        digest(text) for text in edited_texts
    ]
    assert sum(row.near_edited > row.near_next for row in rows) > 0.9 * len(rows)


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text(1, 60)
    original = generate_text(2, 200)
    # The email address is synthetic test data.
    case_texts = {
        100: None,
        101: generate_text(3, 80).replace(" ", "## "),
        102: original,
        103: edited(original, 1, 2),
        104: f"{generate_text(4, 100)}\n{passage}",
        105: f"{passage} {generate_text(5, 100)}",
        106: passage,
        107: f"{generate_text(6, 70)} someone@example.com",
        None: generate_text(7, 3000),
    }
    labelled_texts = {
        doc_id: generate_text(10 + doc_id, 80).replace(
            " ", " " if doc_id % 3 else "## "
        )
        for doc_id in range(18)
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *labelled_texts.items(),
            *case_texts.items(),
            (102, original),
        ]
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in labelled_texts],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df, stage_outputs = (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .withColumn("kept", F.lit("mine"))
        .coalesce(2),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    filtered, deduplicated, trimmed, anonymized = stage_outputs
    clean_texts = {
        doc_id: text for doc_id, text in labelled_texts.items() if doc_id % 3
    }
    assert filtered == clean_texts | {
        doc_id: text for doc_id, text in case_texts.items() if doc_id not in (100, 101)
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in filtered.items() if doc_id != 103
    }
    expected_trimmed = {104: generate_text(4, 100) + "\n", 105: generate_text(5, 100)}
    assert (
        trimmed
        == {doc_id: text for doc_id, text in deduplicated.items() if doc_id != 106}
        | expected_trimmed
    )
    assert {doc_id for doc_id in trimmed if trimmed[doc_id] != anonymized[doc_id]} == {
        107
    } and len(words(anonymized[107])) == 71
    assert docs_df.filter("n_chars = length(text)").count() == len(anonymized)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == set(anonymized)
    assert_no_gaps(pieces, 2048)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("repeated_passages", [None, 1, 2, 4]),
        ("personal_data", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_long_rows(
    spark, tmp_path, stage, ids
):
    create_df(spark, [(None, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        (3, generate_text(2, 60)),
        (3, generate_text(2, 60)),
        (4, generate_text(3, 100_000)),
    ]
    docs_df = create_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(1)
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("kept", "row_id", "n_removed", "kinds", "length")
        }
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    assert to_multiset(
        (result_df.filter("piece = 0") if stage == "packing" else result_df).select(
            "doc_id"
        )
    ) == Counter(zip(ids))


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
