"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.building import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00\x1c a\N{NO-BREAK SPACE}b \N{SNOWMAN}\U0001f600 é",
    "two  words\n",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{seed}"
    return " ".join(edited_words)


def get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizers' vocabularies",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
