import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from everwas.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from everwas.llm.licenses import UNRECOGNISED_LICENSE, LicenseScanConfig, scan_licenses
from tests.building import create_df
from tests.llm.corpus import generate_text

FILES_SCHEMA = "doc_id long, path string, text string"

# The projects and their license notices are synthetic test data.
MIT = (
    "Copyright 2020 Nobody. All rights reserved.\n\n"
    + dict(TEMPLATES)["MIT"].replace(", ", ",\n")
    + "\n\nAs is."
)
GPL_2_HEADER = """/* Frobnicator
 *
 * Frobnicator is free software; you can redistribute it and/or modify it under
 * the terms of the GNU General Public License as published by the Free Software
 * Foundation; either version 2 of the License, or (at your option) any later version.
 */
int main() {}"""
FILE_TREE_CASES = [
    ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
    ("a/src/deep/x.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/src/y.c", GPL_2_HEADER, "GPL-2.0", "a/src/y.c"),
    (
        "a/vendor/COPYING.txt",
        "Apache Licence v2.0",
        "Apache-2.0",
        "a/vendor/COPYING.txt",
    ),
    ("a//vendor/./lib/z.py", None, "Apache-2.0", "a/vendor/COPYING.txt"),
    ("a/vendor2/license.py", "", "MIT", "a/LICENSE"),
    ("a/odd/licence.md", "Ask us first.", UNRECOGNISED_LICENSE, "a/odd/licence.md"),
    ("a/odd/w.py", "pass", UNRECOGNISED_LICENSE, "a/odd/licence.md"),
    (
        "ab/story.txt",
        "She lost her driving licence and asked permission to walk.",
        None,
        None,
    ),
    (
        "ab/book.txt",
        f"{generate_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "ab/book.txt",
    ),
    ("ab/essay.txt", "Licensed under CC BY 4.0.", "CC-BY-4.0", "ab/essay.txt"),
    ("ab/v.rs", "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "ab/v.rs"),
    ("top.txt", "Ours. All rights reserved.", ALL_RIGHTS_RESERVED, "top.txt"),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
    ("", "", None, None),
]


def test_files_use_own_license_or_inherit_from_nearest_license_file(strained):
    files_df = create_df(
        strained,
        [(None, path, text) for path, text, *_ in FILE_TREE_CASES * 2],
        FILES_SCHEMA,
    )
    rows = scan_licenses(files_df.withColumn("license", F.lit("mine"))).collect()
    assert Counter(row[1:4] for row in rows) == Counter(
        (path, *expected) for path, _, *expected in FILE_TREE_CASES * 2
    )
    assert [row.own_licenses for row in rows if row.path == "a/LICENSE"] == [
        [ALL_RIGHTS_RESERVED, "MIT"]
    ] * 2


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = (("A", "grant red red"), ("B", "grant blue"))
    text = "grant red green red"

    def compute_tf_idf(passage: str) -> dict:
        tokens = passage.split()
        counts = Counter([*tokens, *zip(tokens, tokens[1:])])
        return {
            term: (1 + math.log(n)) * math.log1p(1 if term == "grant" else 2)
            for term, n in counts.items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    norm_product = math.hypot(*text_vector.values()) * math.hypot(
        *template_vector.values()
    )
    cosine = (
        sum(text_vector[term] * template_vector.get(term, 0) for term in text_vector)
        / norm_product
    )
    row = scan_licenses(
        create_df(spark, [(1, "x", text)], FILES_SCHEMA),
        LicenseScanConfig(templates, "grant", 0.1),
    ).first()
    assert (row.license, row.score) == ("A", pytest.approx(cosine, abs=1e-6))


def test_handles_empty_input_and_all_templates_match_keyword_pattern(spark):
    assert scan_licenses(create_df(spark, [], FILES_SCHEMA)).collect() == []
    assert all(
        re.search(LICENSE_KEYWORD_PATTERN, template_text.lower())
        for _, template_text in TEMPLATES
    )
