"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import textwrap

import pytest

from tests.llm.support import make_documents_df, random_words
from tests.support import collect_single_row, collect_records
from wardlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wardlens.llm.licenses import UNRECOGNIZED, scan_licenses

LICENSE_TEXTS = dict(TEMPLATES)
MIT_NOTICE = "Released under the MIT License."
LONG_TEXT = " ".join(random_words(0, 100_000))


def make_license_header(license_id: str) -> str:
    comment = textwrap.indent(textwrap.fill(LICENSE_TEXTS[license_id], 60), "# ")
    return f"# Copyright 2031 Nobody Ltd\n# All rights reserved.\n#\n{comment}\n\nimport os\n"


# (path, text, expected license, expected evidence, expected evidence path)
FILES = [
    ("a/LICENSE.md", make_license_header("MIT"), "MIT", "license_file", "a/LICENSE.md"),
    ("a/x.py", None, "MIT", "inherited", "a/LICENSE.md"),
    ("./a//b/c/x.py", "", "MIT", "inherited", "a/LICENSE.md"),
    ("a/gpl.py", make_license_header("GPL-2.0"), "GPL-2.0", "header", "a/gpl.py"),
    ("a/lgpl.py", make_license_header("LGPL-3.0"), "LGPL-3.0", "header", "a/lgpl.py"),
    (
        "a/v/COPYING",
        make_license_header("BSD-3-Clause"),
        "BSD-3-Clause",
        "license_file",
        "a/v/COPYING",
    ),
    ("a/v/w/x.py", "Mit.\nAnd the of.", "BSD-3-Clause", "inherited", "a/v/COPYING"),
    ("a/u/licence", "Ask us first.", UNRECOGNIZED, "license_file", "a/u/licence"),
    ("a/u/x.py", "pass", UNRECOGNIZED, "inherited", "a/u/licence"),
    (
        "ab/x.py",
        "This work is licensed under the Frobnicate License.",
        None,
        None,
        None,
    ),
    ("t/LICENSE-2", MIT_NOTICE, "MIT", "license_file", "t/LICENSE-2"),
    ("t/LICENSE-1", MIT_NOTICE, "MIT", "license_file", "t/LICENSE-1"),
    *[("t/x.py", "pass", "MIT", "inherited", "t/LICENSE-1")] * 2,
    (
        "long",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "long",
    ),
    ("spdx", "// SPDX-License-Identifier: Apache-2.0", "Apache-2.0", "header", "spdx"),
    ("closed", "Hello\nAll rights reserved.", ALL_RIGHTS_RESERVED, "header", "closed"),
    (None, MIT_NOTICE, "MIT", "header", None),
    (None, None, None, None, None),
]


def files(spark, rows):
    indexed_rows = [(n, text, path) for n, (path, text, *_) in enumerate(rows)]
    return make_documents_df(spark, indexed_rows, ", path string")


def test_resolves_license_from_notice_or_nearest_license_file(spark):
    actual = (
        scan_licenses(files(spark, FILES))
        .orderBy("doc_id")
        .drop("doc_id", "similarity")
    )
    assert actual.collect() == [(path, *expected) for path, _, *expected in FILES]


def test_rows_with_non_null_path_inherit_root_license(spark):
    df = files(spark, [("LICENSE", MIT_NOTICE), ("/deep/er/x", "pass"), (None, "pass")])
    actual = collect_records(scan_licenses(df.union(df)).orderBy("doc_id"))
    assert [row["license"] for row in actual] == ["MIT"] * 4 + [None] * 2


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "alpha licence"), ("B", "beta licence")]
    actual = collect_single_row(
        scan_licenses(files(spark, [("x", "Alpha alpha licence")]), templates)
    )
    alpha_idf = 1 + math.log(3 / 2)
    passage_vec = ((1 + math.log(2)) * alpha_idf, 1)
    template_vec = (alpha_idf, 1)
    cosine = (
        (passage_vec[0] * template_vec[0] + 1)
        / math.hypot(*passage_vec)
        / math.hypot(*template_vec)
    )
    assert (actual["license"], actual["similarity"]) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0
