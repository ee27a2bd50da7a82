"""All files and copyright holders in these tests are fictional."""

import math
import textwrap

import pytest
from pyspark.sql import functions as F

from labourtide.llm.licence_templates import TEMPLATES
from labourtide.llm.licences import scan_licences
from labourtide.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, random_text

GPL_HEADER = """/*
 * Copyright (C) 2019 Example Works. All rights reserved.
 *
 * Widget is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""


def files(spark, rows):
    rows_with_ids = [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, "doc_id int, path string, text string"
    )


def test_detects_licence_headers_at_any_position(spark):
    cases = [
        (f"# {text}", licence) for licence, texts in TEMPLATES.items() for text in texts
    ]
    cases += [
        (text, None)
        for text in (
            *EDGE_CASE_TEXTS,
            "Bring your driving licence to the software fair.",
        )
    ]
    cases += [
        (GPL_HEADER, "GPL-3.0"),
        (
            "// Copyright 2021 Example Ltd. All rights reserved.\n// Licensed under the MIT licence.",
            "MIT",
        ),
        (
            f"{random_text(1, 50_000)}\nThis work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2024 Example Ltd. All rights reserved.", "proprietary"),
    ]
    scanned_df = scan_licences(files(spark, [("repo/file", text) for text, _ in cases]))
    assert collect_by_doc_id(scanned_df, "licence") == [licence for _, licence in cases]


def test_detects_version_and_variant_in_wrapped_notices(spark):
    notices = {
        "Licensed under the GNU General Public License,\nversion 2.": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "GPL-2.0",
        "Licensed under the GNU Lesser General Public License,\nversion 2.1.": "LGPL-2.1",
        "This work is licensed under Creative Commons\nAttribution-NonCommercial 4.0 International.": "CC-BY-NC-4.0",
        "Released under the GNU Affero General Public\nLicense,\nversion\n3.": "AGPL-3.0",
        f"Licensed under the GNU General Public License,\nversion 2, {random_text(1, 40)}": "GPL-2.0",
    }
    code = "total = add(total, 3)\n" * 200

    def embed_notice(notice):
        yield notice
        yield f"{random_text(2, 300)}\n{notice}\n{random_text(3, 300)}"
        yield f"{code}{textwrap.indent(notice, '# ')}\n{code}".replace("\n", "\r\n")
        yield f"All rights reserved.\n{code}/*\n{textwrap.indent(notice, ' * ')}\n */\n{code}// Our software."

    cases = [
        (text, licence)
        for notice, licence in notices.items()
        for text in embed_notice(notice)
    ]
    scanned_df = scan_licences(
        files(
            spark,
            [("r/LICENSE", "MIT License"), *(("r/file", text) for text, _ in cases)],
        )
    )
    assert collect_by_doc_id(scanned_df, "licence", "origin")[1:] == [
        (licence, "header") for _, licence in cases
    ]


def test_line_wrapping_does_not_affect_score(spark):
    cases = [
        (
            textwrap.indent(textwrap.fill(text, width, break_long_words=False), "// ")
            + f"\n{random_text(1, 200)}",
            licence,
        )
        for licence, texts in TEMPLATES.items()
        for text in texts
        for width in (1, 30, 72)
    ]
    scanned_df = scan_licences(files(spark, [("repo/file", text) for text, _ in cases]))
    assert collect_by_doc_id(scanned_df, "licence", "score") == [
        (licence, 1.0) for _, licence in cases
    ]


def test_files_inherit_licence_from_nearest_ancestor(spark):
    mit_path = "a/LICENSE"
    apache_path = "a/vendor/lib/COPYING.txt"
    apache_text = (
        f"\n  Apache License\n  Version 2.0, January 2004\n\n{random_text(1, 900)}"
    )
    rows = [
        (
            mit_path,
            f"Copyright (c) Example\n\n{TEMPLATES['MIT'][-1]}",
            "MIT",
            "licence_file",
            mit_path,
        ),
        (apache_path, apache_text, "Apache-2.0", "licence_file", apache_path),
        ("a/odd/LICENSE", None, "unknown", "licence_file", "a/odd/LICENSE"),
        ("a/main.c", "", "MIT", "inherited", mit_path),
        ("a/main.c", "", "MIT", "inherited", mit_path),
        ("a/license.py", "pass", "MIT", "inherited", mit_path),
        ("a/vendor/library/x.c", None, "MIT", "inherited", mit_path),
        ("./a//vendor/lib/deep/er/y.c", "", "Apache-2.0", "inherited", apache_path),
        ("a/vendor/lib/z.c", GPL_HEADER, "GPL-3.0", "header", "a/vendor/lib/z.c"),
        ("a/odd/x.c", "", "unknown", "inherited", "a/odd/LICENSE"),
        ("ab/x.c", "", None, "none", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        ("", "", None, "none", None),
    ]
    scanned_df = scan_licences(
        files(spark, rows).withColumns(
            {name: F.lit(7) for name in ("score", "file", "directory")}
        )
    )
    assert collect_by_doc_id(
        scanned_df, "licence", "origin", "licence_path", "directory"
    ) == [(*row[2:], 7) for row in rows]


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = {"first": ["license one"], "second": ["license two"]}
    rare_idf = 1 + math.log(2)
    repeated_tf = 1 + math.log(2)
    # TF-IDF weights of "license", "one", "license one" and "one one".
    template_weights = [1, rare_idf, rare_idf, 0]
    notice_weights = [1, repeated_tf * rare_idf, rare_idf, 1]
    cosine = (
        sum(a * b for a, b in zip(template_weights, notice_weights))
        / math.hypot(*template_weights)
        / math.hypot(*notice_weights)
    )
    scanned_df = scan_licences(files(spark, [("r/x", "License: one, one")]), templates)
    assert collect_by_doc_id(scanned_df, "licence", "score") == [
        ("first", pytest.approx(cosine, abs=1e-6))
    ]


def test_empty_table(spark):
    assert scan_licences(files(spark, [])).collect() == []
