"""Tests for license detection. All repositories, copyright holders and notices are fictional."""

import math

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tillhouse.execution import create_local_df
from tillhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    read_templates,
    create_standard_templates,
)
from tillhouse.llm.licenses import UNRECOGNISED, scan_licenses

GPL_HEADER = """/*
 * Copyright (C) 2019 Example Makers. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""

BSD_PARAGRAPHS = [
    "Copyright (c) 2019 Example Makers.\nAll rights reserved.\n",
    """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    """  * Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.""",
    """  * Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.""",
    """  * Neither the name of the Example Makers of Exampleton nor the
    names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written
    permission.""",
    """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
]


def create_files_df(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return create_local_df(
        spark, rows_with_ids, "doc_id bigint, path string, text string"
    )


def test_detects_notices_at_any_position_and_ignores_unrelated_mentions(spark):
    cases = {
        GPL_HEADER: "GPL-2.0",
        "filler\n" * 300_000 + "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licenced under the GNU Lesser General Public Licence version 3.0": "LGPL-3.0",
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Copyright 2021 Example Makers. All rights reserved.": ALL_RIGHTS_RESERVED,
        "All rights reserved.\nUse is subject to the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the Frobnicator License.": None,
        "She lost her driving license and asked for permission to leave.": None,
        "": None,
        None: None,
    }
    result = scan_licenses(
        create_files_df(spark, [("repo/file", text) for text in cases])
    )
    assert collect_sorted_rows(result, "doc_id", "license") == list(
        enumerate(cases.values())
    )


def test_scores_full_header_regardless_of_layout(spark):
    code = "\n".join(f"value{n} = compute({n})" for n in range(1000))
    bsd_2_paragraphs = BSD_PARAGRAPHS[:4] + BSD_PARAGRAPHS[5:]
    cases = {
        f"{surrounding_code}\n{separator.join(paragraphs)}\n{surrounding_code}": name
        for name, paragraphs in (
            ("BSD-3-Clause", BSD_PARAGRAPHS),
            ("BSD-2-Clause", bsd_2_paragraphs),
        )
        for separator in ("\n", "\n\n", "\r\n#\r\n\r\n#\r\n")
        for surrounding_code in ("", code)
    }
    split_header = "\n".join([*BSD_PARAGRAPHS[:4], "", *BSD_PARAGRAPHS[4:]])
    cases[split_header] = "BSD-3-Clause"
    result = scan_licenses(
        create_files_df(spark, [("repo/file", text) for text in cases])
    )
    assert collect_sorted_rows(result, "doc_id", "license") == list(
        enumerate(cases.values())
    )


def test_each_template_is_its_own_best_match(spark):
    templates = collect_sorted_rows(create_standard_templates(spark))
    result = scan_licenses(
        create_files_df(spark, [("LICENSE", text) for _, text in templates])
    )
    expected = [(n, name, 1.0) for n, (name, _) in enumerate(templates)]
    assert collect_sorted_rows(result, "doc_id", "license", "similarity") == expected


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_files_inherit_from_nearest_licensed_directory(spark):
    cases = [
        ("a/LICENSE.md", "MIT License", "MIT", "own", 0),
        ("a/src/deep/x.py", "code", "MIT", "inherited", 0),
        ("a/vendor/COPYING", GPL_HEADER, "GPL-2.0", "own", 2),
        ("/a//vendor/./lib/y.c", None, "GPL-2.0", "inherited", 2),
        ("a/vendored/z.c", "", "MIT", "inherited", 0),
        ("a/src/license.py", "# ISC License", "ISC", "own", 5),
        ("a/private/LICENSE", "Ask us first.", UNRECOGNISED, "own", 6),
        ("a/private/w.c", "code", UNRECOGNISED, "inherited", 6),
        ("b/LICENSE-MIT", "MIT License", "MIT", "own", 8),
        (
            "b/LICENSE-APACHE",
            "Apache License\nVersion 2.0, January 2004",
            "Apache-2.0",
            "own",
            9,
        ),
        ("b/lib.rs", "code", "Apache-2.0 AND MIT", "inherited", 8),
        ("c/alone.txt", "text", None, None, None),
        ("", "text", None, None, None),
        (None, "text", None, None, None),
    ]
    files_df = with_conflicting_columns(
        create_files_df(spark, [row[:2] for row in cases])
    )
    result = scan_licenses(files_df.union(files_df))
    expected = [(n, *row[2:]) for n, row in enumerate(cases)]
    assert (
        collect_sorted_rows(result, "doc_id", "license", "origin", "stated_in")
        == expected
    )


def test_custom_templates_are_scored_by_tf_idf_cosine_similarity(spark, tmp_path):
    (tmp_path / "Red.txt").write_text("red license")
    (tmp_path / "Blue.txt").write_text("blue license")
    files_df = create_files_df(
        spark, [("LICENSE", "red red license"), ("any/file", "")]
    )
    idf, tf = 1 + math.log(2), 1 + math.log(2)
    # The terms are "red", "license", "red license" and "red red".
    template_vector = [idf, 1, idf, 0]
    passage_vector = [tf * idf, 1, idf, 1]
    dot_product = sum(
        a * b for a, b in zip(template_vector, passage_vector, strict=True)
    )
    cosine = dot_product / math.hypot(*template_vector) / math.hypot(*passage_vector)
    result = scan_licenses(files_df, read_templates(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(result, "license", "similarity")
        == [("Red", pytest.approx(cosine))] * 2
    )
