from importlib import metadata

import pytest
from pyspark.sql import functions as F

from noticeflow.llm.licenses import (
    TEMPLATES,
    TemplateIndex,
    scan_licenses,
    standard_templates,
    stated_license,
)
from tests.llm.frames import documents

MIT, GPL = TEMPLATES["MIT"], TEMPLATES["GPL-3.0"]


def test_every_template_is_nearest_to_itself():
    index = TemplateIndex(TEMPLATES)
    for name, text in TEMPLATES.items():
        assert index.best(text.upper())[1] == name


def scan(spark, files):
    docs = documents(spark, [(k, text) for k, (_, text) in enumerate(files)])
    paths = F.element_at(F.array(*[F.lit(p) for p, _ in files]), F.col("doc_id").cast("int") + 1)
    return {r["doc_id"]: (r["license"], r["origin"]) for r in scan_licenses(docs, paths).collect()}


def test_header_then_nearest_directory_above(spark):
    got = scan(spark, [
        ("a/LICENSE", f"Terms\n{MIT}\nwith more words around it to make it longer"),
        ("a/x.txt", "plain"), ("a/b/c/y.txt", None), ("a/b/COPYING.md", GPL), ("a/b/d.txt", "z"),
        ("a/z.txt", f"some code here\n# {GPL}\nand more lines of code below that do other things"), ("other/x", "plain license talk"), ("top", ""),
        ("ab/x", "near name only"), (None, "no place")])
    mit, gpl = ("MIT", "inherited"), ("GPL-3.0", "inherited")
    assert got == {0: ("MIT", "text"), 1: mit, 2: gpl, 3: ("GPL-3.0", "text"), 4: gpl,
                   5: ("GPL-3.0", "text"), 6: (None, None), 7: (None, None), 8: (None, None),
                   9: (None, None)}


def test_empty_and_repeated(spark):
    assert scan_licenses(documents(spark, []), F.lit("x/y")).count() == 0
    rows = scan_licenses(documents(spark, [(1, MIT), (1, MIT), (None, "x")]), F.lit("d/f")).collect()
    assert sorted((r["doc_id"] or 0, r["license"]) for r in rows) == [(0, "MIT"), (1, "MIT"), (1, "MIT")]


INDEX = TemplateIndex(standard_templates())
# The author and the program are made up for the test.
GPL_HEADER = """# Copyright (C) 2020  A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version %d of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
import os
""" + "print(os.name)\n" * 50


def stated(text):
    return stated_license(text, INDEX, 0.8)[0]


def test_every_standard_template_states_its_licence():
    for name, texts in standard_templates().items():
        assert {stated(text) for text in texts} == {name}


@pytest.mark.parametrize("package, file, name", [
    ("pytest", "LICENSE", "MIT"), ("pluggy", "LICENSE", "MIT"),
    ("packaging", "LICENSE.APACHE", "Apache-2.0"), ("packaging", "LICENSE.BSD", "BSD-2-Clause")])
def test_licence_files_of_installed_packages(package, file, name):
    text = next(f for f in metadata.files(package) if f.name == file).read_text()
    assert stated_license(text, INDEX, 0.8)[::2] == (name, True)


@pytest.mark.parametrize("text, name", [
    (GPL_HEADER % 3, "GPL-3.0"), (GPL_HEADER % 2, "GPL-2.0"),
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR bsd-3-clause) */", "(GPL-2.0 OR BSD-3-Clause)"),
    ("<!-- SPDX-License-Identifier: Zlib-->", "Zlib"), ("SPDX-License-Identifier: NONE", None),
    ("Licensed under CC BY 3.0.", None), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
     "file.", None)])
def test_headers_and_tags(text, name):
    assert stated(text) == name


def test_full_text_is_inherited(spark):
    mit, gpl = (standard_templates()[name][-1] for name in ("MIT", "GPL-3.0"))
    got = scan(spark, [("a/LICENSE", "Copyright (c) 2020 A. Writer\n\n" + mit), ("a/x.c", "int x;"),
                       ("a/b/terms", gpl), ("a/b/y.c", "int y;")])
    assert got == {0: ("MIT", "text"), 1: ("MIT", "inherited"), 2: ("GPL-3.0", "text"),
                   3: ("GPL-3.0", "inherited")}
