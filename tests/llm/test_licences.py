import re
import textwrap

from starmart.llm.licences import HINT, SENTENCES, document_licences, licences, scan_licences

LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved": "all rights reserved",
}


def test_every_known_sentence_has_a_hint():
    assert all(re.search(HINT, form) for forms in SENTENCES.values() for form in forms.split("|") if "may not use this file" not in form)


def test_full_texts_over_wrapped_lines():
    mit = ". ".join(SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-as-is")) + "."
    wrapped = re.sub(r"((?:\S+ ){9}\S+) ", r"\1\n", mit)
    assert [m[:2] for m in licences(f"Copyright (c) someone\n\n{wrapped}\nIn no event.")] == [("MIT", "mit-grant mit-condition mit-as-is")]
    bsd = "\n".join(f"* {SENTENCES[k]}." for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    assert [m[0] for m in licences(bsd)] == ["BSD-2-Clause"]
    assert [m[0] for m in licences(f"{bsd}\n{SENTENCES['bsd-names']}.")] == ["BSD-3-Clause"]
    assert licences(SENTENCES["mit-as-is"]) == [] and licences("The license of a driver. Permission denied") == []


def test_narrow_lines_and_many_notices():
    mit = ". ".join(SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-as-is")) + "."
    assert [m[0] for m in licences(textwrap.fill(mit, 20))] == ["MIT"]
    assert len(licences("Released under the MIT License.\n" * 20_000)) == 20_000
    assert licences("The name of\n" * 5_000) == []


def test_names_and_subjects_vary():
    bsd = "\n".join(f"{n}. {SENTENCES[k]}." for n, k in enumerate(("bsd-grant", "bsd-source", "bsd-binary")))
    names = "may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    for who in ("Neither the name of Google Inc. nor the names of its\ncontributors", "* Neither the name of the University nor the names of its contributors", "3) Neither the name of Some Body nor the names of their contributors"):
        assert [m[0] for m in licences(f"{bsd}\n{who} {names}")] == ["BSD-3-Clause"]
    for text, want in {
        "This package is licensed under the MIT License.": ["MIT"],
        "Copyright 2001 Some Body, licensed under the terms of the MIT license - see the LICENSE file": ["MIT"],
        "The tool is dual licensed under MIT or Apache-2.0.": ["MIT", "Apache-2.0"],
        "This code is not licensed under the MIT License.": [],
        "All files are distributed under the GNU Lesser General\nPublic License, version 2.1.": ["LGPL-2.1"],
        "# SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution": ["EPL-2.0"],
        "Released under GPLv3": ["GPL-3.0"],
        "Photos are available under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "The code is under the MIT license.": ["MIT"],
        "License: MIT": ["MIT"],
        'license = "Apache-2.0"': ["Apache-2.0"],
        "Licensed under the PostgreSQL License.": ["PostgreSQL"],
        "She has a driver's license. MIT is a school.": [],
    }.items():
        assert [m[0] for m in licences(text)] == want, text
        assert not want or re.search(HINT, text)


def test_more_licence_texts():
    lesser = """This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version."""
    zlib = """This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software
    for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"""
    affero = lesser.replace("library", "program").replace("Lesser", "Affero").replace("2.1", "3")
    assert [[m[0] for m in licences(t)] for t in (lesser, zlib, affero)] == [["LGPL-2.1"], ["Zlib"], ["AGPL-3.0"]]


def test_documents_with_notices(spark, sf001):
    want = set()
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        want |= {(r.doc_id, name) for line, name in LINES.items() if line in (r.text or "")}
    assert want and {(r.doc_id, r.licence) for r in document_licences(spark, sf001).collect()} == want


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "RELEASED under\nthe  MIT Licence!", "x"), (4, "Released under the MIT License. Licensed under CC BY-NC 4.0.", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    assert {(r.doc_id, r.licence, r.first_sentence) for r in scan_licences(frame).collect()} == {(None, "MIT", 0), (4, "MIT", 0), (4, "CC-BY-NC-4.0", 1)}
    assert scan_licences(frame.limit(0)).count() == 0
