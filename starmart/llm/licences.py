"""Licence texts and notices in documents, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences, some of which hold names that vary.
A notice may stand anywhere in a sentence: it says under which named licence something is. A licence is found where its
sentences' identifiers appear in the order that one of its rules gives, with few other sentences between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Known sentences by identifier; forms of one sentence are separated by |, and * is any few words.
SENTENCES = {
    "mit-notice": "released under the MIT License|licensed under the MIT License|this project is licensed under the MIT License|this software is released under the MIT License|distributed under the MIT License|MIT License|The MIT License|SPDX-License-Identifier: MIT",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-notice": "ISC License|released under the ISC License|licensed under the ISC License|SPDX-License-Identifier: ISC",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-other-names": "Neither the name of * nor the names of * may be used to endorse or promote products derived from this software without specific prior written permission|The name of * may not be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-notice": "released under the BSD License|licensed under the BSD License|SPDX-License-Identifier: BSD-3-Clause",
    "apache-notice": "Licensed under the Apache License, Version 2.0|released under the Apache License, Version 2.0|Licensed under the Apache License, Version 2.0 (the \"License\")|SPDX-License-Identifier: Apache-2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3|licensed under the GNU General Public License, version 3|released under the GNU General Public License, version 3|SPDX-License-Identifier: GPL-3.0-only|SPDX-License-Identifier: GPL-3.0-or-later",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2|licensed under the GNU General Public License, version 2|SPDX-License-Identifier: GPL-2.0-only|SPDX-License-Identifier: GPL-2.0-or-later",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation|you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "gpl-free": "This program is free software|This * is free software",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0|SPDX-License-Identifier: MPL-2.0",
    "cc0-notice": "released under CC0 1.0|licensed under CC0 1.0|SPDX-License-Identifier: CC0-1.0",
    "cc-by-notice": "licensed under CC BY 4.0|this work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-notice": "licensed under CC BY-SA 4.0|this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-notice": "licensed under CC BY-NC 4.0|this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "all-rights": "All rights reserved",
}

# Sentence identifiers in order, by licence; a longer rule wins over one that it contains.
RULES = {
    "MIT": ["mit-grant mit-condition mit-as-is", "mit-notice"],
    "ISC": ["isc-grant", "isc-notice"],
    "BSD-4-Clause": ["bsd-grant bsd-source bsd-binary bsd-advertising bsd-names", "bsd-grant bsd-source bsd-binary bsd-advertising bsd-other-names"],
    "BSD-3-Clause": ["bsd-grant bsd-source bsd-binary bsd-names", "bsd-grant bsd-source bsd-binary bsd-other-names", "bsd-notice"],
    "BSD-2-Clause": ["bsd-grant bsd-source bsd-binary"],
    "Apache-2.0": ["apache-notice apache-use apache-as-is", "apache-notice", "apache-title"],
    "GPL-3.0": ["gpl-free gpl3-later", "gpl3-later", "gpl3-notice", "gpl-title"],
    "GPL-2.0": ["gpl-free gpl2-later", "gpl-free gpl2-only", "gpl2-later", "gpl2-only", "gpl2-notice", "gpl2-title"],
    "LGPL-3.0": ["gpl-free lgpl3-later", "lgpl3-later", "lgpl-title"],
    "LGPL-2.1": ["gpl-free lgpl21-later", "lgpl21-later", "lgpl21-title"],
    "LGPL-2.0": ["gpl-free lgpl2-later", "lgpl2-later"],
    "AGPL-3.0": ["gpl-free agpl3-later", "agpl3-later", "agpl-title"],
    "MPL-2.0": ["mpl-notice", "mpl-title"],
    "EPL-2.0": ["epl2-title"],
    "EPL-1.0": ["epl1-title"],
    "BSL-1.0": ["boost-title"],
    "Zlib": ["zlib-grant"],
    "CC0-1.0": ["cc0-notice"],
    "CC-BY-4.0": ["cc-by-notice"],
    "CC-BY-SA-4.0": ["cc-by-sa-notice"],
    "CC-BY-NC-4.0": ["cc-by-nc-notice"],
    "Unlicense": ["unlicense"],
    "all rights reserved": ["all-rights"],
}
# Names that notices use: words of a licence, by the identifier of its notice. Alternatives are separated by |.
_GNU = {"GPL": "gnu general public license|gnu gpl|gpl|general public license", "LGPL": "gnu lesser general public license|gnu library general public license|gnu lgpl|lgpl", "AGPL": "gnu affero general public license|gnu agpl|agpl"}
NAMED = {
    "MIT": "mit license|mit|expat license",
    "ISC": "isc license|isc",
    "BSD-3-Clause": "bsd license|bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|bsd style license",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd|freebsd license",
    "Apache-2.0": "apache license version 2 0|apache license v2 0|apache license 2 0|apache software license version 2 0|apache version 2 0|apache 2 0|apache v2|apache license version 2|apache license v2|apache 2",
    "MPL-2.0": "mozilla public license version 2 0|mozilla public license v 2 0|mozilla public license 2 0|mozilla public license v2 0|mpl 2 0|mpl v2 0",
    "EPL-2.0": "eclipse public license version 2 0|eclipse public license v 2 0|eclipse public license v2 0|eclipse public license 2 0|epl 2 0|epl v2 0",
    "EPL-1.0": "eclipse public license version 1 0|eclipse public license v 1 0|eclipse public license v1 0|eclipse public license 1 0|epl 1 0|epl v1 0",
    "BSL-1.0": "boost software license|bsl 1 0",
    "Zlib": "zlib license|zlib libpng license|zlib",
    "Artistic-2.0": "artistic license 2 0|artistic license version 2 0|artistic 2 0",
    "OFL-1.1": "sil open font license|ofl 1 1",
    "CC0-1.0": "cc0 1 0|cc0|creative commons zero|creative commons cc0",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl",
    "PostgreSQL": "postgresql license",
    "PSF-2.0": "python software foundation license|psf license",
}
for _short, _long in _GNU.items():
    for _version in ("3.0", "2.1", "2.0") if _short == "LGPL" else ("3.0",) if _short == "AGPL" else ("3.0", "2.0"):
        _number = _version.replace(".", " ")
        _numbers = [_number, _number[0]] if _version[-1] == "0" else [_number]
        NAMED[f"{_short}-{_version}"] = "|".join(
            [f"{name} {v}{n}" for name in _long.split("|") for n in _numbers for v in ("version ", "v ", "v", "")]
            + [f"{_short.lower()}v{n}" for n in _numbers]
            + [f"{name} {_short.lower()} {v}{n}" for name in _long.split("|")[:1] for n in _numbers for v in ("version ", "v", "")]
            + [f"version {n} of the {name}" for name in _long.split("|") for n in _numbers]
        )
for _kind, _words in {
    "BY": "attribution", "BY-SA": "attribution sharealike|attribution share alike", "BY-NC": "attribution noncommercial|attribution non commercial",
    "BY-ND": "attribution noderivatives|attribution noderivs", "BY-NC-SA": "attribution noncommercial sharealike|attribution non commercial share alike",
    "BY-NC-ND": "attribution noncommercial noderivatives|attribution noncommercial noderivs",
}.items():
    for _version in ("4.0", "3.0", "2.5", "2.0"):
        _number = _version.replace(".", " ")
        NAMED[f"CC-{_kind}-{_version}"] = "|".join(
            [f"cc {_kind.lower().replace('-', ' ')} {_number}", *(f"creative commons {w} {_number}" for w in _words.split("|"))]
        )
# Notices of these licences have identifiers without the version.
SHORT = {
    "BSD-3-Clause": "bsd-notice", "Apache-2.0": "apache-notice", "GPL-3.0": "gpl3-notice", "GPL-2.0": "gpl2-notice", "MPL-2.0": "mpl-notice",
    "CC0-1.0": "cc0-notice", "CC-BY-4.0": "cc-by-notice", "CC-BY-SA-4.0": "cc-by-sa-notice", "CC-BY-NC-4.0": "cc-by-nc-notice",
}
for _licence in NAMED:
    _notice = SHORT.setdefault(_licence, f"{_licence.lower()}-notice")
    if _notice not in RULES.setdefault(_licence, []):
        RULES[_licence].append(_notice)
NAMES = {name: SHORT[licence] for licence, names in NAMED.items() for name in names.split("|")}
_NAME = "(?:" + "|".join(sorted(NAMES, key=len, reverse=True)) + r")\b"
NOTICE = re.compile(
    r"(?:^license(?: is)?|(?<!\bnot )\b(?:(?:licensed|released|distributed|available|published|provided|covered|redistributed|used) (?:under|by)|(?:is|are) under|subject to|spdx license identifier))"
    rf" (?:either (?:of )?)?(?:(?:the )?terms (?:and conditions )?of )?(?:(?:the|a|an) )?(?:{_NAME}(?: license)?(?: (?:only|or later))?(?: (?:or|and)(?: the)? (?={_NAME}))?)+"
)
NAME = re.compile(rf"\b{_NAME}")
# Every known sentence and notice holds one of these words.
HINT = (
    r"(?i)licen[sc]e|permission|warrant|redistribut|free software|free and unencumbered|rights reserved|advertising materials|may not be used to endorse"
    r"|\bCC0\b|(?:released|distributed|available|published|provided|covered|used)\s+(?:under|by)\b|subject\s+to\b|\b(?:is|are)\s+under\b"
)
GAP = 3
NOTICE_LINES = 3
WORDS = re.compile(r"[^\W_]+")
BREAKS = re.compile(r"(?<=[.:;!?])\s+|\s*\n\s*")


def normalised(sentence: str) -> str:
    """Lower-case words and numbers, joined by one space."""
    return " ".join(WORDS.findall(sentence.lower().replace("licence", "license")))


KNOWN = {normalised(form): name for name, forms in SENTENCES.items() for form in forms.split("|") if "*" not in form}
# Sentences with variable parts: how they begin, all of it, identifier.
VARIABLE = [
    (normalised(form.split("*")[0]) + " ", re.compile(r" (?:\S+ ){0,12}?".join(normalised(part) for part in form.split("*"))), name)
    for name, forms in SENTENCES.items() for form in forms.split("|") if "*" in form
]
HEADS = tuple(head for head, _, _ in VARIABLE)
# No sentence with variable parts is longer, whatever stands in them; longer words than usual are allowed for.
MOST_LETTERS = 1000
LIST_MARK = re.compile(r"^(?:\d|[a-z]|i+) (?=redistributions|neither|all advertising|the name)")
OPENINGS = {" ".join(k.split()[: n + 1]) for k in [*KNOWN, *HEADS] for n in range(len(k.split()))}
ORDERED = sorted(((tuple(r.split()), licence) for licence, rules in RULES.items() for r in rules), key=lambda r: -len(r[0]))


def notices(parts: list[str], at: int) -> list[tuple[int, int, str]]:
    """(first, last, identifier) of the licences named by notices that begin in one sentence or line."""
    near, found = " ".join(parts[at : at + NOTICE_LINES]), []
    for notice in NOTICE.finditer(near):
        if notice.start() >= len(parts[at]):
            break
        for name in NAME.finditer(notice[0]):
            end, length = at, len(parts[at])
            while length < notice.start() + name.end():
                end += 1
                length += 1 + len(parts[end])
            found.append((at, end, NAMES[name[0]]))
    return list(dict.fromkeys(found))


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """(first, last, identifier) of the known sentences and notices, by number of the text's lines and sentences.

    A sentence may run over any number of lines.
    """
    parts, found, at = [normalised(p) for p in BREAKS.split(text)], [], 0
    while at < len(parts):
        joined, best = "", None
        for end in range(at, len(parts)):
            joined = f"{joined} {parts[end]}".strip() if end > at else LIST_MARK.sub("", parts[at], count=1)
            name = KNOWN.get(joined) or next((n for head, whole, n in VARIABLE if joined.startswith(head) and whole.fullmatch(joined)), None)
            if name:
                best = (at, end, name)
            if joined not in OPENINGS and not (len(joined) <= MOST_LETTERS and joined.startswith(HEADS)):
                break
        if best and parts[at]:
            found.append(best)
            at = best[1]
        elif parts[at]:
            found += notices(parts, at)
        at += 1
    return found


def licences(text: str) -> list[tuple[str, str, int, int]]:
    """(licence, rule, first, last sentence) of every match, in text order."""
    sentences, out = known_sentences(text), []
    taken = [False] * len(sentences)
    for first, (start, _, name) in enumerate(sentences):
        for rule, licence in ORDERED if not taken[first] else ():
            used = _in_order(sentences, taken, first, rule) if rule[0] == name else None
            if used:
                out.append((licence, " ".join(rule), start, sentences[used[-1]][1]))
                for i in used:
                    taken[i] = True
                break
    return out


def _in_order(sentences: list[tuple[int, int, str]], taken: list[bool], first: int, rule: tuple[str, ...]) -> list[int] | None:
    """The sentences that keep a rule, beginning with the first, with at most `GAP` others between two of them."""
    used = [first]
    for name in rule[1:]:
        i = used[-1] + 1
        while i < len(sentences) and sentences[i][0] - sentences[used[-1]][1] <= GAP + 1 and (taken[i] or sentences[i][2] != name):
            i += 1
        if i == len(sentences) or sentences[i][0] - sentences[used[-1]][1] > GAP + 1:
            return None
        used.append(i)
    return used


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for match in licences(text)]
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "licence", "rule", "first_sentence", "last_sentence"])


def scan_licences(documents: DataFrame) -> DataFrame:
    """One row for each licence text or notice: doc_id, licence, rule, first_sentence, last_sentence.

    Sentences are counted from 0; a line break ends one too. Documents without a licence, with a null
    or an empty text give no row; repeated rows give repeated results.
    """
    hinted = documents.select("doc_id", "text").where(F.col("text").rlike(HINT))
    return hinted.mapInArrow(_scanned, "doc_id long, licence string, rule string, first_sentence int, last_sentence int")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the folder's documents."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
