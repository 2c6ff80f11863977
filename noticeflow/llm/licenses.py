"""License scan: match headers and licence files to templates, then inherit along directories.

Every line, paragraph, comment and whole text that mentions a licence is compared with the templates
by the cosine of sparse TF-IDF vectors.  The templates are one-line notices, the standard file headers
and the full licence texts.  An SPDX tag in another text is read as it stands.  A file without a licence of its own
gets that of the nearest directory above it that has a licence file.  Directories, not files, are
joined to their ancestors.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One or more texts by licence name.
Templates = dict[str, str | tuple[str, ...]]
#: Short notices by which files declare a licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at ")
_APACHE_REST = (
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
    "language governing permissions and limitations under the License.")
_FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
    "See the NOTICE file distributed with this work for additional information regarding copyright "
    "ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "
    '"License"); you may not use this file except in compliance with the License. You may obtain a '
    "copy of the License at ")
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your "
    "option) any later version.")
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for "
    "more details. You should have received a copy of the {0} along with this program. If not, see "
    "<https://www.gnu.org/licenses/>.")
#: Name, version and date of the GNU licences.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Further notices and the standard file headers.
HEADERS = {
    "Apache-2.0": (_APACHE, _APACHE + _APACHE_REST, _FOUNDATION, _FOUNDATION + _APACHE_REST),
    "MIT": ("Licensed under the MIT License.",
            "This source code is licensed under the MIT license found in the LICENSE file in the root "
            "directory of this source tree.",
            "Use of this source code is governed by an MIT-style license that can be found in the "
            "LICENSE file."),
    "BSD-2-Clause": ("Use of this source code is governed by a BSD 2-Clause license.",
                     "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/.",),
} | {
    spdx: (f"Licensed under the {name}, version {version}.", f"{name} Version {version}, {date}",
           _GNU_GRANT.format(name, version), (_GNU_GRANT + _GNU_REST).format(name, version),
           f"This program is free software; you can redistribute it and/or modify it under the terms of "
           f"the {name} version {version} as published by the Free Software Foundation.")
    for spdx, (name, version, date) in _GNU.items()
} | {
    f"CC-{short}-4.0": (
        f"Licensed under CC {short} 4.0.", f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.")
    for short, name in _CREATIVE_COMMONS.items()
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
_MENTION = re.compile(r"licen[cs]e|copyright", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[0-9]+")
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])\+?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}"
                   rf"(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)")
#: Lines that name who holds the rights, not the licence.
_HOLDER = re.compile(r"[^a-z0-9]*(copyright\s*(\(c\)|©|[0-9]|by\b|:)|\(c\)\s|all rights reserved)"
                     r"(?!.*licen[cs]e)", re.IGNORECASE)
_COMMENT = re.compile(r"\s*(#|//|/?\*|;|--|%|<!--)")
_COMMENT_PAIRS = (("/*", "*/"), ("<!--", "-->"), ('"""', '"""'), ("'''", "'''"))


def standard_templates() -> dict[str, tuple[str, ...]]:
    """Notices, file headers and full texts by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in resources.files(__package__).joinpath("license_texts").iterdir()
             if f.name.endswith(".txt")}
    return {name: tuple(t for t in (TEMPLATES.get(name), *HEADERS.get(name, ()), texts.get(name)) if t)
            for name in sorted({*TEMPLATES, *HEADERS, *texts})}


class TemplateIndex:
    """TF-IDF vectors of the templates, by term.  A name may have several templates.

    Words and numbers of its name that a template has must be in a text too, so that a licence isn't
    taken for another version of it or for one that is stated in the same phrase.
    """

    def __init__(self, templates: Templates):
        texts = [(name, Counter(_terms(text))) for name, own in templates.items()
                 for text in ((own,) if isinstance(own, str) else own)]
        self.names = [name for name, _ in texts]
        self.needs = [(set(_terms(name)) - {"0"}) & own.keys() for name, own in texts]
        spread = Counter(w for _, own in texts for w in own)
        self.rarest = math.log(1 + len(texts)) + 1
        self.idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in spread.items()}
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        for k, (_, own) in enumerate(texts):
            norm = math.sqrt(sum((n * self.idf[w]) ** 2 for w, n in own.items()))
            for w, n in own.items():
                self.by_term.setdefault(w, []).append((k, n * self.idf[w] / norm))

    def best(self, text: str) -> tuple[float, str | None]:
        """The negative cosine and name of the nearest template; the first by name among equals."""
        own = Counter(_terms(text))
        norm = math.sqrt(sum((n * self.idf.get(w, self.rarest)) ** 2 for w, n in own.items()))
        scores: dict[int, float] = {}
        for w, n in own.items():
            for k, weight in self.by_term.get(w, ()):
                scores[k] = scores.get(k, 0.0) + n * self.idf[w] * weight / norm
        return min(((-s, self.names[k]) for k, s in scores.items() if self.needs[k] <= own.keys()),
                   default=(0.0, None), key=lambda x: (round(x[0], 12), x[1]))


def _terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _in_comment(lines: list[str]) -> Iterator[bool]:
    """Whether each line is a comment or lies in one."""
    closing = None
    for line in lines:
        if closing:
            yield True
            closing = None if closing in line else closing
            continue
        start = line.lstrip()
        closing = next((end for begin, end in _COMMENT_PAIRS
                        if start.startswith(begin) and end not in start[len(begin):]), None)
        yield closing is not None or _COMMENT.match(line) is not None


def _parts(text: str) -> set[str]:
    """Lines, paragraphs, and comments or what is between them, if they mention a licence."""
    lines = text.split("\n")
    parts = set(lines)
    for _, run in itertools.groupby(zip(_in_comment(lines), lines, strict=True), lambda x: x[0]):
        block = [line for _, line in run]
        parts.add(_without_holders(block))
        parts.update("\n".join(part) for telling, part in itertools.groupby(
            block, lambda line: bool(_terms(line)) and not _HOLDER.match(line)) if telling)
    return {p for p in parts if _MENTION.search(p)}


def _without_holders(lines: list[str]) -> str:
    return "\n".join([line for line in lines if not _HOLDER.match(line)])


def stated_license(text: str | None, index: TemplateIndex, min_cosine: float
                   ) -> tuple[str | None, float | None, bool]:
    """``(license, cosine, whole)``: what the text states, and whether all of it is a licence."""
    if not text or not _MENTION.search(text):
        return None, None, False
    whole = index.best(_without_holders(text.split("\n")))
    tag = -whole[0] < min_cosine and stated_by_tag(text, {n.lower(): n for n in index.names})
    score, name = (-1.0, tag) if tag else min(
        [whole, *map(index.best, _parts(text))], key=lambda x: (round(x[0], 12), x[1] or ""))
    return (name, -score, -whole[0] >= min_cosine) if -score >= min_cosine else (None, None, False)


def stated_by_tag(text: str, names: dict[str, str]) -> str | None:
    """The licence expression of the first SPDX tag, spelt as in ``names`` (by lower case).

    ``-only``, ``-or-later`` and ``+`` are left out, as the names of the templates don't have them.
    """
    tag = _SPDX.search(text)
    if not tag or tag[1].upper() in ("NONE", "NOASSERTION"):
        return None
    plain = re.sub(r"(-only|-or-later|\+)(?![A-Za-z0-9.-])", "", tag[1])
    return re.sub(r"[A-Za-z0-9.-]+", lambda m: names.get(m[0].lower(), m[0]), plain)


def own_licenses(docs: DataFrame, templates: Templates, min_cosine: float) -> DataFrame:
    """``docs`` columns but ``text``, with the ``license`` its text states, the ``cosine``, and
    whether the ``whole`` text is a licence."""
    fields = [f for f in docs.schema if f.name != "text"]
    place = docs.columns.index("text")

    def scan(batches):
        index = TemplateIndex(templates)
        for batch in batches:
            found = []
            for text in batch.column(place).to_pylist():
                found.append(stated_license(text, index, min_cosine))
            yield pa.RecordBatch.from_arrays(
                [c for k, c in enumerate(batch.columns) if k != place]
                + [pa.array([f[0] for f in found], pa.string()),
                   pa.array([f[1] for f in found], pa.float64()),
                   pa.array([f[2] for f in found], pa.bool_())],
                [f.name for f in fields] + ["license", "cosine", "whole"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return docs.mapInArrow(scan, ", ".join([*kinds, "license string", "cosine double",
                                            "whole boolean"]))


def scan_licenses(docs: DataFrame, path: Column, templates: Templates | None = None,
                  min_cosine: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, path, license, cosine, origin``.

    ``templates`` are one or more texts by licence name, ``standard_templates()`` by default.
    ``path`` is an expression for the file's place, with ``/`` between directories.  ``origin`` is
    ``text`` for a licence that the document states itself and ``inherited`` for that of the nearest
    directory above; both are null where there is none.  A licence file is one named so, or one
    whose whole text is a licence notice.  If a directory has several, the closest match counts, then
    the first by name.  Null texts state nothing, null paths inherit nothing, repeated rows stay.
    """
    files = own_licenses(docs.select("doc_id", "text", path.alias("path")),
                         templates or standard_templates(), min_cosine)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    files = files.withColumn("folder", folder).checkpoint()
    held = (files.where(F.col("license").isNotNull() & (F.col("whole") | name.rlike(LICENCE_FILE)))
            .groupBy(F.col("folder").alias("above"))
            .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("held"))
            .select("above", F.col("held.license").alias("inherited")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (files.where(F.col("folder").isNotNull()).select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(held, "above").groupBy("folder")
               .agg(F.max_by("inherited", F.length("above")).alias("inherited")))
    origin = F.when(F.col("license").isNotNull(), "text").when(
        F.col("inherited").isNotNull(), "inherited")
    return files.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "inherited").alias("license"), "cosine",
        origin.alias("origin"))
