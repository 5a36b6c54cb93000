"""Find texts that are known licences or licence notices, by the digest of a canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.license_texts import FULL_TEXTS
from daytally.llm.tables import broadcast_if_small
from daytally.llm.words import slices
from daytally.session import materialize

# Names of licences by SPDX identifier, each also read with "License" after it.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0", "Apache-2.0", "Apache Software License, Version 2.0"],
    "MIT": ["MIT", "MIT/Expat", "Expat"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "ISC": ["ISC"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0 (MPL 2.0)", "MPL 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL, version 2", "GPL, version 2", "GPL-2.0-only"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL, version 3", "GPL, version 3", "GPL-3.0-only"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL, version 2.1", "LGPL, version 2.1", "LGPL-2.1-only"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL, version 3", "LGPL, version 3", "LGPL-3.0-only"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL, version 3", "AGPL, version 3", "AGPL-3.0-only"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "OFL 1.1"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero 1.0"],
}
for _code, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMES[f"CC-{_code}-4.0"] = [
        f"CC {_code} 4.0", f"CC {_code} 4.0 International", f"Creative Commons {_name} 4.0 International (CC {_code} 4.0)",
    ]
for _license in [name for name in NAMES if name.endswith("-only")]:
    NAMES[_license.replace("-only", "-or-later")] = [
        f"{name}{later}"
        for name in NAMES[_license][:-1]
        for later in (" or later", " or any later version", " or (at your option) any later version")
    ] + [_license.replace("-only", "-or-later")]
# What a notice says before the name.
SUBJECTS = ["", "Code ", "Content ", "Text ", "It is ", "The code is ", "The source code is ", "The content is ", "The text is "]
SUBJECTS += [
    f"This {thing} is "
    for thing in "article book code content dataset document file library material package page program project software text website work".split()
]
GRANTS = ["licensed", "released", "distributed", "published", "available", "made available", "provided"]
TERMS = ["", "the ", "a ", "the terms of the "]

# The paragraphs with which files usually start, as their licences recommend.
APACHE_TERMS = (
    'Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at"
)
HEADERS = {
    "Apache-2.0": [
        f"Licensed under the {APACHE_TERMS}",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
        "distributed with this work for additional information regarding copyright ownership. "
        f"The ASF licenses this file to you under the {APACHE_TERMS}",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        f"If a copy of the MPL was not distributed with this file, You can obtain one at {url}mozilla.org/MPL/2.0/."
        for url in ("http://", "http://www.")
    ],
}
GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation"
)
GNU_LICENSES = {
    "GPL-2.0": "General Public License", "GPL-3.0": "General Public License", "LGPL-2.1": "Lesser General Public License",
    "LGPL-3.0": "Lesser General Public License", "AGPL-3.0": "Affero General Public License",
}
for _license, _name in GNU_LICENSES.items():
    _version = _license.split("-")[1].removesuffix(".0")
    _starts = [GNU_HEADER.format(thing, _name) for thing in ("program", "library", "file", "software")]
    HEADERS[f"{_license}-only"] = [f"{start}, version {_version}{end}" for start in _starts for end in ("", " of the License")]
    HEADERS[f"{_license}-or-later"] = [
        f"{start}, either version {_version} of the License, or (at your option) any later version" for start in _starts
    ]

# Spellings that mean the same, between blanks in lower case.
EQUIVALENT = {
    " licence ": " license ",
    " licenced ": " licensed ",
    " licences ": " licenses ",
    " creative commons ": " cc ",
    " attribution ": " by ",
    " noncommercial ": " nc ",
    " non commercial ": " nc ",
    " sharealike ": " sa ",
    " share alike ": " sa ",
    " noderivatives ": " nd ",
    " no derivatives ": " nd ",
    " gnu gpl ": " gnu general public license ",
    " gpl ": " gnu general public license ",
    " version ": " ",
    " https ": " http ",
}
_VERSION = re.compile(r" v(?=\d)")
_POINT_ZERO = re.compile(r"(?<= )(\d+)(?: 0)+(?= )")
_NAMED = re.compile(r"(?<= neither the name of ).{1,100}?(?= nor the names of )")
_NO_WORD = re.compile(r"[\W_]+")
_WORD = re.compile(r"[^\W_]")
# Mark, years and holder, up to the end of the sentence or line, or to where the licence goes on.
# A mark without a year or a name, as in "the above copyright notice", states nothing.
_COPYRIGHT = re.compile(
    r"""(?: (?i:\bcopyright\s*(?:\(c\)|©) | (?:\bcopyright|\(c\)|©)[\s,:]*(?:\d{4}\b|[<\[{](?:year|yyyy)) | ©)
          | \bCopyright[ ](?:by[ ])?(?!Act|Holder|Law|Licen|Notice|Owner|Right|Statement)[A-Z] )
        [^\r\n]*?
        (?= [\r\n] | \Z
          | (?<=\w\w)(?<!\bCo)(?<!\bDr)(?<!\bInc)(?<!\bJr)(?<!\bLtd)(?<!\bSt)(?<!\bCorp)\.\s
          | (?i:\b(?:all\ rights\ reserved | everyone\ is | permission\ (?:is|to) | redistributions?\ (?:and|of) | this\ \w+\ is
              | (?:licen[cs]ed|released|distributed|published|provided|(?:made\ )?available)\ under)\b) )""",
    re.VERBOSE,
)
_RESERVED = re.compile(r"\ball\s+rights\s+reserved\b", re.IGNORECASE)


def canonical(text: str) -> str:
    """A text in lower case on one line, without copyright statements, punctuation and differences of spelling.

    Whose name a licence protects makes no difference either.
    """
    lower = text.lower()
    if "©" in lower or "copyright" in lower or "(c)" in lower or "reserved" in lower:
        lower = _RESERVED.sub(" ", _COPYRIGHT.sub(" ", text)).lower()
    words = f" {_NO_WORD.sub(' ', lower).strip()} "
    for spelling, common in EQUIVALENT.items():
        words = words.replace(spelling, common)
    if " neither the name of " in words:
        words = _NAMED.sub("the copyright holder", words)
    return _POINT_ZERO.sub(r"\1", _VERSION.sub(" ", words)).strip()


def _digest(words: str) -> bytes:
    return sha256(words.encode("utf-8", "surrogatepass")).digest()


def digests(text: str | None) -> tuple[bytes, list[bytes]]:
    """Digest of the canonical form of the whole text, and of each line and paragraph that has words.

    A line without a letter or digit, such as one with a comment mark alone, ends a paragraph.
    """
    lines = (text or "").splitlines()
    hashed = [_digest(words) for line in lines if (words := canonical(line))]
    paragraphs = (list(group) for worded, group in groupby(lines, lambda line: bool(_WORD.search(line))) if worded)
    hashed += [_digest(words) for part in paragraphs if 1 < len(part) < len(lines) and (words := canonical("\n".join(part)))]
    return hashed[0] if hashed and len(lines) == 1 else _digest(canonical(text or "")), hashed


def standard_digests() -> dict[str, str]:
    """Licence by the digest, in hexadecimal, of its full text, a usual file header or a notice: each lead-in with each name."""
    leads = [canonical(f"{subject}{grant} under {terms}") for subject in SUBJECTS for grant in GRANTS for terms in TERMS]
    known = {digest: license for license, texts in FULL_TEXTS.items() for digest in texts}
    for license, names in NAMES.items():
        for name in {canonical(f"{name}{end}") for name in names for end in ("", " License")}:
            known |= {_digest(f"{lead} {name}").hex(): license for lead in leads}
    known |= {_digest(canonical(header)).hex(): license for license, headers in HEADERS.items() for header in headers}
    return known | {_digest(canonical(f"SPDX-License-Identifier: {license}")).hex(): license for license in NAMES}


def known_digests(spark: SparkSession, notices: dict[str, list[str]] | None) -> DataFrame:
    """``digest`` and ``license`` of every known text."""
    if notices is None:
        rows = set(standard_digests().items())
    else:
        rows = {(digests(text)[0].hex(), license) for license, texts in notices.items() for text in texts}
    return spark.createDataFrame(sorted(rows), "digest string, license string").withColumn("digest", F.unhex("digest"))


def scan_licenses(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the licence that its whole text is, and those that lines or paragraphs of it state.

    ``notices`` lists the known texts by identifier, by default the full texts of
    common licences and the usual notices.  Texts are equal when their canonical forms
    are.  A null or empty text states no licence.  Rows with the same id share
    what either of them states.  Other columns of ``docs`` are not read.

    Returns ``id_col``, license (of the whole text, or null), stated (sorted list).
    """
    spark = docs.sparkSession

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows, whole, hashed = [], [], []
                for i, text in enumerate(part.column(1)):
                    of_text, of_lines = digests(text.as_py())
                    rows += [i] * (1 + len(of_lines))
                    whole += [True] + [False] * len(of_lines)
                    hashed += [of_text, *of_lines]
                columns = [part.column(0).take(pa.array(rows, pa.int32())), pa.array(whole, pa.bool_()), pa.array(hashed, pa.binary())]
                yield pa.record_batch(columns, ["_of", "whole", "digest"])

    ids = docs.select(F.col(id_col).alias("_id"))
    kind = docs.schema[id_col].dataType.simpleString()
    units = docs.select(id_col, text_col).mapInArrow(work, f"_of {kind}, whole boolean, digest binary")
    known = known_digests(spark, notices)
    found = units.join(broadcast_if_small(known), "digest").groupBy("_of").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set("license")).alias("stated"),
    )
    found = materialize(spark, found, "found-licenses")
    nothing = F.array().cast("array<string>")
    return ids.join(broadcast_if_small(found), F.col("_id").eqNullSafe(F.col("_of")), "left").select(
        F.col("_id").alias(id_col), "license", F.coalesce("stated", nothing).alias("stated")
    )
