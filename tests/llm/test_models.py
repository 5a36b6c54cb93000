"""Models that score texts: probabilities add up, and held-out made-up texts are told apart."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import quality
from daytally.llm.language_id import predict_language, sample_each_language, train_language_id
from daytally.llm.licenses import canonical, scan_licenses
from daytally.llm.toxicity import score_toxicity, train_toxicity
from daytally.llm.words import slices, word_numbers


def test_words_of_slices():
    texts = ["A b\tÉ", None, "", " \r\n", "x\x0b\x0cy z ", "no\xa0break"] * 7
    batch = pa.record_batch([pa.array(texts)], ["t"])
    got = []
    for part in slices(batch, 0, limit=20):
        words, numbers, starts = word_numbers(part.column(0))
        found = words.take(pa.array(numbers)).to_pylist()
        got += [found[a:b] for a, b in zip(starts, starts[1:])]
    assert got == [[w.decode() for w in (t or "").encode().lower().split()] for t in texts]


def test_trusted_model_is_a_distribution(spark):
    texts = [(i, t) for i, t in enumerate(["a b a c", "a b b", "c a b d", "a"] * 2 + ["e f"])]
    model = quality.train_trusted_model(spark.createDataFrame(texts, "doc_id long, text string"))
    for first in ("a", "b", "zz"):
        lines = [quality._word_line(pa.array([f"{first} {w}"]))[0][1:3] for w in ["a", "b", "c", "d", "e", "f", "unseen"]]
        lines.append(np.array([lines[0][0], quality.EDGE]))
        assert sum(10 ** model.log_chances(line)[0] for line in lines) == pytest.approx(1, abs=1e-5)


def test_every_trusted_text_counts(spark):
    texts = spark.range(12_000).selectExpr("id AS doc_id", "concat('plain word', id, ' end') AS text")
    model = quality.train_trusted_model(texts)
    assert model.table.where("n = 1 AND contexts = 1").count() == 12_000  # each text has a word of its own
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["plain word11999 end", "plain word12000 end", "", None])], "doc_id long, text string")
    known, unknown, empty, missing = (r["perplexity"] for r in quality.add_perplexity(odd, model).orderBy("doc_id").collect())
    assert known < unknown and empty == missing


def test_toxicity_of_disguised_and_long_texts(spark):
    rng = random.Random(3)
    plain = ["river", "stone", "cloud", "grass", "paper", "light"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + ["florp"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    # A made-up insult, harmless in one phrase.
    rows += [(1000 + i, " ".join(rng.choices(plain, k=20)) + " florp cake", 0) for i in range(20)] + [(2000, None, 0), (2001, "x", None)]
    rows += [(3000 + i, " ".join(rng.choices(plain, k=2000)) + " florp", 0) for i in range(40)]
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = ["stone FL0RP river", "stone fІ0rр paper", "a florp cake", "stone " * 5000 + "florp", None, "", "river stone"]
    scored = score_toxicity(spark.createDataFrame([(t, "s") for t in tests], "text string, score string"), model)
    scores = [r["score"] for r in scored.collect()]
    assert [score >= 0.3 for score in scores] == [True, True, False, False, False, False, False]


def test_rare_insult_counts_beside_a_common_one(spark):
    rng = random.Random(5)
    plain = ["river", "stone", "cloud", "grass", "paper", "light"]
    # Made-up insults: florp in most of the 600 toxic texts, zundrik only in 10.
    insults = ["zundrik"] * 10 + ["florp"] * 590 + [""] * 1800
    rows = [(i, " ".join([*rng.choices(plain, k=20), word]), int(word != "")) for i, word in enumerate(insults)]
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = spark.createDataFrame([("river zundrik stone",), ("river florp stone",), ("river paper stone",)], "text string")
    assert [r["score"] >= 0.3 for r in score_toxicity(tests, model).collect()] == [True, True, False]


def test_a_rare_language_has_examples(spark):
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id % 5000 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'x' ELSE 'y' END AS lang")
    got = {r["lang"]: r["count"] for r in sample_each_language(rows, "id", "lang", 600).groupBy("lang").count().collect()}
    assert got["rare"] == 4 and all(150 < got[lang] < 250 for lang in "xy")


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "tu", "mo"], "bb": ["ñe", "ßi", "lü"], "cc": ["xq", "zw", "jv"]}  # made-up languages
    text = {lang: lambda p=p: " ".join("".join(rng.choices(p, k=3)) for _ in range(60)) for lang, p in parts.items()}
    rows = [(i, text[lang](), lang) for i, lang in enumerate(list(parts) * 40)] + [(900, None, "aa"), (901, "tu", None)]
    network = train_language_id(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(text[lang](), lang) for lang in list(parts) * 5] + [(None, "und"), ("12 !", "und"), ("", "und")]
    got = predict_language(spark.createDataFrame(tests, "text string, want string"), network).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in got)


def test_licenses(spark):
    rows = [
        (1, "Copyright (c) 2020 Somebody\nLICENCED under the Apache-License, v2.0"), (2, "words\n released under the MIT licence\nmore"),
        (3, None), (4, "nothing"), (5, "Licensed under CC BY 4.0. Or not."),
    ]
    got = {r["doc_id"]: (r["license"], r["stated"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("Apache-2.0", ["Apache-2.0"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_license_beside_a_copyright_statement_or_wrapped(spark):
    texts = [
        "Copyright 2020 X. Released under the MIT License.", "(c) 2019-2021 J. Doe, Acme Inc. Licensed under the MIT License.",
        "Copyright Somebody\n# Released under\n# the MIT License.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["license"] for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["MIT"] * 3
    # A made-up licence text, wrapped at every word.
    text = "Copyright (c) 2020 Somebody\nKeep the above copyright notice and name Creative Commons. All rights reserved."
    kept = "keep the above copyright notice and name cc"
    words = text.split("\n")[1].split(" ")
    for i in range(1, len(words)):
        assert canonical(f"{' '.join(words[:i])}\n{' '.join(words[i:])}") == canonical(text) == kept


# Headers as source files carry them, for made-up files.
FILE_HEADERS = {
    "Apache-2.0": """#!/bin/sh
# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
run""",
    "GPL-3.0-or-later": """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 */""",
    "GPL-2.0-only": """// This program is free software; you can redistribute it and/or modify it
// under the terms of the GNU General Public License as published by
// the Free Software Foundation, version 2.

x""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

x""",
    "AGPL-3.0-or-later": """-- This program is free software: you can redistribute it and/or modify
-- it under the terms of the GNU Affero General Public License as published by
-- the Free Software Foundation, either version 3 of the License, or
-- (at your option) any later version.
--
x""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */

x""",
    "MIT": "x\n// SPDX-License-Identifier: MIT\ny",
    "BSD-3-Clause": "/* SPDX-License-Identifier: BSD-3-Clause */\ny",
}


def test_usual_file_headers(spark):
    rows = [*FILE_HEADERS.items(), ("twice", FILE_HEADERS["MIT"]), ("twice", None), ("long", "word " * 200_000 + "\n\n" + FILE_HEADERS["MPL-2.0"])]
    docs = spark.createDataFrame(rows, "doc_id string, text string").selectExpr("*", "1 AS license", "2 AS digest")
    got = sorted((r["doc_id"], r["stated"]) for r in scan_licenses(docs).collect())
    assert got == sorted([*((name, [name]) for name in FILE_HEADERS), ("twice", ["MIT"]), ("twice", ["MIT"]), ("long", ["MPL-2.0"])])


MIT_TEXT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_full_license_text_and_usual_notices(spark):
    want = {
        MIT_TEXT: "MIT", MIT_TEXT.split("\n", 1)[1].replace("\n", " "): "MIT", "Released under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the BSD 3-Clause License.": "BSD-3-Clause", MIT_TEXT.replace("free of charge", "for a fee"): None,
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This program is distributed under the terms of the GNU GPL, version 3 or later": "GPL-3.0-or-later",
    }
    got = scan_licenses(spark.createDataFrame(list(want.items()), "text string, want string"), id_col="text")
    assert {r["text"]: r["license"] for r in got.collect()} == want
