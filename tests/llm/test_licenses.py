"""License notices planted in texts made up for the test, whole, altered and cut short."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import licenses


def test_planted_notices_are_found_where_they_lie(spark):
    draw = random.Random(2)
    filler = lambda n: " ".join(draw.choices(["the", "under", "software", "été", "to", "of", "license", "x1"], k=n))
    rows, planted = [(-1, None, "x"), (-2, "", "x"), (-3, filler(5000), "x")], {}
    for i, (name, text) in enumerate((n, t) for n, ts in licenses.TEMPLATES.items() for t in ts):
        words = text.split()
        if len(words) > 20:
            words[7] = "changed"
            words.insert(15, "added")
            del words[11]
        notice = " ".join(words).upper()
        before = filler(draw.randrange(200)) + "\n"
        rows.append((i, f"{before}{notice}\n{filler(30)}", "x"))
        planted[i] = (name, len(before.encode()), len((before + notice).encode()))
    rows.append((99, " ".join(licenses.TEMPLATES["MIT"][1].split()[:25]), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert set(found) == set(planted)
    for i, (name, start, end) in planted.items():
        row = found[i]
        assert row.license == name
        assert abs(row.start - start) <= 40
        assert abs(row.end - end) <= 40
        assert row.coverage > 0.9


def test_alignment_is_a_longest_common_subsequence():
    draw = np.random.default_rng(1)
    for _ in range(100):
        a, b = draw.integers(0, 4, 8).astype(np.uint64), draw.integers(0, 4, 9).astype(np.uint64)
        table = np.zeros((9, 10), int)
        for i in range(8):
            for j in range(9):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert len(licenses.align(a, b, 0)) == table[-1, -1]


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_versions_and_variants_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Distributed under the terms of the GNU Lesser General Public License v2.1 or later": ["LGPL-2.1"],
        "made available under the Mozilla Public License 2.0": ["MPL-2.0"],
        "It is licensed under CC BY 4.0, as agreed": ["CC-BY-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "# SPDX-License-Identifier: ISC": ["ISC"],
        "the general public may license version 3 of the work under the terms": [],
        "All rights reserved. Released under the MIT License. All rights reserved.": ["All rights reserved", "MIT", "All rights reserved"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_notices_close_together_against_a_plain_search(spark):
    draw = random.Random(4)
    short = {"All rights reserved.": "All rights reserved", "Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    parts = [draw.choice([*short, "some", "words between"]) for _ in range(8000)]
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text), (1, parts[0])], "doc_id long, text string").coalesce(1)
    at, expected = 0, []
    for part in parts:
        if part in short:
            expected.append((short[part], 1.0, at, at + len(part) - 1))
        at += len(part) + 1
    found = [tuple(r)[1:] for r in licenses.find_licenses(docs.limit(1)).collect()]
    assert found == expected
