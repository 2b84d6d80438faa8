"""Benchmark items and licence notices in documents, against plain searches over small texts."""

import re

from loggerlake.llm.decontamination import contained_items, without_contained_items
from loggerlake.llm.license_notices import PHRASES, license_notices, license_summary

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = " ".join(f"word{i}" for i in range(60))
DOCUMENTS = [
    (1, "filler text before " + PASSAGE.upper().replace(" ", ", ") + " and after it " * 3000),
    (2, " ".join(PASSAGE.split()[:50]) + " cut short"),
    (3, " ".join(PASSAGE.split()[:20]) + " too little"),
    (4, "only TINY item here"),
    (5, None),
    (6, ""),
    (None, PASSAGE),
    (8, "clean words of no benchmark at all"),
]
ITEMS = [(10, PASSAGE), (10, PASSAGE), (11, "tiny item"), (12, None), (13, "..."), (14, "never seen in any of the documents")]


def runs(text, n):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_contained_items_equal_brute_force(spark):
    documents = spark.createDataFrame([(*d, 1, "x") for d in DOCUMENTS], "doc_id bigint, text string, run int, item_id string")
    items = spark.createDataFrame([(*i, 2) for i in ITEMS], "item_id bigint, text string, doc_id int")
    expected = {}
    for doc_id, text in DOCUMENTS:
        for item_id, item in ITEMS:
            n = min(5, len(WORDS.findall((item or "").lower())))
            if doc_id is not None and n and len(runs(text, n) & runs(item, n)) >= 0.75 * len(runs(item, n)):
                expected[doc_id, item_id] = len(runs(text, n) & runs(item, n)) / len(runs(item, n))
    assert set(expected) == {(1, 10), (2, 10), (4, 11)}
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(documents, items).collect() if r["doc_id"] is not None}
    assert got == expected
    kept = without_contained_items(documents, items)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 5, 6, None, 8}


def test_empty_tables_hold_nothing(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert contained_items(documents.limit(0), items).count() == 0
    assert contained_items(documents, items.limit(0)).count() == 0


NOTICES = [
    (1, "Released under the MIT License. See mit-license; MIT  LICENSE"),
    (2, "GNU General\nPublic License or the gnu general public licence"),
    (3, "This program is free software: you can now redistribute it and/or modify it under the terms of the GNU General Public License"),
    (4, "All rights reserved"),
    (5, None),
    (6, ""),
    (7, "cc"),
    (8, "cc by cc by " * 5000),
    (9, "the license of the work and the terms of the software"),
]


def test_license_names_equal_a_plain_search(spark):
    documents = spark.createDataFrame([(*n, 0) for n in NOTICES], "doc_id bigint, text string, label int")
    got = {r["doc_id"]: r for r in license_summary(documents).collect()}
    for doc_id, text in NOTICES:
        words = WORDS.findall((text or "").lower())
        hits = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row, starts = got[doc_id], [i for i, _ in hits]
        assert (row["n_words"], row["n_base"]) == (len(words), len(hits))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if hits else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
    assert got[4]["labels"] == "all-rights-reserved"
    assert got[9]["score"] == 0 and got[9]["labels"] == ""
    assert license_summary(documents.limit(0)).count() == 0


def test_notice_with_an_added_word_is_found_over_neighbouring_diagonals(spark):
    documents = spark.createDataFrame(NOTICES, "doc_id bigint, text string").where("doc_id = 3")
    notice = license_notices(documents).where("NOT phrase AND first_word = 0").collect()
    assert notice and notice[0]["label"] == "gpl" and notice[0]["cover"] < 1


def test_licences_with_nearly_the_same_notice_keep_their_own_labels(spark):
    lines = {
        "Licensed under the Mozilla Public License, version 2.0.": "mpl",
        "Licensed under the Sample Public License, version 2.0.": "",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    }
    documents = spark.createDataFrame([(n, "Some words before. " + t) for n, t in enumerate(lines)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"] for r in license_summary(documents).collect()}
    assert got == dict(enumerate(lines.values()))
