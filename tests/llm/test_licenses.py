import random
import re

from tapwise.llm.licenses import NOTICES, WORD, NoticeFinder, find_notices, plain_word


def test_every_wording_is_found_as_itself():
    explain = NoticeFinder(NOTICES).explain
    for name, wordings in NOTICES.items():
        for wording in wordings:
            for line in (wording, f"{wording}.", f"  // {wording.upper()}!", f"This file is {wording}, see the folder for details."):
                assert explain(line)[0] == name, line


def test_other_lines_are_left_alone():
    explain = NoticeFinder(NOTICES).explain
    for line in (
        "", "A driving license is needed.", "Licensed under the Apache License, Version 1.1", "Licensed under CC BY-XX 4.0",
        "The license of the MIT canteen was released under protest", "licensed under the GNU General Public License, version 4",
    ):
        assert explain(line) is None, line


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = re.compile(r"[^\n]*(?:MIT License|Apache License|General Public License|CC BY)[^\n]*")
    expected = sorted((d.doc_id, line) for d in docs.collect() for line in lines.findall(d.text or ""))
    text = {d.doc_id: (d.text or "").split("\n") for d in docs.collect()}
    assert sorted((r.doc_id, text[r.doc_id][r.line_no]) for r in find_notices(docs).collect()) == expected


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(None, notice), (1, None), (2, ""), (3, f"{notice}\n{notice}"), (3, "word " * 200_000 + notice)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS line")
    assert sorted((r.doc_id or 0, r.line_no, r.license) for r in find_notices(docs).collect()) == [(0, 0, "MIT"), (3, 0, "MIT"), (3, 0, "MIT"), (3, 1, "MIT")]
    assert find_notices(docs.limit(0)).count() == 0


def test_notices_wrapped_over_commented_lines(spark):
    text = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files.
 */
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
-- Redistribution and use in source and binary forms, with or without
-- modification, are permitted provided that
"""
    out = find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.line_no, r.license) for r in out] == [(1, "MIT"), (4, "GPL-3.0"), (7, "BSD-3-Clause")]
    assert out[0].notice == text[text.index("Permission"):text.index(" and associated")]
    assert all(text[r.start:].startswith(r.notice) for r in out)


def test_every_notice_of_a_line_is_found():
    find = lambda text: [n.license for n in NoticeFinder(NOTICES).find(text)]
    assert find("Licensed under the Apache License, Version 2.0 or the MIT License") == ["Apache-2.0", "MIT"]
    assert find("Released under the MIT License. Some text. Licensed under CC BY 4.0. Released under the MIT License.") == ["MIT", "CC-BY-4.0", "MIT"]
    assert find("licensed under the GNU Lesser General Public License, version 3") == ["LGPL-3.0"]


def test_small_differences_in_wording():
    find = lambda text: [n.license for n in NoticeFinder(NOTICES).find(text)]
    assert find("Licensed under the Apache License 2.0") == ["Apache-2.0"]
    assert find("Licensed under Apache License, Version 2.0") == ["Apache-2.0"]
    assert find("This tool is licensed under the terms of the Apache License v2.0.") == ["Apache-2.0"]
    assert find("Permission is hereby granted, free of charge, to any person obtaining a copy of this program") == ["MIT"]
    assert find("licensed under the GNU General Public License, version 3.0") == ["GPL-3.0"]
    for other in ("Licensed under the Artistic License, Version 2.0", "Permission is granted to park here, free of charge", "Licensed under the Apache License"):
        assert find(other) == [], other


def test_ranking_loses_no_notice():
    """Comparing every word of every text with every template finds the same matches as the ranked blocks."""
    rng, finder = random.Random(4), NoticeFinder(NOTICES)
    wordings = [w for some in NOTICES.values() for w in some]
    other = "pump tide gauge license the of under public version software 2 3 or copy general and".split()
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            notice = rng.choice(wordings).split()
            for _ in range(rng.randrange(3)):
                notice[rng.randrange(len(notice))] = rng.choice(["", rng.choice(other)])
            parts += [*notice, *rng.choices(other, k=rng.randrange(12))]
        words = [plain_word(w) for w in WORD.findall(" ".join(parts))]
        ranked = {m for a, b in finder.blocks(words) for m in finder.confirmed(finder.ranked(words[a:b]), words, range(a, b))}
        assert ranked == set(finder.confirmed(finder.templates, words, range(len(words))))
