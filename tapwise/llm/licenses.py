"""Finds licence notices in texts by conditional compression.

A block of words is taken around the mentions of a licence. Each block is compressed alone and with
every template as the dictionary; the more a template saves, the more of its wording the block holds.
Templates are tried in the order of what they save, and the exact differences in wording decide: words
may be missing or added, a third of the template each, but never a name or a version number. Line
breaks, comment signs and case do not matter. Of notices that overlap, the one with most words of its
template stays, then the one that saves most. A further licence joined by "or" or "and" is a notice of its own.

Templates are wordings of the notice, so one licence may have several. Texts are handled where they lie.

Defined cases: null and empty texts have no notices; a notice repeated in a text is reported each time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual wordings of licence notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, Version 2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# Words that name a licence; like numbers, they may not be missing from a notice.
NAMES = set("""
    apache mit gnu lesser affero general mozilla bsd cc by by-sa by-nc by-nd creative attribution
    attribution-sharealike attribution-noncommercial cc0 domain unencumbered hereby granted redistribution
""".split())
MENTION = r"(?i)licen[cs]e|hereby|redistribution|domain|mozilla"  # read by Java and Python alike
WORD = re.compile(r"\w+(?:[.+-]+\w+)*")
VERSION = re.compile(r"v?(\d+)(?:\.0)?")
JOINING = {"or", "and"}
PASSED_OVER = {*JOINING, "under", "the", "either"}
LEVEL = 9


class Template(NamedTuple):
    """Licence, words of a wording, which of them must not be missing, and a compressor that knows the wording."""

    license: str
    words: list[str]
    telling: list[bool]
    packer: zstandard.ZstdCompressor

    @property
    def slack(self) -> int:
        return len(self.words) // 3


class Notice(NamedTuple):
    """Licence, share of its compressed size that the template saves, words missing and added, first and last character."""

    license: str
    saved: float
    missing: int
    added: int
    start: int
    end: int


class Match(NamedTuple):
    """Words of the template found, share saved, first word, word after the last, words missing, and licence."""

    held: int
    saved: float
    first: int
    end: int
    missing: int
    license: str


def plain_word(word: str) -> str:
    """Lower case, and one form for "2.0", "v2.0" and "2"."""
    version = VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


def compare_wording(template: Template, words: Sequence[str], first: int) -> tuple[int, int] | None:
    """(words found, word after the last) of a template that begins at word ``first``; None if the wording differs too much."""
    wanted, slack = template.words, template.slack
    place = missing = added = held = 0
    end = at = first
    while place < len(wanted) and at < len(words) and added <= slack + 1:
        reach = place  # the next wanted word that this one can be, passing over those that may be missing
        while reach < len(wanted) and wanted[reach] != words[at] and not template.telling[reach] and missing + reach - place < slack:
            reach += 1
        if reach < len(wanted) and wanted[reach] == words[at]:
            missing, place, held, end = missing + reach - place, reach + 1, held + 1, at + 1
        elif at == first:
            return None
        else:
            added += 1
        at += 1
    if any(template.telling[place:]) or missing + len(wanted) - place > slack:
        return None
    return held, end


class NoticeFinder:
    """Finds all notices of ``notices`` in a text."""

    def __init__(self, notices: Mapping[str, Sequence[str]], mention: str = MENTION):
        self.mentions = re.compile(mention).search
        self.alone = zstandard.ZstdCompressor(LEVEL)
        self.templates, self.tails = [], []
        for name, wordings in notices.items():
            for wording in wordings:
                words = [plain_word(w) for w in WORD.findall(wording)]
                content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(LEVEL, dict_data=content)
                telling = [w in NAMES or any(map(str.isdigit, w)) for w in words]
                self.templates.append(Template(name, words, telling, packer))
                if words[1:2] == ["under"]:
                    cut = 3 if words[2] in ("the", "a") else 2
                    self.tails.append(Template(name, words[cut:], telling[cut:], packer))
        self.reach = max((len(t.words) + t.slack + 1 for t in self.templates), default=0)

    def saved(self, template: Template, words: Sequence[str]) -> tuple[int, float]:
        """Bytes that the template saves when the words are compressed, and their share of the compressed size."""
        data = " ".join(words).encode()
        size = len(self.alone.compress(data))
        less = size - len(template.packer.compress(data))
        return less, less / size

    def ranked(self, block: Sequence[str]) -> list[Template]:
        """Templates that shorten a compressed block, by how much they do."""
        data = " ".join(block).encode()
        size = len(self.alone.compress(data))
        less = [(size - len(t.packer.compress(data)), i) for i, t in enumerate(self.templates)]
        return [self.templates[i] for bytes_, i in sorted(less, reverse=True) if bytes_ > 0]

    def confirmed(self, templates: Iterable[Template], words: Sequence[str], starts: Iterable[int]) -> Iterator[Match]:
        """Matches of the templates that begin at one of the words ``starts`` and mention a licence."""
        starts = list(starts)
        for template in templates:
            openings = set(template.words[:template.slack + 1])
            for first in starts:
                found = words[first] in openings and compare_wording(template, words, first)
                if found and any(map(self.mentions, words[first:found[1]])):
                    held, end = found
                    yield Match(held, self.saved(template, words[first:end])[1], first, end, len(template.words) - held, template.license)

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """(first word, word after the last) around mentions of a licence; mentions close to each other share a block."""
        covered = -1
        for at, word in enumerate(words):
            if at > covered and self.mentions(word):
                covered = at + self.reach
                yield max(at - self.reach, 0), min(covered + self.reach, len(words))

    def find(self, text: str) -> list[Notice]:
        places = list(WORD.finditer(text))
        words = [plain_word(m[0]) for m in places]
        found = set()
        for first, end in self.blocks(words):
            found.update(self.confirmed(self.ranked(words[first:end]), words, range(first, end)))
        taken, kept = set(), []
        for match in sorted(found, key=lambda m: (-m.held, m.missing, m.end - m.first, -m.saved, m.first)):
            if taken.isdisjoint(range(match.first, match.end)):
                taken.update(range(match.first, match.end))
                kept.append(match)
        for match in kept:  # grows by the licences that are joined to a notice
            at = match.end
            while at < len(words) and words[at] in PASSED_OVER:
                at += 1
            if at < len(words) and JOINING & {*words[match.end:at]}:
                joined = max(self.confirmed(self.tails, words, [at]), default=None)
                if joined and taken.isdisjoint(range(joined.first, joined.end)):
                    taken.update(range(joined.first, joined.end))
                    kept.append(joined)
        return [
            Notice(m.license, m.saved, m.missing, m.end - m.first - m.held, places[m.first].start(), places[m.end - 1].end())
            for m in sorted(kept, key=lambda m: m.first)
        ]

    def explain(self, line: str) -> Notice | None:
        """The first notice of a line; None if it has none."""
        return next(iter(self.find(line)), None)


def find_notices(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, mention: str = MENTION, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per notice: doc_id, line_no (from 0) and start (character) of its first word, license, saved (share of
    its compressed size), missing_words, added_words and notice (its own wording).
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    notices = dict(notices)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "line_no", "start", "license", "saved", "missing_words", "added_words", "notice"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, mention)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                text, line, at = text.as_py(), 0, 0
                for n in finder.find(text):
                    line, at = line + text.count("\n", at, n.start), n.start
                    rows.append((i, line, n.start, n.license, n.saved, n.missing, n.added, text[n.start:n.end]))
            which, *columns = zip(*rows) if rows else [()] * 8
            types = [pa.int32(), pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            ids = batch["doc_id"].take(pa.array(which, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, types)], names)

    schema = f"doc_id {kind}, line_no int, start long, license string, saved double, missing_words int, added_words int, notice string"
    return docs.filter(F.col("text").rlike(mention)).mapInArrow(task, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
