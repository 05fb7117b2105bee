"""License notices in texts, found as an exact set-similarity join with templates.

A text block is a window of as many words as the template has. It matches when
it contains a given share of the template's distinct words. The words of each
template are put in order of their frequency in all texts; a matching block
must contain one of the rarest few (the prefix), so texts without any are
passed over, and only the surroundings of those words are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHARS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Template:
    """A phrase (its words must follow each other) or a notice (a share of its words must lie together)."""

    label: str
    text: str
    phrase: bool = False
    share: float = 0.8

    @property
    def words(self) -> list[bytes]:
        return words_of(self.text)


PHRASES = (Template("mit", "mit license", True), Template("apache", "apache license", True),
           Template("gpl", "general public license", True))

#: Opening sentences of widely used public licenses.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
    Template("cc", "This work is licensed under a Creative Commons Attribution International License"),
    Template("spdx", "SPDX License Identifier"),
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, ASCII letters in lower case; other characters beyond ASCII count as letters."""
    return (text or "").encode("utf-8", "replace").translate(_CHARS).split()


def word_counts(docs: DataFrame, words: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(filter(words.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    rows = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in rows.collect()}


class Matcher:
    """A template with its prefix of rarest words."""

    def __init__(self, template: Template, counts: dict[bytes, int]):
        self.template, self.sequence = template, template.words
        self.words = frozenset(self.sequence)
        share = 1.0 if template.phrase else template.share
        self.needed = -int(-share * len(self.words) // 1)
        ranked = sorted(self.words, key=lambda w: (counts.get(w, 0), w))
        self.prefix = frozenset(ranked[:len(ranked) - self.needed + 1])

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Start, end and containment of each place, overlapping blocks joined to one with the best containment."""
        span = len(self.sequence)
        if len(words) < self.needed or self.prefix.isdisjoint(words):
            return []
        places = [i for i, w in enumerate(words) if w in self.words]
        if self.template.phrase:
            return [(i, i + span, 1.0) for i in places if words[i:i + span] == self.sequence]
        anchors = [i for i in places if words[i] in self.prefix]
        found: list[tuple[int, int, float]] = []
        for n, begin in enumerate(places):
            # Blocks are compared where they start on a template word and have a prefix word inside.
            near = bisect_left(anchors, begin)
            if near == len(anchors) or anchors[near] >= begin + span:
                continue
            inside = places[n:bisect_left(places, begin + span)]
            if len(inside) < self.needed:
                continue
            share = len({words[i] for i in inside}) / len(self.words)
            if share * len(self.words) >= self.needed:
                end = inside[-1] + 1
                if found and begin < found[-1][1]:
                    last = found.pop()
                    begin, end, share = last[0], max(end, last[1]), max(share, last[2])
                found.append((begin, end, share))
        return found


def scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license phrases, labels and matching blocks.

    ``n_phrases`` counts all places of ``phrases``; ``first_word`` and ``last_word``
    are the smallest and largest word number at which one starts, or NULL.
    ``score`` is the best containment. ``blocks`` lists every place with its
    template's label, word span and containment. NULL and empty texts have no
    words and no labels. Repeated rows give a row each.
    """
    templates = [*phrases, *notices]
    counts = word_counts(docs, frozenset(w for t in templates for w in t.words), text_col)
    matchers = [Matcher(t, counts) for t in templates]
    rare = frozenset().union(*(m.prefix for m in matchers))
    block = pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("phrase_labels", pa.string()), ("labels", pa.string()),
                        ("score", pa.float64()), ("blocks", pa.list_(block))])

    def describe(doc_id: int | None, text: str | None) -> dict:
        words = words_of(text)
        found = [] if rare.isdisjoint(words) else [(m.template, *place) for m in matchers for place in m.find(words)]
        starts = [begin for t, begin, _, _ in found if t.phrase]
        return {"doc_id": doc_id, "n_words": len(words), "n_phrases": len(starts), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None),
                "phrase_labels": ",".join(sorted({t.label for t, *_ in found if t.phrase})),
                "labels": ",".join(sorted({t.label for t, *_ in found})), "score": max((s for *_, s in found), default=0.0),
                "blocks": [{"label": t.label, "begin": a, "end": b, "containment": s} for t, a, b, s in found]}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                yield pa.RecordBatch.from_pylist([describe(*row) for row in zip(*(c.to_pylist() for c in part.columns))], schema)

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        add, "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, labels string, "
             "score double, blocks array<struct<label: string, begin: long, end: long, containment: double>>")
