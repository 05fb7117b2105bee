"""The source comparison against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import divergence


def brute_force(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
            for lang, source, text in rows]
    found = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(t for d in own for t in set(d[2]))
        kept = {t for t, n in seen.items() if n >= min_docs}
        counts = {s: Counter(t for d in own if d[1] == s for t in d[2] if t in kept) for s in {d[1] for d in own}}
        frequency = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        of, whole = {s: frequency(c) for s, c in counts.items()}, frequency(sum(counts.values(), Counter()))
        for s in of:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in of if o != s]
            terms = [(whole[t] - of[s][t], t.encode()) for t in kept if counts[s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("block_terms, held_rows", [(4, 20), (1024, 2**21)])
def test_comparison_equals_plain_counting(spark, monkeypatch, block_terms, held_rows):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "HELD_ROWS", held_rows)
    draw = random.Random(1)
    words = ["Sea", "sea", "río", "ÉTÉ", "été", "don't", "x2y", "日本", "a-b"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(draw.choice(["en", "fr"]), draw.choice("pqrs"), " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(60))))
            for _ in range(150)]
    rows += [("en", "silent", ""), ("en", None, None), (None, "z", "rare words"), (None, "y", "..."), (None, "y", "...")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    result = divergence.audit(docs, min_docs=8, top_terms=5).collect()
    assert len(result) == len(set(result)) and {tuple(r) for r in result} == brute_force(rows, 8, 5)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string, n long")).count() == 0
