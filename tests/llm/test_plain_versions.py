"""License phrases, exact copies, source shares and packed shingles against plain versions, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tidewater.llm import exact_dedup, license_scan, mixing, shingle_join, toxicity
from tidewater.llm.staging import stage

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(8)
    words = ["MIT", "license", "License", "apache", "general", "public", "é", "x2", "the"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", " ", "-", ".\n", "\x7f"]) for _ in range(draw.randrange(80)))) for i in range(120)]
    rows.append((500, None))
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (found[i].n_words, found[i].n_phrases, found[i].first_word, found[i].last_word, found[i].phrase_labels) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(found[i].labels.split(",")) and 0 <= found[i].score <= 1


def test_copies_equal_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FIRST_BYTES", 2)
    monkeypatch.setattr(exact_dedup, "GROWTH", 2)
    draw = random.Random(9)
    rows = [(draw.randrange(200), "".join(draw.choice("abé") for _ in range(draw.choice([0, 1, 2, 3, 3, 17])))) for _ in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.keep_id, r.group_size, r.kept) for r in found) == sorted(
        (i, t, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows)


def test_targets_equal_sharing_by_hand(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 40, None: 700}
    rows = [(i, s, n // 10) for s, n in sizes.items() for i in range(10)]
    # Words are shared by weight; what a source cannot take at three times its size is shared again.
    weight, target, left = dict(zip(sizes, [1, 2, 3, 1, 2])), {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
    target |= {s: level * weight[s] for s in open_}
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    for s in sizes:
        own = [r for r in mixed if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 2 * mixing.BLOCK_WORDS


def test_shingles_of_a_bucket_are_sorted_in_portions_that_part_no_equal_ones():
    shingles = np.random.default_rng(2).integers(0, 2**64, 3 * shingle_join.SORTED, np.uint64)
    shingles = np.concatenate([shingles, shingles[::3]])
    portions = list(shingle_join._portions(shingles))
    assert max(map(len, portions)) < 1.1 * shingle_join.SORTED
    assert np.array_equal(np.sort(np.concatenate(portions)), np.arange(len(shingles)))
    assert sum(len(np.unique(shingles[p])) for p in portions) == 3 * shingle_join.SORTED


def test_packed_numbers_are_read_in_place_and_across_batches():
    pack = lambda *rows: pa.RecordBatch.from_pydict({"owners": [np.array(r, np.int64).tobytes() for r in rows]})
    whole = pack([1, 2], [], [3], [4, 5])
    own, = shingle_join._unpacked(iter([whole.slice(1, 3)]), "owners")
    assert own.tolist() == [3, 4, 5] and own.base is not None
    both, = shingle_join._unpacked(iter([whole, pack([]), pack([6])]), "owners")
    assert both.tolist() == [1, 2, 3, 4, 5, 6]


def test_texts_are_sent_and_written_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    written = []
    monkeypatch.setattr(exact_dedup, "stage", lambda df, name: written.append((name, df.columns)) or stage(df, name))
    assert exact_dedup.drop_copies(docs).count() == 2
    assert [columns for name, columns in written if name == "radix"] == [
        ["row", "length", "group_size", "keep_id", "again", "text"]]
    scored = toxicity.score(docs, toxicity.fit(["a", "b"], np.array([0, 0])))
    assert "__text" not in scored._jdf.queryExecution().analyzed().toString()
    assert [r.text for r in scored.orderBy("doc_id").collect()] == ["a b", "a b", None]
