"""The context tree against a direct recursion over its definition; all words are made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tidewater.llm import code_length

SEEN = {(b"sea", 0): 5, (b"sea", 1): 2, (b"seal", 1): 1, (b"set", 2): 700, (b"a", 2): 9, (b"", 2): 30, (b"ocean", 0): 1, ("é".encode(), 1): 2, (b"x" * 40, 2): 1,
        (b"a\x01", 1): 3, (b"a!", 0): 4}
ASKED = [*SEEN, (b"seat", 0), (b"sea", 2), (b"zebra", 1), (b"o", 0), (b"", 0), (b"ses", 1)]


def contexts(word, before, place, bit):
    """The contexts of one decision from short to long."""
    spelled = b"\0 " + word + b" "
    byte = spelled[place + 2]
    bits = (bit, byte >> (8 - bit))
    chain = [bits, (spelled[place + 1], bits), (spelled[place:place + 2], bits)]
    if place < 2:
        return [*chain, (word[:place], bits, before)]
    return [*chain, (word[:place], "whole", bits), (word[:place], "whole", bits, before)]


def direct():
    """Counts, then own weights by the recursion over all longer contexts."""
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for (word, before), n in SEEN.items():
        for place, byte in enumerate(word + b" "):
            for bit in range(8):
                chain = contexts(word, before, place, bit)
                for shorter, longer in zip(chain, chain[1:]):
                    children[shorter].add(longer)
                for context in chain:
                    counts[context][byte >> (7 - bit) & 1] += n

    def estimate(context):
        zeros, ones = counts[context]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def weighted(context):
        if not children[context]:
            return estimate(context)
        return float(np.logaddexp(estimate(context), sum(map(weighted, children[context])))) - math.log(2)

    def score(word, before):
        total = 0.0
        for place, byte in enumerate(word + b" "):
            for bit in range(8):
                chain = [c for c in contexts(word, before, place, bit) if c in counts]
                one = 0.5
                for context in reversed(chain):
                    zeros, ones = counts[context]
                    own = (ones + .5) / (zeros + ones + 1)
                    share = 1.0
                    if context is not chain[-1]:
                        share = math.exp(estimate(context) - math.log(2) - weighted(context))
                    one = share * own + (1 - share) * one
                total += math.log10(one if byte >> (7 - bit) & 1 else 1 - one)
        return total

    return [score(word, before) for word, before in ASKED]


def words(pairs):
    return code_length.Words(pa.array([w for w, _ in pairs], pa.binary()), np.array([b for _, b in pairs]), np.array([SEEN.get(p, 0) for p in pairs]))


def test_scores_equal_the_direct_recursion():
    # Words meet by their first two bytes, as in the tasks.
    groups = defaultdict(list)
    for pair in ASKED:
        groups[pair[0][:2]].append(pair)
    sums = defaultdict(lambda: np.zeros(3))
    for group in groups.values():
        seen = [p for p in group if p in SEEN]
        for row in code_length.shared_nodes(words(seen)).to_pylist() if seen else []:
            sums[row["level"], row["node"]] += [row["zeros"], row["ones"], row["longer"]]
    levels = {k: tuple(np.array(c) for c in zip(*[(node, *v) for (level, node), v in sorted(sums.items()) if level == k])) for k in (2, 3)}
    shared = code_length.SharedContexts(levels)
    found = {pair: score for group in groups.values() for pair, score in zip(group, code_length.log10_scores(words(group), shared))}
    assert np.allclose([found[p] for p in ASKED], direct(), atol=1e-4)


def test_held_out_texts_cost_less_than_by_unigrams(spark):
    draw = np.random.default_rng(6)
    # Two made-up languages: own syllables, and one short word each that comes again and again.
    languages = [("ro", ["ka", "mi", "to", "ne", "su"]), ("el", ["brand", "gol", "fis", "hum", "wer"])]

    def text(i):
        often, syllables = languages[i % 2]
        return " ".join(often if draw.random() < 0.4 else "".join(draw.choice(syllables, draw.integers(1, 6))) for _ in range(80))

    docs = spark.createDataFrame([(i, text(i), i % 5 > 0) for i in range(200)], "doc_id long, text string, learn boolean")
    held = code_length.score(docs, docs["learn"]).join(docs.where("not learn"), "doc_id").collect()
    assert len(held) == 40 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_texts_unlike_the_training_texts_stay_close_to_unigrams(spark):
    # Made up: "the" is always followed by one word in training, never in the held-out texts, which also have unknown words.
    rows = [(i, "the cat " * 300 + "dog hen", True) for i in range(5)] + [
        (10, "the dog the hen " * 60, False), (11, "the qqzzkkxxwwvvjjqqzzkkxxwwvvjj " * 60, False), (12, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    for row in code_length.score(docs, docs["learn"]).where("doc_id >= 10").collect():
        assert math.isfinite(row.score) and row.score >= row.base_score - 0.302
