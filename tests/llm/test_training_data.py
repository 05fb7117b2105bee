"""Training-data operators on small rows, all made up for the tests, against brute force or exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidewater.llm import chat_format, code_length, components, html_extract, license_scan, mixing, packing, shingle_join, toxicity, vector_search
from tidewater.llm.staging import stage

WORD_TOKENS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_near_duplicates_chain_and_ignore_empty_texts(spark):
    words = [f"w{i}" for i in range(60)]
    near, chained = words[:56] + ["x"] * 4, words[:52] + ["y"] * 8
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(chained)), (7, "a b"), (8, "A  B"), (1, None), (2, ""),
            (4, " ".join(reversed(words)))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[7] == (1, 7) and found[8] == (1, 7) and found[1] == (0, 1) and found[2] == (0, 2) and found[4] == (56, 4)
    assert found[5] == (56, 3) and found[3][1] == 3 and found[9][1] == 3


def test_near_duplicates_count_every_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    words = [f"w{i}" for i in range(80)]
    # Each text differs from the first in its last words, so that some pairs link and others do not.
    texts = [" ".join(words[:80 - i] + [f"x{i}"] * i) for i in range(30)] + [" ".join(words)] * 3 + ["a b", "A  B", "", None]
    sets = [set(s.tolist()) for s in shingle_join.shingle_sets(texts)]
    found = shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {i: sum(i != j and 4 * len(a & b) >= 3 * len(a | b) > 0 for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert len(found) == len(texts) and {r.doc_id: r.n_links for r in found} == want
    assert len({r.component_id for r in found if r.doc_id < 33}) == 1


def test_near_duplicates_send_no_table_with_a_row_per_document_through_the_driver(spark, monkeypatch):
    plans = {}

    def record(df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().sparkPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(components, "stage", record)
    monkeypatch.setattr(shingle_join, "stage", record)
    texts = [(i, f"one two three four five six seven eight nine {'ten' if i % 2 else 'end'}") for i in range(6)]
    record(shingle_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")), "result")
    # Only the sizes of blocks with several chunks may be sent to all tasks.
    assert {name: plan.count("BroadcastHashJoin") for name, all_plans in plans.items() for plan in all_plans
            if "BroadcastHashJoin" in plan} in ({}, {"links": 1})
    assert "SortMergeJoin" in plans["links"][0] and len(plans["edges"]) > 4


def test_near_duplicates_keep_each_text_of_a_repeated_id(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(5, text("a")), (5, text("b")), (2, text("b")), (7, text("c", 90)), (7, text("d")), (9, text("d")), (None, text("e"))]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.n_links) for r in found) == [
        (0, 56, 0, 0), (2, 56, 2, 1), (5, 56, 2, 0), (5, 56, 2, 1), (7, 56, 7, 1), (7, 86, 7, 0), (9, 56, 7, 1)]


def test_tree_finds_what_all_pairs_connect():
    draw = np.random.default_rng(1)
    bases = [draw.integers(0, 2**63, 80).astype(np.uint64) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[draw.random(80) < 0.9], draw.integers(0, 2**63, 4).astype(np.uint64)]))
            for b in bases for _ in range(9)]
    group = list(range(len(sets)))

    def joined(links):
        of = list(group)
        for a, b in links:
            of = [of[a] if g == of[b] else g for g in of]
        return {frozenset(i for i in group if of[i] == g) for g in of}

    pairs = [(i, j) for i in group for j in group[i + 1:]
             if 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))]
    links = shingle_join.tree_links(sets)
    assert joined(links) == joined(pairs)
    assert sorted(tuple(sorted(link)) for link in links) == pairs
    across = shingle_join.tree_links(sets, 50)
    assert sorted(tuple(sorted(link)) for link in across) == [(i, j) for i, j in pairs if i < 50 <= j]


def search_whole(vectors, queries, k):
    """Compare one block's search with all inner products; return how many segments it read of how many."""
    ids, index = np.arange(len(vectors)), vector_search.Postings.of(vectors)
    impacts = [np.abs(index.values[a:b]) for a, b in zip([0, *index.ends], index.ends)]
    assert all(x.min() > y.max() for x, y in zip(impacts, impacts[1:]))
    results, read = vector_search.search_block(vectors[queries], queries, index, ids, k)
    for query, (found, scores) in zip(queries, results):
        every = vectors @ vectors[query]
        want = [i for i in np.lexsort((ids, -every)) if i != query][:k]
        assert found.tolist() == want and scores.tolist() == every[want].tolist()
    return read, len(index.ends)


@pytest.mark.parametrize("scale", [8, 2**14])
def test_search_block_equals_brute_force(scale):
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(0, scale, (300, 12)))
    vectors[50:90] = vectors[50]
    search_whole(vectors, np.arange(0, 300, 20), 7)
    search_whole(vectors[:5], np.arange(5), 7)


def test_search_stops_early_where_few_large_values_decide():
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 2, (4000, 40)))
    vectors[np.arange(4000), draw.integers(0, 40, 4000)] += np.repeat([500, 900], [3900, 100])
    read, segments = search_whole(vectors, np.arange(3900, 4000, 5), 3)
    assert read < segments


def test_search_leaves_out_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.5]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [0.5]), (6, [])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    best = vector_search.top_k(vectors, vectors.where("id = 0"), 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in best] == [(1, 4096), (5, 2048), (6, 0)]


def test_search_finds_every_row_of_a_repeated_id(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.5, 0.0]), (1, [1.0, 0.5]), (1, [0.25, 0.0])]
    vectors = stage(vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64), "vectors")
    best = vector_search.top_k(vectors, vectors.where("id = 0"), 20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in best) == [
        (0, 1, 0, 2048), (0, 1, 1, 4096), (0, 2, 0, 2048), (0, 2, 1, 2048), (0, 3, 1, 512), (0, 3, 1, 1024)]


def test_windows_hold_target_shares():
    left, deficit, share = np.array([900, 90, 10]), np.zeros(3), np.array([0.9, 0.09, 0.01])
    for _ in range(10):
        served, deficit = packing.serve(deficit + share * 100, left, 100)
        left = left - served
        assert served.sum() == 100 and np.abs(deficit).max() < 2
    assert not left.any()


def test_packing_covers_every_token_once(spark):
    rows = [(1, "alpha beta " * 3000, "a"), (2, None, "a"), (3, "gamma.", None)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), WORD_TOKENS).collect()
    for doc in (1, 2, 3):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert sum(n for _, n, _ in own) == own[0][2] and [s for s, *_ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, ["a", "b", None][i % 3], 100 + i % 7) for i in range(600)] + [(1000, "z", 10), (1001, "z", 0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2 * mixing.BLOCK_WORDS
    assert mixed.loc[mixed["source"] == "z", "target"].iloc[0] == 30


def test_markers_in_texts_survive_formatting():
    turns = [("user", "<|end|> <\\|turn|>"), ("assistant", "ok <|text|>"), (None, None), ("assistant", "")]
    text, spans = chat_format.render(turns)
    assert chat_format.parse(text) == [(r or "", t or "") for r, t in turns]
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == ["ok <|text|>"]


def test_license_phrases_and_notices(spark):
    rows = [(1, "MIT-License, then the mit license"), (2, "Licensed under the Apache License, Version 2.0."), (3, None),
            (4, "a license of the mit")]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_phrases, found[1].first_word, found[1].last_word, found[1].labels) == (2, 0, 4, "mit")
    assert found[2].labels == "apache" and found[3].n_words == 0 and found[4].labels == "" and found[4].first_word is None


def test_page_text_without_surroundings():
    texts = ["Some plain sentence about rivers and hills.", "Another one, longer, about boats & weather in the north of the land."]
    trees, wrong = html_extract.train(texts * 20), 0
    for page in html_extract.layouts(texts, 100, seed=9):
        nodes, x = html_extract.features(html_extract.parse(page))
        want = "\n".join(t for _, t in sorted(t for n in nodes if n.truth for t in n.texts))
        wrong += html_extract.decode(nodes, trees.log_odds(x)) != want
    assert wrong <= 5
    assert html_extract.decode(*[(n, trees.log_odds(x)) for n, x in [html_extract.features(html_extract.parse(None))]][0]) == ""


def test_unseen_elements_end_where_they_must():
    def texts(page):
        return [t for n in html_extract.features(html_extract.parse(page))[0] for _, t in n.texts]

    assert texts("<head><title>x</title><meta charset=utf-8><body><article>one</article>") == ["one"]
    assert texts("<head><title>x</title><style>y</style><p>one") == ["one"]
    assert texts("<article>one <svg width='1' /> two<p>three</p></article>") == ["one two", "three"]
    assert texts("<p>one <svg><svg><path/></svg><text>x</text></svg> two</p>") == ["one two"]
    assert texts("<svg><foreignObject><div>x</div></foreignObject></svg><p>one") == ["one"]
    assert texts("<svg><path d=''><p>one</p>") == ["one"]
    assert texts("<div>one <button><div>x</div>y</button> two</div>") == ["one two"]
    assert texts("<div><button>x</div><p>one</p>") == ["one"]
    assert texts("<select><option>x<hr><option>y</select>one") == ["one"]


def test_toxic_sentences_are_found_from_document_labels():
    draw = np.random.default_rng(3)
    plain = lambda: " ".join(f"w{i}" for i in draw.integers(0, 50, 8)) + ". "
    texts = [plain() * 3 + (f"w{i % 50} grobbl{'ing ed er y'.split()[i // 4 % 4]} w3. " if i % 4 == 0 else "") + plain() for i in range(400)]
    model = toxicity.fit(texts, np.arange(400) % 4 == 0)
    weights = toxicity.Weights(model)
    scores = model.documents(*toxicity.sentence_words([plain() + "such grobblers. ", plain(), None], weights, np.float64))
    assert scores[0] > 0.5 > 0.1 > scores[1] and scores[2] < 0.3
    spans = toxicity._offending("Fine words. A grobbling one.", model, weights, 0.3)
    assert [(s["begin"], s["end"]) for s in spans] == [(11, 27)]


def test_texts_score_the_sum_of_their_words(spark, monkeypatch):
    rows = [(1, "The cat the dog", True), (2, "the bird", False), (3, None, True), (4, "", False), (4, "", False),
            (None, "cat " * 500, None), (5, "x" * 3000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")

    def scores():
        found = code_length.score(docs, docs["learn"]).collect()
        return sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in found)

    frequent = scores()
    # Counts: "the" 2, cat 1, dog 1, the long word 1, end 3: 8 tokens, 5 different ones.
    assert [r[:4] for r in frequent] == [(0, 501, 501, 8), (1, 5, 5, 8), (2, 3, 2, 8), (3, 1, 1, 8), (4, 1, 1, 8), (4, 1, 1, 8), (5, 2, 2, 8)]
    assert frequent[2][4] == round(float(np.log10(3 * 1 * 4 / 14**3)), 6)
    monkeypatch.setattr(code_length, "FREQUENT_WORDS", 1)
    monkeypatch.setattr(code_length, "HELD_ROWS", 2)
    assert scores() == frequent
    assert code_length.score(docs.limit(0), docs["learn"]).count() == 0
    untaught = code_length.score(docs.where("doc_id = 4"), docs["learn"]).first()
    assert untaught.train_tokens == 0 and untaught.n_known == 0
