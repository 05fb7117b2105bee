"""Exact copies: groups, ties, odd rows and clashing columns, on rows made up for the test."""

from __future__ import annotations

from tidewater.llm.exact_dedup import drop_copies, mark_copies

LONG = "x" * 5000


def test_groups_keep_the_largest_id(spark):
    rows = [(1, "a"), (2, "a"), (3, LONG + "1"), (4, LONG + "2"), (5, LONG + "1"), (6, None), (7, ""), (None, "a")]
    marked = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in
              mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert marked == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 5, 2, False), (5, 5, 2, True),
                      (4, 4, 1, True), (6, 7, 2, False), (7, 7, 2, True)}


def test_one_row_stays_per_text(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "b", 20), (None, "c", 30), (None, "c", 30), (3, LONG, 40), (4, LONG, 50)]
    left = drop_copies(spark.createDataFrame(rows, "doc_id long, text string, group_size int"))
    assert left.columns == ["doc_id", "text", "group_size"]
    assert sorted((r[0] or 0, r[2]) for r in left.collect()) == [(0, 30), (1, 10), (2, 20), (4, 50)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(empty).count() == 0 and drop_copies(empty).count() == 0
