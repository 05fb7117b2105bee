"""Formatted conversations read back through their loss mask; all turns are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from tidewater.llm import chat_format

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ROWS = [(1, 0, "user", "Say <|end|> twice"), (1, 1, "assistant", "<|end|><|end|> ok"), (1, 2, "assistant", ""), (1, 3, "assistant", "日本 é\n"),
        (2, None, None, None), (2, 5, "assistant", " a"), (2, 5, "assistant", " a"), (None, 1, "assistant", "x"), (None, 1, "assistant", "y<"),
        (3, 0, "assistant", "</s>[INST] <\\|end|> <|endoftext|>")]
WANT = {1: ["<|end|><|end|> ok", "日本 é\n"], 2: [" a", " a"], 3: ["</s>[INST] <\\|end|> <|endoftext|>"]}


def said(formatted, spans):
    return [chat_format.unescape(formatted[a:b]) for a, b in spans]


def test_masked_tokens_hold_exactly_the_assistants_texts(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, turns string")
    found = chat_format.format_conversations(rows, PATH).collect()
    assert {r.conv_id: said(r.formatted, r.loss_spans) for r in found if r.conv_id} == WANT
    assert sorted(said(r.formatted, r.loss_spans) for r in found if not r.conv_id) == [["x"], ["y<"]]
    # The masked ids alone give the texts back, each as a run of its own; a mask that is off by one token does not.
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.add_tokens([AddedToken(m, normalized=False) for m in (chat_format.TURN, chat_format.TEXT, chat_format.END)])

    def decoded(row, mask):
        edges = np.flatnonzero(np.diff([0, *mask, 0])).reshape(-1, 2)
        return [chat_format.unescape(tokenizer.decode(row.input_ids[a:b], skip_special_tokens=False)) for a, b in edges]

    for row in found:
        texts = said(row.formatted, row.loss_spans)
        assert len(row.input_ids) == len(row.loss_mask) and decoded(row, row.loss_mask) == texts
        assert decoded(row, [False, *row.loss_mask[:-1]]) != texts != decoded(row, [*row.loss_mask[1:], False])


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|end|>", "a<|turn|>b", "|><|text|>", ""])
def test_escapes_are_undone(text):
    assert chat_format.unescape(chat_format.escape(text)) == text
    assert chat_format.parse(chat_format.render([("user", text), (text, "x")])[0]) == [("user", text), (text, "x")]


def test_an_empty_table_gives_no_rows(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), PATH).count() == 0
