"""Chat formatting with loss masks aligned by character offsets.

A conversation becomes one string of turns ``<|turn|>role<|text|>text<|end|>``.
Markers that occur in a role or text are escaped with a backslash, which can be
undone. The string is encoded once; binary search finds the tokens that lie in
the assistant's texts, and these carry the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = ("conv_id long, formatted string, input_ids array<int>, loss_mask array<boolean>, "
             "loss_spans array<struct<begin: int, end: int>>")


def escape(text: str) -> str:
    """Put one backslash more between ``<`` and ``|``, so that no marker is left."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@lru_cache(maxsize=2)
def template_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file with the markers as tokens of their own, so that no token holds marker and text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens([AddedToken(marker, normalized=False) for marker in (TURN, TEXT, END)])
    tokenizer.encode_special_tokens = True
    return tokenizer


def loss_tokens(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span.

    ``ends`` holds each token's last character plus one; a token starts where the one before it ends.
    """
    mask = np.zeros(len(ends), bool)
    for begin, end in spans:
        # The bytes of one character may be several tokens, which all end with it.
        last = max(np.searchsorted(ends, end, "left") + 1, np.searchsorted(ends, end, "right"))
        mask[np.searchsorted(ends, begin, "right"):last] = True
    return mask


def masked_spans(ends: np.ndarray, mask: np.ndarray) -> list[tuple[int, int]]:
    """The characters that each run of masked tokens covers."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).reshape(-1, 2).tolist()
    return [(int(ends[first - 1]) if first else 0, int(ends[last - 1])) for first, last in edges]


def format_conversations(rows: DataFrame, tokenizer_path: str, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One formatted and encoded conversation per id, its turns in order.

    NULL roles and texts are empty. Rows with the same turn number follow by role
    and text; repeated rows are turns of their own. Each row with a NULL id is a
    conversation of its own. Empty assistant texts carry no loss. ``loss_spans``
    gives the characters of ``formatted`` that the masked tokens cover, read from
    ``loss_mask`` and the tokens' offsets. An empty table gives no rows; other
    columns are ignored.
    """
    turns = F.struct(F.col(f"`{turn_col}`").alias("turn"), F.col(f"`{role_col}`").alias("role"),
                     F.col(f"`{text_col}`").alias("text"))
    conv_id = F.col(f"`{id_col}`").cast("long")
    whole = (rows.withColumns({"__id": conv_id, "__row": F.when(conv_id.isNull(), F.monotonically_increasing_id())})
             .groupBy(F.col("__id").alias("conv_id"), "__row").agg(F.array_sort(F.collect_list(turns)).alias("turns")).drop("__row"))
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = template_tokenizer(tokenizer_path)
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column(1).to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                ends = [np.maximum.accumulate(np.array([0] + [e for _, e in code.offsets]))[1:] for code in encoded]
                masks = [loss_tokens(e, spans) for e, (_, spans) in zip(ends, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([text for text, _ in rendered]),
                     pa.array([code.ids for code in encoded], pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.bool_())),
                     pa.array([[{"begin": a, "end": b} for a, b in masked_spans(e, mask)] for e, mask in zip(ends, masks)],
                              pa.list_(span))],
                    ["conv_id", "formatted", "input_ids", "loss_mask", "loss_spans"])

    return whole.mapInArrow(add, FORMATTED)
