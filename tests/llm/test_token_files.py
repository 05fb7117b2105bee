"""Token files against the tokenizer run on whole texts; all texts are made up for the test."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm import token_files, tokens

WORD_TOKENS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ROWS = [(9, "Sea, sea... it's #1", "x"), (None, "first", "x"), (3, None, "x"), (4, "", "x"), (5, "a\tb \n c", "x"),
        (2, "river stone " * 900, "x"), (7, "twice", "x"), (7, "twice", "x"), (8, "ends with #", None)]
COLUMNS = "doc_id long, text string, path string"


def expected():
    """Documents in order with the ids of their whole texts."""
    tokenizer = Tokenizer.from_file(WORD_TOKENS)
    rows = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    return [(i, tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for i, text, _ in rows]


def test_documents_come_back_from_the_files(spark, monkeypatch):
    # So small that the documents spread over several files, batches and sequences.
    monkeypatch.setattr(token_files, "FILE_CHARACTERS", 4000)
    monkeypatch.setattr(token_files, "BATCH", 4)
    files = token_files.write(spark.createDataFrame(ROWS, COLUMNS).repartition(3), WORD_TOKENS, length=16)
    found = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(files).collect())
    want, start = [], 0
    for doc_id, ids in expected():
        want.append((start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == want and files.count() > 1


def test_sequences_are_views_of_the_file(tmp_path):
    docs = expected()
    path = str(tmp_path / "one.arrow")
    out = token_files.SequenceWriter(path, np.dtype("<u2"), 16)
    for doc_id, ids in docs:
        out.add([doc_id], np.array(ids, "<u2"), np.array([len(ids)]))
    out.close()
    stream = np.concatenate([ids for _, ids in docs])
    file = token_files.SequenceFiles([(path, out.n_sequences), (path, out.n_sequences)])
    assert len(file) == 2 * -(-len(stream) // 16)
    for i in (0, 7, len(file) // 2 - 1, len(file) // 2, len(file) - 1):
        ids, mask, _ = file[i]
        at = i % (len(file) // 2) * 16
        assert ids[:mask.true_count].tolist() == stream[at:at + 16].tolist() and len(ids) == len(mask) == 16
        assert not ids.flags.owndata and not ids.flags.writeable
    assert sum(file[i][2].true_count for i in range(len(file))) == 2 * len(docs)


def test_an_empty_table_gives_no_file(spark):
    files = token_files.write(spark.createDataFrame([], COLUMNS), WORD_TOKENS)
    assert files.count() == 0 and token_files.read_documents(files).count() == 0


def test_words_stay_right_when_the_memory_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000, raising=False)
    encoder, tokenizer = tokens.WordEncoder(WORD_TOKENS), Tokenizer.from_file(WORD_TOKENS)
    for i in range(12):
        texts = [None, "", f"tide{i} tide{i - 1}  stone, ébb{i // 3}\n", " ".join(f"reef{j}" for j in range(i, i + 30)), "sea"]
        ids, counts = encoder.encode(pa.array(texts), 2)
        want = [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
        assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]
        assert encoder.words.nbytes + encoder.ids.nbytes < 5000


def test_a_large_vocabulary_is_tokenized_once():
    encoder, seen = tokens.WordEncoder(WORD_TOKENS), []

    def encode(text, add_special_tokens):
        """One token a word, to count the words that reach the tokenizer."""
        ends = np.cumsum([len(word) + 1 for word in text.split(" ")]).tolist()
        seen.append(len(ends))
        return SimpleNamespace(ids=[7] * len(ends), offsets=list(zip([0, *ends], ends)))

    encoder.tokenizer = SimpleNamespace(
        encode=encode, encode_batch=lambda texts, add_special_tokens: [encode(t, add_special_tokens) for t in texts])
    n, step = 800_000, 100_000
    for _ in range(2):
        for i in range(0, n, step):
            encoder.encode(pa.array([" ".join(map(str, range(i, i + step)))]), 2)
    assert sum(seen) == n


def test_portions_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(tokens, "PORTION_BYTES", 10, raising=False)
    texts = ["four", None, "a" * 35, "", "seven77", "b", "c" * 9, None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    runs = [run.column(0).to_pylist() for run in tokens.portions(batch, 0)]
    assert sum(runs, []) == texts and len(runs) > 2
    assert all(sum(len(t or "") for t in run[1:]) <= 10 for run in runs)
    assert list(tokens.portions(batch.slice(0, 0), 0)) == []
