"""Token ids of whole texts by a public tokenizer file, with a bounded memory of word encodings."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of words and ids that a worker remembers; some 40 a word.
REMEMBERED_BYTES = 2**25
#: Bytes of text to encode at once. Known words are searched for once in each portion.
PORTION_BYTES = 2**23
_BATCH = 256


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, once per Python worker. It uses one core, as tasks run side by side."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, once per Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts word by word.

    It fits tokenizers that drop white space and never join text across it:
    the ids of a text are then those of its parts between spaces and line
    feeds. Other white space stays inside a part and is left to the tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        # Known words, the ids of each, and the number of the last call that met it.
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))
        self.met = np.empty(0, np.int64)
        self.calls = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and the number of ids of each text."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = pc.list_flatten(parts).dictionary_encode()
        places = self._places(words.dictionary.cast(pa.string()))
        entries = pa.concat_arrays([self.ids, pa.array([[end_id]], self.ids.type)])
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        # The last entry is the end id; it goes behind the last word of each text.
        taken = entries.take(pa.array(np.insert(places[words.indices.to_numpy()], ends, len(entries) - 1)))
        upto = taken.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]
        return taken.flatten().to_numpy(), np.diff(upto, prepend=0)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones, which new words join."""
        self._forget()
        self.calls += 1
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        if len(new):
            self.ids = pa.concat_arrays([self.ids, self._learn(new)])
            self.words = pa.concat_arrays([self.words, new])
            self.met = np.concatenate([self.met, np.empty(len(new), np.int64)])
        self.met[places] = self.calls
        return places

    def _forget(self) -> None:
        """Once the memory is full, keep the half of it that was met last."""
        if self.words.nbytes + self.ids.nbytes + self.met.nbytes <= REMEMBERED_BYTES:
            return
        sizes = (pc.binary_length(self.words).to_numpy() + 24
                 + pc.list_value_length(self.ids).to_numpy() * self.dtype.itemsize)
        latest = np.argsort(-self.met, kind="stable")
        keep = np.sort(latest[np.cumsum(sizes[latest]) <= REMEMBERED_BYTES // 2])
        self.words, self.ids, self.met = self.words.take(pa.array(keep)), self.ids.take(pa.array(keep)), self.met[keep]

    def _learn(self, words: pa.Array) -> pa.Array:
        """Ids of each word, by the tokenizer. Several words go into one call; offsets tell where each word's ids end."""
        cuts = [*range(0, len(words), _BATCH), len(words)]
        lengths = pc.utf8_length(words).to_numpy() + 1
        ids, ends, n = [], [np.zeros(1, np.int64)], 0
        for begin, end, text in zip(cuts, cuts[1:], pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ")):
            out = self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            starts = [start for start, _ in out.offsets]
            ends.append(n + np.searchsorted(starts, np.cumsum(lengths[begin:end])))
            ids.append(np.array(out.ids, self.dtype))
            n += len(starts)
        return pa.LargeListArray.from_arrays(np.concatenate(ends), np.concatenate(ids))


def portions(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with some ``PORTION_BYTES`` of text each; only a longer text makes a larger one."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per text over the ids that ``encode`` returned, without copying them."""
    offsets = (np.concatenate([[0], np.cumsum(counts)]) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
