"""Language-model scoring by context-tree weighting over bytes.

A text is a sequence of words and one end token; a word is spelled byte by byte
and closed by a blank. Every byte is eight binary decisions. A decision is seen
in longer and longer contexts: the bits of its byte so far; with them the last
byte; the last two bytes; the whole beginning of the word; and with it the last
of the corpus's commonest words that came before, which tells much about what
follows. Every context has a Krichevsky-Trofimov estimate of its own, and
context-tree weighting tells how much each counts against its longer ones.

The corpus is reduced to distinct words, each with the common word before it,
and their counts. Contexts that begin with a word's first two bytes only matter
to words that share them, so these words meet in one task. The short contexts
that all words share are few, however large the corpus, and are sent to all
tasks.

Unigram scores with exact counts come with it. A context that has seen much can
be far off for a text unlike the training texts, so the tree is mixed with the
unigrams, for every word and once more for the whole text. The most frequent
words are looked up in each task; all other words are joined with the table of
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

#: So many of the most common words serve as context for what follows them.
COMMON_WORDS = 16
#: Words of at most so many bytes, and so many of them, are looked up in each task.
FREQUENT_WORDS, FREQUENT_BYTES = 2**17, 64
#: Different words of one slice of texts that can be among the corpus's most common.
LEADING = 1000
#: Distinct words of a task's group, about.
GROUP_WORDS = 2**17
#: Rows of counts that a task holds before it passes them on.
HELD_ROWS = 2**20
_SLICE = 1024

_U64 = np.uint64
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_NODES = "level int, node long, zeros double, ones double, longer double"
_WORDS = "key long, word binary, n long, known long, score double"


def split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, ASCII letters in lower case, and the place of each one's text."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    small = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(small)])
    parts = pc.ascii_split_whitespace(plain)
    words = pc.list_flatten(parts)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real).dictionary_encode(), text[real.to_numpy(zero_copy_only=False)]


class Tokens:
    """Words of some texts, each text closed by an empty end token, numbered by a common list."""

    def __init__(self, texts: pa.Array, common: dict[bytes, int]):
        words, text = split(texts)
        self.words = [*words.dictionary.cast(pa.binary()).to_pylist(), b""]
        after = np.searchsorted(text, np.arange(len(texts)), "right")
        self.text = np.insert(text, after, np.arange(len(texts)))
        self.number = np.insert(words.indices.to_numpy().astype(np.int64), after, len(self.words) - 1)
        # The place of the last common word before each token, if it lies in the same text.
        kind = np.array([common.get(w, -1) for w in self.words])[self.number]
        place = np.maximum.accumulate(np.where(kind >= 0, np.arange(len(kind)), -1))
        last = np.concatenate([[-1], place[:-1]])[:len(place)]
        known = (last >= 0) & (self.text[last] == self.text)
        self.before = np.where(known, kind[last], len(common))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of words and of common words before them, without repeats, and each token's place in that list."""
        found = pa.array(self.number * 256 + self.before).dictionary_encode()
        pairs = found.dictionary.to_numpy()
        return pairs // 256, pairs % 256, found.indices.to_numpy()


def common_words(docs: DataFrame, learn: Column, text_col: str) -> dict[bytes, int]:
    """The most common words of the training texts, numbered."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                words, _ = split(batch.column(0).slice(i, _SLICE))
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                top = np.argsort(-counts, kind="stable")[:LEADING]
                yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(top)).cast(pa.binary()), pa.array(counts[top])], ["word", "n"])

    counted = docs.where(F.coalesce(learn, F.lit(False))).select(F.col(f"`{text_col}`")).mapInArrow(lead, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    return {bytes(row["word"]): i for i, row in enumerate(top)}


def count_words(docs: DataFrame, learn: Column, common: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``word`` of all texts with the common word ``before`` it, and ``n``, their count where ``learn`` holds."""
    names = ["word", "before"]

    def merged(held: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(held).group_by(names, use_threads=False).aggregate([("n", "sum")])
        return total.select([*names, "n_sum"]).rename_columns([*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                part = batch.slice(i, _SLICE)
                tokens = Tokens(part.column(0), common)
                word, before, place = tokens.distinct()
                n = np.bincount(place, part.column(1).to_numpy(zero_copy_only=False)[tokens.text], len(word)).astype(np.int64)
                held.append(pa.table({"word": pa.array(tokens.words, pa.binary()).take(pa.array(word)), "before": before.astype(np.int32), "n": n}))
                if sum(t.num_rows for t in held) > HELD_ROWS:
                    held = [merged(held)]
                    if held[0].num_rows > HELD_ROWS // 2:
                        yield from held.pop().to_batches(max_chunksize=2**16)
        if held:
            yield from merged(held).to_batches(max_chunksize=2**16)

    return (docs.select(F.col(f"`{text_col}`").cast("string"), F.coalesce(learn, F.lit(False)))
            .mapInArrow(count, "word binary, before int, n long").groupBy(*names).agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument by 8; good to ten digits for positive x."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


_HALVES, _WHOLES = _log_gamma(np.arange(1024) + 0.5), _log_gamma(np.arange(1024) + 1.0)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    both = zeros + ones
    if both.max(initial=0) < 1024:
        return _HALVES[zeros.astype(int)] + _HALVES[ones.astype(int)] - np.log(np.pi) - _WHOLES[both.astype(int)]
    large, result = both >= 1024, np.empty(len(both))
    result[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - np.log(np.pi) - _log_gamma(both[large] + 1)
    result[~large] = log_estimate(zeros[~large], ones[~large])
    return result


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's own weight against its longer ones, whose log probabilities are summed in ``longer``; and that of all."""
    own = log_estimate(zeros, ones)
    both = np.logaddexp(own, longer)
    return np.exp(own - both), both - np.log(2)


def chance(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The estimate that the next bit is a one."""
    return (ones + 0.5) / (zeros + ones + 1)


class SharedContexts:
    """Contexts of at most two bytes, and those of a word's first two bytes with the common word before."""

    def __init__(self, nodes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        """``nodes`` has for levels 2 and 3 the sorted nodes, their zeros and ones, and what longer contexts in other tasks add up to."""
        empty = (np.zeros(0, np.int64), *[np.zeros(0)] * 3)
        node, zeros, ones, _ = nodes.get(3, empty)
        #: Chances of level 3, which has no longer contexts.
        self.openings = node, chance(zeros, ones)
        parents = node & 0xFFFFFF
        longest = log_estimate(zeros, ones)
        node, zeros, ones, longer = nodes.get(2, empty)
        longer = longer + np.bincount(np.searchsorted(node, parents), longest, len(node))
        levels = []
        for level in (2, 1, 0):
            own, total = weigh(zeros, ones, longer)
            levels.insert(0, (node, own, chance(zeros, ones)))
            # A node holds, from the lowest byte on, the bits so far, the last byte and the one before: its parent is a part of it.
            node, place = np.unique(node & ((1 << 8 * level) - 1), return_inverse=True)
            zeros, ones, longer = (np.bincount(place, v, len(node)) for v in (zeros, ones, total))
        #: By level and node: the part of the chance that is settled, the weight left to longer contexts, and the chance without any.
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        before = np.zeros(1, np.int64), np.zeros(1), np.ones(1)
        for level, (node, own, one) in enumerate(levels):
            above = np.searchsorted(before[0], node & ((1 << 8 * level) - 1))
            settled, left = before[1][above] + before[2][above] * own * one, before[2][above] * (1 - own)
            self.parts.append((node, settled, left, settled + left * one))
            before = node, settled, left

    @cached_property
    def tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``parts`` as tables by node; memory is taken for nodes in use only."""
        tables = []
        for level, (node, *values) in enumerate(self.parts):
            tables.append(tuple(np.zeros(1 << (8 * level + 8), np.float32) for _ in values))
            for table, value in zip(tables[-1], values):
                table[node] = value
        return tables

    def __getstate__(self) -> dict:
        return {"parts": self.parts, "openings": self.openings}

    def split(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The three parts of the longest known context of each node of level 2."""
        settled, left, alone = (table[nodes].astype(float) for table in self.tables[2])
        for level in (1, 0):
            new = np.flatnonzero(alone == 0)
            for value, table in zip((settled, left, alone), self.tables[level]):
                value[new] = table[nodes[new] & ((1 << 8 * level + 8) - 1)]
        alone[alone == 0] = 0.5
        return settled, left, alone


class Words:
    """Distinct words with the common words before them, spelled in step."""

    def __init__(self, words: pa.Array, before: np.ndarray, n: np.ndarray):
        text = lambda x: pa.scalar(x, pa.large_binary())
        closed = pc.binary_join_element_wise(words.cast(pa.large_binary()), text(b" "), text(b""))
        self.spelled = np.frombuffer(closed.buffers()[2] or b"", np.uint8)
        ends = np.frombuffer(closed.buffers()[1], np.int64)[:len(words) + 1]
        self.starts, self.lengths = ends[:-1], np.diff(ends)
        self.before, self.n = before.astype(np.int64), n.astype(float)
        self.by_word = pc.sort_indices(closed).to_numpy().astype(np.int64)
        self.by_both = self.by_word[np.argsort(self.before[self.by_word], kind="stable")]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit: its byte's place, the words that reach it, their bits, nodes of level 2 and contexts of both long kinds.

        Words in sorted order share a beginning with their neighbours, so a
        context is a run of them, which splits where their next bits differ. Words
        that nobody shares a beginning with any more are left to ``tails``.
        """
        orders, splits = [self.by_word, self.by_both], []
        for order, apart in zip(orders, (None, self.before)):
            split = np.zeros(len(order), bool)
            split[1:] = False if apart is None else apart[order[1:]] != apart[order[:-1]]
            splits.append(split)
        number = np.zeros(len(self.n), np.int64), np.zeros(len(self.n), np.int64)
        self.alone_from = self.lengths.copy()
        for place in range(int(self.lengths.max(initial=0))):
            if place > 1:
                some, split = orders[0], splits[0]
                alone = np.concatenate([split[1:], [True]])
                alone[1:] &= split[1:]
                self.alone_from[some[alone]] = np.minimum(place, self.lengths[some[alone]])
            for k in (0, 1):
                stays = self.alone_from[orders[k]] > place
                orders[k], splits[k] = orders[k][stays], splits[k][stays]
                splits[k][:1] = False
            some = orders[0]
            if not len(some):
                break
            byte, shared = self._spell(self.starts[some] + place, place)
            for bit in range(8):
                for k in (0, 1):
                    number[k][orders[k]] = np.cumsum(splits[k])
                yield place, some, (byte >> (7 - bit)) & 1, shared | (1 << bit) | (byte >> (8 - bit)), number[0][some], number[1][some]
                for order, split in zip(orders, splits):
                    own = self.spelled[self.starts[order] + place] >> (7 - bit) & 1
                    split[1:] |= own[1:] != own[:-1]

    def _spell(self, at: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes at some places and the two before them. A word begins after a blank; what lies before that is not told."""
        last = self.spelled[at - 1].astype(np.int64) if place else np.full(len(at), 32)
        earlier = self.spelled[at - 2].astype(np.int64) if place > 1 else np.full(len(at), 32 if place else 0)
        return self.spelled[at].astype(np.int64), (earlier << 16) | (last << 8)

    def tails(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """After all ``steps``: word, byte and the bytes before it for what is left of each word."""
        sizes = self.lengths - self.alone_from
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(word)) + np.repeat(self.starts + self.alone_from - (np.cumsum(sizes) - sizes), sizes)
        return word, *self._spell(at, 2)


def long_contexts(words: Words, some: np.ndarray, bits: np.ndarray, start: np.ndarray,
                  both: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The contexts ``start``, each a word's beginning: zeros, ones and log probability with all below, and a chance for every word.

    The chance is that of the weighted mix with the contexts ``both``, which also know the common word before.
    """
    n = words.n[some]
    every, ones = np.bincount(start, n), np.bincount(start, n * bits)
    deep_every, deep_ones = np.bincount(both, n), np.bincount(both, n * bits)
    parent = np.zeros(len(deep_every), np.int64)
    parent[both] = start
    zeros, deep_zeros = every - ones, deep_every - deep_ones
    own, total = weigh(zeros, ones, np.bincount(parent, log_estimate(deep_zeros, deep_ones), len(zeros)))
    short = chance(zeros, ones)
    deep = np.where(deep_every > 0, chance(deep_zeros, deep_ones), short[parent])
    return zeros, ones, total, (own * short)[start] + (1 - own)[start] * deep[both]


def shared_nodes(words: Words) -> pa.Table:
    """What some words, all seen in training, add to the nodes of :class:`SharedContexts`."""
    out = []

    def add(level: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> None:
        node, place = np.unique(nodes, return_inverse=True)
        sums = [np.bincount(place, v, len(node)).astype(float) for v in (zeros, ones, longer)]
        out.append(pa.table({"level": np.full(len(node), level, np.int32), "node": node, "zeros": sums[0], "ones": sums[1], "longer": sums[2]}))

    for place, some, bits, node, start, both in words.steps():
        if place < 2:
            zeros, ones, none = words.n[some] * (bits == 0), words.n[some] * (bits == 1), np.zeros(len(some))
            add(2, node, zeros, ones, none)
            add(3, node | (words.before[some] << 24), zeros, ones, none)
        else:
            zeros, ones, total, _ = long_contexts(words, some, bits, start, both)
            above = np.zeros(len(total), np.int64)
            above[start] = node
            add(2, above, zeros, ones, total)
    word, byte, shared = words.tails()
    # Both long contexts have seen nothing but this word, so either gives its bits the same probability.
    spelled, place = np.unique(shared | byte, return_inverse=True)
    n, sure = np.bincount(place, words.n[word]), np.bincount(place, log_estimate(words.n, np.zeros(len(words.n)))[word])
    for bit in range(8):
        one = (spelled >> (7 - bit)) & 1
        add(2, (spelled & 0xFFFF00) | (1 << bit) | ((spelled & 0xFF) >> (8 - bit)), n * (1 - one), n * one, sure)
    return pa.concat_tables(out).group_by(["level", "node"], use_threads=False).aggregate(
        [("zeros", "sum"), ("ones", "sum"), ("longer", "sum")]).select(["level", "node", "zeros_sum", "ones_sum", "longer_sum"]).rename_columns(
        [c.split()[0] for c in _NODES.split(", ")])


def log10_scores(words: Words, shared: SharedContexts) -> np.ndarray:
    """Log probability of each word after the common word before it."""
    total = np.zeros(len(words.n))
    openings, chances = shared.openings
    for place, some, bits, node, start, both in words.steps():
        settled, left, alone = shared.split(node)
        if place < 2:
            own = node | (words.before[some] << 24)
            at = np.minimum(np.searchsorted(openings, own), max(len(openings) - 1, 0))
            seen = openings[at] == own if len(openings) else np.zeros(len(own), bool)
            deep = chances[at] if len(openings) else alone
        else:
            zeros, ones, _, deep = long_contexts(words, some, bits, start, both)
            seen = (zeros + ones)[start] > 0
        one = np.where(seen, settled + left * deep, alone)
        total[some] += np.log10(np.where(bits == 1, one, 1 - one))
    word, byte, before = words.tails()
    n = words.n[word]
    sure = (n + 0.5) / (n + 1)
    for bit in range(8):
        settled, left, alone = shared.split(before | (1 << bit) | (byte >> (8 - bit)))
        one = (byte >> (7 - bit)) & 1 == 1
        known = np.where(n > 0, settled + left * np.where(one, sure, 1 - sure), alone)
        total += np.bincount(word, np.log10(np.where(one, known, 1 - known)), len(total))
    return total


def _of(table: pa.Table) -> Words:
    return Words(table["word"].combine_chunks(), table["before"].to_numpy(), table["n"].to_numpy())


def _together(counted: DataFrame) -> Column:
    """A group for each word, the same for all that share their first two bytes."""
    return F.pmod(F.xxhash64(F.substring("word", 1, 2)), F.lit(counted.count() // GROUP_WORDS + 1)).alias("group")


def train(counted: DataFrame) -> SharedContexts:
    """The contexts that all tasks need, from words and their counts."""
    nodes = (counted.where("n > 0").groupBy(_together(counted)).applyInArrow(lambda t: shared_nodes(_of(t)), _NODES)
             .groupBy("level", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]))
    found = stage(nodes, "shared-contexts").orderBy("level", "node").toArrow()
    level = found["level"].to_numpy()
    columns = [found[c].to_numpy() for c in ("node", "zeros", "ones", "longer")]
    return SharedContexts({k: tuple(c[level == k] for c in columns) for k in (2, 3)})


def mixed(log10_a: np.ndarray, log10_b: np.ndarray) -> np.ndarray:
    """Logarithm of the mean of two probabilities given by theirs."""
    return np.logaddexp2(log10_a / np.log10(2), log10_b / np.log10(2)) * np.log10(2) - np.log10(2)


def _key(word: bytes, before: int) -> int:
    """A number that stands for a word and the common word before it in joins."""
    return xxhash.xxh3_64_intdigest(word + bytes((before,)))


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte`` per row.

    ``base_score`` is the log10 probability of the text under add-one unigrams of
    the rows where ``learn`` holds, to which all unknown words are one. ``score`` is
    that under their mix with a context tree trained on the same rows, and at most
    log10(2) below ``base_score``. Every word of the corpus is scored once for each
    common word before it. NULL texts
    are empty and consist of the end token. Repeated rows give a row each. Without
    training texts nothing is known and every decision has an even chance. An
    empty table gives an empty result. Words that share their first two bytes must
    fit in a task, each distinct one once per common word before it.
    """
    common = common_words(docs, learn, text_col)
    counted = stage(count_words(docs, learn, common, text_col), "word-counts")
    tokens, distinct = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct("word")).first()
    send = docs.sparkSession.sparkContext.broadcast
    tree = send(train(counted))

    def rate(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks().dictionary_encode().indices.to_numpy()
        keys = np.fromiter(map(_key, table["word"].to_pylist(), table["before"].to_pylist()), _U64, len(table)).view(np.int64)
        known = np.bincount(words, table["n"].to_numpy())[words].astype(np.int64)
        unigram = np.log10((known + 1) / float(tokens + distinct + 1))
        return pa.table({"key": keys, "word": table["word"], "n": table["n"], "known": known,
                         "score": mixed(log10_scores(_of(table), tree.value), unigram)})

    vocabulary = stage(counted.groupBy(_together(counted)).applyInArrow(rate, _WORDS), "word-scores")
    # The written table does not need the tree again.
    tree.destroy()
    # Both bounds together bound what is sent to the tasks.
    ranked = vocabulary.where(F.octet_length("word") <= FREQUENT_BYTES).orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS)
    # Written first, so that executors merge the tasks' lists and the driver gets the final one only.
    top = stage(ranked.select("key", "known", "score"), "frequent-words").orderBy("key").toArrow()
    shared = send((top["key"].to_numpy(), np.stack([top["known"].to_numpy() > 0, np.log10(top["known"].to_numpy() + 1.0), top["score"].to_numpy()])))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                part = batch.slice(i, _SLICE)
                yield _score_texts(part.column(0), Tokens(part.column(1), common), frequent, values)

    rows = stage(docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
                 .mapInArrow(add, "doc_id long, n_tokens long, n_bytes long, n_known long, logs double, score double, "
                                  "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    shared.destroy()
    # The hint keeps the join alike at every size.
    rare = (rows.select("row", F.explode("rare").alias("key")).join(vocabulary.select("key", "known", "score").hint("merge"), "key")
            .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("n_tokens"), F.lit(0).alias("n_bytes"),
                    (F.col("known") > 0).cast("int").alias("n_known"), F.log10(F.col("known") + 1).alias("logs"), "score"))
    names = ("doc_id", "n_tokens", "n_bytes", "n_known", "logs", "score")
    total = rows.select("row", *names).union(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in names[1:]])
    total = total.withColumn("base_score", F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1))))
    # The mean of both probabilities of the text, taken from the larger one.
    apart = F.abs(F.col("score") - F.col("base_score"))
    total = total.withColumn("score", F.greatest("score", "base_score") + F.log10(1 + F.pow(F.lit(10.0), -apart)) - float(np.log10(2)))
    return total.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
                        "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def _score_texts(doc_ids: pa.Array, tokens: Tokens, frequent: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Per text: tokens, bytes, then known words, base logarithms and score of the frequent words, and the keys of all others."""
    word, before, place = tokens.distinct()
    keys = np.fromiter((_key(tokens.words[w], b) for w, b in zip(word.tolist(), before.tolist())), _U64, len(word)).view(np.int64)
    at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
    found = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
    n, text = len(doc_ids), tokens.text
    known, logs, score = (np.bincount(text, np.where(found, v[at], 0.0)[place], n) if len(frequent) else np.zeros(n) for v in values)
    sizes = np.array([len(w) + 1 for w in tokens.words])
    rare = ~found[place]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text, sizes[tokens.number], n).astype(np.int64)),
         pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score),
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=n))]), pa.int32()),
                                  pa.array(keys[place[rare]]))],
        ["doc_id", "n_tokens", "n_bytes", "n_known", "logs", "score", "rare"])
