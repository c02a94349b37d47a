"""Spelling variants: each rare word's likely form among the frequent words one edit away.

**Bit-sliced position index.** For every position and letter, a bitset says which words have that letter
there. All words that match a query so far are then one bitset, and one more letter is one AND for 64
words at a time. Two kinds of sets run side by side: words without an error so far, and words with one.
The latter are three sets, as a replaced letter leaves positions alone while an inserted or deleted
one shifts them by one from there on.

**Scale.** Two words one edit apart share two of three parts: cut the shorter one in three, and an edit
touches one part only. Words are therefore grouped by their length and each pair of their parts, and only
words of one group meet. Blocks of small groups share an index. A large group is dealt into several indexes,
each asked by all words of the group, so no task holds more than one of them. Counting words sums
per task first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.texts import encoded, stored

LETTERS = "A-Za-zÀ-ÿ"  # all of Latin-1, so a letter is a byte there
HELD_WORDS = 500_000
INDEX_WORDS = 1024
GROUP_WORDS = 8192


def word_counts(documents: DataFrame, min_letters: int) -> DataFrame:
    """(word, n): runs of letters in the column ``text``, A-Z in lower case, of ``min_letters`` or more."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in encoded(batch.column(0)):
                held.update(runs.findall(text.lower().decode("utf-8", "replace")))  # bytes lower A-Z alone
                if len(held) > HELD_WORDS:
                    yield out()
                    held.clear()
        yield out()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# -- the index --------------------------------------------------------------------


def letter_table(words: list[bytes], width: int) -> np.ndarray:
    """One row of letters per word, filled up with zeros."""
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


class PositionIndex:
    """Bitsets over ``words``, one per position and letter."""

    def __init__(self, words: list[bytes]):
        self.longest = max(map(len, words), default=0)
        table = letter_table(words, self.longest + 3)
        self.code = np.zeros(256, np.int64)  # letters without a word have the empty set, the last one
        letters = np.unique(table)
        self.code[:] = len(letters)
        self.code[letters] = np.arange(len(letters))
        width = -(-len(words) // 64) * 64
        is_letter = np.zeros((table.shape[1], len(letters) + 1, width), bool)
        is_letter[:, :-1, :len(words)] = table.T[:, None, :] == letters[None, :, None]
        self.bits = np.packbits(is_letter, axis=2, bitorder="little").view(np.uint64)

    def one_edit_away(self, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) numbers of all pairs that differ by one inserted, deleted or replaced letter."""
        queries_at = [i for i, q in enumerate(queries) if len(q) <= self.longest + 1]
        if not queries_at or not self.longest:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        width = self.longest + 2
        letters = self.code[letter_table([queries[i] for i in queries_at], width)]
        exact = np.full((len(queries_at), self.bits.shape[2]), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
        for p in range(width):
            q = letters[:, p]
            same = self.bits[p, q]
            replaced = (replaced & same) | (exact & ~same)
            longer = (longer | exact) & self.bits[p + 1, q]  # the word has one letter more up to here
            shorter = (shorter & self.bits[p - 1, q]) | exact if p else exact.copy()
            exact &= same
        found = (replaced | longer | shorter) & ~exact
        row, column = np.nonzero(found)
        bits = np.unpackbits(found[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        return np.array(queries_at)[row[which]], column[which] * 64 + bit


# -- groups of words that may meet ---------------------------------------------------


def _parts(length: int | Column) -> tuple:
    """Sizes of the first and last of the three parts of a word of ``length`` letters."""
    third = length / 3
    return (F.floor(third).cast("int"), F.ceil(third).cast("int")) if isinstance(length, Column) else (length // 3, -(-length // 3))


def first_shared(a: bytes, b: bytes) -> int:
    """Which pair of parts two words one edit apart share: the first two (0), the last two (1) or the outer two (2)."""
    length = min(len(a), len(b))
    head, tail = _parts(length)
    if a[:length - tail] == b[:length - tail]:
        return 0
    return 1 if a[head - length:] == b[head - length:] else 2


def _grouped(words: DataFrame) -> DataFrame:
    """(length, kind, group, word, n): each word in its groups, ``length`` being that of the group's shorter words."""
    keys = []
    size = F.length("word")
    for shorter in (0, 1):
        length = size - shorter
        head, tail = _parts(length)
        part = lambda start, n: F.substring(F.col("word"), start, n)
        shared = (part(F.lit(1), length - tail), part(head + 1 + shorter, length - head),
                  F.concat(part(F.lit(1), head), F.lit(" "), part(size - tail + 1, tail)))
        keys += [F.struct(length.alias("length"), F.lit(kind).alias("kind"), F.xxhash64(length, F.lit(kind), text).alias("group"))
                 for kind, text in enumerate(shared)]
    return words.select(F.explode(F.array(*keys)).alias("key"), "word", "n").select("key.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) one edit apart, in both directions."""
    rows = _grouped(words)
    sizes = stored(rows.groupBy("group").agg(F.count("*").alias("size")).where("size > 1"))
    indexes = F.ceil(F.col("size") / GROUP_WORDS).cast("int")
    dealt = (
        rows.join(sizes, "group")
        .withColumn("own", F.pmod(F.xxhash64("word"), indexes))
        .withColumn("index", F.explode(F.sequence(F.lit(0), indexes - 1)))
        .select("group", "index", (F.col("own") == F.col("index")).alias("listed"), "length", "kind", "word", "n")
        .repartition("group", "index").sortWithinPartitions("length", "group", "index", F.desc("listed")))

    def pairs(listed: list[tuple], index: PositionIndex, asking: list[tuple]) -> pa.RecordBatch:
        found = []
        for start in range(0, len(asking), INDEX_WORDS):
            part = asking[start:start + INDEX_WORDS]
            for i, j in zip(*(x.tolist() for x in index.one_edit_away([r[4] for r in part]))):
                (*group, length, kind, a, _), (*other, _, _, b, n) = part[i], listed[j]
                # pairs that share more parts, or a group of longer words, are found there as well
                if group == other and length == min(len(a), len(b)) and kind == first_shared(a, b):
                    found.append((a.decode("latin-1"), b.decode("latin-1"), n))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(list(zip(*found)) or [[]] * 3, (pa.string(), pa.string(), pa.int64()))],
            names=["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        listed, asking, index = [], [], None
        for _, group in groupby(rows, key=itemgetter(0, 1)):
            for *key, is_listed, length, kind, word, n in group:
                row = (*key, length, kind, word.encode("latin-1"), n)
                asking.append(row)
                if is_listed:
                    listed.append(row)
                elif len(asking) >= INDEX_WORDS:  # the index is complete, as its words come first
                    index = index or PositionIndex([r[4] for r in listed])
                    yield pairs(listed, index, asking)
                    asking = []
            if index or len(listed) >= INDEX_WORDS or len(listed) * length > 32 * INDEX_WORDS:
                yield pairs(listed, index or PositionIndex([r[4] for r in listed]), asking)
                listed, asking, index = [], [], None
        yield pairs(listed, PositionIndex([r[4] for r in listed]), asking)

    return dealt.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form), following forms to the last.

    A form is ``ratio`` times as frequent as its word, so chains are short and never circular.
    """
    steps = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots.join(steps, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_variants(documents: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n of every word that occurs ``min_count`` times or more.

    A word is a run of Latin-1 letters, A-Z in lower case, with ``min_letters`` or more; ``n`` says how often it
    occurs. ``n_near`` other words differ from it by one letter inserted, deleted or replaced. The most frequent of
    them is its ``form`` (the first in code-point order among equals), if it is at least ``ratio`` times as
    frequent; else ``form`` and ``form_n`` are NULL. ``root`` is where its forms lead, or the word
    itself. NULL and empty texts have no words, repeated rows count each, and other columns are ignored.
    """
    if min_letters < 3 or ratio < 2:
        raise ValueError("words need three letters for three parts, and forms must be more frequent than their words")
    words = stored(word_counts(documents, min_letters).where(F.col("n") >= min_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
