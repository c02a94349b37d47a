"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE, B a sentence-piece BPE with byte fallback. Both cut the same text,
with a space before it, into byte intervals.

**Interval coalescing.** The intervals of both are sorted by start, and the largest end so far is
carried along. A group closes where the next interval starts at that end or later, so it is the
smallest stretch that both tokenizers cut out whole. Within a group, every A token is paired with
the B tokens that it overlaps; pairs that end together are links.

**Scale.** Neither tokenizer merges across white space that follows a word, so a text's alignment is
that of its words put together. Each distinct word is aligned once per Python worker, and texts are
looked up and stored with their links. How often the corpus links an id pair is counted over those and then
travels to all tasks: of two linked tokens, one's bytes end the other's, so there are at most as many
pairs as suffixes of vocabulary entries (under a million), however large the corpus.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.texts import add_columns, byte_characters, encoded, stored

HELD_WORDS = 100_000
TEXT_BYTES = 1024 * 1024  # at a time, as ids take several times the room of their text
BLOCK_CHARS = 5_000
PAIR = 1 << 32
FIRST = " ."  # opens every block, so that all its words follow another one

# how the byte-level tokenizer parts a text before merging
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# the characters that \s means there
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

WHITE_SPACE = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c))


class _Numbers(dict):
    """Numbers its keys from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class WordAlignments:
    """Alignments of words met so far, a word being white space and the characters up to the next.

    ``sizes`` has a row per word: A tokens, B tokens, groups and links. ``links`` has the id pairs of all
    links, word by word. ``groups`` are the words' groups as text. A word whose tokens don't give its bytes back is ``broken``.
    """

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_size), len(names)))]
        # white space that some piece holds after another character doesn't begin a word
        joined = set(re.findall(f"(?<=[^{WHITE}▁])[{WHITE}]", "▁".join(names)))
        joined = f"[{''.join(map(re.escape, sorted(joined)))}]" if joined else "(?!)"
        self.word = re.compile(
            f"[{WHITE}]*[^{WHITE}]+(?:{joined}[{WHITE}]*[^{WHITE}]+)*(?:[{WHITE}]+\\Z)?|[{WHITE}]+\\Z")
        self.unusual = re.compile(f"[{WHITE}][{WHITE}]|[^\\S \n]").search
        self.clear()

    def clear(self) -> None:
        self.index = _Numbers()
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.broken = np.zeros(0, bool)
        self.links = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The words of ``text`` with a space before it; those after a single space are given without it."""
        if not text:
            return []
        if text[0] not in WHITE_SPACE and text[-1] not in WHITE_SPACE and not self.unusual(text):
            return text.replace("\n", " \n").split(" ")
        return [w[1:] if w[0] == " " and w[1:2] not in WHITE_SPACE else w for w in self.word.findall(" " + text)]

    def numbers_of(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as the numbers of its words, which are aligned where they are new."""
        found = []
        for text in texts:
            words = self.words(text)
            found.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        made, block, size = [], [], 0
        for word in islice(self.index, len(self.groups), None):
            block.append(word if word[0] in WHITE_SPACE else " " + word)
            size += len(word)
            # white space can only end a text, where no other word may follow
            if size > BLOCK_CHARS or word[-1] in WHITE_SPACE:
                made += self._align(block)
                block, size = [], 0
        made += self._align(block) if block else []
        if made:
            self.groups += [g for m in made for g in m[0]]
            self.sizes, self.broken, self.links = (
                np.concatenate([held, *(m[i] for m in made)]) for i, held in ((1, self.sizes), (2, self.broken), (3, self.links)))
        return found

    def _align(self, words: list[str]) -> list[tuple]:
        """[(groups, sizes, broken, links)] of words that are cut as one text."""
        text = FIRST + "".join(words)
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:])
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            if len(words) > 1:
                half = len(words) // 2
                return self._align(words[:half]) + self._align(words[half:])
            return [([""], np.zeros((1, 4), np.int64), np.ones(1, bool), np.zeros(0, np.int64))]
        a, b = np.array(a), np.array(b)
        start, end, side, group = coalesce(self.a_size[a], self.b_size[b])
        limits = len(FIRST) + np.cumsum([len(w.encode()) for w in words])
        word = np.searchsorted(limits, start, "right")
        own = start >= len(FIRST)

        # tokens by group, A's before B's, each with the mark that follows it
        order = np.lexsort((start, side, group))[(~own).sum():]
        g, s = group[order], side[order]
        mark = np.full(len(order), 2)
        mark[:-1] = np.where(g[1:] > g[:-1], 2, s[1:] > s[:-1])
        texts = list(map(self.names.__getitem__, (mark * (len(self.names) // 3) + np.concatenate([a, b])[order]).tolist()))
        cuts = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        groups = ["".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]

        opens = np.zeros(len(start), bool)
        opens[np.unique(group, return_index=True)[1]] = True
        i, j = overlaps(start[:len(a)], end[:len(a)], start[len(a):], end[len(a):])
        linked = (end[i] == end[len(a) + j]) & own[i]
        i, j = i[linked], j[linked]
        sizes = [np.bincount(word[rows], minlength=len(words))
                 for rows in (own & (side == 0), own & (side == 1), own & opens, i)]
        return [(groups, np.stack(sizes, axis=1), np.zeros(len(words), bool), a[i] * PAIR + b[j])]


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, side, group) of A's intervals and then B's, which follow one another without gaps.

    ``side`` is 0 for A and 1 for B. Groups are numbered from 0 in order.
    """
    end = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    start = end - np.concatenate([a_sizes, b_sizes])
    side = np.repeat([0, 1], [len(a_sizes), len(b_sizes)])
    order = np.lexsort((side, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return start, end, side, group


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all overlapping A and B intervals, pair by pair; each side's intervals are in order."""
    first = np.searchsorted(b_end, a_start, "right")
    many = np.searchsorted(b_start, a_end, "left") - first
    i = np.repeat(np.arange(len(a_start)), many)
    return i, spread(first, many)


def spread(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` on, ``many`` of them, one range after the other."""
    return np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)


@lru_cache(maxsize=1)
def word_alignments(byte_level: str, pieces: str) -> WordAlignments:
    """One table per Python worker, kept between its tasks."""
    return WordAlignments(byte_level, pieces)


def token_groups(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups and links of every document, links being id pairs in one number."""
    fields = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
    fields += [T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))]

    def compute(texts: pa.Array) -> list:
        table = word_alignments(byte_level, pieces)
        if len(table.index) > HELD_WORDS:
            table.clear()
        met = table.numbers_of([x.decode("utf-8", "replace") for x in encoded(texts)])
        met = [n if not table.broken[n].any() else n[:0] for n in met]
        groups = ["".join(map(table.groups.__getitem__, n.tolist()))[:-1] for n in met]
        words, ends = np.concatenate([*met, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, met)])
        sums = np.zeros((len(words) + 1, 4), np.int64)
        np.cumsum(table.sizes[words], axis=0, out=sums[1:])
        many = table.sizes[words, 3]
        links = table.links[spread((np.cumsum(table.sizes[:, 3]) - table.sizes[:, 3])[words], many)]
        lists = pa.ListArray.from_arrays(pa.array(sums[ends, 3], pa.int32()), pa.array(links))
        return [*np.diff(sums[ends, :3], axis=0).T, groups, lists]

    return add_columns(documents.select("doc_id", "text"), "text", fields, compute, TEXT_BYTES).drop("text")


def align_documents(documents: DataFrame, byte_level: str, pieces: str, describe: Column | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups of every document.

    ``byte_level`` and ``pieces`` are the paths of tokenizer A (JSON) and B (model). ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group. An id pair's count is the number of links
    that hold it in all documents; ``count_sum`` adds those of the document's links, and ``n_best``
    counts the links whose count is the highest of their B id. NULL and empty texts have no
    tokens, and neither has a text that some tokenizer doesn't give back byte for byte. Rows that share a
    doc_id are aligned one by one, and other columns are ignored.

    The groups take several times the room of the text. Where something shorter will do, such as a digest, ``describe`` is an
    expression over ``groups`` whose value takes their place before anything is stored.
    """
    aligned = token_groups(documents, byte_level, pieces)
    aligned = stored(aligned if describe is None else aligned.withColumn("groups", describe))
    found = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).toArrow()
    pairs, n = found["pair"].to_numpy(), found["n"].to_numpy()
    most = np.zeros(int((pairs % PAIR).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs % PAIR, n)
    order = np.argsort(pairs)
    shared = documents.sparkSession.sparkContext.broadcast((pairs[order], n[order], (n == most[pairs % PAIR])[order]))

    def rate(links: pa.Array) -> list:
        pairs, counts, best = shared.value
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        at = np.searchsorted(pairs, links.flatten().to_numpy())
        sums = (np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends]) for x in (np.ones(len(pairs), np.int64), best, counts))
        return list(sums)

    rated = add_columns(aligned, "links", [T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")], rate)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
