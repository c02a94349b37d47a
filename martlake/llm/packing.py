"""Best-fit packing: documents into training sequences of fixed length by a grouping genetic algorithm.

**Pieces.** Each document is tokenized and closed with one end token. Only one longer than a
sequence is cut. The ids of a run of letters or marks don't depend on its neighbours, so each distinct one is tokenized
once per worker, and words and documents are put together from the results.

**Packing.** Pieces are dealt at random into groups of about 4096. A group is packed by several islands,
each a task's own population of packings that starts from best-fit in different orders. To cross two
packings, a child takes whole well-filled sequences from one parent and the other parent's sequences that share
no piece with them. Pieces left over are placed by best fit, the longest first. After an epoch, each
island's best packing migrates to the next island of the group. The fewest sequences win. An island
stops early once it reaches the least number that the tokens allow.

Only lengths travel to the islands. The seeds come from the group and the island, so a lost task repeats its result.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm.texts import BATCH_BYTES, byte_characters, encoded, stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4096
ISLANDS = 2
HELD_WORDS = 600_000
# small letters up to U+00FF, a digit, or ASCII marks other than the apostrophe
PARTS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[0-9]|[!-&(-/:-@\[-`{-~]+")


# -- tokens ----------------------------------------------------------------------


class PartIds:
    """Token ids of runs of letters or marks, found many at a time.

    The tokenizer marks the end of each run in its vocabulary. Here a zero byte stands for that mark, so
    one long text of runs can be merged in one call and cut again at the tokens that hold a mark.
    """

    END = "</w>"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        byte = byte_characters()
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        names = [*byte, *(c + self.END for c in byte), *merges]
        text = lambda t: bytes(map(byte.__getitem__, t.removesuffix(self.END))) + b"\0" * t.endswith(self.END)
        self.ids = np.array([model["vocab"][t] for t in names], "<u4")
        self.ends = np.array([t.endswith(self.END) for t in names])
        self.merger = tiktoken.Encoding("parts", pat_str="[^\0]+\0", mergeable_ranks={text(t): i for i, t in enumerate(names)},
                                        special_tokens={})

    def encode(self, parts: list[bytes]) -> list[bytes]:
        """Each part's ids as little-endian 32-bit bytes."""
        if not parts:
            return []
        ranks = np.array(self.merger.encode_ordinary((b"\0".join(parts) + b"\0").decode()))
        data, cuts = self.ids[ranks].tobytes(), (4 * (np.flatnonzero(self.ends[ranks]) + 1)).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]


class WordIds(dict):
    """UTF-8 word to its token ids, as little-endian 32-bit bytes.

    When the table is full, a new one begins, which takes over from the old
    one what still occurs.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.part_ids = PartIds(path)
        self.parts: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all ``words`` are in the table."""
        if len(self) > HELD_WORDS:
            self.older = dict(self)
            self.clear()
            self.parts.clear()
        new = words - self.keys()
        for word in [w for w in new if w in self.older]:
            self[word] = self.older[word]
            new.discard(word)
        parts, others = {}, []
        for word in new:
            # case doesn't matter to the tokenizer
            lower = word.lower() if word.isascii() else word.decode("utf-8", "replace").lower().encode()
            own = PARTS.findall(lower)
            if b"<|" not in word and sum(map(len, own)) == len(lower):
                parts[word] = own
            else:  # other letters and marks, an apostrophe, which it treats apart, or perhaps a special token, which is exact
                others.append(word)
        unknown = list(set().union(*parts.values()) - self.parts.keys())
        self.parts.update(zip(unknown, self.part_ids.encode(unknown)))
        for word, own in parts.items():
            self[word] = self.parts[own[0]] if len(own) == 1 else b"".join(map(self.parts.__getitem__, own))
        texts = [w.decode("utf-8", "replace") for w in others]
        for word, ids in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self[word] = np.array(ids.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table per Python worker, kept between its tasks."""
    return WordIds(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces.

    ``tokenizer`` is the path of a tokenizer file whose splits never cross white space. A NULL
    text counts as empty and has the end token alone.
    """
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), encoded(batch.column(1))
            rows, at = [], 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and (to == at or size + len(texts[to]) < BATCH_BYTES // 4):
                    size += len(texts[to])
                    to += 1
                words = [t.split() for t in texts[at:to]]
                table.learn(set().union(*words))
                for doc, own in zip(ids[at:to], words):
                    data = b"".join([*map(table.__getitem__, own), end])
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start:start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                at = to
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


# -- packing one group -----------------------------------------------------------


def _place(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> None:
    """Put ``items`` into the fullest bins that hold them, in the given order, opening new ones as needed."""
    by_room: dict[int, list[int]] = {}
    mask = 0
    for b, r in enumerate(room):
        if r:
            by_room.setdefault(r, []).append(b)
            mask |= 1 << r
    for item, need in zip(items.tolist(), lengths[items].tolist()):
        fits = mask >> need
        if fits:
            r = need + (fits & -fits).bit_length() - 1
            held = by_room[r]
            b = held.pop()
            if not held:
                mask ^= 1 << r
        else:
            b, r = len(room), capacity
            room.append(r)
        bins[item] = b
        r -= need
        room[b] = r
        if r:
            held = by_room.setdefault(r, [])
            if not held:
                mask |= 1 << r
            held.append(b)


def _packed(lengths: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.zeros(len(lengths), np.int64)
    _place(lengths, order, bins, [], capacity)
    return bins


def _cross(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with some of the giver's best-filled bins, the taker's untouched bins, and the rest by best fit."""
    fill = np.bincount(giver, lengths)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < rng.uniform(0.2, 0.8))
    given = chosen[giver]
    # a taker's bin goes if it repeats a given piece, and so do a few badly filled ones
    load = np.bincount(taker, lengths)
    gone = np.zeros(len(load), bool)
    gone[taker[given]] = True
    gone[np.argsort(load)[:max(1, len(load) // 50)]] = True
    stays = ~given & ~gone[taker]
    child = np.zeros(len(lengths), np.int64)
    child[given] = giver[given]
    child[stays] = taker[stays] + len(fill)
    settled = given | stays
    _, child[settled] = np.unique(child[settled], return_inverse=True)
    room = (capacity - np.bincount(child[settled], lengths[settled]).astype(np.int64)).tolist() if settled.any() else []
    left = np.flatnonzero(~settled)
    _place(lengths, left[np.argsort(-lengths[left], kind="stable")], child, room, capacity)
    return child


def _fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones among equals; smaller is better."""
    fill = np.bincount(bins, lengths) / capacity
    return len(fill), -float((fill * fill).sum())


def evolve(
    lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int, population: int = 4, children: int = 16
) -> np.ndarray:
    """The best packing after ``children`` crossings, started from ``elites`` and best fit: a bin per piece."""
    rng = np.random.default_rng(seed)
    least = math.ceil(lengths.sum() / capacity)
    pool = [(*_fitness(lengths, e, capacity), e) for e in elites]
    if not pool:
        pool = [(*_fitness(lengths, b, capacity), b)
                for b in [_packed(lengths, np.argsort(-lengths, kind="stable"), capacity)]]
    key = lambda x: x[:2]
    while len(pool) < population and min(pool, key=key)[0] > least:
        order = np.argsort(-lengths * rng.uniform(0.8, 1, len(lengths)), kind="stable")
        packed = _packed(lengths, order, capacity)
        pool.append((*_fitness(lengths, packed, capacity), packed))
    for _ in range(children):
        pool.sort(key=key)
        if pool[0][0] <= least:
            break
        a, b = rng.choice(len(pool), 2, replace=False)
        child = _cross(lengths, pool[a][2], pool[b][2], capacity, rng)
        pool[-1] = min(pool[-1], (*_fitness(lengths, child, capacity), child), key=key)
    return min(pool, key=key)[2]


# -- packing the corpus ----------------------------------------------------------


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve each island's row (pack_group, island, lengths, elites) to (..., packing, sequences)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                elites = [np.array(e, np.int64) for e in row["elites"]]
                bins = evolve(lengths, elites, capacity, row["pack_group"] * 1000 + row["island"] * 10 + epoch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["pack_group"]]), pa.array([row["island"]], pa.int32()),
                     pa.array([row["lengths"]], pa.list_(pa.int32())), pa.array([bins], pa.list_(pa.int32())),
                     pa.array([int(bins.max()) + 1])],
                    names=["pack_group", "island", "lengths", "packing", "sequences"])

    return islands.mapInArrow(run, "pack_group long, island int, lengths array<int>, packing array<int>, sequences long")


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, islands: int = ISLANDS
) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of every document.

    A sequence holds its pieces from offset 0 without gaps. Empty and NULL texts are packed as one end
    token. Rows that repeat a doc_id are packed one by one. Other columns are ignored.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity))
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    piece = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    grouped = stored(dealt.groupBy("pack_group").agg(F.sort_array(F.collect_list(piece), asc=False).alias("pieces")))
    start = grouped.select(
        "pack_group", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.transform("pieces", lambda p: p["length"].cast("int")).alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites")).repartition("pack_group", "island")
    # each island goes on with its own best packing and its neighbour's
    ring = Window.partitionBy("pack_group").orderBy("island")
    first = Window.partitionBy("pack_group").orderBy("island").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = _epoch(start, capacity, 1).select(
        "pack_group", "island", "lengths",
        F.array("packing", F.coalesce(F.lead("packing").over(ring), F.first("packing").over(first))).alias("elites"))
    best = _epoch(met, capacity, 2).groupBy("pack_group").agg(
        F.min_by("packing", F.struct("sequences", "island")).alias("packing"))
    placed = grouped.join(best, "pack_group").select(
        "pack_group", F.explode(F.arrays_zip("pieces", "packing")).alias("p")).select(
        "p.pieces.*", (F.col("pack_group") * (1 << 20) + F.col("p.packing")).alias("sequence_id"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long").alias("offset"))
