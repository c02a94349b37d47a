"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles. Fingerprints link when few bits differ.

**Finding close fingerprints.** A fingerprint is cut into three blocks of 21 or
22 bits. Up to 5 differing bits leave at most one in some block. On each
block, the anchors are the words of a covering code: a Hamming code on the
first 15 bits, with the others free. Every block value lies within 1 bit of an
anchor, its home. A value within 1 bit of another then lies within 2 bits of
the other's home. So each fingerprint goes to every anchor within 2 bits
(covering radius plus threshold, 14 to 22 per block) and is compared there
with the fingerprints at home. No close pair is missed.

**Large groups.** Equal fingerprints are one row throughout. An anchor with
many fingerprints at home spreads them over several cells, each of which sees all
visitors. A cell reports a spanning forest of its links, never all pairs, and
the links are joined into components over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from martlake.llm.components import connected_components
from martlake.llm.texts import add_columns, encoded, free_name, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit, number of bits
CODE_BITS = 15
CELL_HOMES = 4096


# -- fingerprints ----------------------------------------------------------------


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of UTF-8 text in which A-Z read as a-z; 0 without words."""
    words = text.lower().split()
    n = len(words) - shingle_words + 1
    if not words:
        return 0
    if n < 1:
        words, n, shingle_words = [b" ".join(words)], 1, 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(documents: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the SimHash of ``text`` in column ``name``; a NULL text counts as empty."""
    return add_columns(
        documents, "text", [T.StructField(name, T.LongType())],
        lambda texts: [[simhash(t, shingle_words) for t in encoded(texts)]],
    )


# -- anchors ---------------------------------------------------------------------


def _visits(bits: int) -> list[list[int]]:
    """Per syndrome, the changes of at most 2 of ``bits`` bits that lead to an anchor.

    Bit k of the code has the syndrome k + 1; free bits have 0. The first
    change of a list leads home.
    """
    syndromes = [k + 1 if k < CODE_BITS else 0 for k in range(bits)]
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    found[0].append(0)
    for i in range(bits):
        found[syndromes[i]].append(1 << i)
    for i in range(bits):
        for j in range(i):
            found[syndromes[i] ^ syndromes[j]].append(1 << i | 1 << j)
    return found


def _anchors(fingerprint: Column) -> Column:
    """All (key, home) of a fingerprint: the anchors it visits, and whether it lives there."""
    out = []
    for k, (first, bits) in enumerate(BLOCKS):
        value = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << bits) - 1))
        parity = [sum(1 << i for i in range(CODE_BITS) if (i + 1) >> p & 1) for p in range(4)]
        syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(m))) % 2) * (1 << p) for p, m in enumerate(parity))
        changes = F.lit([[c + (k << bits + 1) for c in row] for row in _visits(bits)])
        # the block's number sits above its bits, where no change reaches
        out.append(F.transform(F.element_at(changes, (syndrome + 1).cast("int")), lambda change, i: F.struct(
            value.bitwiseXOR(change.cast("long")).alias("key"), (i == 0).alias("home"))))
    return F.concat(*out)


def _forest(homes: np.ndarray, visitors: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what close pairs between the two sides connect, without all the pairs."""
    near = np.bitwise_count(homes[:, None] ^ visitors) <= max_bits
    near &= homes[:, None] != visitors
    links = []
    homes_left, visitors_left = near.any(axis=1), near.any(axis=0)
    while homes_left.any():
        front = np.flatnonzero(homes_left)[:1]
        homes_left[front] = False
        while len(front):
            reached = np.flatnonzero(near[front].any(axis=0) & visitors_left)
            visitors_left[reached] = False
            links.append((homes[front[near[np.ix_(front, reached)].argmax(axis=0)]], visitors[reached]))
            front = np.flatnonzero(near[:, reached].any(axis=1) & homes_left)
            homes_left[front] = False
            links.append((homes[front], visitors[reached[near[np.ix_(front, reached)].argmax(axis=1)]]
                          if len(front) else visitors[:0]))
    return links


def _compare(max_bits: int):
    """Compares sorted rows (cell, home, fingerprint), those at home before the visitors of a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, homes = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.asarray(batch.column(0))
            at_home = batch.column(1).to_numpy(zero_copy_only=False)
            prints = np.asarray(batch.column(2)).view(np.uint64)
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            ends = np.r_[starts[1:], len(cells)]
            n_home = np.add.reduceat(at_home.astype(np.int64), starts)
            links = []
            for s, e, n in zip(starts.tolist(), ends.tolist(), n_home.tolist()):
                if cells[s] != cell:
                    if not n:
                        continue
                    cell, homes = cells[s], prints[s:s + n]
                elif n:
                    homes = np.concatenate([homes, prints[s:s + n]])
                # a fingerprint at home also visits the others there
                for k in range(s, e, 1024):
                    links += _forest(homes, prints[k:min(e, k + 1024)], max_bits)
            if links:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` (0 to 5) bits apart."""
    if not 0 <= max_bits <= 5:
        raise ValueError("three blocks find fingerprints at most 5 bits apart")
    visits = fingerprints.select("fingerprint", F.explode(_anchors(F.col("fingerprint"))).alias("v")).select(
        "v.key", "v.home", "fingerprint")
    # at most one row for each of the 3 * 2^18 anchors, whatever the corpus
    crowded = (
        visits.where("home").groupBy("key").count()
        .select("key", F.ceil(F.col("count") / CELL_HOMES).cast("int").alias("cells")).where("cells > 1")
    )
    cells = F.coalesce("cells", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), cells).cast("int")
    placed = visits.join(F.broadcast(crowded), "key", "left").select(
        F.explode(F.sequence(F.lit(0), cells - 1)).alias("part"), own.alias("own"), "key", "home", "fingerprint")
    rows = placed.select(
        (F.col("key") + F.col("part").cast("long") * (1 << 26)).alias("cell"),
        (F.col("home") & (F.col("part") == F.col("own"))).alias("home"), "fingerprint")
    ordered = rows.repartition("cell").sortWithinPartitions("cell", F.desc("home"))
    return ordered.mapInArrow(_compare(max_bits), "a long, b long")


# -- documents -------------------------------------------------------------------


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id, keeper) of rows (doc_id, fingerprint).

    ``component_id`` is the smallest doc_id of all documents reachable over
    links; ``keeper`` says that the fingerprint belongs to that document.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(
        F.min(F.struct(F.col("first_doc").isNull(), "first_doc", "fingerprint")).alias("least"))
    return rooted.join(smallest, "root").select(
        "fingerprint", F.col("least.first_doc").alias("component_id"),
        (F.col("fingerprint") == F.col("least.fingerprint")).alias("keeper"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Texts without words, NULL ones included, have the fingerprint 0 and link
    like any other. Documents without a doc_id take part, but never name a
    group that has one with. Repeated rows each return. Other columns are ignored.
    """
    prints = stored(add_fingerprints(documents.select("doc_id", "text"), "fingerprint", shingle_words).drop("text"))
    return prints.join(fingerprint_groups(prints, max_bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of its smallest doc_id.

    A group whose documents all lack a doc_id keeps one of them. Among rows that share
    id and fingerprint, one stays. Columns are returned as they came. Fingerprints are computed twice, which
    costs less than a stored copy of all texts.
    """
    name = free_name(documents, "fingerprint")
    marked = add_fingerprints(documents, name, shingle_words)
    prints = stored(add_fingerprints(documents.select("doc_id", "text"), "fingerprint", shingle_words).drop("text"))
    keepers = fingerprint_groups(prints, max_bits).where("keeper").select(
        F.col("component_id").alias("_doc"), F.col("fingerprint").alias("_print"))
    kept = marked.join(keepers, (F.col(name) == F.col("_print")) & F.col("doc_id").eqNullSafe(F.col("_doc")),
                       "left_semi")
    return kept.dropDuplicates(["doc_id", name]).select(*documents.columns)
