"""Language-model scoring: cross-entropy difference between a target and a background corpus.

Two class-based bigram models are counted over one vocabulary, one on target texts and
one on the whole corpus. A document's score is the mean, over its words, of
target loss minus background loss in nats: negative where it reads more like the target.

**Vocabulary.** Every word of the corpus. The most frequent ones are each a class of their own.
All others share 16 classes by their spelling (letter case, digits, symbols, length). A
word's probability is that of its class after the class before it, times its share of the class.

**Word shares.** In the background, a word's share of its class is its count. The target's share is that
share times the ratio of found to expected occurrences in the target, drawn towards 1 where few are expected, so
a name that only one document uses says little.

**Scale.** Class pairs form one matrix of 4 MB per model, whatever the corpus, which travels to the
scoring tasks. The word table grows with the corpus and is joined. Its most frequent words, at most
``LISTED_WORDS`` of at most ``LISTED_BYTES`` each, travel to the tasks instead, so no key in the join is hot. Words
that occur once, and not in the target, all have the loss that their class gives them, and need no row. A table of
``FILTER_ROWS`` times 64 bits tells most of them from the other rare words, whose hashes alone are
sent to the join. Counting sums per task first, then over the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from martlake.llm.statistics import DIGITS, SYMBOLS, UPPER
from martlake.llm.texts import add_columns, encoded, stored

CLASSES = 16
FREQUENT_WORDS = 1007  # with the spelling classes and the text start: 1024 classes
EXPECTED_WORDS = 4.0  # occurrences that the even prior of a word's ratio counts for
HELD_WORDS = 500_000
LISTED_WORDS = 100_000
LISTED_BYTES = 64
FILTER_ROWS = 1 << 20
NAT = 1 << 20
HASH_SEED = 42  # that of Spark's xxhash64


def _spelling_class(word: bytes) -> int:
    """One of 16 classes: symbols, digits, capitals throughout, more than 8 bytes."""
    has = lambda chars: len(word.translate(None, chars)) < len(word)
    return (has(SYMBOLS) | has(DIGITS) << 1
            | (len(word) > 1 and word == word.upper() and has(UPPER)) << 2 | (len(word) > 8) << 3)


class Codes(dict):
    """Word to number, and from there to class; words without a number are classed by spelling when they are met.

    Numbers below ``CLASSES`` are spelling classes. The text start, the frequent words and the listed words follow.
    """

    classes: np.ndarray
    n_classes: int

    def __missing__(self, word: bytes) -> int:
        return _spelling_class(word)

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Numbers of a text's words, after that of the text start."""
        codes = np.full(len(words) + 1, CLASSES, np.int64)
        codes[1:] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return codes

    @classmethod
    def of(cls, frequent: list[bytes], listed: list[bytes], kinds: np.ndarray) -> Codes:
        """``frequent`` words are a class each; ``listed`` ones belong to the spelling classes ``kinds``."""
        words = [*frequent, *listed]
        out = cls(zip(words, range(CLASSES + 1, CLASSES + 1 + len(words))))
        out.n_classes = CLASSES + 1 + len(frequent)
        out.classes = np.concatenate([np.arange(out.n_classes), kinds.astype(np.int64)])
        return out


def word_counts(background: DataFrame, target: DataFrame) -> DataFrame:
    """(word, kind, n, found): every word of the columns ``text``, its spelling class, and how often each side has it."""
    texts = background.select("text", F.lit(False).alias("in_target")).unionAll(target.select("text", F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()

        def out() -> Iterator[pa.RecordBatch]:
            for side, counts in enumerate(held):
                n = [pa.array(counts.values(), pa.int64()), pa.array(np.zeros(len(counts), np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()), pa.array(map(_spelling_class, counts), pa.int32()), n[side], n[1 - side]],
                    names=["word", "kind", "n", "found"])
                counts.clear()

        for batch in batches:
            for text, in_target in zip(encoded(batch.column(0)), batch.column(1).to_pylist()):
                held[in_target].update(text.split())
                if len(held[0]) + len(held[1]) > HELD_WORDS:
                    yield from out()
        yield from out()

    counts = texts.mapInArrow(count, "word binary, kind int, n long, found long")
    return counts.groupBy("word", "kind").agg(F.sum("n").alias("n"), F.sum("found").alias("found"))


def word_losses(counts: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, kind, n, found, target_word, background_word): each word's loss within its spelling class, in nats.

    The second table (kind, target_word, background_word) has the losses of a word that occurs once, and not in the target.
    ``counts`` are those of :func:`word_counts`. Words in ``frequent`` are left out, as they are classes of their own.
    """
    words = counts.join(F.broadcast(frequent), "word", "left_anti")
    # one row per spelling class
    kinds = words.groupBy("kind").agg(F.sum("n").alias("all"), F.sum("found").alias("all_found"))
    share = F.col("n") / F.col("all")
    expected = F.col("n") * F.col("all_found") / F.col("all")
    ratio = (F.col("found") + EXPECTED_WORDS) / (expected + EXPECTED_WORDS)
    totals = words.join(F.broadcast(kinds), "kind").groupBy("kind", "all", "all_found").agg(F.sum(share * ratio).alias("total"))
    totals = stored(totals)
    losses = [(-F.log(share) - F.log(ratio) + F.log("total")).alias("target_word"), (-F.log(share)).alias("background_word")]
    once = totals.withColumns({"n": F.lit(1), "found": F.lit(0)}).select("kind", *losses)
    return words.join(F.broadcast(totals), "kind").select("word", "kind", "n", "found", *losses), once


def _fixed(nats):
    """Losses in whole numbers, whose sums are small to shuffle and don't depend on the order."""
    return F.round(nats * NAT).cast("int")


def _slot(hashes):
    """Row and bit of 64-bit hashes in the filter; takes an array or a column."""
    if isinstance(hashes, np.ndarray):
        return hashes >> 6 & FILTER_ROWS - 1, np.uint64(1) << (hashes & 63).astype(np.uint64)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashes.bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftright(hashes, 6).bitwiseAND(F.lit(FILTER_ROWS - 1)), bit


def rare_word_filter(rare: DataFrame) -> np.ndarray:
    """Bits set by the column ``hash``."""
    slot, bit = _slot(F.col("hash"))
    found = rare.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_ROWS, np.uint64)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The rows of ``words`` with the largest ``n``, ``most`` at most, cut where counts differ by a tenth or so."""
    step = F.floor(F.log2("n") * 8)
    sizes = words.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()
    seen, least = 0, None
    for row in sorted(sizes, reverse=True):
        seen += row["words"]
        if seen > most:
            break
        least = row["step"]
    return words.where(F.lit(False) if least is None else step >= least)


def bigram_counts(texts: DataFrame, codes: Codes) -> np.ndarray:
    """Matrix of how often one class follows another in the column ``text``."""
    size = codes.n_classes
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = shared.value, np.zeros(size * size, np.int64)
        for batch in batches:
            held, n = [], 0
            for text in encoded(batch.column(0)):
                c = codes.classes[codes.encode(text.split())]
                held.append(c[:-1] * size + c[1:])
                n += len(c)
                if n > 1_000_000:
                    total += np.bincount(np.concatenate(held), minlength=size * size)
                    held, n = [], 0
            if held:
                total += np.bincount(np.concatenate(held), minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    sums = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def losses(counts: np.ndarray, smoothing: float = 0.5, unigram_weight: float = 20.0) -> np.ndarray:
    """Loss in nats of each class after each other: bigrams backed by ``unigram_weight`` unigram draws."""
    unigram = counts.sum(axis=0) + smoothing
    unigram /= unigram.sum()
    return -np.log((counts + unigram_weight * unigram) / (counts.sum(axis=1, keepdims=True) + unigram_weight))


@dataclass(frozen=True)
class ClassModel:
    """The classes, both models' losses over their pairs, and those of numbered words within their class.

    The numbers of the spelling classes stand for words that occur once. ``rare`` is the filter of words that have a row in the table.
    """

    codes: Codes
    target: np.ndarray
    background: np.ndarray
    target_word: np.ndarray
    background_word: np.ndarray
    rare: np.ndarray


@dataclass(frozen=True)
class ContrastModel:
    """Two models over one vocabulary: losses of class pairs, and the table of losses within the classes.

    ``rare`` has a row per word that occurs more than once or in the target: its hash, and by how much its losses differ from
    those of a word that occurs once.
    """

    classes: ClassModel
    words: DataFrame
    rare: DataFrame


def fit_contrast(
    documents: DataFrame, target: DataFrame, frequent_words: int = FREQUENT_WORDS, listed_words: int = LISTED_WORDS
) -> ContrastModel:
    """Count both models: ``target`` texts, which are some of those of ``documents``, against all.

    ``listed_words`` only says how many words are looked up without a join; scores don't depend on it.
    """
    counts = stored(word_counts(documents, target))
    short = F.octet_length("word") <= LISTED_BYTES
    frequent = counts.where(short).orderBy(F.desc("n"), "word").select("word").limit(frequent_words).collect()
    known = documents.sparkSession.createDataFrame(frequent, "word binary")
    words, once = word_losses(counts, known)
    listed = most_frequent(words.where(short), listed_words).toArrow()
    codes = Codes.of([bytes(r["word"]) for r in frequent], listed["word"].to_pylist(), listed["kind"].to_numpy())
    pairs = (losses(bigram_counts(t, codes)).astype(np.float32) for t in (target, documents))
    within = np.zeros((2, codes.n_classes + len(listed)))
    for row in once.collect():
        within[:, row["kind"]] = row["target_word"], row["background_word"]
    within[:, codes.n_classes:] = [listed[c].to_numpy() for c in ("target_word", "background_word")]
    once = once.select("kind", F.col("target_word").alias("t"), F.col("background_word").alias("b"))
    rare = stored(words.where("n > 1 or found > 0").join(F.broadcast(once), "kind").select(
        F.xxhash64("word").alias("hash"), _fixed(F.col("target_word") - F.col("t")).alias("target_word"),
        _fixed(F.col("background_word") - F.col("b")).alias("background_word")))
    return ContrastModel(ClassModel(codes, *pairs, *within, rare_word_filter(rare)), words, rare)


def score_documents(documents: DataFrame, model: ContrastModel) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss (per word) and score, their difference.

    A NULL or empty text has no words and NULL losses. Words that the model never saw
    count like those it saw once. Repeated rows are scored alike, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.classes)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("target_known", T.DoubleType()),
              T.StructField("background_known", T.DoubleType()), T.StructField("hashes", T.ArrayType(T.LongType()))]

    def compute(texts: pa.Array) -> list:
        m, rows = shared.value, []
        for text in encoded(texts):
            words = text.split()
            numbers = m.codes.encode(words)
            c = m.codes.classes[numbers]
            at = c[:-1], c[1:]
            hashes = np.array([xxh64_intdigest(words[i], HASH_SEED) for i in np.flatnonzero(numbers[1:] < CLASSES)], np.uint64).view(np.int64)
            slot, bit = _slot(hashes)
            rows.append((len(words), float(m.target[at].sum(dtype=float) + m.target_word[numbers].sum()),
                         float(m.background[at].sum(dtype=float) + m.background_word[numbers].sum()),
                         hashes[m.rare[slot] & bit != 0]))
        return list(zip(*rows)) if rows else [[], [], [], []]

    # stored with a number per row, because rows may share a doc_id
    rows = stored(add_columns(documents.select("doc_id", "text"), "text", fields, compute).drop("text").withColumn(
        "row", F.monotonically_increasing_id()))
    within = (
        rows.select("row", F.explode("hashes").alias("hash")).join(model.rare, "hash")
        .groupBy("row").agg(F.sum("target_word").alias("target_word"), F.sum("background_word").alias("background_word")))
    loss = lambda kind: F.try_divide(
        F.col(f"{kind}_known") + F.coalesce(F.col(f"{kind}_word") / NAT, F.lit(0.0)), "n_words").alias(f"{kind}_loss")
    return rows.drop("hashes").join(within, "row", "left").select(
        "doc_id", "n_words", loss("target"), loss("background")).withColumn(
        "score", F.col("target_loss") - F.col("background_loss"))


def good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of all documents labelled good and not toxic.

    A filter of fixed size, set by the good ids, keeps most other texts out of the shuffle.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).where("q = 1 and t = 0")
    good = stored(good.select("doc_id"))
    slot, bit = _slot(F.xxhash64("doc_id"))
    bits = good.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    likely = documents.select("doc_id", "text").join(F.broadcast(bits), slot == F.col("slot")).where(
        F.col("bits").bitwiseAND(bit) != 0)
    # an inner join, because Spark moves a semi join below the filter
    return stored(likely.join(good, "doc_id").select("text"))
