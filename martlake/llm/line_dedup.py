"""Line dedup: lines that repeat an earlier line of the corpus, up to a few edits.

A line goes if the same line, or a kept one within ``max_edits`` edits, stands earlier:
in a document with a smaller doc_id, or further up in the same one. So one copy
of every passage stays, however far a chain of edits leads from it. Lines whose numbers differ state different
facts and never count as near. Equal lines count at any length, those that differ from ``min_chars``
characters on. Blank lines part the text and always stay.

**Segment-partition join.** A line is split into ``max_edits + 1`` segments of
equal size. Of two lines within that many edits, the longer one holds some segment of the shorter
one unchanged, near the same place. Each line is therefore indexed under its segments with its length,
and looks up its own substrings at the few places and lengths that the edits allow. The line's numbers are part of
each key. Lines that meet are verified by banded edit distance.

**Who stays.** Lines near no earlier one stay, and the lines near those go. What is left is decided in the same
way, until no line is open.

**Scale.** Equal lines become one row before the join. It carries hashes and a few letter counts, never
text. Only lines that met another with nearly the same letters are read again for the comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.texts import SPACES, free_name, stored

MAX_EDITS = 2
MIN_CHARS = 9  # the least that leaves every segment of a line a few characters
LETTERS = "etanhiorsdgwlbyu"
FILTER_ROWS = 1 << 20


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """(start from 0, size) of segment ``i`` of a line of ``length``; the last ones take the remainder."""
    size, longer = F.floor(length / parts).cast("int"), parts - length % parts
    return size * i + F.greatest(F.lit(0), i - longer), size + (longer <= i).cast("int")


def _numbers(line: Column) -> Column:
    """The numbers in a line, with a space between them."""
    return F.when(line.rlike("[0-9]"), F.trim(F.regexp_replace(line, "[^0-9]+", " "))).otherwise("")


def _key(line: Column, start: Column, size: Column, length: Column, i: int) -> Column:
    """Hash of a substring and the column ``numbers``, with the segment's number and the indexed line's length below it."""
    text = F.hash(F.substring(line, start + 1, size), "numbers").cast("long")
    return F.shiftleft(text, 32).bitwiseOR((length * 8 + i).cast("long"))


def _index_keys(line: Column, length: Column, edits: int) -> Column:
    return F.array(*(_key(line, *_segment(length, i, edits + 1), length, i) for i in range(edits + 1)))


def _probe_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys of all substrings where a line up to ``edits`` shorter could share a segment."""
    keys = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, i, edits + 1)
            # i edits at most lie left of the first shared segment, the others right of it
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(_key(line, start + shift, size, length - shorter, i))
    return F.array(*keys)


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, pos, line, length, id) of all lines that are not blank."""
    exploded = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return exploded.where(F.ltrim("line", F.lit(SPACES)) != "").withColumns(
        {"length": F.length("line"), "id": F.xxhash64("line")})


def _letters(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, modulo 16, in one number."""
    count = lambda c: ((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))) % 16).cast("long")
    return reduce(lambda found, c: F.shiftleft(found, 4).bitwiseOR(count(c)), LETTERS, F.lit(0).cast("long"))


def _letters_differ(a: Column, b: Column) -> Column:
    """By how many letters two such numbers differ, at least; k edits change at most 2 k."""
    one = lambda x, i: F.shiftright(x, 4 * i).bitwiseAND(F.lit(15))
    steps = [F.abs(one(a, i) - one(b, i)) for i in range(len(LETTERS))]
    return sum(F.least(d, 16 - d) for d in steps)


def _lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``lines`` whose id is among ``ids``, most others being dropped before the shuffle.

    For that, the ids set bits in a filter of at most ``FILTER_ROWS`` rows of 64 bits, small enough to
    broadcast however many ids there are.
    """
    slot = lambda x: F.shiftright(x, 6).bitwiseAND(F.lit(FILTER_ROWS - 1))
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))
    bits = ids.groupBy(slot(F.col("id")).alias("slot")).agg(F.bit_or(bit(F.col("id"))).alias("bits"))
    likely = lines.join(F.broadcast(bits), slot(F.col("id")) == F.col("slot")).where(
        F.col("bits").bitwiseAND(bit(F.col("id"))) != 0)
    return likely.join(ids, "id", "left_semi")


def similar_lines(distinct: DataFrame, max_edits: int) -> DataFrame:
    """(a, b) ids of distinct lines that share a segment, their numbers and nearly all letters.

    ``distinct`` has one row per line: id, letters, index and probe keys.
    """
    index = distinct.select("id", "letters", F.explode("index").alias("key"))
    probes = distinct.select(
        F.col("id").alias("other"), F.col("letters").alias("other_letters"), F.explode("probe").alias("key"))
    # most lines that merely share a segment differ in their letters and end here
    met = index.join(probes, "key").where(
        (F.col("id") != F.col("other")) & (_letters_differ(F.col("letters"), F.col("other_letters")) <= 2 * max_edits))
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def near_lines(documents: DataFrame, distinct: DataFrame, max_edits: int) -> DataFrame:
    """(id) of distinct lines that have a different, earlier and kept line within ``max_edits`` edits."""
    pairs = stored(similar_lines(distinct, max_edits))
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    # places of rows that share a doc_id can coincide; the hash decides between those
    texts = stored(_lines_of(_lines(documents), ids).groupBy("id").agg(
        F.min("line").alias("line"), F.min(F.struct("doc_id", "pos", "id")).alias("first")))
    a, b = (texts.select(F.col("id").alias(c), F.struct("line", "first").alias(f"{c}_text")) for c in "ab")
    near = (
        pairs.join(a, "a").join(b, "b")
        .where((F.levenshtein("a_text.line", "b_text.line", max_edits) >= 0)
               & (_numbers(F.col("a_text.line")) == _numbers(F.col("b_text.line"))))
        .select(F.least("a_text.first", "b_text.first")["id"].alias("earlier"),
                F.greatest("a_text.first", "b_text.first")["id"].alias("later"))
    )
    return _near_kept(near)


def _near_kept(near: DataFrame) -> DataFrame:
    """(id) of the lines that go, given all pairs (earlier, later) of near lines."""
    open_pairs, gone = stored(near), []
    while not open_pairs.isEmpty():
        later = open_pairs.select(F.col("later").alias("earlier")).distinct()
        gone.append(stored(open_pairs.join(later, "earlier", "left_anti").select(F.col("later").alias("id")).distinct()))
        for side in ("earlier", "later"):
            open_pairs = open_pairs.join(gone[-1].withColumnRenamed("id", side), side, "left_anti")
        open_pairs = stored(open_pairs)
    return reduce(DataFrame.union, gone, open_pairs.select(F.col("later").alias("id")))


def distinct_lines(documents: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """id, first place, copies, letters, index and probe keys of each distinct line; shorter ones have no letters."""
    line, length = F.col("line"), F.col("length")
    return (
        _lines(documents).withColumn("numbers", F.hash(_numbers(line)))
        .select("id", F.struct("doc_id", "pos").alias("place"), F.when(length >= min_chars, _letters(line)).alias("letters"),
                _index_keys(line, length, max_edits).alias("index"), _probe_keys(line, length, max_edits).alias("probe"))
        .groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("letters").alias("letters"),
                           F.first("index").alias("index"), F.first("probe").alias("probe")))


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, pos, id) of every line to drop; ``id`` is the line's hash.

    ``min_chars`` is the least length of lines that are compared with edits.
    """
    if not 0 <= max_edits < 8 or min_chars <= max_edits * (max_edits + 2):
        raise ValueError("lines must be longer than the edits compared, of which there are 0 to 7")
    distinct = stored(distinct_lines(documents, max_edits, min_chars))
    # shorter lines have no letters and are only counted
    near = near_lines(documents, distinct.where("letters is not null"), max_edits).withColumn("near", F.lit(True))
    # lines that occur once and resemble no other need no decision
    decided = stored(distinct.select("id", "first", "copies").join(near, "id", "left").where("near or copies > 1"))
    return _lines(documents).select("doc_id", "pos", "id").join(decided, "id").where(
        F.col("near").isNotNull() | ~F.struct("doc_id", "pos").eqNullSafe(F.col("first"))).select("doc_id", "pos", "id")


def _dropped(documents: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """(doc_id, dropped): hashes of place and content, so rows that share a doc_id don't lose each other's lines."""
    gone = repeated_lines(documents, max_edits, min_chars)
    return gone.groupBy("doc_id").agg(F.collect_set(F.xxhash64("pos", "id")).alias("dropped"))


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, dropped_lines: str | None = None
) -> DataFrame:
    """``documents`` without repeated lines in ``text``; ``n_chars``, where present, follows.

    All rows stay, even those left without a line, whose text is then empty. NULL
    texts stay NULL. Rows that repeat a doc_id and its text count as one document and keep the same
    lines. ``dropped_lines`` names a column to add with the number of lines dropped.
    """
    gone = _dropped(documents, max_edits, min_chars)
    d, doc = free_name(documents, "dropped"), free_name(documents, "dropped_doc")
    joined = documents.join(gone.select(F.col("doc_id").alias(doc), F.col("dropped").alias(d)),
                            F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(d), F.xxhash64(i, F.xxhash64(line))))
    text = F.when(F.col(d).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text}
    if dropped_lines:
        changed[dropped_lines] = F.coalesce(F.size(F.split("text", "\n")) - F.size(kept), F.lit(0))
    columns = [*documents.columns, *([dropped_lines] if dropped_lines else [])]
    out = joined.withColumns(changed)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*columns)


def dropped_line_counts(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, n_lines, n_dropped and dropped (line numbers from 0, in order) of every document.

    A NULL text has no lines. Rows that share a doc_id are listed one by one, each with the
    lines of its own text that go.
    """
    lines = documents.select("doc_id", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("ids"))
    gone = _dropped(documents, max_edits, min_chars).withColumnRenamed("doc_id", "_doc")
    numbers = F.filter(F.sequence(F.lit(0), F.size("ids") - 1), lambda i: F.array_contains(
        "dropped", F.xxhash64(i, F.get(F.col("ids"), i))))
    return lines.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNotNull(), numbers).otherwise(F.array().cast("array<int>")).alias("dropped"),
    ).select("doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "dropped")
