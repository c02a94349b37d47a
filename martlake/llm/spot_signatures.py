"""Document fingerprints: chains of content words after common words.

Common words (articles, prepositions and the like) occur throughout running text but
hardly in menus or tables. Each of them anchors a spot: the first two other
words that follow it before the next common word. The start of the text anchors one, too. The
set of all spots, hashed to 32 bits, is the fingerprint. Two texts are alike by the
Jaccard similarity of their sets.

**Finding near copies.** Sets whose sizes differ by more than the threshold
allows can't reach it, so sets are partitioned by size and each looks only into its own and the next
larger partition. There it meets sets that share one of its few rarest spots, which no set above
the threshold can avoid. So spots that many texts hold bring few sets together. Equal sets are one row throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.texts import stored

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "dans", "de", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "en", "las", "lo", "los", "no", "para", "por", "se", "y",
)
CHAIN_WORDS = 2


def spots(text: Column) -> Column:
    """Sorted distinct 32-bit spot hashes of a text; empty without letters or digits, and for NULL."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    pieces = F.split(F.concat(F.lit(" "), words, F.lit(" ")), f" (?:{'|'.join(ANCHORS)})(?= )")
    chains = F.transform(pieces, lambda p: F.substring_index(F.trim(p), " ", CHAIN_WORDS))
    return F.sort_array(F.array_distinct(F.transform(F.filter(chains, lambda c: c != ""), lambda c: F.hash(c))))


def as_text(fingerprint: Column) -> Column:
    """A spot set as 8 hex digits per spot."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(
        F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two spot sets, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / (F.size(a) + F.size(b) - shared))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited text, and how alike they are.

    ``versions`` has doc_id, text, edited_text and next_text; the result has doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. NULL texts count as empty.
    """
    sets = versions.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *(spots(F.col(f"{c}text")).alias(f"{c}spots") for c in ("", "edited_", "next_")))
    return sets.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("spots")).alias("fingerprint"),
        as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def rarest_first(sets: DataFrame) -> DataFrame:
    """(id, ranked) from (id, spots): each set's spots, those that the fewest sets hold first.

    The counts are stored, so the join with them is one that adaptive execution can split at a hot spot.
    Empty sets are left out.
    """
    each = sets.select("id", F.explode("spots").alias("spot"))
    counts = stored(each.groupBy("spot").agg(F.count("*").alias("n")))
    return each.join(counts, "spot").groupBy("id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("n", "spot"))), lambda s: s["spot"]).alias("ranked"))


def near_copies(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and component_id (smallest doc_id reachable over links of ``threshold`` or more) of every document.

    Documents without spots form one group. Rows without a doc_id take part, but name no group that has
    one with.
    """
    prints = stored(documents.select("doc_id", spots(F.col("text")).alias("spots")).withColumn("id", F.xxhash64("spots")))
    sets = stored(prints.groupBy("id").agg(F.min("doc_id").alias("first_doc"), F.first("spots").alias("spots")))
    size = F.size("ranked")
    part = F.floor(F.log(size.cast("double")) / math.log(1 / threshold)).cast("int")
    # a set shares at least ``threshold`` of its spots, so one of the first others + 1
    first = F.slice("ranked", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    rows = stored(rarest_first(sets)).select("id", part.alias("part"), F.explode(first).alias("spot"))
    looks = rows.select(F.col("id").alias("other"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "spot")
    met = rows.join(looks, ["part", "spot"]).where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    left, right = (sets.select(F.col("id").alias(c), F.col("spots").alias(f"{c}_spots")) for c in "ab")
    links = met.join(left, "a").join(right, "b").where(
        (F.least(F.size("a_spots"), F.size("b_spots")) >= threshold * F.greatest(F.size("a_spots"), F.size("b_spots")))
        & (likeness(F.col("a_spots"), F.col("b_spots")) >= threshold)).select("a", "b")
    roots = connected_components(links).withColumnRenamed("node", "id")
    rooted = sets.join(roots, "id", "left").select("id", "first_doc", F.coalesce("root", "id").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("id", "component_id"), "id").select("doc_id", "component_id")
