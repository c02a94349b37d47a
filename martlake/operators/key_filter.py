"""Tell most rows that a key join can't match from the others before anything is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each slot holds 64 bits, so the filter has 16.8 million bits and takes a few MB however many keys there are.
SLOTS = 1 << 18

_SLOT = "__filter_slot"
_BITS = "__filter_bits"


def _slot(key: Column) -> Column:
    return F.shiftright(key, 6).bitwiseAND(F.lit(SLOTS - 1))


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))


def mark_likely(rows: DataFrame, wanted: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``, false only where no row of ``wanted`` has the same ``columns``.

    Some rows without a partner are marked as well, more of them the more keys are wanted, so a join has to follow. The
    columns need the same types on both sides.
    """
    key = F.xxhash64(*columns)
    bits = wanted.groupBy(_slot(key).alias(_SLOT)).agg(F.bit_or(_bit(key)).alias(_BITS))
    found = F.coalesce(F.col(_BITS).bitwiseAND(_bit(key)) != 0, F.lit(False))
    return rows.join(F.broadcast(bits), _slot(key) == F.col(_SLOT), "left").select(*rows.columns, found.alias(mark))
