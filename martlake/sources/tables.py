"""Read operational tables as the entity schemas declare them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.entities import PRODUCTS, Entity, entity

# The products source has been seen with both spellings of its two length
# columns; the landing keeps the operational spelling.
_LENGTH_SPELLINGS = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def conform(df: DataFrame, ent: Entity) -> DataFrame:
    """Select the entity's columns in order, cast to its types; extra columns are dropped.

    A missing column is an error, except that products may spell the two
    length columns ``_length``. Casts to the type a column already has are
    removed by the optimizer, so Parquet pushdown and pruning still apply.
    """
    present = set(df.columns)
    cols = []
    for field in ent.schema.fields:
        name = field.name
        if ent is PRODUCTS and name not in present and _LENGTH_SPELLINGS.get(name) in present:
            src = F.col(_LENGTH_SPELLINGS[name])
        else:
            src = F.col(name)
        cols.append(src.cast(field.dataType).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` as the entity called ``name`` (landing or source name)."""
    ent = entity(name)
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{ent.source}.parquet"), ent)
