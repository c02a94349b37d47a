"""One agreed spelling for every city that people typed freely."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMS = T.StructType([T.StructField("spelling", T.StringType()), T.StructField("plain", T.StringType())])


def city_spelling(city: str, state: str | None) -> str:
    """The text without a final hyphen and state code, and with single spaces only."""
    text = city.rstrip()
    code = (state or "").strip()
    if code and text[-len(code):].casefold() == code.casefold():
        rest = text[:-len(code)].rstrip()
        if rest.endswith("-"):
            text = rest[:-1]
    return " ".join(text.split())


def plain_form(spelling: str) -> str:
    """What all spellings of a city share: its characters without spaces, case and diacritical marks."""
    letters = unicodedata.normalize("NFD", "".join(spelling.split()).casefold())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(FORMS)
def _forms(cities: pd.Series, states: pd.Series) -> pd.DataFrame:
    spellings = [city_spelling(c, None if pd.isna(s) else s) for c, s in zip(cities, states)]
    return pd.DataFrame({"spelling": spellings, "plain": [plain_form(s) for s in spellings]})


def standard_city_names(places: Sequence[DataFrame]) -> DataFrame:
    """``typed, state, city``: the most frequent spelling of the city that each typed text of a state names.

    ``places`` are tables whose first two columns are the typed city and the state; each row is a vote. Ties go to the
    smallest spelling by code point. Texts without any letter or sign but the state's code have no row.

    Texts are counted first, so the spelling rules run once for each different text and state, not for every row.
    """
    votes = reduce(DataFrame.union, [p.toDF("typed", "state") for p in places]).where("typed is not null")
    forms = votes.groupBy("typed", "state").agg(F.count("*").alias("n")).withColumn("form", _forms("typed", "state")).select(
        "typed", "state", "n", "form.spelling", "form.plain").where("plain != ''")
    spelt = F.sum("n").over(Window.partitionBy("state", "plain", "spelling"))
    best = Window.partitionBy("state", "plain").orderBy(F.desc("spelt"), "spelling")
    return forms.withColumn("spelt", spelt).select("typed", "state", F.first("spelling").over(best).alias("city"))


def standardize_cities(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``party, party_id, state, city`` for every customer and seller, with the agreed spelling of their city.

    Spellings are voted on by all three tables. ``city`` is NULL where none was typed.
    """
    columns = lambda df, who: df.select(f"{who}_city", f"{who}_state")
    names = standard_city_names([columns(customers, "customer"), columns(sellers, "seller"), columns(geolocation, "geolocation")])
    parties = reduce(DataFrame.union, [
        df.select(F.lit(who).alias("party"), F.col(f"{who}_id").alias("party_id"), F.col(f"{who}_state").alias("state"),
                  F.col(f"{who}_city").alias("typed"))
        for df, who in ((customers, "customer"), (sellers, "seller"))])
    names = names.withColumnRenamed("state", "of_state").withColumnRenamed("typed", "as_typed")
    same = (F.col("typed") == F.col("as_typed")) & F.col("state").eqNullSafe(F.col("of_state"))
    return parties.join(names, same, "left").select("party", "party_id", "state", "city")
