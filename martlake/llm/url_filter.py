"""URL filter: rules for hosts and paths first, then gradient-boosted trees on what a URL looks like.

The trees see a URL's length, the depth of its path, its share of digits, the entropy of its characters,
the number of its parameters, and two statistics of its host's suffix: how many labelled URLs end in
it, and how many of those are to be blocked. A labelled URL never counts towards its own
suffix's share, so the trees learn from what its neighbours show.

Everything is a DataFrame expression, and the trees are Spark's own ``GBTClassifier``. It is fitted on a
bounded sample of labelled URLs. The suffix statistics cover all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.texts import stored

SAMPLE_ROWS = 20_000
PRIOR_URLS = 10.0  # labelled URLs that the overall share counts for in a suffix's share
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "suffix_urls", "suffix_blocked")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or NULL.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts with its own.
    Rules are tried one after another in one expression, which suits lists of up to some hundred.
    """
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character, from the lengths of runs in the sorted characters."""
    weigh = lambda run: run * F.log2(F.greatest(run, F.lit(1.0)))
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    step = lambda a, c: F.when(a["last"] == c, F.struct(c.alias("last"), (a["run"] + 1).alias("run"), a["sum"].alias("sum"))).otherwise(
        F.struct(c.alias("last"), F.lit(1.0).alias("run"), (a["sum"] + weigh(a["run"])).alias("sum")))
    size = F.greatest(F.length(text), F.lit(1))
    return F.log2(size) - F.aggregate(F.sort_array(F.split(text, "")), start, step, lambda a: a["sum"] + weigh(a["run"])) / size


def url_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with a column ``url``) and its ``suffix`` and lexical features. A NULL url reads as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    query = F.regexp_extract(url, PARTS, 3)
    return urls.withColumns({
        "suffix": F.element_at(F.split(host_of(url), r"\."), -1),
        "length": size.cast("double"),
        "depth": F.size(F.filter(F.split(path_of(url), "/"), lambda x: x != "")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(size, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
    })


@dataclass(frozen=True)
class UrlModel:
    """Trees over ``FEATURES``, the labelled URLs of each suffix, and the share to block of all of them.

    Without URLs of both labels there are no trees, and the share alone decides.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def _with_suffixes(urls: DataFrame, suffixes: DataFrame, share: float, own: Column, own_blocked: Column) -> DataFrame:
    """Add what the suffix's labelled URLs show, less the row's own ``own`` URLs, of which ``own_blocked`` are blocked."""
    n = F.coalesce("n", F.lit(0)) - own
    blocked = F.coalesce("n_blocked", F.lit(0)) - own_blocked
    return urls.join(suffixes, "suffix", "left").withColumns({
        "suffix_urls": F.log1p(n), "suffix_blocked": (blocked + PRIOR_URLS * share) / (n + PRIOR_URLS)})


def fit_url_model(
    labelled: DataFrame, rows: int = SAMPLE_ROWS, trees: int = 20, depth: int = 3, seed: int = 7
) -> UrlModel:
    """Learn from ``labelled`` (url, blocked: boolean); the trees from at most ``rows`` of them, chosen by hash.

    Rows with a NULL label are left out. Equal URLs count each.
    """
    labelled = labelled.where("blocked is not null").select("url", F.col("blocked").cast("int").alias("label"))
    suffix = F.element_at(F.split(host_of(F.col("url")), r"\."), -1)
    suffixes = stored(labelled.groupBy(suffix.alias("suffix")).agg(
        F.count("*").alias("n"), F.sum("label").alias("n_blocked")))
    n, blocked = suffixes.agg(F.sum("n"), F.sum("n_blocked")).first()
    share = blocked / n if n else 0.0
    if share in (0, 1):
        return UrlModel(None, suffixes, share)
    chosen = labelled.orderBy(F.xxhash64("url"), "url", "label").limit(rows)
    known = _with_suffixes(url_features(chosen), suffixes, share, F.lit(1), F.col("label"))
    # in one partition and order, so that reruns grow the same trees
    sample = stored(known.select("label", *FEATURES).coalesce(1).sortWithinPartitions("label", *FEATURES))
    if sample.select("label").distinct().count() < 2:
        return UrlModel(None, suffixes, share)
    classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed)
    return UrlModel(classifier.fit(_assembled(sample)), suffixes, share)


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def filter_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule, verdict of every page.

    ``rules`` maps a rule to its verdict, ``allow`` or ``block``. A page that no rule fits is judged by
    the model. A NULL url, or one without ``://``, has an empty host and path, and the model judges it too.
    Repeated rows are judged alike, and other columns are ignored.
    """
    rows = url_features(pages.select("page_id", "url"))
    rows = _with_suffixes(rows, model.suffixes, model.blocked_share, F.lit(0), F.lit(0))
    if model.trees is None:
        judged = rows.withColumn("prediction", F.lit(float(model.blocked_share > 0.5)))
    else:
        judged = model.trees.transform(_assembled(rows))
    verdicts = judged.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "prediction",
    ).withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    return verdicts.select("page_id", "host", "path", "rule", F.coalesce(
        verdict_of(F.col("rule"), rules), F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    """The verdict of a rule of ``rules``; NULL for NULL."""
    return F.coalesce(*(F.when(rule == r, v) for r, v in rules.items()), F.lit(None).cast("string"))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, blocked) of the pages whose URL ends its path with the number of a labelled document.

    Documents labelled toxic or of low quality are to be blocked; one labelled twice is if either label says so.
    """
    bad = labels.groupBy("doc_id").agg(((F.min("quality") == 0) | (F.max("toxic") == 1)).alias("blocked"))
    number = F.expr("try_cast(number as bigint)")
    numbered = pages.select("url", F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)(?:\.[a-z]+)?/?$", 1).alias("number"))
    return numbered.select("url", number.alias("doc_id")).join(bad, "doc_id").select("url", "blocked")
