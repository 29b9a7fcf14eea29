"""URL filter: host and path rules, and a character model for what they leave open.

Two variable-order Markov models, one of URLs that the rules accept and one of
those they reject, give each character a probability that falls back to shorter
contexts where longer ones are rare.  A URL is judged by the mean log ratio of
its characters against a limit set on URLs held back from training.  All of it
is DataFrame operations: n-gram counts, joins and means.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.work import written


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Context length of the models, and how many observations the shorter context counts as.
ORDER = 3
SMOOTHING = 2.0
#: The ratio table is repeated so often to spread frequent n-grams over tasks.
SALTS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for strings without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def decided(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.host, r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_grams(urls: DataFrame) -> DataFrame:
    """One row per character of each URL: the character after its context; digits count as one character."""
    text = F.concat(F.lit("^" * ORDER), F.translate(F.lower(F.concat("host", "path")), string.digits, "0" * 10), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("text") - ORDER), lambda i: F.substr(F.col("text"), i, F.lit(ORDER + 1)))
    return urls.withColumn("text", text).withColumn("gram", F.explode(grams)).drop("text")


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each ``gram`` the log of its accepted over its rejected probability, from ``accepted`` and ``rejected`` counts."""
    shorter = None
    for order in range(ORDER + 1):
        seen = counts.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        seen = seen.withColumn("context", F.left("gram", F.lit(order)))
        totals = seen.groupBy("context").agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"))
        level = seen.join(totals, "context")
        if shorter is None:
            level = level.withColumns({"p_accepted": F.lit(1 / 256), "p_rejected": F.lit(1 / 256)})
        else:
            level = level.withColumn("tail", F.right("gram", F.lit(order))).join(shorter, "tail")
        level = level.select(
            "gram",
            *[((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("accepted", "rejected")],
        )
        shorter = level.withColumnRenamed("gram", "tail")
    return level.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def judged_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every row.

    Returns the id, ``host``, ``path``, ``rule`` (host and path of the rule
    that fits, the longest if several do; else null), ``verdict`` and
    ``score``, the mean log ratio for URLs without a rule.  Four fifths of the
    URLs with a rule train the models, the rest set the limit, halfway between
    both kinds in units of their spread.  Where the rules accept or reject
    nothing, URLs without a rule are allowed.  Null URLs have an empty host and
    path and are judged like others.  ``rules`` is meant for up to a few
    hundred entries.  Repeated rows get equal verdicts; other columns are
    ignored.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    urls = written(
        parts.withColumn("found", decided(F.col("host"), F.col("path"), rules)).select("id", "host", "path", "found.rule", "found.verdict", F.monotonically_increasing_id().alias("row")),
        "urls",
    ).withColumn("held", F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0)
    grams = with_grams(urls)
    train = F.col("verdict").isNotNull() & ~F.col("held")
    counts = grams.groupBy("gram").agg(
        F.count_if(train & (F.col("verdict") == "allow")).alias("accepted"), F.count_if(train & (F.col("verdict") == "block")).alias("rejected")
    )
    ratios = written(log_ratios(counts), "url-ratios").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    scored = written(
        grams.where(~train).withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(ratios, ["gram", "salt"])
        .groupBy("row").agg(F.avg("ratio").alias("score"), F.first("verdict").alias("verdict")),
        "url-scores",
    )
    held = {r["verdict"]: r for r in scored.where("verdict IS NOT NULL").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = float("-inf")
    if len(held) == 2:
        good, bad = held["allow"], held["block"]
        spread = good["spread"] + bad["spread"]
        weight = bad["spread"] / spread if spread else 0.5
        limit = bad["mean"] + (good["mean"] - bad["mean"]) * weight
    opened = scored.where("verdict IS NULL").select("row", "score")
    return urls.join(opened, "row", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("score") < limit, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
