"""Judge URLs by host and path rules and by a list of blocked URLs.

Rules and listed URLs may be many. A Bloom filter of bounded size first drops the
URLs that match nothing; an exact join then settles the possible hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bloom import bloom_filter
from starmart.operators.keys import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def canonical_host(host: Column) -> Column:
    """The host without a leading ``www.`` or ``m.``, which only choose a site's layout."""
    return F.regexp_replace(host, r"\A(www|m)\.", "")


def canonical_path(path: Column) -> Column:
    """The path without trailing slashes and without a closing ``.html``."""
    return F.regexp_replace(F.rtrim(path, F.lit("/")), r"\.html\z", "")


def judge_urls(
    pages: DataFrame, rules: DataFrame, blocked: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return ``(<id_col>, host, path, rule, verdict, listed)``, one row per row of ``pages``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if the
    URL's path starts with the rule's. Of several that fit, the longest decides,
    then the one with the longer host. Without one, a URL is blocked if ``blocked(url)``
    lists it in any of its spellings (scheme, ``www.``, query, trailing slash), which
    ``listed`` tells, and else allowed. URLs that are null or lack ``://`` have an
    empty host and path and are allowed. Rules or listed URLs with nulls are ignored.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path")).fillna("", ["host", "path"])
    rules = rules.select("host", "path", "verdict").dropna()
    spelling = (canonical_host(url_host(F.col("url"))), canonical_path(url_path(F.col("url"))))
    listed = blocked.select(spelling[0].alias("host"), spelling[1].alias("path")).dropna().where("host <> ''").distinct()
    entries = materialize(
        rules.select(F.lit(False).alias("whole"), "host", "path", "verdict")
        .unionByName(listed.select(F.lit(True).alias("whole"), "host", "path", F.lit("block").alias("verdict"))))
    # Rules have few depths of host and lengths of path; only such parts of a URL can match one.
    shapes = sorted(map(tuple, entries.where("not whole").select(
        F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()))
    whole = F.struct(F.lit(True).alias("whole"), canonical_host(F.col("host")).alias("host"),
                     canonical_path(F.col("path")).alias("path"))
    parts = [F.struct(F.lit(False).alias("whole"), F.substring_index("host", ".", -depth).alias("host"),
                      F.substring("path", 1, length).alias("path")) for depth, length in shapes]
    may_hold = bloom_filter(entries.select("whole", "host", "path"))
    possible = (
        urls.where("host <> ''").select("host", "path").distinct()
        .select(F.col("host").alias("of_host"), F.col("path").alias("of_path"),
                F.explode(F.array_distinct(F.array(whole, *parts))).alias("part"))
        .select("of_host", "of_path", "part.*")
        .where(may_hold(F.xxhash64("whole", "host", "path")))
    )
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("of_host"),
                    F.concat("host", "path").alias("rule"), "verdict")
    hits = materialize(
        possible.join(entries, ["whole", "host", "path"])
        .groupBy("of_host", "of_path")
        .agg(F.max(F.when(~F.col("whole"), rule)).alias("best"), F.bool_or("whole").alias("listed"))
    ).select(F.col("of_host").alias("host"), F.col("of_path").alias("path"), "best", "listed")
    return urls.join(hits, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("listed"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"))
