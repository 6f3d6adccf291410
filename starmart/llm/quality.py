"""Quality rules for texts, with DataFrame functions only.

Fixed rules reject texts that are too short or repeat themselves. The others are
judged by how their words and word pairs compare with trusted texts: each is hashed
to one of a fixed number of features, and a text's score is the mean log ratio of
its features' frequencies in trusted texts and in the whole corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import materialize

WORD = r"[^\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
FEATURES = 10_000
# At most this many trusted texts are used, chosen by a hash of their ids.
TRUSTED_TEXTS = 20_000
# Texts whose features are on average this much rarer in trusted texts are rejected.
MIN_SCORE = -0.08


def _joined(hashes: str, distance: int) -> Column:
    """Hash every element with the one ``distance`` places on; the last ones have none."""
    later = F.slice(hashes, distance + 1, F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _with_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text and the hashes of its words and of its pairs of neighbouring words."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return rows.withColumn("words", words).withColumn("pairs", _joined("words", 1))


def _features() -> Column:
    """Features of a text's words and pairs."""
    return F.transform(F.concat("words", "pairs"), lambda h: F.pmod(h, F.lit(FEATURES)).cast("int"))


def feature_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log ratio of every feature's smoothed frequency in trusted texts and in all texts.

    ``trusted(<id_col>)`` names the trusted texts, of which ``TRUSTED_TEXTS`` at most
    are used. Without any, all weights are zero.
    """
    ids = (
        trusted.select(F.col(id_col).alias("id")).dropna().distinct()
        .orderBy(F.xxhash64("id"), "id").limit(TRUSTED_TEXTS).withColumn("trusted", F.lit(1))
    )
    counts = (
        _with_words(docs, id_col, text_col).join(F.broadcast(ids), "id", "left")
        .select("trusted", F.explode(_features()).alias("feature"))
        .groupBy("feature").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
        .collect()  # one row per feature
    )
    all_texts, good = [1] * FEATURES, [1] * FEATURES
    for row in counts:
        all_texts[row["feature"]] += row["all"]
        good[row["feature"]] += row["trusted"]
    if sum(good) == FEATURES:
        return [0.0] * FEATURES
    scale = math.log(sum(all_texts) / sum(good))
    return [math.log(g / a) + scale for g, a in zip(good, all_texts)]


def _repeated_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside runs of eight words that occur more than once."""
    # Pairs joined to fours, and these to eights; the last seven places start no whole run.
    fours = words.withColumn("fours", _joined("pairs", 2))
    runs = fours.withColumn("runs", F.slice(_joined("fours", 4), F.lit(1), F.greatest(F.size("words") - _WINDOW + 1, F.lit(0))))
    # Most texts repeat nothing and need no sorting.
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    runs = runs.withColumn("sorted", F.when(repeats, F.sort_array(placed)))
    same = lambda run, i: (F.coalesce(F.get("sorted", i - 1)["run"] == run["run"], F.lit(False))
                           | F.coalesce(F.get("sorted", i + 1)["run"] == run["run"], F.lit(False)))
    runs = runs.withColumn("places", F.sort_array(F.transform(F.filter("sorted", same), lambda run: run["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(_WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return runs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("fours", "runs", "sorted", "places")


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure and judge every text; one row per row of ``docs``.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words``, ``base_failed`` (fewer
    than 20 words, or over 30 % repeated), ``score`` and ``kept``. Null counts as an
    empty text, which fails. Repeated rows get equal results; other columns are ignored.
    """
    weights = feature_weights(docs, trusted, id_col, text_col)
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    measured = _repeated_words(_with_words(docs, id_col, text_col).withColumn("lines", lines))
    score = F.aggregate(_features(), F.lit(0.0), lambda total, f: total + F.get(table, f)) / (2 * F.size("words"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Stored, as a filter on the result would otherwise move below and repeat all of this.
    return materialize(
        measured.select(
            F.col("id").alias(id_col),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", _SPACES, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            F.when(F.size("words") > 0, score).alias("score"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))
    )
