"""Named queries over the ``documents``, ``pages``, ``benchmark``, ``labels`` and chat tables.

Each takes ``(spark, data_dir)``, applies one operator to the whole table and
returns one row per row of it, with digests in place of long lists.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import decode_tokens, encode_texts
from starmart.llm.chat import format_chats, read_chat
from starmart.llm.contamination import find_test_items
from starmart.llm.jaccard_join import jaccard_components
from starmart.llm.lm_scores import score_texts
from starmart.llm.mixing import mix_sources
from starmart.llm.quality import judge_quality
from starmart.llm.repeated_lines import drop_repeated_lines
from starmart.llm.secrets import PATTERN_KINDS, find_secrets
from starmart.llm.shards import assign_shards
from starmart.llm.url_filter import judge_urls, url_host
from starmart.llm.vector_codes import add_label_error, compress_vectors
from starmart.sources.tables import read_table

# Host, path and verdict of the site rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Sites for spam, gambling, adults and tracking, whose pages are all listed as blocked, whatever their domain.
UNWANTED_SITES = ("spam-farm", "cheap-pills", "casino-win", "free-bets", "adult-x", "ads-track")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates that each document belongs to."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    listed = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site rules and the list of blocked URLs."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    is_unwanted = url_host(F.col("url")).rlike(rf"(\A|\.)({'|'.join(UNWANTED_SITES)})\.")
    return judge_urls(pages, rules, pages.where(is_unwanted).select("url"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like trusted text than like the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def is_contaminated() -> Column:
    """At least a twentieth of the text's words are also in a test item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in each document."""
    found = find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines and sentences that an earlier one has."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records ``(conv_id, record)`` and digest what can be read back from the result."""
    chats = format_chats(records).withColumn("turns", read_chat(F.col("formatted")))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    in_loss = F.array_join(F.transform(F.filter("turns", lambda t: t["in_loss"]), lambda t: t["text"]), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length(in_loss).cast("long").alias("loss_chars"), F.sha2(in_loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; equal texts share a shard, row counts differ by one at most."""
    shards = assign_shards(read_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each embedding, its error and that of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    books_sha256 = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return add_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_sha256).alias("codebooks_sha256"))
