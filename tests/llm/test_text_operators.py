"""Text operators against brute-force versions and round trips, on small rows made here."""

from __future__ import annotations

import base64
import json
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import lm_scores
from starmart.llm.chat import format_chats, read_chat
from starmart.llm.contamination import find_test_items
from starmart.llm.jaccard_join import jaccard_components
from starmart.llm.jobs import url_verdicts
from starmart.llm.lm_scores import score_texts
from starmart.llm.mixing import mix_sources
from starmart.llm.quality import judge_quality
from starmart.llm.repeated_lines import drop_repeated_lines
from starmart.llm.secrets import find_secrets
from starmart.llm.shards import assign_shards
from starmart.llm.url_filter import judge_urls
from starmart.llm.words import hash_words
from starmart.sources.tables import write_table

DOCS = "doc_id long, text string, source string, id string, shingle int, size string"


def _docs(spark, texts, sources=None):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, sources[i] if sources else "a", "x", 1, "y") for i, t in enumerate(texts)], DOCS)


def _prose(seed, n, words=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def _texts():
    base = _prose(1, 60, 1000)
    copies = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 60, 4)]
    return [None, "", " \n\t", "one two", "ONE  two", " ".join(base), *copies, " ".join(base), " ".join(_prose(2, 3000)), "x" * 50_000]


OPERATORS = {
    "near duplicates": jaccard_components,
    "secrets": find_secrets,
    "mix": mix_sources,
    "quality": lambda d: judge_quality(d, d.select("doc_id").limit(0)),
    "scores": lambda d: score_texts(d, d.select("doc_id").where("doc_id = 5")),
    "test items": lambda d: find_test_items(d, d.select(F.lit(1).alias("item_id"), "text").limit(0)),
    "repeats": drop_repeated_lines,
    "shards": assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_result_each(spark, name):
    docs = _docs(spark, _texts())
    twice = docs.union(docs.where("doc_id in (0, 5)"))
    assert sorted(r.doc_id for r in OPERATORS[name](twice).collect()) == sorted([*range(len(_texts())), 0, 5])
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_words_ignore_case_and_split_at_spaces():
    words = hash_words(pa.array(["Ab\tcd", None, "", "ab CD é x"]))
    assert words.first.tolist() == [0, 2, 2, 2, 5]
    assert words.hashes[:2].tolist() == words.hashes[2:4].tolist()


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    rows = jaccard_components(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, component)]


def test_secrets_need_the_right_structure(spark):
    # Made-up credentials: a token, the same with a broken header, and a key-like DER sequence.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    octets = bytes([0x30, 0x27, 0x02, 0x01, 0x00, 0x04, 0x22, *range(34)])
    key, broken = (base64.b64encode(x).decode() for x in (octets, octets[:-3]))
    texts = [f"é {token}", f"{part(['alg'])}.{part({})}.c2ln", f"k {key}", f"k {broken}", 'API_KEY = "abcdefghijkl"', "token: short"]
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in find_secrets(_docs(spark, texts)).collect()}
    assert found[0] == [("signed_token", 2, 2 + len(token))] and found[2] == [("private_key", 2, 2 + len(key))]
    assert found[4] == [("assign", 0, 23)] and not found[1] and not found[3] and not found[5]


def test_longest_rule_then_list_decides_urls(spark):
    urls = ["https://WWW.a.com/en/x?q", "http://b.a.com/en/", "http://c.org/p.html#t", "http://c.org/q", "no url", None, "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    blocked = spark.createDataFrame([("https://www.c.org/p/",), (None,)], "url string")
    rows = judge_urls(pages, rules, blocked).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("www.a.com/en/", "allow"), ("a.com/en/", "block"), (None, "block"), *[(None, "allow")] * 4]


def test_pages_of_all_unwanted_sites_are_blocked(spark, scratch_dir):
    sites = ["spam-farm", "blog.cheap-pills", "casino-win", "www.free-bets", "adult-x", "m.ads-track", "news"]
    pages = spark.createDataFrame([(i, f"https://{site}.example.org/p{i}") for i, site in enumerate(sites)], "page_id int, url string")
    write_table(pages, f"{scratch_dir}/pages.parquet")
    rows = url_verdicts(spark, scratch_dir).orderBy("page_id").collect()
    assert [(r.listed, r.verdict) for r in rows] == [(True, "block")] * 6 + [(False, "allow")]


def test_mix_meets_targets_exactly(spark):
    sources = ["a"] * 30 + ["b"] * 5 + [None] * 5
    texts = [" ".join(_prose(i, 20 + i)) for i in range(40)]
    rows = mix_sources(_docs(spark, texts, sources)).collect()
    total = sum(r.size for r in rows)
    taken = {}
    for r in rows:
        taken.setdefault((sources[r.doc_id], r.target), []).append(r.taken)
        assert r.taken <= 3 * r.size
    assert abs(sum(t for _, t in taken) - total) < 1e-6
    assert all(sum(x) == int(t) for (_, t), x in taken.items())


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(_prose(i, 100, 30)) for i in range(20)]
    odd = " ".join(f"z{i}###" for i in range(60))
    again = " ".join([*_prose(50, 12, 10_000)] * 3)
    docs = _docs(spark, [*good, odd, again, "a b\nc\na b\n\n"])
    rows = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert all(rows[i].kept for i in range(20)) and not rows[20].kept and not rows[20].base_failed
    assert (rows[20].n_symbols, rows[21].n_repeat_words, rows[21].base_failed, rows[22].n_dup_lines) == (180, 36, True, 1)


def test_trusted_like_texts_score_lower(spark):
    kinds = [" ".join(f"{'ab'[i % 2]}{w}" for w in _prose(i, 200)) for i in range(40)]
    docs = _docs(spark, kinds)
    rows = score_texts(docs, docs.where("doc_id < 20 and doc_id % 2 = 0").select("doc_id")).where("doc_id >= 20").collect()
    assert max(r.score for r in rows if r.doc_id % 2 == 0) < min(r.score for r in rows if r.doc_id % 2)


def test_losses_come_from_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "GROUP_BYTES", 2000)
    monkeypatch.setattr(lm_scores, "RANGE_BYTES", 30)
    texts = [_prose(i, 50, 400) for i in range(40)]
    models = []
    for seen in (texts[:9], texts):
        words, pairs = Counter(w for t in seen for w in t), Counter(p for t in seen for p in zip(t, t[1:]))
        models.append((words, pairs, sum(words.values()) + len({w for t in texts for w in t})))
    docs = _docs(spark, [" ".join(t) for t in texts])
    for r in score_texts(docs, docs.where("doc_id < 9").select("doc_id")).collect():
        text = texts[r.doc_id]
        for (words, pairs, total), loss in zip(models, (r.trusted_loss, r.corpus_loss)):
            chances = [(words[text[0]] + 1) / total] + [
                (pairs[a, b] + 50 * (words[b] + 1) / total) / (words[a] + 50) for a, b in zip(text, text[1:])]
            assert loss == pytest.approx(-sum(map(math.log, chances)) / len(text))


def test_test_items_are_found_word_for_word(spark):
    item, short = _prose(7, 30, 1000), ["Short", "item"]
    texts = [" ".join(["a", *item[5:25], "b"]), " ".join(item[:12]), "x short, ITEM y", "short x item"]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None)], "item_id int, text string")
    rows = find_test_items(_docs(spark, texts), tests).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit) for r in rows] == [(22, 20), (12, 0), (4, 2), (3, 0)]
    assert tuple(rows[0].matches[0]) == ("1", 5, 1, 20)


def test_later_copies_of_a_passage_go(spark):
    passage = "This long sentence stands in several texts."
    texts = [f"First. {passage} End.", f"Other start.\n{passage.upper()}\nOther end.", f"{passage} {passage}"]
    rows = drop_repeated_lines(_docs(spark, texts), min_words=6).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and [r.n_removed for r in rows] == [0, 1, 2]
    assert rows[1].text == "Other start.\n\nOther end." and not rows[2].text.strip()
    assert texts[1][rows[1].removed[0].start : rows[1].removed[0].end] == passage.upper()


def test_passages_of_short_sentences_go(spark):
    verse = "Rain fell.\nWho came? Nobody.\nThe door stood open."
    unspaced = "昨日の夜は雨が降りました。誰も来ませんでした。"
    texts = [f"One. {verse}\nTwo.", f"Three.\n{verse} Four.", "Nobody. Who came? Rain fell.", f"甲。{unspaced}", f"乙。{unspaced}", "Ha. " * 15]
    rows = drop_repeated_lines(_docs(spark, texts), min_words=6).orderBy("doc_id").collect()
    assert [r.n_removed for r in rows] == [0, 4, 0, 0, 2, 9]
    assert rows[1].text.split() == ["Three.", "Four."] and rows[4].text == "乙。"


def test_short_phrases_that_repeat_stay(spark):
    phrase, passage = "All rights reserved by the owner.", " ".join(_prose(3, 13, 1000)) + "."
    texts = [f"One. {phrase} {passage}", f"Two. {phrase} Three.\n{passage}"]
    rows = drop_repeated_lines(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"Two. {phrase} Three.\n"]


def test_chats_of_all_layouts_read_back(spark):
    # Made-up turns that hold markup.
    hard = "\\<|turn|> <\\|end|>\n\\\\<||> </s>"
    records = [
        {"messages": [{"role": "user", "content": hard}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": hard}]},
        {"prompt": hard, "response": "r"}, {"output": "o", "instruction": "i", "input": ""}, {"unknown": 1}, None]
    rows = spark.createDataFrame([(i, json.dumps(r) if r else None) for i, r in enumerate(records)], "conv_id int, record string")
    chats = format_chats(rows).select("conv_id", read_chat(F.col("formatted")).alias("turns")).orderBy("conv_id").collect()
    turns = [[tuple(t) for t in c.turns] if c.turns is not None else None for c in chats]
    assert turns == [
        [("user", hard, False), ("assistant", "", True)], [("user", "q", False), ("assistant", hard, True)],
        [("user", hard, False), ("assistant", "r", True)], [("system", "i", False), ("user", "", False), ("assistant", "o", True)],
        None, None]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i if i > 60 else i // 3}" for i in range(103)]
    rows = assign_shards(_docs(spark, texts), shards=4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    assert all(x == list(range(len(x))) for x in slots.values())
    shards = {}
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3
