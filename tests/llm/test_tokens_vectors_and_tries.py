"""Byte pairs, vector codes and turn tries against plain versions, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm import turn_tries
from starmart.llm.byte_pairs import PIECES, BytePairs, decode_tokens, edit_texts, encode_texts
from starmart.llm.turn_tries import DoubleArray, prefix_nodes
from starmart.llm.vector_codes import add_label_error, compress_vectors, nearest_entries


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def known_encoder(rank_file):
    with open(rank_file, "rb") as lines:
        ids = BytePairs(lines.read()).ids
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})


def _texts(n=60):
    # Made-up texts of signs that pieces and tokens split at in different ways.
    rng, signs = random.Random(5), ["the", "ing", " ", "  ", "\n", "'re", "'", "r", "e", "12", "é", "中文", "𝄞", "-", "=", "Ab", "́"]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [None, "", " ", "<|endoftext|>", "x" * 5000, "-" * 3000, *made]


def _ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_tokens_equal_those_of_the_known_encoder(spark, rank_file, known_encoder):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, id string, tokens string")
    rows = decode_tokens(encode_texts(docs.union(docs.limit(5)), rank_file), rank_file).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), *range(5)])
    for r in rows:
        text = texts[r.doc_id] or ""
        assert _ids(r.tokens) == known_encoder.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert decode_tokens(encode_texts(docs.limit(0), rank_file), rank_file).count() == 0


def test_edited_texts_have_the_tokens_of_a_fresh_encoding(spark, rank_file, known_encoder):
    texts, rng = _texts(200), random.Random(6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    places = []
    for i, t in enumerate(texts):
        start = rng.choice([None, rng.randrange(len(t or "") + 1)])
        end = None if start is None else start + rng.randrange(4)
        places.append((i, start, end, rng.choice([None, "", "e", " ", "'", "ing 1", "中"])))
    edits = spark.createDataFrame(places, "doc_id int, start int, end int, added string")
    encoded = docs.join(encode_texts(docs, rank_file, prefixes=True), "doc_id").join(edits, "doc_id")
    for r in edit_texts(encoded, rank_file).collect():
        old, (_, start, end, added) = texts[r.doc_id] or "", places[r.doc_id]
        expected = old + (added or "") if start is None else old[:start] + (added or "") + old[end:]
        assert r.text == expected and _ids(r.tokens) == known_encoder.encode_ordinary(expected)


def test_an_edit_leaves_tokens_elsewhere_alone(rank_file, monkeypatch):
    with open(rank_file, "rb") as lines:
        vocabulary = BytePairs(lines.read())
    text = "Many words stand here, one after another. " * 50
    prefixes, encoded = vocabulary.prefixes(text), []
    again = vocabulary.last_tokens
    monkeypatch.setattr(vocabulary, "last_tokens", lambda piece, known=(): encoded.append(piece) or again(piece, known))
    edited, changed = vocabulary.edit(text, prefixes, 1000, 1001, "x")
    assert len(encoded) <= 4 and len(changed) == len(edited)


def test_a_vocabulary_that_merging_cannot_make_is_refused():
    with pytest.raises(ValueError):
        BytePairs(b"YQ== 0\nYg== 1\nYWJh 2\n").check()


def test_nearest_entries_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    for _ in range(100):
        parts, entries = rng.integers(-6, 6, (rng.integers(1, 200), 3)), rng.integers(-6, 6, (rng.integers(1, 40), 3))
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        for start in (None, rng.integers(0, len(entries), len(parts))):
            codes, nearest = nearest_entries(parts, entries, start)
            assert (codes == distances.argmin(1)).all() and (nearest == distances.min(1)).all()


def _plain_codes(vectors, n_parts, n_entries, rounds):
    parts = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int).reshape(len(vectors), n_parts, -1)
    books = [parts[:n_entries, i].copy() for i in range(n_parts)]
    nearest = lambda i: ((parts[:, i, None] - books[i]) ** 2).sum(2)
    for _ in range(rounds):
        for i in range(n_parts):
            codes = nearest(i).argmin(1)
            for entry in set(codes):
                books[i][entry] = parts[codes == entry, i].sum(0) // (codes == entry).sum()
    return np.stack([nearest(i).argmin(1) for i in range(n_parts)], 1), sum(nearest(i).min(1) for i in range(n_parts)), np.stack(books)


def test_vector_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)] + [[0.5] * 8] * 50
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(vectors))]
    bad = [(-1, None, 1, "x"), (-2, [None] + [0.0] * 7, 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, 1, "x")]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows[::-1] + bad, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    coded, books = compress_vectors(table, n_parts=4, n_entries=10)
    codes, errors, expected_books = _plain_codes(vectors, 4, 10, 2)
    found = add_label_error(coded).orderBy("vec_id").collect()
    assert [(r.vec_id, list(r.code), r.error) for r in found] == [(i, c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert (books == expected_books).all()
    assert all(r.label_error == sum(e for e, label in zip(errors, labels) if label == r.label) for r in found)
    assert add_label_error(compress_vectors(table.limit(0))[0]).count() == 0


def test_a_trie_finds_its_children_and_no_others():
    rng = random.Random(3)
    edges = sorted({(0, rng.randrange(900)) for _ in range(400)})
    trie = DoubleArray(10)
    trie.add(*np.array(edges).T)
    children = trie.step(*np.array(edges).T)
    below = sorted({(int(rng.choice(children)), rng.randrange(900)) for _ in range(2000)})
    trie.add(*np.array(below).T)
    slots = [*trie.step(*np.array(edges).T), *trie.step(*np.array(below).T)]
    assert min(slots) > 0 and len(set(slots)) == len(slots)
    absent = np.array([(node, turn) for node in [0, *children[:20].tolist()] for turn in range(900) if (node, turn) not in {*edges, *below}])
    assert (trie.step(*absent.T) == -1).all()


def _plain_nodes(chats):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in chats:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c, length in sorted(members[path]) if length == len(path))
        rows.append((min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]),
                     len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1 << 18, 50])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turn_tries, "SHARD_TURNS", shard_turns)
    # Made-up turns: few kinds, so that conversations share prefixes; one is long and a third are equal.
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None]))
    chats = [(i * 700, [turn() for _ in range(rng.randrange(6))]) for i in range(150)]
    chats += [(i, [("user", "same"), ("assistant", "all")]) for i in range(1, 80)] + [(9_000_000, [turn() for _ in range(130)]), (-5, None)]
    table = spark.createDataFrame([(c, t, "x") for c, t in chats], "conv_id long, turns array<struct<role:string,text:string>>, path string")
    odd = table.union(table.limit(20)).union(table.limit(3).withColumn("conv_id", F.lit(None)))
    plain = _plain_nodes([(c, tuple((role or "", text or "") for role, text in turns or [])) for c, turns in chats])
    assert sorted(map(tuple, prefix_nodes(odd.repartition(7)).collect()), key=str) == plain
    assert prefix_nodes(table.limit(0)).count() == 0
