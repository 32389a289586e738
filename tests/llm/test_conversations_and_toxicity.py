"""Prefix tries, hard negatives and toxicity, against brute force and held-out examples."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.llm import hard_negatives, prefix_trie, toxicity


def _trie_by_hand(turns, forks):
    """Every node of the trie of conversations that are really put together."""
    stored = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        stored.setdefault(conv, []).append((role or "", text or ""))
    whole = {c: stored.get(forks[c][0], [])[:forks[c][1]] + own[forks[c][1]:] if c in forks else own for c, own in stored.items()}
    members = {}
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        children = below.get(node, [])
        leaves = sum(n for n, _ in children) or 1
        saved = sum(s for _, s in children) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        below.setdefault(node[:-1] if node else None, []).append((leaves, saved))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_equals_the_one_of_rebuilt_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    choose = random.Random(block)
    turns = [(c, choose.choice([None, *range(12)]), choose.choice(["user", "assistant", None]), choose.choice(["hi", "é", None, "", "go on"]))
             for c in range(60) for _ in range(choose.choice([1, 2, 4, 9]))]
    # Each conversation repeats the one before it and adds a turn, so branches hang on branches many times over.
    turns += [(c, t, "user", str(t)) for c in range(100, 130) for t in range(c - 99)]
    turns += [(200, t, "user", str(t % 7)) for t in range(300)] + turns[:5]
    forks = {c: (c - c % 4, choose.randrange(5)) for c in range(0, 60)} | {58: (999, 50), 59: (0, 50)}
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, depth string")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv_id long, base_id long, n_head int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _trie_by_hand(turns, forks)


def test_trie_of_nothing_is_empty(spark):
    turns = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    forks = spark.createDataFrame([], "conv_id long, base_id long, n_head int")
    assert prefix_trie.prefix_trie(turns, forks).count() == 0


def _negatives_by_hand(rows, k, lowest, highest):
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and -lowest * score <= -100 * s[0] <= -highest * score][:k]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize(("labels", "part_rows"), [(2, 40), (30, 32_768)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, labels, part_rows):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(hard_negatives, "RUN_ROWS", 8)
    random_rows = np.random.default_rng(labels)
    centres = random_rows.integers(-40, 40, (6, 5))
    # Among the rows are many copies, some zero vectors, and far longer ones.
    vectors = [(centres[i % 6] + random_rows.integers(-9, 9, 5) * (i % 3 > 0)).tolist() if i % 50 else [0] * 5 for i in range(500)]
    rows = [(i, int(random_rows.integers(labels)), [x * (1000 if i % 90 == 1 else 1) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None, [1] * 5), (1010, 1, None), (None, 1, [1] * 5), rows[10]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, vector array<long>, score int")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, 4, 60, 100).collect()]
    expected = _negatives_by_hand(rows, 4, 60, 100)
    assert len(expected) > 300 and len(found) == len(expected) and set(found) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_every_score():
    rows = np.random.default_rng(1).integers(-50, 50, (300, 6)).astype(float)
    references = hard_negatives.reference_directions(rows, 4)
    norms = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows / norms[:, None] @ references.T, -1, 1))
    low, high = hard_negatives.score_bounds(angles, norms, angles, angles, norms, norms)
    assert ((low <= rows @ rows.T) & (rows @ rows.T <= high)).all() and (high - low < 2 * np.outer(norms, norms)).mean() > 0.9


def _prose(choose, toxic, words):
    # Made up for the test: harmless filler, with a few invented insults in toxic texts.
    return " ".join(choose.choice(["grubkopf", "mudwit", "Slugface"]) if toxic and choose.random() < 0.04 else choose.choice("abcdefgh") + choose.choice(["ling", "tor", "ane"]) for _ in range(words))


def test_toxic_documents_are_found_without_harmless_labels(spark):
    choose = random.Random(4)
    toxic = [i % 5 == 0 for i in range(900)]
    docs = [(i, _prose(choose, t, choose.randint(60, 400)), 0.5) for i, t in enumerate(toxic)]
    labels = [(i, 1, "x") for i in range(0, 600, 10)] + [(9999, None, "x"), (None, 1, "x")]
    table = spark.createDataFrame([*docs, (None, None, 0.5), docs[0]], "doc_id long, text string, score double")
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    weights = toxicity.learn_toxicity(labelled, table.where("doc_id < 600 or doc_id is null"), 0.11)
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(table, weights).collect()}
    assert len(rows) == 901 and rows[None]["predicted"] == 0
    caught = [rows[i]["predicted"] == t for i, t in enumerate(toxic) if i >= 600]
    assert np.mean(caught) > 0.95
    unknown = toxicity.learn_toxicity(labelled.where("toxic = 0"), table)
    assert toxicity.score_toxicity(table, unknown).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.score_toxicity(table.limit(0), weights).count() == 0


def test_long_texts_are_weighed_whole(monkeypatch):
    choose = random.Random(5)
    weights = toxicity.fit([_prose(choose, True, 200) for _ in range(50)], [_prose(choose, False, 200) for _ in range(200)], 0.05)
    text = _prose(choose, False, 3000) + " " + _prose(choose, True, 3000)
    whole = toxicity.predict(weights, [text, "", text[:9]])
    monkeypatch.setattr(toxicity, "LONGEST_PIECE", 500)
    assert np.allclose(toxicity.predict(weights, [text, "", text[:9]]), whole)
