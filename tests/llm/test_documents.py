"""Privacy, fingerprints, near duplicates, languages and quality of documents."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from curbflow.llm import fingerprints, language, pseudonyms, quality, similarity_join
from curbflow.llm.pseudonyms import Feistel, pseudonymise
from curbflow.llm.shingles import shingle_sets
from curbflow.operators.graph import connected_components

ODD_DOCUMENTS = [(1, None), (2, ""), (2, ""), (3, " \n "), (None, "one two"), (4, "x")]


@pytest.fixture(scope="module")
def documents(sf0001):
    return pd.read_parquet(f"{sf0001}/documents.parquet")


def test_feistel_permutes_each_format():
    feistel, bounds = Feistel(b"key"), [10, 3, 5]
    values = [[a, b, c] for a in range(10) for b in range(3) for c in range(5)]
    assert sorted(feistel.permute(v, bounds, "x") for v in values) == values


def test_pseudonyms_keep_format_and_validity():
    feistel = Feistel(b"key")
    # Made up: numbers, addresses and secrets that belong to nobody.
    text = ("card 4111 1111 1111 1111, born 1987-02-28, DE89 3704 0044 0532 0130 00, +1 (375) 555-4393, 078-05-1120, host 10.1.2.3,"
            " ab.12@mail.example.com, password=e3b3ed3cc854, version 3.0.1, 2024-02-30, 4111111111111112")
    changed, count = pseudonymise(text, feistel)
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", t))
    assert count == 8 and changed.endswith("version 3.0.1, 2024-02-30, 4111111111111112")
    assert shape(changed).split(", host")[0] == shape(text).split(", host")[0]
    assert not set(re.findall(r"\d{3,}", text)[:-3]) & set(re.findall(r"\d{3,}", changed)[:-3]) - {"375"}
    card = re.search(r"card ([\d ]+)", changed)[1].replace(" ", "")
    assert pseudonyms._luhn_digit(card[:-1]) == card[-1]
    assert pseudonymise("see 4111-1111-1111-1111", feistel)[0].replace("-", "").endswith(card)
    assert pseudonymise(text, Feistel(b"other"))[0] != changed


@pytest.mark.parametrize(("text", "kept"), [
    # Made up: numbers and dates that belong to nobody.
    ("4111 1111 1111 1111 12/27", " 12/27"), ("4111 1111 1111 1111 123", " 123"), ("4111-1111-1111-1111-123", "-123"), ("no 12 4111 1111 1111 1111", "no 12 "),
    ("BE68 5390 0754 7034 KBC", " KBC"), ("BE68539007547034 BANK", " BANK"),
    ("030 1234567", "0"), ("0171 2345678", "0"), ("(030) 123 45 67", "(0"), ("01712345678", "0"), ("06 12 34 56 78", "0"), ("06.12.34.56.78", "0"),
    ("+33 6 12 34 56 78", "+33 "), ("+44 20 7946 0958", "+44 "), ("12/25/1987", ""), ("02-28-1987", ""),
])
def test_values_are_found_in_all_common_forms(text, kept):
    changed, count = pseudonymise(text, Feistel(b"key"))
    shape = lambda t: re.sub(r"\d", "9", t)
    assert count == 1 and shape(changed) == shape(text)
    assert changed.replace(kept, "", 1) != text.replace(kept, "", 1) and kept in changed


@pytest.mark.parametrize(("text", "form"), [
    # Made up: dates, addresses and names that belong to nobody.
    ("born 3/4/1987.", r"born \d\d?/\d\d?/\d{4}\."), ("am 1.2.1987", r"am \d\d?\.\d\d?\.\d{4}"), ("on 4 March 1987", r"on \d\d? [A-Z][a-z]+ \d{4}"),
    ("March 4th, 1987", r"[A-Z][a-z]+ \d\d?th, \d{4}"), ("am 4. März 1987", r"am \d\d?\. \w+ \d{4}"), ("le 1er mars 1987", r"le \d\d?er [a-zéû]+ \d{4}"),
    ("4 de marzo de 1987", r"\d\d? de [a-z]+ de \d{4}"), ("from 2001:db8::ff00:42:8329 on", r"from 2001:[0-9a-f:]+ on"),
    ("иван@example.com", r"[а-яѐ-ӿ]{4}@example\.com"), ("post.amt@müller.example", r"[a-z]{4}\.[a-z]{3}@müller\.example"),
])
def test_personal_values_change_within_their_form(text, form):
    changed, count = pseudonymise(text, Feistel(b"key"))
    assert count == 1 and changed != text and re.fullmatch(form, changed)


def test_one_day_and_one_address_keep_one_pseudonym_however_written():
    feistel = Feistel(b"key")
    days = [pseudonymise(t, feistel)[0] for t in ("1987-03-04", "04.03.1987", "4/3/1987")]
    assert len({tuple(sorted(int(n) for n in re.findall(r"\d+", d))) for d in days}) == 1
    assert pseudonymise("2001:0db8:0:0:0:0:0:1", feistel) == pseudonymise("2001:db8::1", feistel)


def test_month_first_dates_stay_apart_from_others():
    changed = [pseudonymise(f"01/{day}/1987", Feistel(b"key"))[0] for day in range(13, 32)]
    assert len(set(changed)) == 19 and all(int(t[:2]) <= 12 < int(t[3:5]) for t in changed)


@pytest.mark.parametrize("text", ["0.12345678", "05.32.2024", "13/13/2024", "00 12 34 56 78", "page 01 of 12", "2024-01", "31 February 2024", "May 2024", "at 12:30:45", "a::b"])
def test_other_numbers_stay(text):
    assert pseudonymise(text, Feistel(b"key")) == (text, 0)


def test_pseudonymised_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in ODD_DOCUMENTS], "doc_id long, text string, n_replaced int")
    rows = pseudonyms.pseudonymised(docs, b"key").collect()
    assert [(r["doc_id"], r["text"], r["n_replaced"]) for r in rows] == [(i, t, 0) for i, t in ODD_DOCUMENTS]


def test_fingerprints_follow_edits(documents):
    texts = [t for t in documents["text"].dropna() if len(t) > 500][:60]
    own = fingerprints.fingerprints(texts)
    moved = fingerprints.fingerprints([t[:100] + "zq" + t[100:] for t in texts])
    assert np.median(fingerprints.likeness(own, moved)) > 0.6 > 0.4 > np.median(fingerprints.likeness(own, np.roll(own, 1, 0)))
    assert (fingerprints._digits(pa.array(fingerprints._packed(own))) == own).all()


def test_fingerprints_follow_a_sentence_put_first(documents):
    texts = ["".join(documents["text"].dropna().iloc[i:i + 12])[:20_000] for i in range(0, 120, 12)]
    own = fingerprints.fingerprints(texts)
    moved = fingerprints.fingerprints(["This sentence was put before all the others. " + t for t in texts])
    assert fingerprints.likeness(own, moved).min() > 0.8 > 0.4 > np.median(fingerprints.likeness(own, np.roll(own, 1, 0)))
    assert (fingerprints.fingerprints(texts[3:4]) == own[3]).all()


def test_each_document_meets_the_next(spark, monkeypatch):
    rows = [(i, f"{i} " * (7 * i % 90)) for i in range(40)] + [(5, "again"), (None, None)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    ordered = sorted(((i if i is not None else -1, t or "") for i, t in rows))
    sha = fingerprints.hashlib.sha256
    expected = sorted(sha(fingerprints.edited(a, b).encode()).hexdigest() for (_, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1], strict=True))
    assert sorted(found["edited_sha256"]) == expected
    assert (found["class_id"].isna() == found["doc_id"].isna()).all() and (found["class_id"].dropna() <= found["doc_id"].dropna()).all()


@pytest.mark.parametrize("block_rows", [200, 3])
def test_bands_and_verification_find_planted_copies(spark, documents, monkeypatch, block_rows):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", block_rows)
    texts = [t for t in documents["text"].dropna().drop_duplicates() if len(t) > 300]
    others = [" ".join(random.Random(i).sample(texts[i % 50].split(), 40)) for i in range(300)]
    # Each of the first texts gets an exact copy, one with a phrase put in, and one with a few words left out.
    rows = list(enumerate(texts[:40] + others))
    for i, text in enumerate(texts[:40]):
        words = text.split()
        rows += [(1000 + i, text), (2000 + i, "Put first. " + text), (3000 + i, " ".join(words[:20] + words[22:]))]
    rows += [(5000, None), (5001, ""), (None, texts[0])]
    found = {r["doc_id"]: r["class_id"] for r in fingerprints.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(1000 + i in found for i in range(40)) and found[5001] == 5000
    classes = found | {i: found.get(i, i) for i, _ in rows if i is not None}
    own = fingerprints.fingerprints([t or "" for _, t in rows])
    near = [(a, b) for b in range(340, 460) for a in [(rows[b][0] or 0) % 1000] if fingerprints.likeness(own[a], own[b]) >= fingerprints.NEAR]
    assert np.mean([classes[rows[a][0]] == classes[rows[b][0]] for a, b in near]) > 0.9 and len(near) > 60
    assert np.mean([i in found for i in range(40, 340)]) < 0.02


def test_walks_equal_plain_ones():
    text, step_of = "A small text, walked by hand." * 3, fingerprints._COINS
    symbols = [1 + ord(c) % 1023 for c in text] + [0]
    at, copies = 0, []
    for step in range(fingerprints.STEPS):
        copies.append(symbols[at])
        at = min(at + int(step_of[step][symbols[at]]), len(text))
    digits = [int(fingerprints._DIGITS[d, copies[p]]) if copies[p] else 0 for d, p in enumerate(fingerprints._POSITIONS)]
    assert fingerprints.BLOCK > len(text) and fingerprints.fingerprints([text])[0].tolist() == digits


def test_components_are_named_by_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (35, 40), (7, 7), (50, 51), (51, 50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys((30, 35, 40), 30) | dict.fromkeys((50, 51), 50)


def _joined_by_hand(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    return sorted((i, len(s), min(rows[k][0] for k, r in enumerate(root) if r == own)) for (i, _), s, own in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize("long_list", [48, 3])
def test_similarity_join_equals_brute_force(spark, documents, monkeypatch, long_list):
    monkeypatch.setattr(similarity_join, "LONG_LIST", long_list)
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    base = documents["text"].dropna().iloc[0].split()[:120]
    edited = [(1000 + i, " ".join(base[:i] + ["new"] * (i % 4) + base[i + i % 4:])) for i in range(0, 100, 3)]
    rows = list(documents[["doc_id", "text"]].itertuples(index=False, name=None)) + edited + [(2000, None), (2001, ""), (2002, "A b"), (2003, "a  B"), (2003, "a  B")]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(map(tuple, found)) == _joined_by_hand(rows, 4, 85)


def test_copies_of_a_wanted_document_give_one_set(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "FILTER_BITS", 64)
    docs = spark.createDataFrame([(i, "the same few words in each of them") for i in range(500)], "doc_id long, text string").repartition(5)
    assert similarity_join._whole_sets(docs, docs.where("doc_id < 200"), 4).count() == 1


def test_similarity_join_of_nothing(spark):
    assert similarity_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    found = language.document_languages(docs, docs.where("doc_id % 2 = 0")).where("doc_id % 2 = 1").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97 and found["score"].between(0, 1).all()
    odd = language.document_languages(spark.createDataFrame(ODD_DOCUMENTS, "doc_id long, text string"), docs).collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True] * 4 + [False] * 2


def test_quality_of_held_out_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    weights = quality.learn_quality(labels.where("doc_id % 2 = 0"), docs)
    found = quality.score_quality(docs.join(labels, "doc_id").where("doc_id % 2 = 1"), weights).toPandas()
    assert (found["quality"] == found["predicted"]).mean() > 0.95
    odd = quality.score_quality(spark.createDataFrame(ODD_DOCUMENTS, "doc_id long, text string"), weights).collect()
    assert len(odd) == 6 and all(0 <= r["score"] <= 1 for r in odd)


def test_long_texts_just_above_and_below_the_limit(spark):
    # 85 percent of 100,000 shingles are common to two sets if the last words of 8,108 or fewer differ.
    words = [f"w{i}" for i in range(100_003)]
    change = lambda n, mark: words[:100_003 - n] + [f"{mark}{i}" for i in range(n)]
    rows = [(i, " ".join(w)) for i, w in enumerate([words, change(8105, "a"), change(8112, "b")])]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in similarity_join.similar_documents(found, 4, 85).collect()) == [(0, 100_000, 0), (1, 100_000, 0), (2, 100_000, 2)]


def test_quality_learns_from_long_texts_and_needs_both_labels(spark):
    good, bad = "The cat sat on the mat. ", "$$$ &&& %%% ### "
    docs = spark.createDataFrame([(i, (bad if i % 2 else good) * 3000) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 - doc_id % 2 as quality")
    found = quality.score_quality(docs, quality.learn_quality(labels, docs)).collect()
    assert all(r["predicted"] == 1 - r["doc_id"] % 2 for r in found)
    with pytest.raises(ValueError, match="labelled"):
        quality.learn_quality(labels.where("quality = 1"), docs)


def test_quality_of_long_texts_does_not_depend_on_blocks(monkeypatch, documents):
    texts = [" ".join(documents["text"].dropna()[:40]), "", "short"]
    weights = quality.fit(["good words in a row", "### $$$"], [1, 0])
    whole = quality.predict(weights, texts)
    monkeypatch.setattr(quality, "BLOCK_CELLS", 3)
    assert (quality.predict(weights, texts) == whole).all()


def test_shingle_counters_reach_the_driver_as_one_byte_each(spark):
    docs = spark.createDataFrame([(i, "the common words of all" + f" and word {i}" * (i % 2)) for i in range(300)], "doc_id long, text string")
    counts = similarity_join.shingle_counts(docs, 4)
    assert counts.nbytes == similarity_join.COUNTERS
    common = similarity_join._counter(shingle_sets(["the common words of"], 4)[0])[0]
    rare = similarity_join._counter(shingle_sets(["of all and word"], 4)[0])[0]
    assert counts[common] > counts[rare] > 0
