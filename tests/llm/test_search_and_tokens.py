"""Search, archives, extraction, packing and tokens, against brute force and the tokenizer libraries."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbflow.llm import main_text, nearest, packing, piece_tokens, warc
from curbflow.llm.byte_tokens import encode, load_encoding
from curbflow.llm.common import tokenizer_file

# Made up for the tests: odd white space, scripts, symbols and special tokens as ordinary text.
ODD_TEXTS = ["", " ", "a  b", " a ", "\n\n x\t y", " " * 37 + "x", " " * 40, "▁▁a", "日本語のテキスト。" * 9, "🤖 \x00 a", "a" * 50, "<s> <0x0A>", "a <|endoftext|> b"]


def _random_texts(count: int) -> list[str]:
    choose = random.Random(2)
    return ODD_TEXTS + ["".join(choose.choice("theinrostad   ▁=\n日é1") for _ in range(choose.randrange(150))) for _ in range(count)]


def test_piece_ids_and_texts_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    own, library, texts = piece_tokens.PieceTokens(path), SentencePieceProcessor(model_file=path), _random_texts(1500)
    ids = own.encode(texts)
    assert ids == library.encode(texts, num_threads=1)
    assert [own.decode(i) for i in ids] == [library.decode(i) for i in ids]
    assert own.decode([own.first_byte + 0xFF]) == "�"


def test_byte_ids_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    texts, encoding = _random_texts(500), load_encoding(path)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encode(encoding, t), "<u4").tolist() for t in texts] == expected


def test_digests_of_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "of the"), (2, "of the"), (None, "")], "doc_id long, text string")
    rows = piece_tokens.round_trip_digests(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted((r["n_tokens"], r["ids_sha256"] == nothing, r["decoded_sha256"] == nothing) for r in rows) == [(0, True, True)] * 2 + [(2, False, False)] * 2
    assert rows[1]["decoded_sha256"] == hashlib.sha256(b"of the").hexdigest()


@pytest.mark.parametrize("capacity", [7, 100])
def test_sequences_are_filled_without_overlap(spark, capacity):
    choose = random.Random(capacity)
    lengths = [choose.randint(1, capacity) for _ in range(400)] + [capacity // 3] * 300
    rows = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length int"), capacity).toPandas()
    assert sorted(rows["length"]) == sorted(lengths)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= capacity
    assert rows["sequence_id"].nunique() <= -(-sum(lengths) // capacity) * 1.1 + 1


@pytest.mark.parametrize(("shortest", "longest", "best"), [(257, 292, 858), (130, 146, 415)])
def test_nearly_equal_lengths_fill_their_sequences(spark, shortest, longest, best):
    choose = random.Random(1)
    lengths = [(choose.randint(shortest, longest),) for _ in range(6000)]
    rows = packing.pack(spark.createDataFrame(lengths, "length int"), 2048)
    sizes = rows.groupBy("sequence_id").agg(F.sum("length").alias("filled")).toPandas()["filled"]
    assert sizes.max() <= 2048 and len(sizes) <= best * 1.005


def test_documents_get_the_smallest_gap_that_holds_them(spark):
    choose = random.Random(8)
    gaps = [choose.randint(1, 40) for _ in range(200)]
    lengths = [choose.randint(1, 40) for _ in range(150)] + [20] * 80
    found = packing.match_successor_gaps(spark.createDataFrame(list(enumerate(lengths)), "row long, length int"),
                                         spark.createDataFrame(list(enumerate(gaps)), "sequence_id long, gap long"), longest=40).toPandas()
    free, expected = sorted(gaps), []
    for length in sorted(lengths, reverse=True):
        successor = next((gap for gap in free if gap >= length), None)
        expected.append((length, successor or 0))
        if successor:
            free.remove(successor)
    taken = found["sequence_id"].dropna()
    assert taken.is_unique
    assert sorted((n, 0 if s != s else gaps[int(s)]) for n, s in zip(found["length"], found["sequence_id"], strict=True)) == sorted(expected)


def test_lengths_out_of_range_are_refused(spark):
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            packing.pack(spark.createDataFrame([(length,), (3,)], "length int"), 8)


def test_packed_pieces_cover_their_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, "word " * 30), (2, "word " * 30), (3, "a b c"), (4, "")], "doc_id long, text string")
    rows = packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=16).toPandas()
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {1: 1, 2: 2 * 32, 3: 4, 4: 1}
    assert rows[rows.piece > 0]["length"].eq(16).all()
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= 16
    assert packing.packed_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    random_numbers = np.random.default_rng(4)
    points = {i: random_numbers.integers(-9, 9, 5) for i in range(600)} | {i: np.full(5, 3) for i in range(600, 900)}
    rows = [(i, p.tolist()) for i, p in points.items()] + [(5, points[5].tolist()), (None, [1] * 5), (1000, [])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=7).toPandas()
    ids, matrix = np.array(list(points)), np.stack(list(points.values()))
    for query, part in found.groupby("query_id"):
        scores = matrix @ points[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        assert part.sort_values("rank")[["vec_id", "score"]].to_numpy().tolist() == [[ids[i], scores[i]] for i in order]
    assert found["query_id"].nunique() == 45


def test_unusable_vectors_are_null(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)]
    assert [r[0] for r in spark.createDataFrame(rows, "e array<float>").select(nearest.scaled("e")).collect()] == [[32, -1], None, None, None, None]


def test_archives_return_what_was_written(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/", long), (2, "http://b/ c", long), (3, None, "x"), (4, "u", "x"), (5, "u", None), (6, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb"), (2, "http://b/ c", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    records = warc.read_records(spark, str(tmp_path / "archives"))
    assert records.count() == 3 * len(pages)
    captures = [r.asDict(True) for r in warc.assemble_captures(records).collect()]
    stored = sorted((c["metadata"]["payload"].decode().strip(), c["response"]["record_type"], c["response"]["payload_bytes"]) for c in captures)
    size = lambda h: len((h or "").encode())
    assert stored == sorted((f"page-id: {i}", kind, size(h)) for (i, _, h), kind in zip(pages, ["revisit"] + ["response"] * 5 + ["revisit"], strict=True))
    assert all(c["request"]["payload"].startswith(b"GET ") for c in captures)
    assert {bytes(c["response"]["payload"]) for c in captures if c["response"]["record_type"] == "response"} == {(h or "").encode() for _, _, h in pages}


def _record(number: int, payload: bytes, version: str = "1.0", length: int | None = None) -> bytes:
    head = f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: <r:{number}>\r\nWARC-Target-URI: http://a.example/WARC/{number}\r\n"
    return f"{head}Content-Length: {len(payload) if length is None else length}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_archives_of_any_version_and_with_damage(spark, tmp_path):
    payloads = [b"one", b"", b"quotes WARC/1.0\r\n and " + _record(9, b"inner"), b"\xff\x00", b"five"]
    (tmp_path / "old").mkdir()
    for name, version in (("a", "1.0"), ("b", "1.1")):
        (tmp_path / "old" / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(_record(i, p, version)) for i, p in enumerate(payloads)))
    records = warc.read_records(spark, str(tmp_path / "old")).collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in records) == sorted((f"<r:{i}>", p) for i, p in enumerate(payloads) for _ in range(2))

    (tmp_path / "bad").mkdir()
    wrong = {1: 2, 3: 10**6, 5: 10**12}  # too short, too long, beyond any row
    archive = b"".join(_record(i, b"payload", length=wrong.get(i)) for i in range(7)) + b"WARC/1.0\r\nWARC-Type: cut off"
    (tmp_path / "bad" / "a.warc.gz").write_bytes(gzip.compress(archive))
    records = warc.read_records(spark, str(tmp_path / "bad")).collect()
    assert [r["record_id"] for r in records if r["record_type"] == "resource"] == ["<r:0>", "<r:2>", "<r:4>", "<r:6>"]
    assert [r["record_type"] for r in records].count("damaged") == 4 and all(r["payload_bytes"] > 0 for r in records)


def test_revisits_tell_digests_in_either_notation():
    digest = hashlib.sha1(b"x").digest()
    assert warc._hexadecimal("sha1:" + base64.b32encode(digest).decode()) == warc._hexadecimal("sha1:" + digest.hex()) == digest.hex()


def test_main_text_of_unseen_layouts(spark):
    # Made up: a page in a layout that has comments, a form, a notice and a sidebar.
    words = "and the of it was with for that this on"
    page = f"""<html><head><title>T</title></head><body><header class="top"><a href="/">Home</a></header>
      <div class="cookie-notice">We use cookies.</div><div class="article-body"><h1>A &amp; B</h1><p>{words * 6}, one.<p>{words * 5}&nbsp; two.
      <div class="ad">Buy now</div><script>var x = "<p>no</p>";</script></div>
      <aside class="sidebar"><ul><li><a href="#">More</a></li><li><a href="#">News</a></li></ul></aside>
      <section id="comments"><div class="comment"><p>{words}, I think.</p></div></section><footer>(c) 2024</footer>"""
    rows = [(i, "u", page) for i in range(3)] + [(4, None, None), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in main_text.main_texts(pages, main_text.learn_elements(pages)).collect()}
    assert texts[0] == f"A & B\n\n{words * 6}, one.\n\n{words * 5} two."
    assert texts[4] == texts[5] == ""


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><link rel=a href=b><body><p>Some text.",
    "<head><title>T</title><style>p {}</style><p>Some text.",
    "<html><head><title>T</title></head><body><svg width='1'/><iframe src='a' /><p>Some text.",
    "<title>T</title><svg/><p>Some text.</p><svg><text>no</text></svg>",
])
def test_pages_without_some_end_tags_keep_their_text(page):
    assert [text for node in main_text.read_page(page) for _, text, _ in node.texts] == ["Some text."]


def test_nothing_is_kept_below_a_part_left_out():
    nodes = [main_text.Node("div", parent, 0, 0, []) for parent in (-1, 0, 1, 2, 0)]
    assert main_text.kept_elements(nodes, [-3, 5, -5, 2, -1]) == [False, True, False, False, False]


def test_short_and_unwrapped_pages_keep_their_text(spark):
    paragraph = "The cat sat on the mat, and then it went out for the rest of the day."
    pages = ["<body>" + f"<p>{paragraph}</p>" * n for n in (1, 3, 10)] + [f"<html><body><h1>News</h1><p>{paragraph}</p></body></html>", paragraph, "<nav><a href='/'>Home</a></nav>"]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)] + [(i, "u", f"<p>{paragraph * 1000}") for i in range(10, 30)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(table, main_text.learn_elements(table)).collect()}
    assert [found[i] for i in range(6)] == ["\n\n".join([paragraph] * n) for n in (1, 3, 10)] + [f"News\n\n{paragraph}", paragraph, ""]
