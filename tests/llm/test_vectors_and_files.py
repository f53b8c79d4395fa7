"""Embedding searches against brute force; archives and packed sequences as exact round trips."""

import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm import embeddings, neighbours, packing, warc
from tabforge.llm import vectors as vector_blocks
from tabforge.llm.graph import connected_components
from tabforge.llm.store import shared_folder


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 16))
    rows[100:150] = rows[:50] + rng.normal(size=(50, 16)) * 0.2
    rows[150:160] = rows[7]
    listed = [row.tolist() for row in rows] + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    return listed, spark.createDataFrame(list(enumerate(listed)), "vec_id long, embedding array<double>")


def cosines(listed):
    rows = np.array(listed[:300])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T
    np.fill_diagonal(close, -2)
    return close


@pytest.mark.parametrize("held", [vector_blocks.LEAST_ROWS, 20])
def test_links_are_complete(vectors, held, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", held)
    listed, table = vectors
    linked = cosines(listed) >= 0.9
    component = np.arange(len(listed))
    for _ in range(300):
        for i, j in zip(*np.nonzero(linked)):
            component[i] = min(component[i], component[j])
    counts = [*linked.sum(1).tolist(), 0, 0, 0, 0]
    expected = {i: (counts[i], int(c), i == c) for i, c in enumerate(component)}
    assert {r.vec_id: tuple(r)[1:] for r in embeddings.linked_embeddings(table).collect()} == expected


@pytest.mark.parametrize("held", [vector_blocks.LEAST_ROWS, 20])
def test_neighbours_are_mostly_the_true_ones(vectors, held, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", held)
    listed, table = vectors
    close, found = np.round(cosines(listed), 12), defaultdict(list)
    for r in neighbours.nearest_neighbours(table, every=10).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(close[r.query_id, r.vec_id])
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 300, 10))
    true = {q: np.lexsort((np.arange(300), -close[q]))[:5].tolist() for q in found}
    assert np.mean([len({*true[q]} & {*found[q]}) / 5 for q in found]) >= 0.9


def test_visitors_are_read_as_they_come():
    taken = []

    def batches():
        for place, visits, ids in [(0, False, [1, 2]), (0, False, [3]), (0, True, [4]), (0, True, [5]), (1, True, [6]), (2, False, [7])]:
            taken.append(ids)
            yield pa.RecordBatch.from_pydict({"place": [place] * len(ids), "visits": [visits] * len(ids), "id": ids})

    met = []
    for home, rows, own in vector_blocks.meetings(batches(), lambda table: table["id"].to_pylist()):
        met.append((home, rows["id"].to_pylist(), own, len(taken)))
    assert met == [([1, 2, 3], [1, 2, 3], True, 3), ([1, 2, 3], [4], False, 3), ([1, 2, 3], [5], False, 4), ([7], [7], True, 6)]


def test_queries_are_not_collected_for_a_broadcast(vectors):
    found = neighbours.nearest_neighbours(vectors[1], every=10)
    assert found.count()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.range(100, 101).selectExpr("id as a", "id as b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)}


def test_archives_round_trip(spark):
    # pages made up for the test: a repeated payload, empty ones and odd addresses
    pages = [(5, "http://a/b c\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (-3, "http://c", None), (9, "http://d", ""), (11, "http://e", "x" * 700_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_folder(spark, "test")
    found = {r.page_id: r for r in warc.read_archives(spark, warc.write_archives(table, folder), folder).collect()}
    for page_id, url, html in pages:
        held = found[page_id]
        assert (held.url, held.payload_bytes, held.payload_digest) == (url, len((html or "").encode()), warc.digest((html or "").encode()))
        assert (held.payload or b"") == (b"" if held.record_type == "revisit" else (html or "").encode())
    assert {i: r.refers_to for i, r in found.items()} == {5: 2, 2: None, -3: None, 9: -3, 11: None}


def test_damaged_archives_are_noticed():
    good = warc.record(1, "http://a", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r.headers["WARC-Type"] for r in warc.read_records(io.BytesIO(warc.gzip_member(good) * 2))] == ["response"] * 2
    for bad in (warc.gzip_member(good.replace(b"payload", b"paXload")), warc.gzip_member(good)[:-30], warc.gzip_member(good + b"!")):
        with pytest.raises(warc.Damaged):
            list(warc.read_records(io.BytesIO(bad)))


def test_packed_pieces_make_up_every_document(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "hello  world\n\n x ", "a \n\nb", "word " * 3000, *(f"text {i} " * i for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    total = sum(r.length for own in sequences.values() for r in own)
    assert total <= 1024 * len(sequences) and total > 0.97 * 1024 * len(sequences)
