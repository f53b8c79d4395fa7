"""Whole-document packing, Merkle manifests and rearranged texts against plain versions on tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import bestfit, merkle, middles, places

TEXTS = [None, "", "a", "é", "\n\n", "héllo  World,\nit's 5 o'clock <tag>", "x<P>y", "<S>", "<M", "日本 text 🙂 end", "y" * 70_000, "A1 b2 " * 40_000, "a|b | c", "İ ́e"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = TEXTS * 3 + ["\n".join("".join(rng.choices("ab é,1", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    rows = [(i * 7 - 50, rng.choice(["web", "web", "web", "été", "books", None]), rng.choice(["en", None]), i, text) for i, text in enumerate(texts)]
    return rows + [(10**12, "alone", "en", 1, "only\none")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    wide = [(*r, "clash", 5) for r in rows]
    return spark.createDataFrame(wide, "doc_id long, source string, lang string, n_chars int, text string, id string, place int").repartition(5)


def rearranged(doc_id, text):
    """A plain version that lists all tokens."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((one % (len(tokens) + 1), other % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(docs, rows):
    found = middles.fill_in_middle(docs).withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect()
    texts = {r[0]: r[4] for r in rows}
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == rearranged(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_rank_index_is_exact():
    rng = np.random.default_rng(2)
    for steps in (rng.integers(1, 12, 50_000), np.append(rng.integers(1, 3, 900), [10**9, 1, 1, 10**6]), np.ones(1, int)):
        offsets = np.append(0, np.cumsum(steps))
        index = middles.RankIndex.fit(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert len(index.starts) < max(5, len(offsets) / 100)


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings up to it."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            proofs[i].append((level[run:place], level[place + 1 : run + 3]))
            at[i] = place // 3
        level = [sha(level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], proofs


def plain_leaf(row):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


@pytest.mark.parametrize("height", [2, 7])
def test_manifest_and_versions(docs, rows, height):
    """Also with blocks of nine leaves, so that several levels of blocks are needed."""
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in sources[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = {}
    for s, beyond in zip(order, above):
        for row, own in zip(sources[s], trees[s][1]):
            changed = row[0] % 2 == 0 and row[4] is not None
            top = plain_leaf((*row[:4], row[4].replace("\n", "")) if changed else row)
            for before, after in own + beyond:
                top = sha([*before, top, *after])
            expected[row[0]] = plain_leaf(row), trees[s][0], root, "".join("".join(b + a) for b, a in own + beyond), top
    found = merkle.check_documents(docs, {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}, height=height)
    found = {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.siblings), r.folded_root) for r in found.collect()}
    assert found == expected
    assert 0 < sum(r[4] != root for r in found.values()) < len(found)


def test_places_in_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(places, "RANGE_ROWS", 40)
    held = [(None if i % 3 else f"g{i % 7}", i % 90, i) for i in range(1000)]
    found = places.with_places(spark.createDataFrame(held, "g string, k int, i int").repartition(4), ["g"], ["k", "i"]).collect()
    groups = defaultdict(list)
    for g, k, i in sorted(held, key=lambda r: r[1:]):
        groups[g].append(i)
    assert {(r.i, r.place, r.group_size) for r in found} == {(i, n, len(own)) for own in groups.values() for n, i in enumerate(own)}


def fewest_by_trying_all(sizes, window):
    """The least number of sequences, by placing each piece in every sequence in turn."""

    def place(k, rooms):
        if k == len(sizes):
            return len(rooms)
        return min([place(k + 1, rooms[:i] + [r - sizes[k]] + rooms[i + 1 :]) for i, r in enumerate(rooms) if r >= sizes[k]] + [place(k + 1, [*rooms, window - sizes[k]])])

    return place(0, [])


def test_plans_are_complete_and_short():
    rng, shorter = np.random.default_rng(4), 0
    for lows, n, window in [((1, 30), 7, 40), ((8, 22), 8, 40), ((10, 14), 8, 40)] * 30:
        sizes = rng.integers(*lows, n)
        counts = np.bincount(sizes, minlength=window + 1)
        plan = bestfit.plan_sequences(counts)
        assert sorted(x for held, times in plan for length, each in held for x in [length] * each * times) == sorted(sizes)
        assert all(sum(length * each for length, each in held) <= window for held, _ in plan)
        assert sum(times for _, times in plan) == fewest_by_trying_all(sorted(sizes.tolist(), reverse=True), window)
        shorter += sum(times for _, times in plan) < sum(times for _, times in bestfit.best_fit(counts))
    assert shorter  # best fit alone doesn't always get there


def test_whole_documents_in_few_sequences(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in bestfit.pack_whole_documents(docs, path, window=512).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, *_, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, 512 * k, min(512, len(ids) - 512 * k)) for k in range(-(-len(ids) // 512))]
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert own[-1].offset + own[-1].length <= 512
    total = sum(r.length for own in sequences.values() for r in own)
    assert len(sequences) == -(-total // 512)


def test_empty_tables_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    jobs = [middles.fill_in_middle, lambda d: merkle.check_documents(d, {}), lambda d: bestfit.pack_whole_documents(d, path)]
    empty = spark.createDataFrame([], schema)
    same = spark.createDataFrame([(1, None, None, 3, "a b")] * 3 + [(None, None, None, None, None)] * 2, schema)
    for job in jobs:
        assert job(empty).count() == 0
        assert sorted(str(r.doc_id) for r in job(same).collect()) == ["1", "1", "1", "None", "None"]
