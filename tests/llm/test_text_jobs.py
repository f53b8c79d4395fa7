"""Text jobs against brute-force versions on small, odd tables made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabforge.llm import language, licences, minhash, mixture, personal, queries, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near and exact copies, shared passages, blanks, one very long text, nulls."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 300))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = base + base[:5] + [base[9] + "\n\t" + passage, passage + " " + base[10], passage]
    for text in base[20:30]:  # near copies
        near = text.split()
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += [None, "", " \n ", "one", "one", "a b été", " ".join(rng.choices(vocabulary, k=20_000)), "x" * 70_000]
    return [(i * 3 + 1, text, f"s{i % 4}" if i % 9 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, id string, size int").repartition(5)


def test_passages_of_earlier_documents_go(docs, rows):
    first = {}
    for i, text, _ in rows:
        own = words_of(text)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    expected = {}
    for i, text, _ in rows:
        own, gone = words_of(text), set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = {r.doc_id: tuple(r)[1:] for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == expected


def test_near_duplicate_classes(docs, rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t, _ in rows if (w := words_of(t))}
    classes = {i: i for i, _, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    found = {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()}
    assert found == classes


def linked_classes(spark, sets, buckets):
    """Classes found from shingles of equal weight in given buckets, and those that all pairs of a bucket give."""
    rarity = spark.sparkContext.broadcast(np.ones(minhash.CELLS, np.float32))
    rows = [(i, np.array(sorted(s), np.uint32).tobytes(), np.ones(len(s), np.uint16).tobytes(), float(len(s))) for i, s in sets.items()]
    vectors = spark.createDataFrame(rows, "id long, shingles binary, counts binary, weight double")
    members = spark.createDataFrame([(i, k) for k, bucket in enumerate(buckets) for i in bucket], "id long, bucket long")
    found = minhash._links(members, vectors, rarity, 0.2)
    expected = {i: i for i in sets}
    for a, b in {pair for bucket in buckets for pair in combinations(sorted(bucket), 2)}:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((expected[a], expected[b]))
            expected = {i: low if c == high else c for i, c in expected.items()}
    return {i: i for i in sets} | {r.node: r.component for r in (found.collect() if found else [])}, expected


def test_near_copy_outside_the_bucket_of_a_shared_passage(spark):
    sets = {i: {*range(45), *range(100 * i, 100 * i + 55)} for i in range(1, 13)}
    sets[13] = sets[5] - {500, 501} | {9000}
    found, expected = linked_classes(spark, sets, [range(1, 13), [5, 13]])
    assert found == expected and found[13] == 5


def test_chains_of_edited_copies_in_a_large_bucket(spark):
    sets = {
        0: set(range(100)),  # a pivot: nothing is its own
        1: {*range(72), *range(100, 106)},  # linked to it through 2
        2: {*range(84), *range(100, 104)},
        3: {*range(68), *range(100, 106), *range(200, 212)},  # linked to 1 alone
    } | {i: {*range(84, 100), *range(200, 212), *range(300, 384)} - {300 + i} for i in range(4, 12)}
    found, expected = linked_classes(spark, sets, [sets, [1, 2]])
    assert found == expected and found[3] == 0


def test_mix_takes_each_target_exactly(docs, rows):
    found = mixture.mix_sources(docs).collect()
    again = mixture.mix_sources(docs.repartition(2)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)
    source = {i: s for i, _, s in rows}
    sizes = {i: len(words_of(t)) for i, t, _ in rows}
    taken, targets = Counter(), {}
    for r in found:
        assert r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) < 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_plain_identifiers_and_disguises():
    # addresses and numbers made up for the test
    text = "a@b.c_x@y.org 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111-1111 1111 +49 (30) 123-4567"
    spans = [(s.kind, text[s.start : s.end]) for s in personal.find_plain(text)]
    assert spans == [("email", "a@b.c"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 123-4567")]
    for hidden, kind in {
        "jo.doe (at) mail [dot] example": "email",
        "jane at mail dot example dot org": "email",
        "jоhn@exаmple.com": "email",
        "plus four nine one seven two three four five six seven": "phone",
        "１２.3.4.5": "ip",
    }.items():
        text = f"Write: {hidden}, thanks"
        (found,) = personal.find_disguised(text, personal.find_plain(text))
        assert (found.kind, text[found.start : found.end]) == (kind, hidden)


def test_disguises_around_a_plain_fragment_go_in_full():
    # addresses made up for the test
    for hidden in ("jоhn@example.com", "jo\u200bhn@example.com", "john@mail.example [dot] com", "john@example.cоm"):
        text = f"Write: {hidden}, thanks"
        plain = personal.find_plain(text)
        assert len(plain) == 1
        assert personal.masked(text, plain + personal.find_disguised(text, plain)) == "Write: [email], thanks"
    text = "é jane@mail.example zero-width\u200b 1.2.3.4"
    assert personal.find_disguised(text, personal.find_plain(text)) == []


def test_masking_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org now", "k"), (2, None, "k"), (3, "", None)], "doc_id long, text string, spans string")
    assert [tuple(r) for r in personal.mask_personal_data(docs).orderBy("doc_id").collect()] == [(1, "mail [email] now", "k"), (2, None, "k"), (3, "", None)]


def test_licence_notices(spark):
    long = licences.NOTICES["MIT"][1].replace("free of charge", "without cost").upper()
    docs = spark.createDataFrame([(1, f"é {long} end"), (2, "All rights reserved. " * 3), (3, None), (4, "all rights")], "doc_id long, text string")
    found = licences.scan_licences(docs).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.licence, r.start) for r in found] == [(1, "MIT", 2), (2, "Proprietary", 0), (2, "Proprietary", 21), (2, "Proprietary", 42)]
    assert 0.9 < found[0].coverage < 1 and found[0].end == 2 + len(long) - 1


def test_related_licences_keep_their_names(spark):
    """Every wording is found under its own licence, and never under a relative's when that is the only one known."""
    wordings = [(name, text) for name, texts in licences.NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(i, f"x {text} y") for i, (_, text) in enumerate(wordings)], "doc_id long, text string").coalesce(1)
    found = [(r.doc_id, r.licence) for r in licences.scan_licences(docs).orderBy("doc_id", "start").collect()]
    assert found == [(i, name) for i, (name, _) in enumerate(wordings)]
    families = [("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0"), [n for n in licences.NOTICES if n.startswith("CC-")]]
    for family in families:
        for name in family[:6]:
            alone = licences.scan_licences(docs, {name: licences.NOTICES[name]}).collect()
            assert {wordings[r.doc_id][0] for r in alone} == {name}


def test_alignment_is_in_order():
    pairs = licences.align([1, 2, 9, 3, 4, 5], [1, 3, 2, 4, 5])
    assert pairs == sorted(pairs) and len(pairs) == 4


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train(docs.where("doc_id % 3 <> 0"))
    found = language.identify(docs.where("doc_id % 3 = 0").select("text", "lang"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.train(docs.limit(0)) is None


def test_training_moves_only_the_texts_it_uses(spark, monkeypatch):
    """Documents made up for the test, with repeated and missing ids, texts and labels."""
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 2)
    rows = [(1, "one", "en"), (1, "again", "en"), (1, "12", "en"), (2, "deux", "fr"), (2, None, "fr"), (3, "three", None), (None, "none", "en"), (None, "rien", "de")]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(tuple(r)[:3] for r in sample.collect()) == [(1, "again", "en"), (1, "one", "en"), (2, "deux", "fr")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = language.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "rangepartitioning" not in plan and "hashpartitioning(id" not in plan.split("BroadcastExchange")[0]


@pytest.mark.parametrize("job", [substrings.remove_repeated_passages, minhash.near_duplicates, mixture.mix_sources, licences.scan_licences, personal.find_personal_data])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_personal_data_report(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.personal_data(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        plain = personal.find_plain(texts[r.doc_id])
        counts = Counter(s.kind for s in plain)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in personal.KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{s.kind}:{s.start}:{s.end}" for s in plain).encode()).hexdigest()
    assert sum(r.n_ip for r in found) > 0
