"""Pipeline stages on rows with missing and repeated ids, made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    near = texts[3].replace(texts[3].split()[30], "changed", 1)
    return rows + [rows[5], (None, "no id here at all", "en", "s0", 17), (None, "nor here", None, None, 8), (20, texts[2], "en", "s1", 1), (21, near, "en", "s1", 1)]


def run(spark, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter(map(tuple, found.collect()))


def test_one_of_each_class_stays(spark, rows):
    assert run(spark, pipeline.drop_near_duplicates, rows) == Counter(set(rows) - set(rows[-2:]))


def test_mixing_neither_loses_nor_multiplies(spark, rows):
    found = run(spark, pipeline.mix_sources, rows)
    sizes = {r[:2]: len(r[1].split()) for r in rows}
    total = sum(len(r[1].split()) for r in rows)
    read = sum(len(text.split()) * n for (_, text, *_), n in found.items())
    assert abs(read - 1.5 * total) <= 2 * 3
    for (doc_id, text, *_), n in found.items():
        assert any(own == doc_id and whole.startswith(text) for own, whole in sizes)
        assert n <= 2 * sum(r[0] == doc_id and r[1].startswith(text) for r in rows)


def test_row_wise_stages_keep_every_row(spark, rows):
    assert sum(run(spark, pipeline.mask_personal_data, rows).values()) == len(rows)
    kept = run(spark, pipeline.identify_language, [*rows, (30, "12 34", "en", "s0", 5), (31, None, "en", "s0", None)])
    assert sorted((str(r[0]), r[1]) for r in kept.elements()) == sorted((str(r[0]), r[1]) for r in rows)
