"""Near-duplicate documents by weighted MinHash.

A document is a bag of word shingles weighted by TF-IDF.  Improved consistent
weighted sampling (Ioffe, 2010) draws samples that two documents share with a
probability equal to their weighted Jaccard similarity.  Documents that agree
in all samples of a band meet, and their similarity is then computed from all
of their shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.graph import connected_components
from tabforge.llm.store import use_text_batches, written
from tabforge.llm.textscan import mix, rolling, scan, slices, window_starts

#: With 24 bands of 6 samples, two documents of similarity 0.8 fail to meet once in 1,400 times.
BANDS, ROWS = 24, 6
#: Document frequencies are counted in this many cells, chosen by the shingle's hash.
CELLS = 1 << 18
#: The tasks' counts are added up in so many groups, and those on the driver.
COUNT_PARTS = 16
#: Bytes of text whose shingles a task holds at once.
SLICE_BYTES = 1 << 20
#: Shingles below this share of all document-shingle pairs are rare and weigh the most.
RARE_SHARE = 2.0**-15
#: What a document has alone is counted if it is in a bucket with more members than this.
SMALL_BUCKET = 8
#: Members of a bucket that are compared in one task.
BLOCK_MEMBERS = 1_000

_KEY_BITS = np.uint64(48)
_KEY = np.uint64((1 << 48) - 1)
_CHUNK = 1 << 15
_STATES = 15
_GRID = 1.08


def _sample_table() -> np.ndarray:
    """Where a shingle stands in a sample: by its weight's level, for each of 32,768 random draws.

    A draw holds the variables r, c and beta of the method.  The high half of
    an entry orders shingles as ln a does; the low half names the weight step.
    """
    draws = np.random.default_rng(21)
    r, c = draws.gamma(2, 1, (2, 1 << _STATES))
    beta = draws.random(1 << _STATES)
    log_weight = np.arange(64)[:, None] * np.log(_GRID)
    step = np.floor(log_weight / r + beta)
    log_a = np.log(c) - r * (step - beta + 1)
    order = np.round((log_a + 200) * 2**23).astype(np.uint64)
    return (order << np.uint64(32) | mix(step.astype(np.int64).view(np.uint64)) >> np.uint64(32)).ravel()


_TABLE = _sample_table()
_SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``docs, shingles, counts``: distinct shingles (48-bit hashes) by document; then all word hashes and their offsets.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    words = scan(batch.column("text"))
    ok = window_starts(words.first, width)
    shingles = rolling(words.hashes, width)[ok]
    docs = np.searchsorted(words.first, np.flatnonzero(ok), "right") - 1
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    whole = [int(mix(np.bitwise_xor.reduce(rolling(words.hashes[words.first[i] : words.first[i + 1]], int(lengths[i])), keepdims=True))[0]) for i in short]
    keys = (np.append(docs, short).astype(np.uint64) << _KEY_BITS) | (np.append(shingles, np.array(whole, np.uint64)) & _KEY)
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    docs = (keys[new] >> _KEY_BITS).astype(np.int64)
    return docs, keys[new] & _KEY, np.diff(new, append=len(keys)), words.hashes, words.first


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48 - 18)).astype(np.int64)


def _document_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(CELLS, np.int64), 0
        for batch in slices(batches, "text", SLICE_BYTES):
            part = batch.column("id")[0].as_py() % COUNT_PARTS
            counts += np.bincount(_cells(_shingles(batch, width)[1]), minlength=CELLS)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], ["part", "counts"])

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One array that adds up what some tasks have counted."""
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])


def shingle_rarity(texts: DataFrame, width: int) -> np.ndarray:
    """Inverse document frequency by hash cell, from 1 (in every document) to 2 (rare), over all texts.

    The counts have a fixed size whatever the corpus.  A rare shingle that
    falls into a frequent one's cell gets its weight, in every document alike.
    """
    counted = texts.mapInArrow(_document_counts(width), "part int, counts binary")
    merged = counted.groupBy("part").applyInArrow(_merged, "counts binary")
    total = np.zeros(CELLS, np.int64)
    for row in merged.collect():
        total += np.frombuffer(row["counts"], np.int64)
    share = np.maximum(total / max(total.sum(), 1), RARE_SHARE)
    return (1 + np.log(share) / np.log(RARE_SHARE)).astype(np.float32)


def _samples(docs: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents that have shingles, and for each its consistent weighted samples as 32-bit names."""
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)])
    names = np.empty((len(first), len(_SEEDS)), np.uint64)
    done = 0
    while done < len(first):
        upto = max(done + 1, int(np.searchsorted(first, first[done] + _CHUNK, "right")) - 1)
        end = first[upto] if upto < len(first) else len(docs)
        part, at = slice(first[done], end), first[done:upto] - first[done]
        own = (mix(shingles[part]) >> np.uint64(32)).astype(np.uint32)
        wide = own.astype(np.uint64)
        level = np.minimum(np.rint(np.log(weights[part]) / np.log(_GRID)), 63).astype(np.uint32) << np.uint32(_STATES)
        for k, seed in enumerate(_SEEDS):
            draw = own * seed
            draw >>= np.uint32(32 - _STATES)
            draw += level
            places = _TABLE.take(draw, mode="clip")
            places ^= wide
            names[done:upto, k] = np.minimum.reduceat(places, at)
        done = upto
    return docs[first], names & np.uint64(0xFFFFFFFF)


def _signatures(width: int, rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            docs, shingles, counts, words, first = _shingles(batch, width)
            weights = (1 + np.log(counts.astype(np.float32))) * rarity.value[_cells(shingles)]
            having, names = _samples(docs, shingles, weights)
            rows = names.reshape(len(having), BANDS, ROWS)
            keys = mix(rows[:, :, 0] + (np.arange(BANDS, dtype=np.uint64) << np.uint64(32)))
            for k in range(1, ROWS):
                keys = mix(keys ^ rows[:, :, k])
            ends = pa.array(np.arange(len(having) + 1) * BANDS, pa.int32())
            digests = [hashlib.blake2b(words[first[i] : first[i + 1]].tobytes(), digest_size=16).digest() for i in having]
            out = [batch.column("id").take(pa.array(having)), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).ravel()))]
            yield pa.RecordBatch.from_arrays(out, ["id", "digest", "bands"])

    return run


def _weights(shingles: np.ndarray, counts: np.ndarray, rarity) -> np.ndarray:
    """TF-IDF weights of shingles shortened to 32 bits."""
    return (1 + np.log(counts.astype(np.float32))) * rarity.value[shingles >> np.uint32(14)]


def _vectors(width: int, rarity):
    """Each text's shingles, shortened to 32 bits and sorted, their counts, and the sum of their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            docs, shingles, counts, _, _ = _shingles(batch, width)
            first = np.searchsorted(docs, np.arange(batch.num_rows + 1))
            short, counts = (shingles >> np.uint64(16)).astype(np.uint32), np.minimum(counts, 65535).astype(np.uint16)
            blobs = [pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (short, counts)]
            sums = np.append(0, np.cumsum(_weights(short, counts, rarity), dtype=np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *blobs, pa.array(np.diff(sums[first]))], ["id", "shingles", "counts", "weight"])

    return run


def weighted_jaccard(a: np.ndarray, weight_a: np.ndarray, b: np.ndarray, weight_b: np.ndarray) -> float:
    """Sum of minima over sum of maxima of the weights of two sorted sets."""
    both = np.concatenate([a, b])
    weights = np.concatenate([weight_a, weight_b])
    order = np.argsort(both, kind="stable")
    both, weights = both[order], weights[order]
    same = np.flatnonzero(both[1:] == both[:-1])
    shared = float(np.minimum(weights[same], weights[same + 1]).sum(dtype=np.float64))
    return shared / max(float(weights.sum(dtype=np.float64)) - shared, 1e-30)


def _distances(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def vector(shingles: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            own = np.frombuffer(shingles.as_buffer(), np.uint32)
            return own, _weights(own, np.frombuffer(counts.as_buffer(), np.uint16), rarity)

        for batch in batches:
            columns = [batch.column(c) for c in ("shingles", "counts", "shingles_b", "counts_b")]
            apart = [1 - weighted_jaccard(*vector(a, n), *vector(b, m)) for a, n, b, m in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart, pa.float64())], ["a", "b", "apart"])

    return run


def _weighted_shingles(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, shingles, counts in zip(*(batch.column(c) for c in ("id", "shingles", "counts"))):
                own = np.frombuffer(shingles.as_buffer(), np.uint32)
                weights = _weights(own, np.frombuffer(counts.as_buffer(), np.uint16), rarity).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), id_.as_py())), pa.array(own.astype(np.int64)), pa.array(weights)], ["id", "shingle", "weight"])

    return run


def _shareable(members: DataFrame, vectors: DataFrame, rarity) -> DataFrame:
    """``(id, weight, common)``: a document's weight, and how much of it another one of a large bucket also has.

    What a document has alone limits its similarity to the others counted here,
    which spares most comparisons among copies that were each edited in their
    own way.  It says nothing of documents outside all large buckets: their own
    ``common`` is null, and they may share what another seems to have alone.
    """
    large = members.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BUCKET)
    ids = members.join(large, "bucket").select("id").distinct()
    rows = vectors.join(ids, "id", "left_semi").select("id", "shingles", "counts")
    rows = rows.mapInArrow(_weighted_shingles(rarity), "id long, shingle long, weight double")
    alone = rows.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.min("weight").alias("own")).where("id = last")
    alone = ids.join(alone.groupBy("id").agg(F.sum("own").alias("own")), "id", "left").select("id", F.coalesce("own", F.lit(0.0)).alias("own"))
    return vectors.select("id", "weight").join(alone, "id", "left").select("id", "weight", (F.col("weight") - F.col("own")).alias("common"))


def _apart_at_least(common: Column, one: Column, other: Column) -> Column:
    """The least distance of two documents by what they can have in common and their weights."""
    return 1 - common / F.greatest(one + other - common, F.lit(1e-30)) - 1e-6


def _compared(rarity, apart: float):
    """Links within buckets, from rows sorted by bucket: enough of them to join all documents that links join.

    Documents outside the bucket's largest class are compared with all others at
    once, through an index from shingles to the documents that hold them.
    """

    def links(rows: list[dict]) -> Iterator[tuple[int, int]]:
        shingles = [np.frombuffer(r["shingles"], np.uint32) for r in rows]
        weights = [_weights(s, np.frombuffer(r["counts"], np.uint16), rarity) for s, r in zip(shingles, rows)]
        keys, owners, values = np.concatenate(shingles), np.repeat(np.arange(len(rows)), [len(s) for s in shingles]), np.concatenate(weights)
        order = np.argsort(keys, kind="stable")
        keys, owners, values = keys[order], owners[order], values[order].astype(np.float64)
        totals = np.bincount(owners, values, len(rows))
        classes = np.unique([r["class"] for r in rows], return_inverse=True)[1]
        for i in np.flatnonzero([r["outside"] for r in rows]):
            first, last = np.searchsorted(keys, shingles[i]), np.searchsorted(keys, shingles[i], "right")
            times = last - first
            at = np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times)
            shared = np.bincount(owners[at], np.minimum(values[at], np.repeat(weights[i], times)), len(rows))
            near = 1 - shared / np.maximum(totals + totals[i] - shared, 1e-30) <= apart
            for j in np.unique(classes[near & (classes != classes[i])]).tolist():
                yield rows[i]["id"], rows[int(np.flatnonzero(near & (classes == j))[0])]["id"]
                classes[classes == j] = classes[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []

        def finished() -> Iterator[pa.RecordBatch]:
            found = list(links(rows)) if rows else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if rows and any(row[c] != rows[0][c] for c in ("bucket", "one", "other")):
                    yield from finished()
                    rows = []
                rows.append(row)
        yield from finished()

    return run


def _links(members: DataFrame, vectors: DataFrame, rarity, apart: float) -> DataFrame | None:
    """The class of each document that has links, from the members of each bucket.

    First every member is compared with one pivot of its bucket, the least
    edited one.  That joins most copies.  Where a bucket still holds several
    classes, the members outside its largest class are compared with all others
    inside one task, or between blocks of a large bucket.
    """
    members = members.join(written(_shareable(members, vectors, rarity), "weights"), "id")
    lightest = members.groupBy("bucket").agg(F.min("weight").alias("lightest"), F.count_if(F.col("common").isNull()).alias("uncounted"))
    common = F.when(F.col("uncounted") == 0, F.col("common")).otherwise(F.col("weight"))
    best = _apart_at_least(F.col("common"), F.col("weight"), F.greatest("lightest", "common"))
    members = members.join(lightest, "bucket").withColumn("common", common).where(best <= apart).select("bucket", "id", (F.col("weight") - F.col("common")).alias("own"))
    members = written(members, "able")
    same = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.sum(F.xxhash64("id").bitwiseAND(F.lit((1 << 40) - 1))).alias("total")]
    pivot = F.min(F.struct("own", "id"))["id"].alias("pivot")
    buckets = members.groupBy("bucket").agg(*same, pivot).where("n > 1")
    buckets = buckets.groupBy("n", "ids", "total").agg(F.min(F.struct("bucket", "pivot")).alias("b")).select("b.*", "n")  # equal buckets count once
    members = written(members.join(buckets, "bucket").select("bucket", "id", "pivot", "n"), "buckets")
    pairs = members.where("id <> pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    other = vectors.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"), F.col("counts").alias("counts_b"))
    pairs = pairs.join(vectors.withColumnRenamed("id", "a"), "a").join(other, "b")
    distances = pairs.mapInArrow(_distances(rarity), "a long, b long, apart double")
    links = written(distances.where(F.col("apart") <= apart).select("a", "b"), "near")
    classes = written(connected_components(links), "classes")

    rest = members.where("n > 2").join(classes, F.col("id") == F.col("node"), "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("class"))
    largest = rest.groupBy("bucket", "class").agg(F.count("*").alias("size")).groupBy("bucket").agg(F.max(F.struct("size", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
    rest = written(rest.join(largest.where("classes > 1"), "bucket").withColumn("outside", F.expr("class <> largest")), "unsettled")
    if rest.isEmpty():
        return None if links.isEmpty() else classes
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    rest = rest.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rest = rest.select("bucket", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"), "id", "class", "outside")
    sent = rest.join(vectors.select("id", "shingles", "counts"), "id").repartition("bucket", "one", "other").sortWithinPartitions("bucket", "one", "other")
    links = written(links.union(sent.mapInArrow(_compared(rarity, apart), "a long, b long")), "all-links")
    return None if links.isEmpty() else connected_components(links)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(id_column, class_id, copy_of)`` for every row of ``docs``.

    Documents belong to one class if a chain of links joins them, a link being
    a weighted Jaccard similarity of at least ``similarity`` over shingles of
    ``width`` words.  ``class_id`` is the smallest id of the class; ``copy_of``
    is the smallest id with exactly the same words.  Null texts and texts
    without a word are each a class of their own, and so are rows without an id
    (with null results).  Rows with equal ids are one document.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    held = texts.where("id is not null and text is not null")
    rarity = spark.sparkContext.broadcast(shingle_rarity(held, width))
    signed = written(held.mapInArrow(_signatures(width, rarity), "id long, digest binary, bands array<long>"), "signatures")
    first = signed.groupBy("digest").agg(F.min("id").alias("copy_of"))
    copies = written(signed.select("id", "digest").join(first, "digest").groupBy("id").agg(F.min("copy_of").alias("copy_of")), "copies")
    alone = signed.join(copies.where("id = copy_of").select("id"), "id", "left_semi")
    members = alone.select("id", F.explode("bands").alias("bucket"))
    often = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("bucket")
    members = written(members.join(often, "bucket"), "members")
    wanted = held.join(members.select("id").distinct(), "id", "left_semi")
    vectors = written(wanted.mapInArrow(_vectors(width, rarity), "id long, shingles binary, counts binary, weight double").dropDuplicates(["id"]), "vectors")
    classes = _links(members, vectors, rarity, 1 - similarity)
    if classes is None:
        found = copies.withColumn("component", F.col("copy_of"))
    else:
        found = copies.join(classes, F.col("copy_of") == F.col("node"), "left")
    found = found.select("id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of")
    out = texts.select("id").join(found, "id", "left")
    out = out.select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copy_of", "id").alias("copy_of"))
    return out
