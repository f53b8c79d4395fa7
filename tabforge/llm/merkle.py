"""A Merkle manifest of a corpus, and what changed documents do to its root.

Every document is a leaf.  The leaves of a source form one tree and the
sources' roots another, so the root vouches for every field of every document.
Trees are cut into aligned blocks that tasks hash on their own; the blocks'
roots are the leaves of a much smaller tree, and so on.

Trees are persistent.  Changing a leaf makes a new version that copies only
the nodes above that leaf and shares all others, so as many versions as there
are documents fit beside one tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.places import with_places
from tabforge.llm.store import written

#: Nodes that are hashed together.
FAN_OUT = 3
#: Levels of a block, which then has at most 2,187 leaves.
BLOCK_LEVELS = 7

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Tree:
    """One block of digests, level by level.

    A block of a larger tree always has ``height`` levels above its leaves; a
    tree that fits in one block, ``size`` being its number of leaves, ends
    with its root.
    """

    def __init__(self, leaves: list[str], size: int, height: int):
        self.levels = [leaves]
        while len(self.levels) <= height if size > FAN_OUT**height else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([joined_hash(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """What stands before and after the leaf and each of its ancestors in their runs."""
        found = []
        for level in self.levels[:-1]:
            run = place - place % FAN_OUT
            found.append(("".join(level[run:place]), "".join(level[place + 1 : run + FAN_OUT])))
            place //= FAN_OUT
        return found


def changed_path(leaf: str, siblings: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with another leaf has of its own, from that leaf to the new root."""
    path = [leaf]
    for before, after in siblings:
        path.append(joined_hash([before, path[-1], after]))
    return path


_PAIRS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


_NODES = "tree string, place long, group_size long, digest string"
_PATHS = "tree string, place long, siblings array<struct<before string, after string>>, root string"
_CHECKED = "id long, leaf string, subroot string, root string, siblings array<string>, folded_root string"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _block_roots(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("group_size").to_pylist()
            roots = [Tree(leaves, size, height).root for leaves, size in zip(batch.column("digests").to_pylist(), sizes)]
            blocks = pa.array([-(-size // FAN_OUT**height) for size in sizes], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), blocks, pa.array(roots, pa.string())], _names(_NODES))

    return run


def _block_paths(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, n = Tree(row["digests"], row["group_size"], height), len(row["digests"])
                first = row["block"] * FAN_OUT**height
                pairs = [[{"before": b, "after": a} for b, a in tree.siblings(i)] for i in range(n)]
                out = [pa.array([row["tree"]] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array(pairs, _PAIRS), pa.array([tree.root] * n, pa.string())]
                yield pa.RecordBatch.from_arrays(out, ["tree", "place", "siblings", "root"])

    return run


def _block_of(place: str, height: int) -> Column:
    return F.floor(F.col(place) / FAN_OUT**height)


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, place, siblings, root)`` for the ``nodes(tree, place, group_size, digest)`` of any number of trees."""
    own = F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("own")
    held = nodes.groupBy("tree", _block_of("place", height).alias("block")).agg(F.first("group_size").alias("group_size"), own)
    blocks = written(held.select("tree", "block", "group_size", F.col("own.digest").alias("digests")), "blocks")
    paths = blocks.mapInArrow(_block_paths(height), _PATHS)
    if blocks.where(F.col("group_size") > FAN_OUT**height).isEmpty():
        return paths
    above = _paths(written(blocks.mapInArrow(_block_roots(height), _NODES), "nodes"), height)
    above = above.select(F.col("tree").alias("of"), F.col("place").alias("block"), F.col("siblings").alias("above"), F.col("root").alias("top"))
    met = F.col("tree").eqNullSafe(F.col("of")) & (_block_of("place", height) == F.col("block"))
    return paths.join(above, met).select("tree", "place", F.concat("siblings", "above").alias("siblings"), F.col("top").alias("root"))


def _versions(height: int):
    """Each leaf's siblings up to the root, and the root of the version that has the leaf as found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = Tree([leaf["leaf"] for leaf in row["leaves"]], row["group_size"], height)
                above, out = [(s["before"], s["after"]) for s in row["above"]], []
                for place, leaf in enumerate(row["leaves"]):
                    own = tree.siblings(place)
                    within = changed_path(leaf["found"], own)  # copied in this block
                    beyond = changed_path(within[-1], above)  # and in the blocks above
                    out.append((leaf["id"], leaf["leaf"], row["subroot"], row["root"], [x for pair in own + above for x in pair if x], beyond[-1]))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], _names(_CHECKED))

    return run


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of all fields, each with its length in bytes so that none can run into the next; null is a dash."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def check_documents(
    docs: DataFrame, found: dict[str, Column], fields: tuple[str, ...] = FIELDS, id_column: str = "doc_id", source_column: str = "source", height: int = BLOCK_LEVELS
) -> DataFrame:
    """``(id_column, leaf, subroot, root, siblings, folded_root)`` for every row of ``docs``.

    The manifest is built from ``docs``.  ``found`` gives the values that some
    of its ``fields`` have now, such as ``{"text": F.col("text_today")}``.
    ``folded_root`` is the root that a document has as found among unchanged
    ones: equal to ``root`` if and only if nothing in it changed.
    ``siblings`` are the digests needed to work that out, from leaf to root,
    neighbours joined.  ``height`` sets the size of blocks, not the result.

    Leaves stand in the order of their ids, sources in that of their names.
    Documents without a source form one of their own, which comes first, and
    so do rows without an id within their source.  Rows with equal ids stand
    in the order of their digests; equal rows are leaves of their own.
    """
    leaf = leaf_digest(*(F.col(c) for c in fields))
    now = leaf_digest(*(found.get(c, F.col(c)) for c in fields))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("tree"), leaf.alias("leaf"), now.alias("found"))
    placed = with_places(written(rows, "leaves"), ["tree"], ["id", "leaf"])
    leaves = F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "found"))).alias("leaves")
    blocks = written(placed.groupBy("tree", _block_of("place", height).alias("block")).agg(F.first("group_size").alias("group_size"), leaves), "blocks")
    roots = blocks.select("tree", "block", "group_size", F.col("leaves.leaf").alias("digests"))
    roots = written(roots.mapInArrow(_block_roots(height), _NODES), "nodes")
    in_source = written(_paths(roots, height).withColumnRenamed("root", "subroot"), "paths")
    sources = in_source.where("place = 0").select("tree", F.col("subroot").alias("digest"))
    sources = written(with_places(sources.withColumn("all", F.lit("")), ["all"], ["tree"]), "sources")
    top = _paths(sources.select(F.col("all").alias("tree"), "place", "group_size", "digest"), height)
    top = top.select(F.col("place").alias("at"), F.col("siblings").alias("beyond"), "root")
    top = sources.join(top, F.col("place") == F.col("at")).select(F.col("tree").alias("source"), "beyond", "root")
    above = in_source.join(top, F.col("tree").eqNullSafe(F.col("source")))
    above = above.select("source", F.col("place").alias("at"), "subroot", "root", F.concat("siblings", "beyond").alias("above"))
    met = F.col("tree").eqNullSafe(F.col("source")) & (F.col("block") == F.col("at"))
    return blocks.join(above, met).select("group_size", "leaves", "above", "subroot", "root").mapInArrow(_versions(height), _CHECKED).withColumnRenamed("id", id_column)
