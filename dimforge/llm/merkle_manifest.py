"""A Merkle manifest of a table: proof that a row is what it was when the table was signed off.

Every row is a leaf.  The leaves of a group (a language, say) form a tree in
which each node is the digest of up to FANOUT nodes below it, and the roots of
all groups form one more tree, whose root stands for the whole table.

Trees are stored as blocks of LEVELS levels, each a row with its nodes in van
Emde Boas order: a tree is cut at half its height, and the upper part and each
of the lower ones are stored one after another, by the same rule.  A path from
a leaf to the block's root so touches few stretches of memory, whatever their
size.  The roots of blocks are the leaves of the next layer of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.sources.storage import materialize

FANOUT = 8
#: Levels of a block below its root.
LEVELS = 4
BLOCK_LEAVES = FANOUT**LEVELS
#: Bytes of a stored digest.
WIDTH = 32
#: Nodes of a complete tree with so many levels.
SIZES = [(FANOUT**n - 1) // (FANOUT - 1) for n in range(LEVELS + 2)]

BLOCKS = "tree string, block bigint, total bigint, nodes binary"
PATHS = "tree string, position bigint, above binary, digest binary"
PROOFS = (
    "doc_id bigint, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"
)


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row: SHA-256 of its values, each with its length in bytes, and ``-`` for null."""

    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


def address(level: int, index, levels: int):
    """Where node ``index`` of ``level`` (0: the root) is stored in a complete tree of ``levels`` levels."""
    at = 0
    while levels > 1:
        upper = levels // 2
        if level < upper:
            levels = upper
            continue
        width = FANOUT ** (level - upper)
        at = at + SIZES[upper] + index // width * SIZES[levels - upper]
        index, level, levels = index % width, level - upper, levels - upper
    return at


def _join(digests: bytes) -> bytes:
    """The digest of several ones, taken as hexadecimal text."""
    return sha256(digests.hex().encode()).digest()


def height(total: int) -> int:
    """Levels below the root of a block in a layer with ``total`` leaves."""
    return next((h for h in range(LEVELS) if FANOUT**h >= total), LEVELS)


class Block:
    """The nodes of one block, by level and index."""

    def __init__(self, leaves: int, total: int, nodes: bytes | None = None):
        self.levels = height(total) + 1
        self.leaves = leaves
        size = SIZES[self.levels]
        self.nodes = np.zeros((size, WIDTH), np.uint8) if nodes is None else np.frombuffer(nodes, np.uint8).reshape(size, WIDTH)

    def width(self, level: int) -> int:
        """Nodes of a level that are in use."""
        return -(-self.leaves // FANOUT ** (self.levels - 1 - level))

    def level(self, level: int) -> bytes:
        return self.nodes[address(level, np.arange(self.width(level)), self.levels)].tobytes()

    def store(self, level: int, digests: bytes) -> None:
        at = address(level, np.arange(self.width(level)), self.levels)
        self.nodes[at] = np.frombuffer(digests, np.uint8).reshape(-1, WIDTH)

    def build(self, leaves: bytes) -> bytes:
        """Compute all nodes from the leaves and return them as they are stored."""
        run = FANOUT * WIDTH
        for level in range(self.levels - 1, -1, -1):
            self.store(level, leaves)
            leaves = b"".join(_join(leaves[k : k + run]) for k in range(0, len(leaves), run))
        return self.nodes.tobytes()

    def runs(self) -> list[list[bytes]]:
        """For each level from the leaves up, the nodes that are digested together."""
        run = FANOUT * WIDTH
        levels = [self.level(level) for level in range(self.levels - 1, 0, -1)]
        return [[nodes[k : k + run] for k in range(0, len(nodes), run)] for nodes in levels]


def path_of(runs: list[list[bytes]], leaf: int) -> bytes:
    """The way up from a leaf: for each level its place in the run, the others' number and the others."""
    steps = []
    for level in runs:
        own = WIDTH * (leaf % FANOUT)
        run = level[leaf // FANOUT]
        steps += [bytes([leaf % FANOUT, len(run) // WIDTH - 1]), run[:own], run[own + WIDTH :]]
        leaf //= FANOUT
    return b"".join(steps)


def read_path(path: bytes) -> list[tuple[str, str]]:
    """The digests before and after the own one at each level, as hexadecimal text."""
    steps, at = [], 0
    while at < len(path):
        own, end = at + 2 + WIDTH * path[at], at + 2 + WIDTH * path[at + 1]
        steps.append((path[at + 2 : own].hex(), path[own:end].hex()))
        at = end
    return steps


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root to which a leaf and the digests beside its way up lead."""
    for before, after in steps:
        leaf = sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def _build(rows: pa.Table) -> pa.Table:
    """A block from its leaves, which may come in any order."""
    order = np.argsort(rows["position"].to_numpy())
    leaves = b"".join(rows["digest"].take(order).to_pylist())
    tree, block, total = (rows[c][0].as_py() for c in ("tree", "block", "total"))
    nodes = Block(len(order), total).build(leaves)
    return pa.table({"tree": pa.array([tree], pa.string()), "block": [block], "total": [total], "nodes": pa.array([nodes], pa.binary())})


def _numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` from 0 in their ``tree`` in the given order, and the tree's ``total``."""
    by = [F.col("tree"), *[F.col(c).asc_nulls_first() for c in order]]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("id", F.monotonically_increasing_id())
    dealt = materialize(spark, dealt, "leaves").df.withColumn("part", F.shiftright("id", 33))
    # A tree's rows lie side by side, so this has few more rows than there are partitions and trees.
    stretches = dealt.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    stretches = stretches.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return dealt.join(stretches, ["tree", "part"]).withColumn("position", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _grow(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """The blocks over ``leaves`` (tree, position, total, digest), layer by layer up to one block for each tree."""
    layers = []
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while not layers or largest > 1:
        block = F.floor(F.col("position") / BLOCK_LEAVES).cast("bigint")
        grown = leaves.withColumn("block", block).groupBy("tree", "block").applyInArrow(_build, BLOCKS)
        layers.append(materialize(spark, grown, "manifest").df)
        higher = layers[-1].where(F.col("total") > BLOCK_LEAVES)
        total = F.ceil(F.col("total") / BLOCK_LEAVES).cast("bigint")
        leaves = higher.select("tree", F.col("block").alias("position"), total.alias("total"), _root().alias("digest"))
        largest = -(-largest // BLOCK_LEAVES)
    return layers


def _root() -> Column:
    return F.substring("nodes", 1, WIDTH)


def _ways_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every leaf of each block to the root over all."""
    for given in batches:
        for row in given.to_pylist():
            leaves = min(BLOCK_LEAVES, row["total"] - row["block"] * BLOCK_LEAVES)
            block = Block(leaves, row["total"], row["nodes"])
            runs, digests = block.runs(), block.level(block.levels - 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "tree": pa.array([row["tree"]] * leaves, pa.string()),
                    "position": pa.array(range(row["block"] * BLOCK_LEAVES, row["block"] * BLOCK_LEAVES + leaves), pa.int64()),
                    "above": pa.array([path_of(runs, k) + row["above"] for k in range(leaves)], pa.binary()),
                    "digest": pa.array([digests[WIDTH * k : WIDTH * (k + 1)] for k in range(leaves)], pa.binary()),
                }
            )


def _placed(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks of all trees with what lies ``above`` them; ``tops`` (tree, above, subroot) has that of the trees."""
    placed = None
    for layer in reversed(layers):
        whole = layer.where(F.col("total") <= BLOCK_LEAVES).join(tops, "tree")
        if placed is not None:
            ways = _ways(placed).select("tree", F.col("position").alias("block"), "above")
            whole = whole.unionByName(layer.join(ways, ["tree", "block"]).join(tops.drop("above"), "tree"))
        placed = whole
    return placed


def _ways(placed: DataFrame) -> DataFrame:
    return placed.select("tree", "block", "total", "nodes", "above").mapInArrow(_ways_up, PATHS)


@dataclass
class Manifest:
    """A table's trees.

    ``leaves`` holds every row's tree and position, ``groups`` each tree's
    position (by ``name``) in the tree over all their roots, ``layers`` and
    ``summit`` the blocks of the former and of the latter.  ``root`` is the
    digest of everything, None without rows.
    """

    leaves: DataFrame
    groups: DataFrame
    layers: list[DataFrame]
    summit: list[DataFrame]
    root: str | None


def build_manifest(spark: SparkSession, rows: DataFrame, tree: str = "lang") -> Manifest:
    """The manifest of ``rows`` (doc_id, digest and the column that names their tree).

    ``digest`` comes from :func:`row_digest`.  A tree's leaves ascend by doc_id,
    null first, and rows that share a doc_id by digest, so the order of the
    input does not matter.  Trees ascend by name in UTF-8 bytes, null first.
    Further columns stay with their leaf, unless the manifest has a column of that name.
    """
    own = {"tree", "position", "total", "block", "id", "part", tree}
    name = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")).alias("tree")
    digests = materialize(spark, rows.select(name, *[c for c in rows.columns if c not in own]), "digests").df
    leaves = materialize(spark, _numbered(spark, digests, ["doc_id", "digest"]), "leaves").df
    layers = _grow(spark, leaves.select("tree", "position", "total", "digest"))
    roots = [layer.where(F.col("total") <= BLOCK_LEAVES).select("tree", _root().alias("digest")) for layer in layers]
    roots = reduce(DataFrame.unionByName, roots).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = materialize(spark, _numbered(spark, roots, ["name"]), "subroots").df
    summit = _grow(spark, groups.select("tree", "position", "total", "digest"))
    top = summit[-1].select(F.lower(F.hex(_root()))).first()
    return Manifest(leaves, groups, layers, summit, top and top[0])


def check_rows(manifest: Manifest, seen: str = "digest") -> DataFrame:
    """Every row's proof, and whether the row as it was ``seen`` later still leads to the manifest's root.

    ``seen`` names a column of the manifest's rows with the digest of the row as
    it is now.  Returns doc_id, leaf, subroot (the root of its tree), root,
    proof (for each level the digests beside the way up, left to right),
    folded_root (where the seen digest leads with that proof) and verified.  An
    empty table gives no rows.
    """
    root = manifest.root
    top = manifest.summit[-1].select("tree", F.lit(b"").alias("above"), _root().alias("subroot"))
    ways = _ways(_placed(manifest.summit, top)).select("position", "above", F.col("digest").alias("subroot"))
    tops = manifest.groups.select(F.col("name").alias("tree"), "position").join(ways, "position").drop("position")
    blocks = _placed(manifest.layers, materialize(manifest.leaves.sparkSession, tops, "subroots").df)

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        stored = block.to_pylist()[0]
        runs = Block(rows.num_rows, stored["total"], stored["nodes"]).runs()
        above, subroot, out = read_path(stored["above"]), stored["subroot"].hex(), []
        for doc_id, leaf, now, position in zip(*(rows[c].to_pylist() for c in ("doc_id", "digest", "seen", "position"))):
            steps = read_path(path_of(runs, position % BLOCK_LEAVES)) + above
            folded = fold(now.hex(), steps)
            out.append((doc_id, leaf.hex(), subroot, root, [a + b for a, b in steps], folded, folded == root))
        names = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
        kinds = [pa.int64(), *[pa.string()] * 3, pa.list_(pa.string()), pa.string(), pa.bool_()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    block = F.floor(F.col("position") / BLOCK_LEAVES).cast("bigint").alias("block")
    rows = manifest.leaves.select("tree", block, F.col("doc_id").cast("bigint"), "digest", F.col(seen).alias("seen"), "position")
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, PROOFS)
