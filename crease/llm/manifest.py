"""A manifest of a table by hash trees, with a proof for every row.

Each row is a leaf. Runs of FANOUT nodes are hashed into their parent, level
by level, until one root for each group of rows remains; the groups' roots
are then hashed in the same way into the root of the table. Who holds a row,
its proof (the nodes beside its ancestors) and the root can tell whether the
row is as it was.

Leaves are dealt into blocks of BLOCK successive ones, which are hashed where
they lie. The blocks then find the levels above by butterfly exchange: in
each round, a block takes the roots of the subtrees beside its own from one
block of each, and all of them work out their common parent. After the last
round every block knows its whole upper proof, and nothing has to be passed
down from a root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.session import scratch_path, ship_package

FANOUT = 8
# Leaves of a block; a power of FANOUT.
BLOCK = FANOUT ** 4

_SIDES = "array<struct<left:string,right:string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """The SHA-256 of a row: of each value its length in UTF-8 bytes, a colon
    and the value, or - for null."""
    def written(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], whole_tree: bool) -> list[list[str]]:
    """The nodes of a block on every level, up to its root. A block of a
    larger tree has as many levels as a full one."""
    levels, size = [leaves], BLOCK
    while size > 1 and (len(levels[-1]) > 1 or not whole_tree):
        nodes = levels[-1]
        levels.append([_parent(nodes[k:k + FANOUT]) for k in range(0, len(nodes), FANOUT)])
        size //= FANOUT
    return levels


def _ordered(rows: DataFrame) -> DataFrame:
    """``rows`` (row, tree, key, leaf, check) with their places: t (the tree's
    rank), at (the leaf's rank in its tree) and n (leaves of the tree).

    Rows are dealt into sorted ranges, so a large tree spreads over many
    tasks; the ranks follow from how many rows of each tree a range holds.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "leaves")
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("key"), F.asc("leaf")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
     .write.parquet(f"{path}/sorted"))
    stored = spark.read.parquet(f"{path}/sorted")
    # One row for each tree and range.
    held = stored.groupBy("tree", F.shiftright("id", 33).alias("range")).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    tree, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("tree", "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("n"))
    held.write.parquet(f"{path}/ranges")
    held = spark.read.parquet(f"{path}/ranges")
    rank = held.select("tree").distinct().withColumn("t", F.row_number().over(Window.orderBy(F.asc_nulls_first("tree"))) - 1)
    held = held.alias("h").join(rank.alias("r"), F.col("h.tree").eqNullSafe(F.col("r.tree"))).select("h.*", "t").alias("h")
    s = stored.alias("s")
    return s.join(held, F.col("s.tree").eqNullSafe(F.col("h.tree")) & (F.shiftright("s.id", 33) == F.col("h.range"))).select(
        "row", "leaf", "check", F.col("t").cast("long").alias("t"), (F.col("s.id") - F.col("h.first") + F.col("h.before")).alias("at"), "n")


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["got"]), "")


def _exchange(blocks: DataFrame, place: str, count: Column) -> DataFrame:
    """All rounds of the exchange along ``place``: ``blocks`` (t, b, node, up
    and more) with node the root above them and up its proof.

    ``count`` says how many subtrees lie side by side at first. In a round, a
    block asks one block of each neighbouring subtree for that subtree's root.
    The last subtree may be smaller than others; its blocks are then asked by
    several. Along b a block asks within its tree; along t, the first block
    of a tree answers for it.
    """
    spark, path = blocks.sparkSession, scratch_path(blocks.sparkSession, "exchange")
    most, span, turn = blocks.agg(F.max(count)).first()[0] or 0, 1, 0
    here = F.col(place)
    while span < most:
        own = here - here % span
        sides = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda k: own - own % (span * FANOUT) + k * span)
        ask = F.col("side") + (here % span) % F.least(F.lit(span), count - F.col("side"))
        asking = (blocks.withColumn("side", F.explode(F.filter(sides, lambda side: side < count)))
                  .withColumn("ask", F.when(F.col("side") == own, here).otherwise(ask)))
        if place == "b":
            found = asking.join(blocks.select("t", F.col("b").alias("ask"), F.col("node").alias("got")), ["t", "ask"])
        else:
            found = asking.join(blocks.where("b = 0").select(F.col("t").alias("ask"), F.col("node").alias("got")), "ask")

        left, right = F.filter("nodes", lambda x: x["side"] < own), F.filter("nodes", lambda x: x["side"] > own)
        up = F.array_append("up", F.struct(_joined(left).alias("left"), _joined(right).alias("right")))
        (found.groupBy(*blocks.columns).agg(F.sort_array(F.collect_list(F.struct("side", "got"))).alias("nodes"))
         .withColumn("up", F.when(count > span, up).otherwise(F.col("up")))
         .withColumn("node", F.when(count > span, F.sha2(_joined(F.col("nodes")), 256)).otherwise(F.col("node")))
         .select(*blocks.columns).write.parquet(f"{path}/{turn}"))
        blocks = spark.read.parquet(f"{path}/{turn}")
        span, turn = span * FANOUT, turn + 1
    return blocks


def build(rows: DataFrame, row: str, tree: str, key: str, leaf: Column, check: Column | None = None) -> DataFrame:
    """The manifest of ``rows``: row, leaf, subroot, root, proof_sha256,
    folded_root and verified.

    Rows with equal ``tree`` form a tree, in ascending order of ``key`` and
    then of their leaves; nulls come first. ``check`` is the leaf as it is found
    now (``leaf`` by default): folding it with the proof gives folded_root, which
    differs from root if the row has changed. The proof's digest is that of its
    nodes in hexadecimal, from the leaf's level up, left to right. Repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "manifest")
    ship_package(spark)
    leaves = rows.select(F.col(row).alias("row"), F.col(tree).alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"),
                         (leaf if check is None else check).alias("check"))
    _ordered(leaves).withColumn("b", F.expr(f"`at` div {BLOCK}")).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")

    def block_root(block: pa.Table) -> pa.Table:
        t, b, n = (block.column(c)[0].as_py() for c in ("t", "b", "n"))
        nodes = block.select(["at", "leaf"]).sort_by("at").column("leaf").to_pylist()
        return pa.table({"t": [t], "b": [b], "blocks": [-(-n // BLOCK)], "node": [_levels(nodes, n <= BLOCK)[-1][0]]})

    (placed.select("t", "b", "at", "n", "leaf").groupBy("t", "b").applyInArrow(block_root, "t long, b long, blocks long, node string")
     .withColumn("up", F.array().cast(_SIDES)).write.parquet(f"{path}/blocks"))
    blocks = _exchange(spark.read.parquet(f"{path}/blocks"), "b", F.col("blocks")).withColumn("subroot", F.col("node"))
    trees = blocks.agg(F.coalesce(F.max("t") + 1, F.lit(0))).first()[0]
    blocks = _exchange(blocks, "t", F.lit(trees))

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        up, root, subroot = (upper.column(c)[0].as_py() for c in ("up", "node", "subroot"))
        leaf, check = block.column("leaf").to_pylist(), block.column("check").to_pylist()
        levels = _levels(leaf, block.column("n")[0].as_py() <= BLOCK)
        proofs, folded = [], []
        for k, node in enumerate(check):
            proof = []
            for level in levels[:-1]:
                first = k - k % FANOUT
                left, right = "".join(level[first:k]), "".join(level[k + 1:first + FANOUT])
                proof += left, right
                node = _parent([left, node, right])
                k //= FANOUT
            for side in up:
                proof += side["left"], side["right"]
                node = _parent([side["left"], node, side["right"]])
            proofs.append(_parent(proof))
            folded.append(node)
        n = len(leaf)
        return pa.table({"row": block.column("row"), "leaf": leaf, "subroot": [subroot] * n, "root": [root] * n, "proof_sha256": proofs,
                         "folded_root": folded, "verified": [f == root for f in folded]})

    kind = rows.schema[row].dataType.simpleString()
    return (placed.groupBy("t", "b").cogroup(blocks.groupBy("t", "b")).applyInArrow(
        prove, f"row {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
        .withColumnRenamed("row", row))
