"""A manifest that proves which rows a corpus holds: one hash tree for each language, and one over those.

Every row becomes a leaf. Nodes are labelled by tree and place. Time-forward processing works
through them in the order of their labels: a priority queue hands each node the digests of its
children, and it sends its own on to its parent. The queue of a block of 4,096 neighbours fits
in memory; what leaves a block goes by a table to the next blocks up. Then the sweep turns
round, and each block hands its nodes the part of their proofs that lies above.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import stored

#: Levels of a tree that one block covers.
BLOCK_LEVELS = 12
BLOCK = 1 << BLOCK_LEVELS
#: Columns that a row's digest covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or `-` for null."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def node_digest(children: str) -> str:
    return sha256(children.encode()).hexdigest()


def block_proofs(digests: list[str], levels: int) -> tuple[list[str], list[str], str]:
    """Each node's path and proof up to the top of its block, and the digest there.

    A path has a letter for each level: whether the sibling is to the left (`L`) or right (`R`), or
    missing (`-`). The proof is the siblings' digests in that order.
    """
    queue = [((0, place), digest) for place, digest in enumerate(digests)]  # labels are level and place
    heapify(queue)
    families = []
    while queue[0][0][0] < levels:
        (level, place), digest = heappop(queue)
        children = [digest]
        if queue[0:1] and queue[0][0] == (level, place + 1):
            children.append(heappop(queue)[1])
        parent = (level + 1, place // 2)
        families.append((parent, (level, place), children))
        heappush(queue, (parent, node_digest("".join(children))))
    above = {queue[0][0]: ("", "")}
    for parent, (level, place), children in reversed(families):
        path, proof = above.pop(parent)
        if len(children) == 1:
            above[level, place] = ("-" + path, proof)
        else:
            above[level, place] = ("R" + path, children[1] + proof)
            above[level, place + 1] = ("L" + path, children[0] + proof)
    paths, proofs = zip(*(above[0, place] for place in range(len(digests))), strict=True)
    return list(paths), list(proofs), queue[0][1]


def with_proofs(nodes: DataFrame, largest: int) -> DataFrame:
    """Add `path`, `proof` and `top`, the digest at a tree's top, to nodes of `tree`, `place`, `size`, `digest`.

    `size` is the number of nodes in the tree, and `largest` that of the largest tree.
    """
    block = F.shiftright("place", BLOCK_LEVELS)

    def prove(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = min(BLOCK_LEVELS, (nodes["size"][0].as_py() - 1).bit_length())
        paths, proofs, top = block_proofs(nodes["digest"].to_pylist(), levels)
        for name, values in (("path", paths), ("proof", proofs), ("top", [top] * len(nodes))):
            nodes = nodes.append_column(name, pa.array(values, pa.string()))
        return nodes

    schema = StructType([*nodes.schema.fields, *(StructField(n, StringType()) for n in ("path", "proof", "top"))])
    rows = stored(nodes.groupBy("tree", block).applyInArrow(prove, schema))
    if largest <= BLOCK:
        return rows
    blocks = rows.where(F.col("place") % BLOCK == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
    )
    above = with_proofs(blocks, -(-largest // BLOCK)).select(
        "tree", F.col("place").alias("block"), F.col("path").alias("path_above"), F.col("proof").alias("proof_above"), F.col("top").alias("top_above")
    )
    joined = rows.drop("top").withColumn("block", block).join(above, ["tree", "block"])
    return joined.select(
        *nodes.columns, F.concat("path", "path_above").alias("path"), F.concat("proof", "proof_above").alias("proof"), F.col("top_above").alias("top")
    )


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Prove every row of `doc_id`, `lang`, `leaf` (its digest) and `found` (its digest at a later look, or null).

    Returns these columns with `subroot`, the digest over its language, `root`, that over all, and
    `path` and `proof`, with which `folded_root` gets from a leaf to the root. Rows are ordered
    by language, then id, null first, and by digest where ids are equal; repeated rows each have
    a leaf. A language of one row has its leaf as subroot. An empty table gives no rows.
    """
    order = ["lang", "doc_id", "leaf"]
    leaves = stored(leaves.select("doc_id", "lang", "leaf", "found"))
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()))  # the partition above the row's place in it
    part = F.shiftright("at", 33)
    runs = ordered.groupBy(F.struct("lang").alias("key"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("key").orderBy("part")
    runs = stored(  # a few rows for each partition and language
        runs.select(
            "key",
            "part",
            (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy("key")).alias("size"),
            (F.dense_rank().over(Window.orderBy("key")) - 1).cast("long").alias("tree"),
        )
    )
    largest = runs.agg(F.max("size").alias("size"), (F.max("tree") + 1).alias("trees")).first()
    placed = ordered.withColumns({"key": F.struct("lang"), "part": part}).join(runs, ["key", "part"])
    nodes = placed.select("doc_id", "lang", "found", "tree", (F.col("at") + F.col("shift")).alias("place"), "size", F.col("leaf").alias("digest"))
    rows = with_proofs(nodes, largest["size"] or 0)

    trees = largest["trees"] or 0
    tops = rows.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), F.col("top").alias("digest")
    )
    above = with_proofs(tops, trees).select(
        F.col("place").alias("tree"), F.col("path").alias("path_above"), F.col("proof").alias("proof_above"), F.col("top").alias("root")
    )
    return rows.join(above, "tree").select(
        "doc_id",
        "lang",
        F.col("digest").alias("leaf"),
        "found",
        F.col("top").alias("subroot"),
        "root",
        F.concat("path", "path_above").alias("path"),
        F.concat("proof", "proof_above").alias("proof"),
    )


def fold(leaf: str, path: str, proof: str) -> str:
    """The root that a leaf leads to with its path and proof."""
    at = 0
    for side in path:
        if side == "-":
            leaf = node_digest(leaf)
            continue
        sibling, at = proof[at : at + 64], at + 64
        leaf = node_digest(sibling + leaf if side == "L" else leaf + sibling)
    return leaf


def check_found(manifest: DataFrame) -> DataFrame:
    """Add `folded_root`, recomputed from `found` and the row's proof, and `verified`, whether it is the root.

    A row whose `found` is null wasn't found: it folds to null and isn't verified.
    """

    def folded(batches):
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("found", "path", "proof")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if leaf is None else fold(leaf, path, proof) for leaf, path, proof in rows], pa.string())],
                names=[*batch.schema.names, "folded_root"],
            )

    schema = StructType([*manifest.schema.fields, StructField("folded_root", StringType())])
    rows = manifest.mapInArrow(folded, schema)
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
