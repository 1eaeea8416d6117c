"""A Merkle tree over a dataset: one digest for all of it, and for each row a proof that it belongs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.sizing import broadcast_if_small
from cartwise.llm.common import in_written_order, saved

#: Nodes under one parent.
FAN = 8
#: Levels that are nested in one row, which so holds at most FAN ** LEVELS leaves.
LEVELS = 3
#: Groups or blocks whose proofs, of a few kilobytes each, are sent to the tasks; more are joined by shuffling.
SMALL = 10_000
STEP = "struct<left:string,right:string>"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value; ``-`` for null."""

    def one(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(one, fields)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The digest that ``leaf`` and its ``proof`` lead to: the tree's root, if both are unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """(tree, size, rank, digest, kids): each row a block of FAN ** LEVELS neighbours of ``nodes``, one inside another.

    ``nodes`` has (tree, size, rank, digest, body); ``size`` is the number of nodes
    in the tree.  The last digit of the rank is grouped away at each level.  A
    tree that has one node left at a level goes up unchanged.
    """
    digits = [f"_d{i}" for i in range(LEVELS)]
    whole = nodes.select("tree", "size", F.floor(F.col("rank") / FAN ** LEVELS).alias("rank"), F.struct("digest", "body").alias("node"), *[
        (F.floor(F.col("rank") / FAN ** i) % FAN).cast("int").alias(d) for i, d in enumerate(digits)])
    whole = whole.repartition("tree", "rank")
    for level, digit in enumerate(digits):
        kids = F.array_sort(F.collect_list(F.struct(digit, "node")), lambda a, b: a[digit] - b[digit])
        run = whole.groupBy("tree", "size", "rank", *digits[level + 1:]).agg(F.transform(kids, lambda kid: kid["node"]).alias("kids"))
        joined = F.sha2(F.array_join(F.transform("kids", lambda kid: kid["digest"]), ""), 256)
        digest = F.when(F.col("size") > FAN ** level, joined).otherwise(F.col("kids")[0]["digest"])
        whole = run.withColumn("node", F.struct(digest.alias("digest"), F.col("kids").alias("body"))).drop("kids")
    return whole.select("tree", "size", "rank", "node.digest", F.col("node.body").alias("kids"))


def _unnested(blocks: DataFrame) -> DataFrame:
    """(tree, rank, digest, body, proof, top) of the nodes in ``blocks``, whose column ``proof`` goes on above them."""
    inner = blocks
    for level in reversed(range(LEVELS)):

        def beside(kid, i):
            left = F.array_join(F.transform(F.slice("kids", F.lit(1), i), lambda k: k["digest"]), "")
            right = F.array_join(F.transform(F.slice("kids", i + 2, F.lit(FAN)), lambda k: k["digest"]), "")
            return F.struct(i.alias("i"), kid.alias("kid"), F.struct(left.alias("left"), right.alias("right")).alias("step"))

        each = inner.select("tree", "size", "top", "proof", "rank", F.explode(F.transform("kids", beside)).alias("at"))
        proof = F.when(F.col("size") > FAN ** level, F.concat(F.array("at.step"), "proof")).otherwise(F.col("proof"))
        inner = each.select("tree", "size", "top", (F.col("rank") * FAN + F.col("at.i")).alias("rank"), "at.kid.digest",
                            F.col("at.kid.body").alias("kids" if level else "body"), proof.alias("proof"))
    return inner.drop("size")


def _grown(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The written blocks over ``nodes``, the lowest first, until each tree (of ``largest`` nodes at most) has one row."""
    passes = []
    while not passes or largest > 1:
        passes.append(saved(_nested(nodes)))
        largest = -(-largest // FAN ** LEVELS)
        nodes = passes[-1].select("tree", F.ceil(F.col("size") / FAN ** LEVELS).alias("size"), "rank", "digest",
                                  F.lit(None).cast("string").alias("body"))
    return passes


def _proven(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes under ``passes`` with their proofs; ``tops`` has each tree's own proof, and ``top``, which its nodes carry."""
    above = tops.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        # Blocks are joined with what is above them; leaves never are.
        found = _unnested(blocks.join(broadcast_if_small(above.select("tree", "rank", "proof", "top"), SMALL), ["tree", "rank"]))
        above = found if blocks is passes[0] else saved(found.select("tree", "rank", "proof", "top"))
    return above


def merkle_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
                    key: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """(key, leaf, subroot, root, proof) for each row, and the columns in ``carry``.

    A row's ``leaf`` is the digest of its ``fields``.  The leaves of each
    ``group`` are ordered by ``key``; every eight neighbours become the digest of
    their digests, and so on, until the group has one: its ``subroot``.  The
    subroots, ordered by group, lead to the ``root`` in the same way.  ``proof``
    has what stands left and right of the row's branch at each level from the
    leaf up; :func:`fold_proof` leads from a leaf to the root with it.

    Null groups and keys come first.  Repeated keys are ordered by leaf; equal
    rows are leaves of their own.  An empty table gives no rows.
    """
    leaves = docs.select(F.col(group).alias("_group"), F.col(key).alias("_key"), leaf_digest(*fields).alias("digest"),
                         F.struct(F.col(key).alias("key"), *carry).alias("body"))
    placed = in_written_order(saved(leaves.orderBy("_group", "_key", "digest")), "_at")
    groups = placed.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("size"))
    trees = saved(in_written_order(saved(groups.orderBy("_group")), "tree"))
    largest, count = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    sides = broadcast_if_small(trees.withColumnRenamed("_group", "_same"), SMALL)
    nodes = placed.join(sides, F.col("_group").eqNullSafe(F.col("_same")))
    below = _grown(nodes.select("tree", "size", (F.col("_at") - F.col("_first")).alias("rank"), "digest", "body"), largest)

    subroots = below[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                F.col("tree").alias("rank"), "digest", F.lit(None).cast("string").alias("body"))
    top = _grown(subroots, count)
    root = top[-1].select("tree", F.array().cast(f"array<{STEP}>").alias("proof"), F.struct(F.col("digest").alias("root")).alias("top"))
    tops = saved(_proven(top, root).select(F.col("rank").alias("tree"), "proof", F.struct(
        F.col("digest").alias("subroot"), "top.root").alias("top")))
    return _proven(below, tops).select(F.col("body.key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof",
                                       *[F.col(f"body.{c}").alias(c) for c in carry])
