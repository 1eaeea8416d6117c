"""Near-duplicate embeddings: links by cosine within a label, and what they connect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import saved
from cartwise.llm.components import connected_components
from cartwise.llm.small_world import SmallWorld

#: Vectors in one graph.
SHARD_VECTORS = 20_000
#: First beam of a search, and the vectors of an audit.
BEAM, AUDITED = 32, 64
#: The share of their links, and of this many nearest neighbours, that must be found.
LINK_RECALL, NEAR_RECALL, NEIGHBOURS = 0.99, 0.9, 5
#: Graphs navigate in single precision; what comes this near is verified in double.
SLACK = 1e-4


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares may overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("id")
    exact = _unit(shard["vector"])
    held = cloudpickle.dumps((SmallWorld(exact.astype(np.float32)), exact, shard["id"].to_numpy(), shard["copies"].to_numpy()))
    return shard[["label", "size", "shard", "shards"]].head(1).assign(graph=held)


def _audited_search(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> list[np.ndarray]:
    """For each query, the graph's vectors that link with it, itself (at ``own``, else -1) left out.

    An audit compares some of the queries with every vector of the graph: their
    links, and their nearest neighbours however far these are, must be found.
    The beam doubles until it passes.  Once it would hold an eighth of the
    graph, all queries are compared with every vector instead.
    """
    near, width = queries.astype(np.float32), BEAM
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))

    def search(i: int, reach: float) -> np.ndarray:
        found = graph.within(near[i], reach - SLACK, width)
        return found[(exact[found] @ queries[i] >= reach) & (found != own[i])]

    truth = []
    for i in audited:
        cosines = exact @ queries[i]
        others = np.delete(cosines, own[i]) if own[i] >= 0 else cosines
        reaches = [(least, LINK_RECALL)]
        if len(others):
            reaches.append((np.sort(others)[-NEIGHBOURS:][0], NEAR_RECALL))
        truth += [(i, reach, share, np.setdiff1d(np.flatnonzero(cosines >= reach), own[i])) for reach, share in reaches]

    def passes() -> bool:
        for kind in (LINK_RECALL, NEAR_RECALL):
            asked = [(len(np.intersect1d(search(i, reach), t)), len(t)) for i, reach, share, t in truth if share == kind]
            if sum(f for f, _ in asked) < kind * sum(n for _, n in asked):
                return False
        return True

    while 8 * width < len(exact):
        if passes():
            return [search(i, least) for i in range(len(queries))]
        width *= 2
    links = []
    for at in range(0, len(queries), 256):
        close = queries[at:at + 256] @ exact.T >= least
        links += [np.setdiff1d(np.flatnonzero(row), me) for row, me in zip(close, own[at:at + 256])]
    return links


def _forest(pairs: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Those of the links that connect what all of them connect, with no ring among them."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, others in pairs:
        for b in others.tolist():
            top, low = root(a), root(b)
            if top != low:
                parent[top] = low
                kept.append((a, b))
    return kept


def _search(least: float):
    """A function that links one block of vectors with one shard's graph.

    It returns rows (id, n, other): ``n`` links of a vector, or a link that
    connects it to ``other``.
    """

    def search(key: tuple, graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        graph, exact, ids, copies = cloudpickle.loads(graphs["graph"].iloc[0])
        others, weight = queries["id"].to_numpy(), queries["copies"].to_numpy()
        own_shard = key[-1] == key[-2]  # both ends of a pair are queries there; else count the other end here
        own = np.searchsorted(ids, others) if own_shard else np.full(len(others), -1)
        found = _audited_search(graph, exact, _unit(queries["vector"]), own, least)
        n, back = np.zeros(len(others), np.int64), np.zeros(len(ids), np.int64)
        for i, at in enumerate(found):
            n[i] = copies[at].sum()
            back[at] += 0 if own_shard else weight[i]
        ends = _forest([(int(a), ids[at]) for a, at in zip(others, found)])
        degrees = pd.DataFrame({"id": np.append(others, ids), "n": np.append(n, back), "other": None})
        links = pd.DataFrame(ends, columns=["id", "other"]).assign(n=0)
        return pd.concat([degrees[degrees["n"] > 0], links]).astype({"other": "Int64"})[["id", "n", "other"]]

    return search


def link_embeddings(vectors: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                    least: float = 0.93, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is ``least`` or
    more.  ``component_id`` is the smallest key that links reach, the own one
    included, and ``kept`` marks the vectors that carry it.  Nothing links with
    a vector that is null, zero or has null or non-finite components, that has
    no label, or that has another length.

    Equal vectors count as one with copies.  Each label's vectors are dealt to
    shards by hash, each shard has a small-world graph, and each shard's vectors search the
    graphs of all shards up to their own, so every pair is looked for.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = v.isNotNull() & F.col(label).isNotNull() & finite & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(usable, v).alias("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))  # -0.0 becomes 0.0
    distinct = rows.where("vector is not null and id is not null").groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct.select("label", F.size("vector").alias("size"), F.col("first").alias("id"), "copies", "vector"))
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    sharded = distinct.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    kinds = f"label {dict(vectors.dtypes)[label]}, size int, shard int, shards int, graph binary"
    graphs = saved(sharded.groupBy("label", "size", "shard").applyInPandas(_build, kinds))
    by = ["label", "size", "shard", "block"]
    asked = graphs.withColumn("block", F.explode(F.sequence("shard", F.col("shards") - 1)))
    asking = sharded.withColumnRenamed("shard", "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("block"))))
    found = saved(asked.groupBy(*by).cogroup(asking.groupBy(*by)).applyInPandas(
        _search(least), "id bigint, n bigint, other bigint"))
    degrees = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("other is not null"), "id", "other").withColumnRenamed("node", "id")
    named = distinct.join(degrees, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(key) == F.col("component_id"))
