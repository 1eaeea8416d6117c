"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwise.llm.common import saved, text_udf
from cartwise.llm.components import connected_components

SEED = 42
BITS = 64
#: Reference fingerprints whose distances are kept in the pivot table.
PIVOTS = [xxh64_intdigest(str(i), SEED) - (1 << 63) for i in range(12)]
#: A bucket with more distinct fingerprints isn't compared pair by pair.
CROWDED = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a text, as an unsigned number; 0 without words.

    A-Z are lower-cased and words split at white space.  A bit is set when it
    is set in over half of the shingles' XXH64 hashes, repeats included.  A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "ignore").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column fingerprint (bigint, the 64 bits as a signed number)."""

    @text_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64)

    return docs.withColumn("fingerprint", fingerprint(F.col(text)))


def _distance(a: str, b: Column) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(b))


def _bucket_keys(fingerprint: str, max_bits: int) -> Column:
    """Keys of which two fingerprints at most ``max_bits`` apart share at least one.

    Cut into ``max_bits + 2`` slices, such fingerprints agree in two or more.
    """
    slices = max_bits + 2
    edges = [round(i * BITS / slices) for i in range(slices + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    return F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(fingerprint).bitwiseAND(F.lit(signed[a]).bitwiseOR(F.lit(signed[b]))).alias("bits"))
        for i, (a, b) in enumerate(combinations(range(slices), 2))])


def _links_in_buckets(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links within buckets of bounded size, through the pivot table.

    Two fingerprints can be no closer than their distances to a reference
    differ.  So a pair goes when any coordinate differs by more than
    ``max_bits``, and the survivors' own distance is verified.
    """
    table = keyed.withColumns({f"d{i}": _distance("fingerprint", F.lit(p)) for i, p in enumerate(PIVOTS)})
    a, b = table.alias("a"), table.alias("b")
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    for i in range(len(PIVOTS)):
        near &= F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits
    return a.join(b, near).where(_distance("a.fingerprint", F.col("b.fingerprint")) <= max_bits).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _links_by_midpoint(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would, without the pairs.

    Two fingerprints are within ``max_bits`` exactly when some point is within
    half of that from both.  Each is sent to all such points, a fixed number,
    and linked to the smallest that arrives there.
    """
    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [sum(1 << i for i in bits) for bits in combinations(range(BITS), n)]
    signed = [f - (1 << BITS) if f >= 1 << (BITS - 1) else f for f in flips]
    points = crowd.select("fingerprint", F.explode(F.lit(signed).cast("array<bigint>")).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    least = F.min("fingerprint").over(Window.partitionBy("point"))
    return points.select("fingerprint", least.alias("a")).where("fingerprint > a").select(
        "a", F.col("fingerprint").alias("b")).distinct()


def link_fingerprints(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within an even ``max_bits``.

    Values in buckets with over ``crowded`` others are linked through midpoints;
    there, not every close pair has a link of its own, but all are connected.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    keyed = prints.select("fingerprint").distinct().withColumn("key", F.explode(_bucket_keys("fingerprint", max_bits)))
    sizes = keyed.groupBy("key").count()
    full = sizes.where(F.col("count") > crowded).select("key")
    small = keyed.join(sizes.where(F.col("count").between(2, crowded)).select("key"), "key", "left_semi")
    crowd = keyed.join(full, "key", "left_semi").select("fingerprint").distinct()
    return _links_in_buckets(small, max_bits).distinct().unionByName(_links_by_midpoint(crowd, max_bits))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``docs`` with fingerprint and component_id, the smallest key among the linked documents.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; groups are what links connect.  Texts without words, null among
    them, have fingerprint 0 and so are one group.  Columns of these names are
    replaced.
    """
    printed = saved(add_fingerprint(docs.drop("fingerprint", "component_id"), text, shingle_words))
    first = saved(printed.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    groups = connected_components(link_fingerprints(first, max_bits), "a", "b")
    grouped = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "_group", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = grouped.join(least, "_group").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(*[c for c in printed.columns if c != "fingerprint"], "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3,
                      max_bits: int = 2) -> DataFrame:
    """One row of each group of :func:`near_duplicates`: that with the smallest key, and of equal keys any.

    A row without a key stays only in a group of such rows.
    """
    first = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    groups = near_duplicates(docs.withColumn("_first_copy", first), text, "_first_copy", shingle_words, max_bits)
    return groups.where(F.col("_first_copy").eqNullSafe(F.col("component_id"))).select(*docs.columns)
