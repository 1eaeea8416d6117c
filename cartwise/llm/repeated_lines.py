"""Removes lines that many documents share, through a minimal perfect hash of the repeated lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import let, lower_ascii, saved, small_batches

#: White space that doesn't tell lines apart at their ends.
EDGES = " \t\n\x0b\x0c\r"
#: Repeated lines whose arrays are sent to every task, at 20 bytes each; more are joined.
MOST_INDEXED = 1 << 22
#: Repeated lines that share one hash function, about.
SHARD_LINES = 1 << 16
#: Bits for each line that is still without a place.
ROOM = 2
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int) -> Column:
    """A number for each line, equal for equal lines but for case (A-Z) and outer white space; 0 for shorter ones."""

    def key(line):
        return F.when(F.char_length(line) >= min_chars, F.xxhash64(lower_ascii(line))).otherwise(F.lit(0).cast("long"))

    return F.transform(_lines(text), lambda line: let(F.btrim(line, F.lit(EDGES)), key))


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 40,
                   min_docs: int = 5) -> DataFrame:
    """(line, docs, last) of the lines in at least ``min_docs`` documents; ``last`` stands for the largest key."""
    held = docs.select(F.col(key).alias("_key"), F.explode(F.array_distinct(line_keys(F.col(text), min_chars))).alias("line"))
    return held.where("line != 0").groupBy("line").agg(
        F.count(F.lit(1)).alias("docs"), F.xxhash64(F.max("_key")).alias("last")).where(F.col("docs") >= min_docs)


# Minimal perfect hash ---------------------------------------------------------

def _slots(lines: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """Each line's slot among ``size`` at one level."""
    x = (lines ^ np.uint64((level + 1) * _MIX[0] % (1 << 64))) * np.uint64(_MIX[1])
    x = (x ^ x >> np.uint64(31)) * np.uint64(_MIX[0])
    return (x >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)


def place_lines(lines: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The sizes of the levels, and their bits, that give each of ``lines`` (distinct) a bit of its own.

    At each level the lines that are alone in their slot set its bit; the
    others go on to the next.  A line's index is the number of bits before its own.
    """
    sizes, words = [], []
    while len(lines):
        size = -(-ROOM * len(lines) // 64) * 64
        slot = _slots(lines, len(sizes), size)
        alone = np.bincount(slot.astype(np.int64), minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        lines = lines[~alone[slot]]
    return sizes, np.concatenate([np.empty(0, "<u8"), *words])


@dataclass
class LineIndex:
    """The repeated lines of a corpus as arrays.

    ``sizes[level, shard]`` slots begin at bit ``starts[level, shard]`` of ``words``;
    ``before`` counts the bits before each word.  A line's index leads to its
    ``fingerprints``, which show whether it is a repeated line at all, to the
    number of ``docs`` that have it and to the ``last`` of them.
    """

    sizes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    docs: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, repeated: DataFrame, rows: int) -> LineIndex:
        """From the table of repeated lines; each shard's hash is built in a task of its own."""
        bits = max(0, (rows // SHARD_LINES).bit_length())

        def place(shard: pd.DataFrame) -> pd.DataFrame:
            lines = shard["line"].to_numpy(np.int64).view(np.uint64)
            sizes, words = place_lines(lines)
            alone = cls._over([sizes], words, [], [], [])
            order = np.empty(len(lines), np.int64)
            order[alone.places(lines, np.zeros(len(lines), np.int64))] = np.arange(len(lines))
            return pd.DataFrame({"shard": shard["shard"].iloc[:1], "sizes": [sizes], "words": [words.tobytes()], **{
                name: [shard[name].to_numpy(kind)[order].tobytes()] for name, kind in cls.ARRAYS.items()}})

        shards = repeated.withColumn("shard", F.shiftrightunsigned("line", 64 - bits) if bits else F.lit(0).cast("long"))
        built = shards.groupBy("shard").applyInPandas(
            place, "shard long, sizes array<int>, words binary, line binary, docs binary, last binary").toPandas()
        by_shard = built.set_index("shard").reindex(range(1 << bits))
        sizes = [s if isinstance(s, (list, np.ndarray)) else [] for s in by_shard["sizes"]]
        whole = {name: np.frombuffer(b"".join(by_shard[name].dropna()), kind)
                 for name, kind in {"words": np.uint64, **cls.ARRAYS}.items()}
        return cls._over(sizes, whole["words"], whole["line"], whole["docs"], whole["last"])

    @classmethod
    def _over(cls, sizes, words, lines, docs, last) -> LineIndex:
        levels = np.zeros((len(sizes), max(map(len, sizes), default=0)), np.int64)
        for shard, own in enumerate(sizes):
            levels[shard, :len(own)] = own
        starts = (np.cumsum(levels) - levels.ravel()).reshape(levels.shape)
        before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        return cls(levels.T.copy(), starts.T.copy(), words, before, np.asarray(lines, np.int64).view(np.uint64),
                   np.asarray(docs), np.asarray(last))

    def places(self, lines: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Each line's index; any index, or -1, for a line that isn't here."""
        found, left = np.full(len(lines), -1), np.arange(len(lines))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            left = left[sizes[shard[left]] > 0]
            at = starts[shard[left]] + _slots(lines[left], level, sizes[shard[left]]).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.before[at >> 6] + np.bitwise_count(below))[here]
            left = left[~here]
        return found

    def repeated(self, lines: np.ndarray, doc: np.ndarray, min_docs: int) -> np.ndarray:
        """True for lines that at least ``min_docs`` documents have, the last of them not being ``doc``."""
        lines = lines.view(np.uint64)
        if not len(self.fingerprints):
            return np.zeros(len(lines), bool)
        bits = self.sizes.shape[1].bit_length() - 1
        shard = (lines >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(lines), np.int64)
        at = self.places(lines, shard)
        return (at >= 0) & (self.fingerprints[at] == lines) & (self.docs[at] >= min_docs) & (self.last[at] != doc)


LineIndex.ARRAYS = {"line": np.int64, "docs": np.int32, "last": np.int64}


# Removal ----------------------------------------------------------------------

def _probe(docs: DataFrame, index: LineIndex, text: str, key: str, min_chars: int, min_docs: int) -> DataFrame:
    small_batches()

    @F.pandas_udf("array<boolean>")
    def repeated(lines: pd.Series, doc: pd.Series) -> pd.Series:
        sizes = lines.map(len).to_numpy(np.int64)
        gone = index.repeated(np.concatenate([*lines]).astype(np.int64), np.repeat(doc.to_numpy(np.int64), sizes), min_docs)
        return pd.Series(np.split(gone, np.cumsum(sizes)[:-1]), dtype=object)

    marked = docs.withColumn("_gone", repeated(line_keys(F.col(text), min_chars), F.xxhash64(key)))
    lines = _lines(F.col(text))
    kept = marked.withColumn("_kept", F.filter(lines, lambda line, i: ~F.get("_gone", i)))
    return kept.withColumns({"n_lines": F.size("_gone").cast("long"), "n_dropped": (F.size("_gone") - F.size("_kept")).cast("long"),
                             text: F.array_join("_kept", "\n")})


def _join(docs: DataFrame, repeated: DataFrame, text: str, key: str, min_chars: int) -> DataFrame:
    rows = saved(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")))
    lines = rows.select("_row", F.xxhash64(f"_doc.{key}").alias("_key"), F.posexplode(F.arrays_zip(
        _lines(F.col(f"_doc.{text}")).alias("text"), line_keys(F.col(f"_doc.{text}"), min_chars).alias("line"))).alias("_at", "_line"))
    found = lines.join(repeated.select(F.col("line").alias("_same"), "last"), F.col("_line.line") == F.col("_same"), "left")
    stays = F.col("last").isNull() | (F.col("last") == F.col("_key"))
    whole = found.groupBy("_row").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~stays).alias("n_dropped"),
        F.array_sort(F.collect_list(F.when(stays, F.struct("_at", "_line.text")))).alias("_kept"))
    return rows.join(whole, "_row").select("_doc.*", "n_lines", "n_dropped", "_kept").withColumn(
        text, F.array_join(F.transform("_kept", lambda line: line["text"]), "\n"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 40, min_docs: int = 5,
                        most_indexed: int = MOST_INDEXED) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them share, and with n_lines (before) and n_dropped.

    Lines are equal if they differ only in the case of A-Z and in white space at
    their ends; those under ``min_chars`` characters always stay.  A shared line
    stays in the document with the largest ``key``: all of its copies there, and
    in each row of a repeated key.  A null key comes before all others.  A null text counts as one
    empty line.  Columns named n_lines and n_dropped are replaced.

    Up to ``most_indexed`` shared lines are looked up in arrays in every task,
    so that the documents don't move; more are joined to the documents' lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    repeated = saved(repeated_lines(docs, text, key, min_chars, min_docs))
    rows = repeated.count()
    if rows <= most_indexed:
        found = _probe(docs, LineIndex.build(repeated, rows), text, key, min_chars, min_docs)
    else:
        found = _join(docs, repeated, text, key, min_chars)
    return found.select(*docs.columns, "n_lines", "n_dropped")
