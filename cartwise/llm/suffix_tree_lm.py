"""A probabilistic suffix tree over the bytes of texts, and word frequencies, to score documents with."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import count_terms, most_frequent, saved, small_batches, text_udf

#: Longest context, in bytes; with the next byte it must fit in eight.
DEPTH = 5
#: A context needs this share of all symbols, so a level has at most its inverse.
MIN_SHARE = 2e-5
#: Gain in log-likelihood over the next shorter context that keeps a context, in nats for each free symbol.
MIN_GAIN = 4.0
#: Words whose counts are sent to every task; the rest are joined.
COMMON_WORDS = 1 << 18
#: Chance that a token is spelled by the tree, not drawn by its frequency.
SPELLED = 0.5
#: Ends a text.  Words are split at white space, so no word holds it.
END = b"\n"
CHUNK = 1 << 21


def text_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, split at white space; none for null."""
    return (text or "").encode("utf-8", "ignore").lower().split()


# Counting ------------------------------------------------------------------

def _tokens(text: str | None) -> list[bytes]:
    return [*text_words(text), b""]


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word binary, n) over all of ``texts``; the end of a text counts as the empty word."""
    return count_terms(texts, _tokens, "binary", text).withColumnRenamed("term", "word")


def _windows(words: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the spaced words and the end: the ``depth`` bytes before it and the byte, oldest lowest."""
    data = END * depth + b" ".join([*words, END])
    held = np.ndarray((len(data) - depth,), "<u8", data + bytes(8), strides=(1,))
    return held & np.uint64((1 << 8 * (depth + 1)) - 1)


def _sums(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if n is None:
        return np.unique(keys, return_counts=True)
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, n).astype(np.int64)


def _count_windows(depth: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size, done = [], 0, []
        for batch in batches:
            for text in batch["text"]:
                waiting.append(_windows(text_words(text), depth))
                size += len(waiting[-1])
                if size > CHUNK:
                    done.append(_sums(np.concatenate(waiting)))
                    waiting, size = [], 0
            if len(done) > 16:
                done = [_sums(*map(np.concatenate, zip(*done)))]
        if waiting:
            done.append(_sums(np.concatenate(waiting)))
        if done:
            keys, n = _sums(*map(np.concatenate, zip(*done)))
            yield pd.DataFrame({"window": keys.astype(np.int64), "n": n})

    return count


def context_counts(texts: DataFrame, text: str = "text", depth: int = DEPTH, min_share: float = MIN_SHARE) -> DataFrame:
    """(depth, context, symbol, n, total) for every context with ``min_share`` of all symbols.

    ``n`` counts ``symbol`` after the context and ``total`` all symbols there.
    """
    small_batches()
    each = texts.select(F.col(text).alias("text")).mapInPandas(_count_windows(depth), "window bigint, n bigint")
    level = saved(each.groupBy("window").agg(F.sum("n").alias("n")))
    symbols = level.agg(F.sum("n")).first()[0] or 0
    levels = []
    for d in range(depth, -1, -1):
        split = level.withColumns({"context": F.col("window").bitwiseAND((1 << 8 * d) - 1), "symbol": F.shiftright("window", 8 * d)})
        total = F.sum("n").over(Window.partitionBy("context"))  # at most 256 rows each
        levels.append(split.select(F.lit(d).alias("depth"), "context", "symbol", "n", total.alias("total") if d else F.lit(
            symbols).alias("total")).where(F.col("total") >= symbols * min_share))
        if d:  # the next level forgets the oldest byte
            level = saved(level.groupBy(F.shiftright("window", 8).alias("window")).agg(F.sum("n").alias("n")))
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.unionByName(level)
    return saved(whole)


# The tree --------------------------------------------------------------------

@dataclass
class SuffixTree:
    """``children[node, byte]`` is the node whose context has that byte before the node's; 0 is none.

    Node 1 is the empty context.  Deeper nodes have larger numbers.
    ``log10[node, byte]`` is the probability of the next byte.
    """

    depth: int
    children: np.ndarray
    log10: np.ndarray

    def spell(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each word with its space, then of the end.

        Every byte follows the longest context in the tree that ends before it.
        """
        windows, spelled = _windows(words, self.depth), []
        for start in range(0, len(windows), CHUNK):
            raw = windows[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
            node = longest = np.ones(len(raw), np.int32)
            for d in range(1, self.depth + 1):
                node = self.children[node, raw[:, self.depth - d]]
                longest = np.maximum(longest, node)
            spelled.append(self.log10[longest, raw[:, self.depth]])
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        return np.add.reduceat(np.concatenate(spelled), starts, dtype=float)


def _passing_contexts(counts: DataFrame, min_gain: float) -> DataFrame:
    """(depth, context) whose next symbols diverge from those of the context without its oldest byte."""
    shorter = counts.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("rest"), "symbol",
                            F.col("n").alias("_n"), F.col("total").alias("_total"))
    both = counts.where("depth > 0").withColumn("rest", F.shiftright("context", 8)).join(shorter, ["depth", "rest", "symbol"])
    gain = F.sum(F.col("n") * F.log(F.col("n") * F.col("_total") / F.col("total") / F.col("_n")))
    return both.groupBy("depth", "context").agg(gain.alias("gain"), F.count(F.lit(1)).alias("symbols")).where(
        F.col("gain") >= min_gain * F.col("symbols")).select("depth", "context")


def grow_tree(counts: DataFrame, depth: int = DEPTH, min_gain: float = MIN_GAIN) -> SuffixTree:
    """The tree of the contexts that pass the divergence test, and of their suffixes.

    The shares that :func:`context_counts` asks for bound its size.  A node's
    distribution is smoothed with that of the next shorter context, weighted by
    the number of distinct symbols seen; the root's with equal chances.
    """
    nodes = {(0, 0)}
    for r in _passing_contexts(counts, min_gain).toPandas().itertuples(index=False):
        nodes |= {(d, int(r.context) >> 8 * (r.depth - d)) for d in range(1, r.depth + 1)}
    order = sorted(nodes)
    number = {node: i + 1 for i, node in enumerate(order)}
    spark = counts.sparkSession
    table = spark.createDataFrame(pd.DataFrame(
        [(d, c, i) for (d, c), i in number.items()], columns=["depth", "context", "node"]), "depth int, context bigint, node int")
    seen = counts.join(F.broadcast(table), ["depth", "context"]).select("node", "symbol", "n").toPandas()
    n = np.zeros((len(order) + 1, 256), np.float32)
    n[seen["node"], seen["symbol"]] = seen["n"]
    children = np.zeros((len(order) + 1, 256), np.int32)
    for (d, context), node in number.items():
        kinds = max(1, np.count_nonzero(n[node]))
        shorter = number[d - 1, context >> 8] if d else 0
        before = n[shorter] if d else np.float32(1 / 256)
        n[node] = (n[node] + kinds * before) / (n[node].sum(dtype=float) + kinds)
        if d:
            children[shorter, context & 255] = node
    return SuffixTree(depth, children, np.log10(n, where=n > 0, out=np.zeros_like(n)))


# Scoring -----------------------------------------------------------------------

def score_texts(docs: DataFrame, counts: DataFrame, tree: SuffixTree, text: str = "text", smoothing: float = 0.1,
                spelled: float = SPELLED, common_words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end.  ``base_score`` sums
    ``log10((c + smoothing) / (N + smoothing * (V + 1)))`` with the token's count
    ``c`` among the ``N`` counted tokens of ``V`` kinds; ``n_known`` are those with
    a count.

    ``score`` is the model's log10 probability of the tokens.  A token is spelled
    by the suffix tree with the chance ``spelled``, else drawn by its frequency;
    an unknown one can only be spelled.  So the chances of all that could come
    next add up to one.  A
    null or empty text has the end alone.  Columns of these names are replaced.
    """
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    size = counts.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("V")).first()
    total = size["N"] or 0
    below = total + smoothing * (size["V"] + 1)
    frequent = most_frequent(counts, common_words).toPandas()
    common = dict(zip(map(bytes, frequent["word"]), frequent["n"].tolist()))
    drawn = (1 - spelled) / max(total, 1)

    @text_udf("n_tokens bigint, n_common bigint, common_base double, common_score double, "
                  "others array<binary>, others_spelled array<double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tokens = _tokens(text)
            by_tree = tree.spell(tokens[:-1])
            n = np.array([common.get(w, 0) for w in tokens], float)
            known = n > 0
            rest = np.flatnonzero(~known)
            mixed = drawn * n[known] + spelled * 10.0 ** by_tree[known]
            rows.append((len(tokens), len(tokens) - len(rest), np.log10((n[known] + smoothing) / below).sum(),
                         np.log10(mixed).sum(), [tokens[i] for i in rest], by_tree[rest]))
        return pd.DataFrame(rows, columns=[
            "n_tokens", "n_common", "common_base", "common_score", "others", "others_spelled"])

    kept = [c for c in docs.columns if c not in (*made, text)]
    scored = docs.withColumn("_s", score(F.col(text))).select(*kept, F.monotonically_increasing_id().alias("_row"), "_s.*")
    scored = saved(scored)
    others = scored.select("_row", F.inline(F.arrays_zip("others", "others_spelled"))).withColumnRenamed(
        "others", "word").join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    mixed = F.when(n > 0, F.log10(drawn * n + spelled * F.pow(F.lit(10.0), "others_spelled"))).otherwise(
        F.col("others_spelled") + float(np.log10(spelled)))
    rest = others.groupBy("_row").agg(
        F.sum(F.log10((n + smoothing) / below)).alias("_base"), F.sum(mixed).alias("_score"), F.count("n").alias("_known"))
    none = F.lit(0.0)
    return scored.join(rest, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common_base") + F.coalesce("_base", none)).alias("base_score"),
        (F.col("common_score") + F.coalesce("_score", none)).alias("score"))
