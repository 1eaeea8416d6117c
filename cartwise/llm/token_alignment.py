"""Aligns the tokens of two tokenizers by the bytes that they cover."""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import most_frequent, saved, small_batches

#: How byte-level BPE splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
#: Words whose pieces a task remembers.
REMEMBERED = 1 << 18
#: Token pairs whose counts are sent to every task, at 16 bytes each; the rarer ones are joined.
COMMON_LINKS = 1 << 20


class ByteTokens:
    """A byte-level BPE vocabulary from its JSON file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = {t["content"] for t in model["added_tokens"]}
        self.ranks = {bytes(map(shown.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["model"]["merges"]]
        ids = [model["model"]["vocab"][m] for m in merged]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"] or ids != sorted(ids):
            raise ValueError("only byte-level BPE with ids in the order of its merges is supported")
        self.raw = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.raw[i] = token

    def encoder(self):
        """A function from a text to its token ids."""
        from tiktoken import Encoding

        coding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})
        return lambda text: coding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A SentencePiece BPE vocabulary that adds a space before the text and has pieces for single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as f:
            self.model = f.read()
        pieces = SentencePieceProcessor(model_proto=self.model)
        names = [pieces.id_to_piece(i) for i in range(len(pieces))]
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
            raise ValueError("pieces with a space after another character are not supported")
        self.raw = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                    for i, name in enumerate(names)]

    def encoder(self):
        """A function from a text with its added space to its token ids; words are coded once, since no piece goes on after one."""
        from sentencepiece import SentencePieceProcessor

        pieces, words = SentencePieceProcessor(model_proto=self.model), re.compile(" +[^ ]*")
        alone = np.int32(pieces.piece_to_id(SPACE_MARK)).tobytes()

        @lru_cache(REMEMBERED)
        def word(spaced: str) -> bytes:
            return np.array(pieces.encode(spaced[1:]), np.int32).tobytes() if len(spaced) > 1 else alone

        return lambda text: np.frombuffer(b"".join(map(word, words.findall(text))), np.int32).astype(np.int64)


# Alignment --------------------------------------------------------------------

def gallop(short: Sequence[int], long: Sequence[int]) -> list[int]:
    """For each of ``short``, the index of the first of ``long`` that is no smaller.

    Both ascend, and the last of ``long`` is no smaller than any of ``short``.
    From the place of the one before, the steps double until they have passed
    it; a binary search ends in the last step.
    """
    at, last, found = 0, len(long) - 1, []
    for end in short:
        if long[at] < end:
            low, step = at + 1, 1
            while low + step <= last and long[low + step - 1] < end:
                low += step
                step *= 2
            at = bisect_left(long, end, low, min(low + step, last))
        found.append(at)
    return found


def align_ends(short: list[int], long: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, common): the range of ``long`` that each token of ``short`` overlaps, and whether they end together.

    The lists hold the tokens' ends, the last of which is the same.
    """
    last = np.array(gallop(short, long), np.int64)
    common = np.array(long, np.int64)[last] == np.array(short, np.int64)
    first = np.zeros(len(last), np.int64)
    first[1:] = last[:-1] + common[:-1]
    return first, last, common


def _spelled(size: int) -> np.ndarray:
    """The ids below ``size`` as text, followed by what comes after a token: within its side, or at the side's end."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)


def group_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, spelled: np.ndarray) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of both sides in each group; ``a_ends`` and ``b_ends`` index each group's last token."""
    out = np.empty(len(a) + len(b), object)
    a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_mark[a_ends], b_mark[b_ends] = 1, 2
    a_group, b_group = np.cumsum(a_mark) - a_mark, np.cumsum(b_mark) // 2 - b_mark // 2
    out[np.arange(len(a)) + np.append(0, b_ends + 1)[a_group]] = spelled[a_mark, a]
    out[np.arange(len(b)) + (a_ends + 1)[b_group]] = spelled[b_mark, b]
    return "".join(out.tolist())[:-1]


def align_tokens(docs: DataFrame, a: ByteTokens, b: PieceTokens, text: str = "text") -> DataFrame:
    """``docs`` with how the tokens of ``a`` and ``b`` cover each text, a space before it.

    Adds n_a and n_b, the numbers of tokens; n_groups, of stretches between places
    where tokens of both end; groups, their ids (see :func:`group_text`); and links,
    the pairs of tokens that overlap, as ``a`` id * 2**32 + ``b`` id, with how often
    each comes up in times.  Columns of these names are replaced.

    A text that is null or empty, or whose tokens don't spell it, has no tokens.
    """
    small_batches()
    widths = [np.array([len(t) for t in side.raw]) for side in (a, b)]

    @F.pandas_udf("n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders, spelled = (a.encoder(), b.encoder()), _spelled(max(len(a.raw), len(b.raw)))

        def one(text: str | None):
            spaced = " " + (text or "")
            sides = [encode(spaced) for encode in encoders] if text else []
            if not sides or any(b"".join([side.raw[i] for i in ids.tolist()]) != spaced.encode() for side, ids in zip((a, b), sides)):
                return 0, 0, 0, "", [], []
            ends = [[*accumulate(width[ids].tolist())] for width, ids in zip(widths, sides)]
            driver = int(len(sides[1]) < len(sides[0]))
            first, last, common = align_ends(ends[driver], ends[1 - driver])
            cuts = [np.flatnonzero(common), last[common]]
            size = last - first + 1
            other = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            pair = [np.repeat(sides[driver], size), sides[1 - driver][other]]
            if driver:
                cuts.reverse()
                pair.reverse()
            links, times = np.unique(pair[0] << 32 | pair[1], return_counts=True)
            return len(sides[0]), len(sides[1]), len(cuts[0]), group_text(*sides, *cuts, spelled), links, times

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["n_a", "n_b", "n_groups", "groups", "links", "times"])

    added = ["n_a", "n_b", "n_groups", "groups", "links", "times"]
    kept = [c for c in docs.columns if c not in added]
    return docs.withColumn("_aligned", align(F.col(text))).select(*kept, "_aligned.*")


# Corpus counts ----------------------------------------------------------------

def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how many documents have each pair of tokens linked, and whether no other pair of its ``a`` id has more."""
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")))
    token = F.shiftright("link", 32)
    most = counts.groupBy(token.alias("_a")).agg(F.max("n").alias("_most"))  # one row a token of the vocabulary
    return counts.join(F.broadcast(most), token == F.col("_a")).select("link", "n", (F.col("n") == F.col("_most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """``aligned`` with n_links, n_best (links that are the best of their ``a`` id) and count_sum, in place of links and times.

    The most frequent pairs, ``common`` at most, are looked up in every task.
    Only the rarer ones are dealt out to be joined with their counts.
    """
    small_batches()
    sent = most_frequent(counts, common).toPandas().sort_values("link")
    keys, n, best = sent["link"].to_numpy(np.int64), sent["n"].to_numpy(np.int64), sent["best"].to_numpy(np.int64)

    @F.pandas_udf("n_links long, n_best long, count_sum long, rare array<struct<link:long,times:int>>")
    def rate(links: pd.Series, times: pd.Series) -> pd.DataFrame:
        rows = []
        for link, time in zip(links, times):
            at = np.minimum(np.searchsorted(keys, link), len(keys) - 1) if len(keys) else np.zeros(len(link), np.int64)
            known = keys[at] == link if len(keys) else np.zeros(len(link), bool)
            at, seen = at[known], time[known]
            rare = [{"link": x, "times": t} for x, t in zip(link[~known].tolist(), time[~known].tolist())]
            rows.append((int(time.sum()), int((best[at] * seen).sum()), int((n[at] * seen).sum()), rare))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum", "rare"])

    kept = [c for c in aligned.columns if c not in ("links", "times", "n_links", "n_best", "count_sum")]
    rated = saved(aligned.withColumn("_rated", rate("links", "times")).select(
        *kept, "_rated.*", F.monotonically_increasing_id().alias("_row")))
    rare = rated.select("_row", F.inline("rare")).join(counts, "link").groupBy("_row").agg(
        F.sum(F.col("best").cast("long") * F.col("times")).alias("_best"), F.sum(F.col("n") * F.col("times")).alias("_sum"))
    whole = rated.join(rare, "_row", "left")
    return whole.select(*kept, "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
