"""SentencePiece encoding and decoding of whole tables with a published BPE model."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import count_terms, most_frequent, saved, text_udf

SPACE_MARK = "▁"
#: Chunks whose pieces are found once, through the lattice, and sent to every task.
COMMON_CHUNKS = 1 << 18
#: A chunk's cuts are bits of one number.
LATTICE_CHARS = 62
#: Ways to cut a text into chunks that no piece crosses, the finer first; a chunk starts with its spaces.
#: The first parts letters, digits and signs (the raised two among them), the second only words.
CHUNKS = (r" *[^\W\d_²]+| *(?:[^\w \n]|[_²])+| +|\n|\d", r" *[^ \n]+| +|\n")
REMEMBERED = 1 << 17


@dataclass
class Pieces:
    """A model's vocabulary, with plain spaces.

    ``scores`` has the pieces that text can form, and ``chunk`` matches the parts
    of a text that can be segmented each on its own.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    raw: list[bytes]
    chunk: re.Pattern

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a model file on the driver; it must be a BPE model with byte pieces that changes no characters."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("only lossless BPE models with byte pieces are supported")
        texts = [p.piece.replace(SPACE_MARK, " ") for p in model.pieces]
        formed = {t: i for i, (t, p) in enumerate(zip(texts, model.pieces)) if p.type == kinds.NORMAL}
        whole = [c for c in map(re.compile, CHUNKS) if all((m := c.match(t)) and m.end() == len(t) for t in formed)]
        if not whole or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("pieces across words and user-defined pieces are not supported")
        raw = [t.encode() if p.type == kinds.NORMAL else b"" for t, p in zip(texts, model.pieces)]
        bytes_at = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        for value, i in bytes_at.items():
            raw[i] = bytes([value])
        return cls(formed, {t: model.pieces[i].score for t, i in formed.items()}, [bytes_at[b] for b in range(256)], raw,
                   whole[0])

    def chunks(self, text: str | None) -> list[str]:
        """The text's chunks; the first begins with the space that encoding adds."""
        return self.chunk.findall(" " + text.replace(SPACE_MARK, " ")) if text else []

    def numbers(self, parts: list[str]) -> bytes:
        """The ids of a chunk's pieces as 32-bit numbers; a character outside the model gives its bytes."""
        ids: list[int] = []
        for part in parts:
            known = self.ids.get(part)
            ids += [known] if known is not None else [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def text(self, ids: list[int]) -> str:
        """The text of a document's ids, without the space that encoding adds."""
        whole = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")
        return whole[1:] if whole.startswith(" ") else whole


def merge_chunk(chunk: str, scores: dict[str, float]) -> list[str]:
    """The pieces of one chunk: from single characters, the best-scored neighbours that form a piece merge, leftmost first."""
    parts = [*chunk]
    if len(parts) > LATTICE_CHARS:
        return _merge_long(parts, scores)
    never = float("-inf")
    pairs = [scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
    while pairs and (best := max(pairs)) > never:
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = scores.get(parts[i] + parts[i + 1], never)
        if i:
            pairs[i - 1] = scores.get(parts[i - 1] + parts[i], never)
    return parts


def _merge_long(parts: list[str], scores: dict[str, float]) -> list[str]:
    """The same merges with a heap of the neighbours, for chunks of any length."""
    after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
    waiting: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if 0 <= i and after[i] < len(parts):
            both = parts[i] + parts[after[i]]
            if both in scores:
                heapq.heappush(waiting, (-scores[both], i, both))

    for i in range(len(parts)):
        offer(i)
    while waiting:
        _, i, both = heapq.heappop(waiting)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
            continue  # one of them has merged since
        parts[i], parts[j], after[i] = both, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [p for p in parts if p]


def segment_chunks(chunks: DataFrame, pieces: Pieces) -> DataFrame:
    """(term, cuts) for chunks of at most :data:`LATTICE_CHARS` characters; bit ``i`` of ``cuts`` is a cut before ``i``.

    The chunk's lattice has an edge for each substring that is a piece, found by
    an equi-join with the piece table.  A fold over the edges, best score first
    and then leftmost, replays the merges: an edge removes the one cut left
    inside it if its ends are still cuts.
    """
    spark = chunks.sparkSession
    longest = max(map(len, pieces.scores), default=1)
    table = spark.createDataFrame(
        pd.DataFrame([(p, s) for p, s in pieces.scores.items() if len(p) > 1], columns=["piece", "score"]), "piece string, score double")
    size = F.length("term")
    starts = chunks.where(size.between(1, LATTICE_CHARS)).select("term", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.where(F.col("start") < size - 1).select("term", "start", F.explode(
        F.sequence(F.col("start") + 2, F.least(F.col("start") + longest, size))).alias("end"))
    edges = spans.withColumn("piece", F.substr("term", F.col("start") + 1, F.col("end") - F.col("start"))).join(
        F.broadcast(table), "piece")  # as large as the model's vocabulary
    lattice = edges.groupBy("term").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("cost"), "start", "end"))).alias("edges"))

    def bit(i):
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), i)

    def merge(cuts, edge):
        inside = bit(edge["end"]) - bit(edge["start"] + 1)
        ends = bit(edge["start"]).bitwiseOR(bit(edge["end"]))
        whole = (cuts.bitwiseAND(ends) == ends) & (F.bit_count(cuts.bitwiseAND(inside)) == 1)
        return F.when(whole, cuts.bitwiseAND(F.bitwise_not(inside))).otherwise(cuts)

    return lattice.select("term", F.aggregate("edges", bit(F.length("term") + 1) - 1, merge).alias("cuts"))


def common_chunks(docs: DataFrame, pieces: Pieces, text: str = "text", most: int = COMMON_CHUNKS) -> dict[str, bytes]:
    """The ids of the most frequent chunks that have a lattice, ``most`` at most."""
    counts = saved(count_terms(docs, pieces.chunks, "string", text))
    found = segment_chunks(most_frequent(counts, most).select("term"), pieces).toPandas()
    table = {}
    for term, cuts in zip(found["term"], found["cuts"]):
        at = [i for i in range(len(term) + 1) if cuts >> i & 1]
        table[term] = pieces.numbers([term[a:b] for a, b in zip(at, at[1:])])
    return table


def encode_text(docs: DataFrame, pieces: Pieces, text: str = "text", common: int = COMMON_CHUNKS,
                decoded: str | None = None) -> DataFrame:
    """``docs`` with the column piece_ids (array<int>), replacing one of that name: what the model's own library gives.

    Null gives null and an empty text no pieces.  Frequent chunks are looked
    up; the rest are merged where they stand.  With ``decoded``, a column of
    that name has the text that the ids decode to, from the same pass.
    """
    known = common_chunks(docs, pieces, text, common)

    @text_udf("piece_ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        @lru_cache(REMEMBERED)
        def other(chunk: str) -> bytes:
            return pieces.numbers(merge_chunk(chunk, pieces.scores))

        def ids(text: str) -> np.ndarray:
            chunks = pieces.chunks(text)
            found = [k if k is not None else other(c) for c, k in zip(chunks, map(known.get, chunks))]
            return np.frombuffer(b"".join(found), np.int32)

        for texts in batches:
            found = [None if t is None else ids(t) for t in texts]
            back = [None if not decoded or n is None else pieces.text(n.tolist()) for n in found]
            yield pd.DataFrame({"piece_ids": pd.Series(found, dtype=object), "decoded": pd.Series(back, dtype=object)})

    names = {"piece_ids": "piece_ids"} | ({"decoded": decoded} if decoded else {})
    coded = docs.withColumn("_encoded", encode(F.col(text)))
    kept = [c for c in docs.columns if c not in names.values()]
    return coded.select(*kept, *[F.col(f"_encoded.{field}").alias(name) for field, name in names.items()])


def decode_pieces(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in the column ``to``.

    It equals the encoded text, but for the model's own space mark, which comes
    back as a space.  Null gives null.
    """

    @text_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series([None if n is None else pieces.text(n.tolist()) for n in lists], dtype=object)

    return encoded.withColumn(to, decode(F.col(ids)))
