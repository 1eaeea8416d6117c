"""Language identification with Bloom filters that hold a bit for every language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import text_udf

UNKNOWN = "und"
#: Documents of each language that the filters are learned from, about; more are thinned out by hash.
SAMPLE_DOCS = 20_000
#: Documents without a gram that are added to a language's own before its grams are taken from others.
DOUBT_DOCS = 10
#: Slots of the filter; each has one bit per language, in words of up to 64.
SLOTS = 1 << 20
#: Odd multipliers that spread a four-byte gram over the slots, one for each hash.
SPREAD = (0x9E3779B1, 0x85EBCA77)
PIECE = 1 << 20


def text_grams(text: str) -> Iterator[np.ndarray]:
    """Every run of four UTF-8 bytes of the lower-cased text, piece by piece, as numbers."""
    for start in range(0, len(text), PIECE):
        piece = f" {text[start:start + PIECE].lower()} ".encode("utf-8", "ignore")
        raw = np.frombuffer(piece, np.uint8).astype(np.uint32)
        yield raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def gram_slots(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    return [(grams * np.uint32(m)) >> shift for m in SPREAD]


def _bit_counts(words: Iterable[np.ndarray], languages: int) -> list[int]:
    """How many entries have each language's bit."""
    return [np.count_nonzero(word & word.dtype.type(1 << i))
            for n, word in enumerate(words) for i in range(min(64, languages - 64 * n))]


@dataclass
class LanguageFilters:
    """``slots[l // 64, i]`` has bit ``l % 64`` set when a gram of ``languages[l]`` falls in slot ``i``.

    The grams' bits of all languages are read at once: the AND of a gram's slots
    is the set of languages that contain it, but for false positives.
    ``by_chance[l]`` is their rate.  Languages are in order of their documents;
    ``first_share`` is the first one's part of them all.
    """

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray
    first_share: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language whose filter holds most of the text's grams, and the share that it holds.

        A text too short for a gram is taken for the most frequent language, with its share of the documents.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, total = np.zeros(len(self.languages)), 0
        for grams in text_grams(text):
            first, second = gram_slots(grams)
            total += len(first)
            found += _bit_counts((word[first] & word[second] for word in self.slots), len(self.languages))
        if not total:
            return self.languages[0], self.first_share
        real = (found - total * self.by_chance) / np.maximum(1 - self.by_chance, 1e-9)
        best = int(np.argmax(real))
        return self.languages[best], float(np.clip(real[best] / total, 0, 1))


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams = [np.unique(np.concatenate([*text_grams(t)])) for t in texts if t]
            if grams:
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    min_share: float = 0.02, min_relative: float = 0.2, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Filters learned from documents whose language is known; rows without text or language are left out.

    A language contains a gram that is in at least ``min_share`` of its
    documents, and in ``min_relative`` times as large a share as in any other
    language; that keeps quoted foreign phrases out.  The other's share counts for
    less if it has few documents, so that one of them can't take grams away.
    Of each language, about ``sample_docs`` documents are read, or all it has.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"), F.col(key).alias("_key"))
    rows = rows.where("text is not null and lang is not null")

    def by_language() -> dict[str, int]:
        return {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}

    sizes = by_language()
    languages = [*sizes]
    first_share = max(sizes.values(), default=0) / max(1, sum(sizes.values()))
    large = {name: int((1 << 20) * sample_docs / n) for name, n in sizes.items() if n > sample_docs}
    if large:
        kept = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        drawn = F.pmod(F.xxhash64("_key", "text"), F.lit(1 << 20)) < F.try_element_at(kept, F.col("lang"))
        rows = rows.where(F.coalesce(drawn, F.lit(True)))
        sizes = by_language()
    width = next(w for w in (8, 16, 32, 64) if len(languages) <= w or w == 64)
    slots = np.zeros((-(-len(languages) // 64), SLOTS), f"u{width // 8}")
    if languages:
        counts = rows.select("lang", "text").mapInPandas(_document_frequencies, "lang string, gram long, n long")
        docs = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
        own = F.element_at(docs, F.col("lang"))
        shares = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n")).select(
            "gram", "lang", (F.col("n") / own).alias("share"), (F.col("n") / (own + DOUBT_DOCS)).alias("sure"))
        by_gram = shares.where(F.col("share") >= min_share).groupBy("gram").agg(
            F.collect_list(F.struct("lang", "share")).alias("all"), F.max("sure").alias("top"))
        common = F.filter("all", lambda x: x["share"] >= min_relative * F.col("top"))
        # The sample bounds what comes here: each gram is in min_share of a language's documents.
        held = by_gram.select("gram", F.transform(common, lambda x: x["lang"]).alias("langs")).toPandas()
        bit = {name: i for i, name in enumerate(languages)}
        masks = [sum(1 << bit[x] for x in langs) for langs in held["langs"]]
        for n, word in enumerate(slots):
            part = np.array([m >> 64 * n & (1 << 64) - 1 for m in masks], np.uint64).astype(slots.dtype)
            for at in gram_slots(held["gram"].to_numpy(np.uint32)):
                np.bitwise_or.at(word, at, part)
    fill = np.array(_bit_counts(slots, len(languages))) / SLOTS
    return LanguageFilters(languages, slots, fill ** len(SPREAD), first_share)


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score; ``und`` and 0 for a text that is null or has no letter.

    Columns of these names are replaced.  The score is the share of the text's
    four-byte grams that the language contains.
    """

    @text_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    return kept.withColumn("_found", predict(F.col(text))).select(*kept.columns, "_found.*")
