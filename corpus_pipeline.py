"""From raw documents to encoded training text, in five stages.

Each stage takes what the one before kept.  A stage's result is written and
read again, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import in_written_order, read_table, saved
from cartwise.llm.language_id import UNKNOWN, identify_language, learn_languages
from cartwise.llm.sentence_pieces import Pieces, encode_text
from cartwise.llm.simhash import keep_first_copies
from cartwise.llm.source_mixing import in_mixed_order, mix_sources, source_weights
from cartwise.llm.toxicity import learn_toxicity, score_toxicity

#: Share of a text's grams that its language must contain; noise and unknown languages have less.
LEAST_LANGUAGE = 0.2
MOST_TOXIC = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The documents as one column ``doc``, so that what a stage adds can't clash with their columns."""
    return docs.select(F.struct("*").alias("doc"))


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in a language that is known from the documents with a language; all if there is none."""
    filters = learn_languages(docs)
    if not filters.languages:
        return docs
    found = identify_language(_packed(docs), filters, text="doc.text")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE)).select("doc.*")


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't toxic, as learned from those in ``labels``."""
    weights = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(_packed(docs), weights, text="doc.text").where(F.col("toxicity") < MOST_TOXIC).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return keep_first_copies(_packed(docs), "doc.text", "doc.doc_id", shingle_words=3, max_bits=2).select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order whose every prefix holds the sources in their target weights."""
    placed = mix_sources(_packed(docs), source_weights(docs), source="doc.source", key="doc.doc_id")
    return in_mixed_order(placed).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids, by the model in the folder that TOKENIZER_DIR names.

    ``mix_slot`` is each document's number in the mixture, the order in which
    the table was written; sort by it to train in that order.
    """
    return encode_text(in_written_order(docs, "mix_slot"), Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language ID", identified),
    ("toxicity", civil),
    ("SimHash near-dedup", distinct_texts),
    ("source mixing", mixed),
    ("SentencePiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
