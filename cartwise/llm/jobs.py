"""The text operators as jobs over a folder of tables.

Each job takes a session and the folder, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.chat_perspectives import rotate_perspectives
from cartwise.llm.common import in_fold, lower_ascii, read_table, saved
from cartwise.llm.embedding_links import link_embeddings
from cartwise.llm.language_id import identify_language, learn_languages
from cartwise.llm.merkle_manifest import fold_proof, leaf_digest, merkle_manifest, proof_digest
from cartwise.llm.quality_rules import MEASURES, apply_quality_rules
from cartwise.llm.repeated_lines import drop_repeated_lines
from cartwise.llm.sentence_pieces import Pieces, encode_text
from cartwise.llm.simhash import near_duplicates
from cartwise.llm.source_mixing import mix_sources, source_weights
from cartwise.llm.suffix_tree_lm import context_counts, grow_tree, score_texts, word_counts
from cartwise.llm.token_alignment import ByteTokens, PieceTokens, align_tokens, link_counts, rate_links
from cartwise.llm.toxicity import learn_toxicity, score_toxicity
from cartwise.llm.url_filter import filter_urls, repeated_addresses

#: (host, path, verdict) of the sites that crawled pages are taken from or kept out by.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict: (page_id, host, path, rule, verdict, listed).

    The site rules come first.  Of other pages at one address, under several
    URLs, only the first is allowed.
    """
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    found = filter_urls(pages, rules, listed=saved(repeated_addresses(pages)))
    return found.select("page_id", "host", "path", "rule", "verdict", "listed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules and its host's record keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate", "host_rejected")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's side, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture whose weights are the square roots of the sources' sizes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, source_weights(docs))


def language_filters(spark: SparkSession, data_dir: str):
    """Filters learned from the documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return learn_languages(docs.where(F.col("doc_id").isNotNull() & ~in_fold("doc_id", 3, 1)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; ``held_out`` marks those that nothing was learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "text")
    found = identify_language(docs, language_filters(spark, data_dir))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def toxicity_weights(spark: SparkSession, data_dir: str):
    """Weights learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return learn_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; ``held_out`` marks those that nothing was learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "text")
    scored = score_toxicity(docs, toxicity_weights(spark, data_dir))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and the group of near-duplicates it is in."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates under its label and the group they connect."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), least=0.93)


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a suffix tree and under word frequencies.

    ``held_out`` marks the tenth of the documents that neither was learned from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "text")
    learned = docs.where("not held_out")
    counts = saved(word_counts(learned))
    return score_texts(docs, counts, grow_tree(context_counts(learned)))


def sentence_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them.

    ``tokenizer_dir`` holds the model ``piece_bpe_32k.model``; by default the
    environment variable TOKENIZER_DIR names it.
    """
    pieces = Pieces.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_text(docs, pieces, decoded="decoded")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual their pairs are in all of them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by
    default the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    a, b = ByteTokens(os.path.join(folder, "byte_bpe_50k.json")), PieceTokens(os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), a, b).drop("text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = saved(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rate_links(kept, saved(link_counts(kept))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps when long lines stay in one document only: line counts and the digest of the text left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and a drill that shows its proofs at work.

    In the drill a third of the documents arrive with their text lower-cased
    (A-Z); ``verified`` tells those that still lead to the root.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = leaf_digest("doc_id", "source", "lang", "n_chars", lower_ascii(F.col("text")))
    received = docs.withColumn("received", F.when(in_fold("doc_id", 3, 0), changed))
    sealed = merkle_manifest(received, carry=["received"])
    folded = sealed.withColumn("folded_root", fold_proof(F.coalesce("received", "leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
