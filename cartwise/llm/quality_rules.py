"""Quality rules for documents, and verdicts on the hosts that publish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.sizing import broadcast_if_small
from cartwise.llm.common import SPACE, let, saved

#: Hosts whose verdicts are sent to every task; more are joined by shuffling.
SENT_HOSTS = 500_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_words(text: Column) -> Column:
    """The words of a text in order, split at white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    The windows' hashes are sorted with their positions, so equal windows stand
    side by side, and overlapping windows count a word once.
    """

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(by_hash, lambda s: F.filter(s, lambda x, j: (
            ((j > 0) & (F.get(s, j - 1)["h"] == x["h"])) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(found, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(starts, none, lambda a, i: F.struct(
            (i + 3).alias("end"), (a["total"] + i + 3 - F.greatest(a["end"], i)).alias("total")), lambda a: a["total"])

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    repeats = let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= 4, repeats).otherwise(0)


def measure_text(text: Column) -> Column:
    """A struct of the text's measures; see :data:`MEASURES`.

    ``word_chars`` counts code points in words, ``n_symbols`` characters that
    prose rarely has, ``n_dup_lines`` lines with a word that equal an earlier
    one, ``n_repeat_words`` words in repeated three-word windows.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    values = let(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    return let(values, lambda v: F.struct(
        v["n_words"].alias("n_words"),
        v["word_chars"].alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda n: F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"),
        v["n_repeat_words"].alias("n_repeat_words")))


def host_verdicts(measured: DataFrame, host: str, max_failure_rate: float) -> DataFrame:
    """(host, host_failure_rate, host_rejected) from each document's ``base_failed``.

    A host's failure rate is shrunk towards that of all documents by a beta
    prior.  Its variance is how much more the hosts' rates vary than chance makes
    rates of so few documents vary; so a host with few documents isn't judged by
    them alone.
    """
    hosts = saved(measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    squares = F.sum(F.col("n").cast("double") * F.col("n")), F.sum(F.col("failed").cast("double") * F.col("failed") / F.col("n"))
    count, n, failed, n_squares, failed_squares = hosts.agg(F.count(F.lit(1)), F.sum("n"), F.sum("failed"), *squares).first()
    mean, spread = (failed / n, n - n_squares / n) if n else (0.0, 0.0)
    chance = mean * (1 - mean)
    var = (failed_squares - n * mean * mean - (count - 1) * chance) / spread if spread > 0 else 0.0
    # Rates that vary no more than by chance: a prior as strong as 1,000 documents.
    strength = min(1000.0, max(1.0, chance / var - 1)) if var > 0 else 1000.0
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select(host, shrunk.alias("host_failure_rate"), (shrunk > max_failure_rate).alias("host_rejected"))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
                        max_repeat_percent: int = 50, max_failure_rate: float = 0.5) -> DataFrame:
    """``docs`` without the text, with the measures, ``base_failed``, the host's verdict and ``kept``.

    A document fails with under ``min_words`` words or over
    ``max_repeat_percent`` of its words in repeated windows; so null and empty
    texts fail.  A host is rejected when its shrunk failure rate is over
    ``max_failure_rate``.  Documents with a null host stand on their own.
    """
    made = (*MEASURES, "base_failed", "host_failure_rate", "host_rejected", "kept")
    clash = [c for c in docs.columns if c in made]
    measured = docs.drop(*clash).withColumn("_m", measure_text(F.col(text))).drop(text).select("*", "_m.*").drop("_m")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = saved(measured.withColumn("base_failed", failed))
    # Sent to the documents, so that those of a large host stay spread over the tasks.
    verdicts = broadcast_if_small(host_verdicts(measured, host, max_failure_rate), SENT_HOSTS)
    judged = measured.join(verdicts, host, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))
