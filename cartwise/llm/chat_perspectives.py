"""Multi-party dialogues rendered once from each participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import saved

#: Longest conversation, in characters, that is rendered whole; longer ones come in parts of about that size.
WHOLE_CHARS = 1 << 20
#: Turns, by number, that always stay in one part.
TURNS_PER_PART = 256
#: Turns before a part that it begins with.
CONTEXT_TURNS = 8
END = "<|end|>\n"


def _tag(turn: Column, speaker: Column) -> Column:
    return (F.when(turn["speaker"] == "system", F.lit("<|system|>\n"))
            .when(turn["speaker"] == speaker, F.lit("<|assistant|>\n"))
            .otherwise(F.concat(F.lit("<|user:"), turn["speaker"], F.lit("|>\n"))))


def _escaped(text: Column) -> Column:
    """The text with ``<|`` written as ``<\\|``, so that it can't pass for a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _parts(rows: DataFrame, whole_chars: int) -> DataFrame:
    """(conversation, bucket, part) of the conversations that are too long to render whole."""
    buckets = rows.where("alone is null").groupBy("conversation", "bucket").agg(F.sum(F.length("text") + len(END)).alias("chars"))
    whole = Window.partitionBy("conversation")
    before = F.sum("chars").over(whole.orderBy("bucket")) - F.col("chars")
    sized = buckets.withColumns({"all": F.sum("chars").over(whole), "piece": F.floor(before / whole_chars)}).where(F.col("all") > whole_chars)
    return sized.select("conversation", "bucket", (F.dense_rank().over(whole.orderBy("piece")) - 1).cast("long").alias("part"))


def _with_context(rows: DataFrame, parts: DataFrame, context_turns: int) -> DataFrame:
    """``rows`` in their parts, and before each later part the system turns and last turns that lead to it."""
    placed = rows.drop("part").join(parts, ["conversation", "bucket"], "left").fillna(0, ["part"])
    long = placed.join(parts.select("conversation").distinct(), "conversation", "left_semi")
    each = parts.select("conversation", F.col("part").alias("later")).distinct()
    system = long.where("speaker = 'system'").join(each, "conversation").where("later > part")
    newest = Window.partitionBy("conversation", "part").orderBy(F.desc("turn"), F.desc("speaker"), F.desc("text"))
    last = long.where("speaker <> 'system'").withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= context_turns)
    last = last.withColumn("later", F.col("part") + 1).drop("_n").join(each, ["conversation", "later"], "left_semi")
    context = system.unionByName(last).withColumns({"part": F.col("later"), "own": F.lit(False)}).drop("later")
    return placed.unionByName(context)


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", turns_per_part: int = TURNS_PER_PART, whole_chars: int = WHOLE_CHARS,
                        context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """One row per conversation, part and participant, with that participant as the assistant.

    Returns (conversation, part, assistant, n_turns, rendered, mask).  Everyone
    else appears as a user under their own name.  System turns stay system turns
    and take no side; a conversation with nothing else has no row.  ``mask`` lists
    the spans of ``rendered`` (start from 0, length, in characters) that the
    assistant wrote, each with its end mark: the text to train on.  ``<|`` in a
    text or a name is written as ``<\\|``.

    A repeated row is one turn.  Turns with the same number are ordered by
    speaker and text.  A null speaker is called ``unknown``; a null text is
    empty.  A row without a conversation or a turn number belongs to no
    dialogue and is rendered alone.

    Only a conversation of over ``whole_chars`` characters comes in parts, cut
    between runs of ``turns_per_part`` turn numbers; so none is gathered whole,
    however long it is.  Each part has every participant's side.  Later parts
    begin with the system turns and the last ``context_turns`` others before
    them, which aren't in the mask or in ``n_turns``.
    """
    alone = F.col(conversation).isNull() | F.col(turn).isNull()
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        _escaped(F.coalesce(F.col(speaker), F.lit("unknown"))).alias("speaker"), _escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(0)).cast("long").alias("bucket"),
        F.when(alone, F.xxhash64(speaker, text, turn)).alias("alone"), F.lit(0).cast("long").alias("part"), F.lit(True).alias("own"),
    ).distinct()
    parts = saved(_parts(rows, whole_chars))
    cut = not parts.isEmpty()
    gathered = (_with_context(rows, parts, context_turns) if cut else rows).groupBy("conversation", "part", "alone").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text", "own"))).alias("turns"))
    speakers = F.array_remove(F.array_distinct(F.transform("turns", lambda t: t["speaker"])), "system")
    sides = gathered.withColumn("assistant", F.explode(speakers))
    if cut:
        long = parts.select("conversation").distinct()
        everyone = rows.where("speaker <> 'system'").join(long, "conversation", "left_semi").select(
            "conversation", F.col("speaker").alias("assistant")).distinct()
        sides = sides.join(long, "conversation", "left_anti").unionByName(gathered.join(everyone, "conversation"))

    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(done: Column, t: Column) -> Column:
        tag = _tag(t, F.col("assistant"))
        start = done["at"] + F.length(tag)
        size = F.length(t["text"]) + len(END)
        own = F.when(t["own"] & (t["speaker"] == F.col("assistant")), F.array(F.struct(start.alias("start"), size.alias("length"))))
        return F.struct((start + size).alias("at"), F.concat(done["mask"], F.coalesce(own, none)).alias("mask"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("mask"))
    lines = F.transform("turns", lambda t: F.concat(_tag(t, F.col("assistant")), t["text"], F.lit(END)))
    return sides.select(
        F.col("conversation").alias(conversation), "part", "assistant", F.size(F.filter("turns", lambda t: t["own"])).alias("n_turns"),
        F.array_join(lines, "").alias("rendered"), F.aggregate("turns", begin, add, lambda s: s["mask"]).alias("mask"))
