"""Render conversations once from each participant's point of view.

For every participant of a conversation the dialogue is written out with that
speaker as the assistant and all others as named users.  Masks mark what a
model should learn: the turns of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.operators.sequence import with_row_index

UNKNOWN = "unknown"


def _message(turn: Column, viewer: Column, context: str) -> Column:
    """Role, name, content and mask of one turn as ``viewer`` sees it."""
    own, speaker = turn.speaker == viewer, turn.speaker
    role = F.when(own, "assistant").when(speaker == context, "system").otherwise("user")
    return F.struct(role.alias("role"), F.when(role == "user", speaker).alias("name"),
                    turn.content.alias("content"), own.alias("learn"))


def _head(message: Column) -> Column:
    """The line that opens a turn; white space and marks in a name become underscores here, and only here."""
    plain = F.regexp_replace(message["name"], r"[\s<>|]+", "_")
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), plain)).otherwise("")
    return F.concat(F.lit("<|im_start|>"), message["role"], name, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", context: str = "system", turns_per_part: int = 256) -> DataFrame:
    """One row per conversation, participant and part of up to ``turns_per_part`` turns.

    Columns: ``conv_id, part, perspective, n_turns, messages, rendered,
    learn_spans``; ``learn_spans`` holds start and end (exclusive, in
    characters of ``rendered``) of what the assistant says, with its end mark.

    Parts follow each other without gaps, so that a conversation of any length
    is kept whole and no row grows with it.  The context that opens a conversation
    stands at the head of every part, besides the part's own turns.  Turns are ordered by number
    (null last), then speaker and text; repeated rows are repeated turns.  A
    null or blank speaker is called ``unknown`` and is a participant like any
    other; the ``context`` speaker is not.  Names that differ in more than outer
    spaces are different participants.  A conversation of context alone
    has no row.  A null text is an empty turn.  Rows without a conversation id
    form one conversation.  Marks such as ``<|im_end|>`` inside a text lose
    their first bar, so that a text can't end its own turn.
    """
    name = F.trim(F.coalesce(F.col(speaker), F.lit("")))
    clean = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.when(name.rlike(r"^\s*\z"), UNKNOWN).otherwise(name).alias("speaker"),
        F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1|>").alias("content"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("content")]
    numbered = with_row_index(clean, order, "at")
    begins = numbered.groupBy("conv_id").agg(F.min("at").alias("begin"), F.collect_set(
        F.when(F.col("speaker") != context, F.col("speaker"))).alias("viewers"),
        F.min(F.when(F.col("speaker") != context, F.col("at"))).alias("opened"), F.count("*").alias("length")).withColumnRenamed("conv_id", "conv")
    listed = F.array_sort(F.collect_list(F.struct("at", "speaker", "content")))
    parts = (numbered.join(begins.select("conv", "begin"), F.col("conv_id").eqNullSafe(F.col("conv")))
             .withColumn("part", F.floor((F.col("at") - F.col("begin")) / turns_per_part))
             .groupBy("conv_id", "part").agg(listed.alias("turns")))
    # Only conversations of several parts need their opening again.
    openings = (numbered.join(begins.where(F.col("length") > turns_per_part).select("conv", "opened"), F.col("conv_id").eqNullSafe(F.col("conv")))
                .where("at < opened").groupBy("conv").agg(listed.alias("opening")).withColumnRenamed("conv", "opening_of"))
    earlier = F.filter("opening", lambda turn: turn["at"] < F.col("turns")[0]["at"])
    viewed = (parts.join(begins, F.col("conv_id").eqNullSafe(F.col("conv")))
              .join(openings, F.col("conv_id").eqNullSafe(F.col("opening_of")), "left")
              .withColumn("turns", F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns")))
              .select("conv_id", "part", "turns", F.explode("viewers").alias("perspective")))
    messages = viewed.select(
        "conv_id", "part", "perspective", F.size("turns").alias("n_turns"),
        F.transform("turns", lambda t: _message(t, F.col("perspective"), context)).alias("messages"))
    written = messages.withColumn("pieces", F.transform(
        "messages", lambda m: F.struct(_head(m).alias("head"), F.concat(m["content"], F.lit("<|im_end|>")).alias("body"),
                                       m["learn"].alias("learn"))))
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"),
                (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    rendered = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return written.select("conv_id", "part", "perspective", "n_turns", "messages", rendered.alias("rendered"),
                          spans.alias("learn_spans"))
