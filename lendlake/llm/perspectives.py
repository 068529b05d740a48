"""Chat records that show one dialogue from each participant's side.

For every participant of a conversation, the whole dialogue is rendered with
that speaker as the assistant, all others as named users, and system turns as
they are.  ``masks`` has the character spans to learn from: what the assistant
says, with the end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _name(speaker: Column) -> Column:
    """A speaker's name as it stands in a header: no blanks or angle brackets."""
    return F.regexp_replace(speaker, r"[\s<>|]+", "_")


def perspectives(turns: DataFrame, system_role: str = "system") -> DataFrame:
    """(conv_id, speaker, n_turns, text, masks) for every participant of every conversation.

    ``turns`` has conv_id, turn, role (the speaker) and text.  Turns are
    ordered by their number, then speaker and text; repeated rows are
    rendered as often as they occur.  NULL texts are empty, NULL or blank
    speakers are one speaker called "unknown", NULL turn numbers come first.
    Speakers are told apart by their role as it stands, even if their names in
    the headers come out alike.  A conversation of system turns alone has no
    participant and no row.
    """
    speaker = F.coalesce(F.nullif(F.trim(F.col("role").cast("string")), F.lit("")), F.lit("unknown"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), speaker.alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("said"))
    speakers = rows.where(F.col("role") != system_role).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    header = F.when(own, "assistant").when(F.col("role") == system_role, "system").otherwise(F.concat(F.lit("user name="), _name(F.col("role"))))
    so_far = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "said").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = (
        rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("body", F.concat("said", F.lit(END)))
        .withColumn("turn_text", F.concat(F.lit(START), header, F.lit("\n"), "body"))
        .withColumn("end", F.sum(F.length("turn_text")).over(so_far).cast("int"))
    )
    # Every turn ends later than the one before, so ends put the turns in order.
    mask = F.when(own, F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    return (
        rendered.groupBy("conv_id", "speaker")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_turns"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("end", "turn_text"))), lambda t: t["turn_text"]), "").alias("text"),
            F.sort_array(F.collect_list(mask)).alias("masks"),
        )
    )
