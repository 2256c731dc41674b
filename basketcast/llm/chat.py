"""Chat transcripts as training examples, one per assistant turn.

A turn is written as ``### role: text</turn>`` and a line feed.  Where a text or role holds a control
string of this template, or a backslash, a backslash breaks it up, so that the written form can
be read back exactly.  Each assistant turn becomes an example of its own: all turns before it
as context, and its text alone as the part to learn, given as a span of code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, TAIL = "### ", "</turn>\n"
TARGET_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash before backslashes and into the template's control strings, so that none is left whole."""
    return F.regexp_replace(text, r"(\\|(?<=###)\x20|(?<=<)/(?=turn>))", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\/: ])", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, text, loss_start, loss_end, complete): the examples of each conversation.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn, then role and text.  A null
    role or text counts as empty, and turns with a null conv_id are one conversation.  A conversation whose last turn is not the assistant's gets one
    more example with all its turns and nothing to learn, so no turn is lost; ``complete`` marks
    the example that holds the whole conversation.  A conversation must fit in one row, as
    its last example does.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), ":", r"\\:")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = (
        turns.select("conv_id", "turn", "role", "text", escaped(F.coalesce("text", F.lit(""))).alias("body"))
        .withColumn("piece", F.concat(F.lit(HEAD), role, F.lit(": "), "body", F.lit(TAIL)))
        .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("end", "piece"))).alias("pieces"),
        F.max("end").alias("length"),
        F.collect_list(F.when(F.col("role") == TARGET_ROLE, F.struct("end", F.length("body").alias("size")))).alias("targets"),
    )
    closing = F.array(F.struct(F.col("length").alias("end"), F.lit(None).cast("int").alias("size")))
    answered = F.exists("targets", lambda t: t["end"] == F.col("length"))
    examples = whole.select(
        "conv_id",
        "length",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("all"),
        F.explode(F.when(answered, F.col("targets")).otherwise(F.concat("targets", closing))).alias("target"),
    )
    end = F.col("target.end").cast("int")
    loss_end = F.when(F.col("target.size").isNull(), end).otherwise(end - len(TAIL))
    return examples.select(
        "conv_id",
        F.substring("all", F.lit(1), end).alias("text"),
        (loss_end - F.coalesce("target.size", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        (end == F.col("length")).alias("complete"),
    )


def read_turns(examples: DataFrame) -> DataFrame:
    """Rows (conv_id, turns): the turns (role, text) of each conversation, from its complete example."""
    pieces = F.split("text", TAIL, -1)
    head = r"(?s)^### ((?:[^:\\]|\\.)*): "

    def turn(piece: Column) -> Column:
        return F.struct(
            unescaped(F.regexp_extract(piece, head, 1)).alias("role"), unescaped(F.regexp_replace(piece, head, "")).alias("text")
        )

    return examples.where("complete").select("conv_id", F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"))


def read_targets(examples: DataFrame) -> DataFrame:
    """Rows (conv_id, loss_start, target): what each example is to learn, as the user wrote it."""
    span = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return examples.select("conv_id", "loss_start", unescaped(span).alias("target"))


def digest(examples: DataFrame) -> DataFrame:
    """One row per conversation that sums up what its examples hold, to compare with the source."""
    turns = read_turns(examples).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
    )
    targets = read_targets(examples).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("loss_start", "target"))).alias("targets"))
    learned = F.array_join(F.transform("targets", lambda t: t["target"]), "")
    loss = targets.select("conv_id", F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"))
    sizes = examples.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    for part in (loss, sizes):
        turns = turns.join(part.withColumnRenamed("conv_id", "same_id"), F.col("conv_id").eqNullSafe(F.col("same_id"))).drop("same_id")
    return turns
