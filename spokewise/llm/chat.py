"""Conversations as one training text each, with a mask for the text a model learns to write.

A turn is a row; adjacent turns of one role share a block::

    <|im_start|>role
    text<|im_sep|>text of the next turn<|im_end|>

The texts may hold these marks themselves. ``<|`` in a text gets a backslash
between its two characters, and one more if there are some already, so a mark
in the output is always a mark and every text can be read back unchanged.
Everything here is Spark expressions; a conversation is one row once collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_line|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` for each conversation of a table of turns.

    ``segments`` are the pieces of ``formatted`` in order, as (text, loss);
    ``loss`` is true for what the learned role says and false for marks, roles
    and all other texts. Turns are sorted by number, equal numbers by role and
    text. Null texts and roles are empty; rows without conversation id form
    one conversation; other columns are left out.
    """
    own = F.struct(
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(f"`{conv_id}`").alias("conv_id")).agg(F.sort_array(F.collect_list(own)).alias("turns"))
    places = F.transform("turns", lambda t, k: k)
    begins = F.filter(places, lambda k: (k == 0) | (F.col("turns")[F.greatest(k - 1, F.lit(0))]["role"] != F.col("turns")[k]["role"]))
    merged = sorted_turns.withColumn("begins", begins).withColumn(
        "blocks",
        F.transform(
            "begins",
            lambda first, k: F.slice("turns", first + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - first),
        ),
    )

    def segments(block: Column) -> Column:
        who = block[0]["role"]
        head = F.concat(F.lit(START), F.replace(escaped(who), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        said = F.transform(
            block,
            lambda t, k: F.array(
                F.struct(F.when(k == 0, head).otherwise(F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escaped(t["text"]).alias("text"), (who == learned_role).alias("loss")),
            ),
        )
        return F.concat(F.flatten(said), F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))

    return merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        cut = F.locate("\n", block)
        role = unescaped(F.replace(F.substring(block, F.lit(len(START) + 1), cut - len(START) - 1), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substring(block, cut + 1, F.length(block)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text under the loss mask."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    formatted = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
