"""Conversations as training texts of bounded length.

A conversation is cut between turns, where running sums of its turns' tokens
pass a multiple of what a window may add.  Each window repeats the system turn
and the last turns before it, and its loss mask covers the assistant turns that
it adds, so no answer is learned twice.

A turn is written as ``<|turn|>role<|text|>text</s>``.  In roles and texts, a
control string of this or another common template gets a backslash after its
first character, and one that already has backslashes there gets one more;
taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
CONTROL = r"\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|/?SYS>"
# Turns of a conversation are handled in blocks of so many, by turn number; a block also sees the last turns of the one before.
BLOCK_TURNS = 1024
SHARED_TURNS = 32
# What the marks of a turn count for, in tokens.
TURN_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def format_windows(conversations: DataFrame, new_tokens: int = 1024, history_tokens: int = 512, system_tokens: int = 512) -> DataFrame:
    """(conv_id, block, window, n_repeated, formatted, loss) from ``conversations`` (conv_id, turn, role, text).

    The windows of a conversation follow each other by ``block`` and ``window``.
    A window adds turns of at most ``new_tokens``, or one longer turn, which is
    never cut.  Before them it repeats whole turns of up to ``history_tokens``,
    and before those the conversation's first system turn, if it came earlier
    and has at most ``system_tokens``.  Tokens are words and single marks.
    ``loss`` lists the texts of added assistant turns as (start, end) in code
    points of ``formatted``, whose first ``n_repeated`` turns are repeated ones.

    Null roles and texts are empty, and null ids are one conversation.  Turns
    without a number come first; turns of the same number are ordered by role
    and text, and repeated rows are repeated turns.  Every ``BLOCK_TURNS`` turn
    numbers a new window begins, with a history of at most ``SHARED_TURNS``
    numbers, so that a conversation of any length is spread over many tasks.
    """
    turns = conversations.select(
        "conv_id", F.coalesce("turn", F.lit(-(1 << 62))).cast("long").alias("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    sized = turns.withColumn("tokens", TURN_TOKENS + F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long"))
    near_end = F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - SHARED_TURNS
    to = F.explode(F.when(near_end, F.array("block", F.col("block") + 1)).otherwise(F.array("block")))
    dealt = sized.withColumn("to", to).unionByName(_system_turns(sized, near_end))

    same = W.partitionBy("conv_id", "to")
    before = same.orderBy("turn", "role", "text").rowsBetween(W.unboundedPreceding, -1)
    placed = dealt.withColumn("at", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # A turn that lies across a multiple of new_tokens is a window of its own.
    cell, last_cell = F.floor(F.col("at") / new_tokens), F.floor((F.col("at") + F.col("tokens") - 1) / new_tokens)
    own = F.when(F.col("block") == F.col("to"), 2 * cell + (cell < last_cell).cast("long"))
    system = F.when((F.col("role") == "system"), F.struct("at", F.lit(True).alias("repeated"), "role", "text", "tokens"))
    placed = (
        placed.withColumn("own", own)
        .withColumn("system", F.first(system, ignorenulls=True).over(same.orderBy("at").rowsBetween(W.unboundedPreceding, -1)))
        .withColumn("later", F.collect_set("own").over(same.orderBy("at").rangeBetween(1, history_tokens)))
        .withColumn("window", F.explode(F.array_union(F.array_compact(F.array("own")), "later")))
        .withColumn("repeated", ~F.col("own").eqNullSafe(F.col("window")))
    )
    turn = F.struct("at", "repeated", "role", "text")
    gathered = placed.groupBy("conv_id", "to", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.min(F.when(~F.col("repeated"), F.struct("at", "system")))["system"].alias("system")
    )
    retained = (F.col("system.tokens") <= system_tokens) & (F.col("system.at") < F.col("turns")[0]["at"])
    system_turn = F.struct("system.at", "system.repeated", "system.role", "system.text")
    whole = gathered.withColumn("turns", F.when(retained, F.concat(F.array(system_turn), "turns")).otherwise(F.col("turns")))
    return whole.select(
        "conv_id", F.col("to").alias("block"), "window", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "").alias("formatted"),
        _loss("turns").alias("loss"),
    )


def _system_turns(sized: DataFrame, near_end: Column) -> DataFrame:
    """The first system turn of each conversation, for every later block that does not have it as one of its shared turns."""
    first = sized.where("role = 'system'").withColumn("near_end", near_end).groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "block", "tokens", "near_end")).alias("s"))
    blocks = sized.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select(F.col("conv_id").alias("of"), F.col("block").alias("to"))
    later = first.select("conv_id", "s.*").join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("to") > F.col("block") + F.col("near_end").cast("int")))
    return later.select("conv_id", "turn", "role", "text", "block", "tokens", "to")


def _loss(turns: str) -> Column:
    """(start, end) of the text of each assistant turn that is not repeated."""
    return F.expr(f"""
        aggregate({turns}, named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
            (a, t) -> named_struct(
                'at', a.at + length(t.role) + length(t.text) + {len(TURN + TEXT + END)},
                'spans', if(t.repeated OR t.role <> 'assistant', a.spans, concat(a.spans, array(named_struct(
                    'start', a.at + length(t.role) + {len(TURN + TEXT)}, 'end', a.at + length(t.role) + length(t.text) + {len(TURN + TEXT)}))))),
            a -> a.spans)""")


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, block, window, turns, learned, chars) from :func:`format_windows`: the turns that each window adds, as (role, text),
    and the texts under its loss mask, all as they were before formatting; ``chars`` is the formatted length."""
    parts = F.split("formatted", END)
    added = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    return windows.select(
        "conv_id", "block", "window",
        F.transform(added, lambda p: F.struct(
            unescape(F.substring(F.split_part(p, F.lit(TEXT), F.lit(1)), len(TURN) + 1, 1 << 30)).alias("role"),
            unescape(F.split_part(p, F.lit(TEXT), F.lit(2))).alias("text"),
        )).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))).alias("learned"),
        F.length("formatted").alias("chars"),
    )


def describe_windows(windows: DataFrame) -> DataFrame:
    """For each conversation, what its ``windows`` hold: turns, learned text and formatted length, with checksums.

    A checksum needs the whole conversation in one row.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    told = read_windows(windows).select(
        "conv_id", "chars", F.size("turns").alias("n"), F.struct("block", "window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("w")
    )
    whole = told.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("w")).alias("w"))
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
