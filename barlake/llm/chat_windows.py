"""Format conversations as training windows of a token budget, with a loss mask.

Prefix sums of turn tokens cut a conversation between turns. Each window starts with
the system turn and a limited history, which are repeated for context only: the loss
covers every assistant text once.

Format of a turn: ``<turn>role``, a line break, the text, ``</turn>``, a line break.
Wherever a role or text itself holds a turn mark, a backslash is put after its ``<``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM, ASSISTANT = "system", "assistant"
OPEN, CLOSE = "<turn>", "</turn>\n"

def escaped(text: Column) -> Column:
    """Text in which no turn mark is left; ``unescaped`` gives the text back."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", r"<$1")


def _role_line(role: Column) -> Column:
    return F.concat(F.lit(OPEN), F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\n"))


def _role_of(turn: Column) -> Column:
    role = F.substring_index(turn, "\n", 1)
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_windows(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 512,
                   count_tokens: Callable[[Column], Column] = F.octet_length) -> DataFrame:
    """One row per window: ``conv_id, window, text, n_context, loss_spans``.

    A window holds the system turn (if the conversation starts with one), up to
    ``history_tokens`` of the turns before it, and new turns. It keeps to ``max_tokens``
    unless it has a single new turn that is too long by itself or beside the system turn.
    Such a turn gets no history, nor do turns after a system turn that leaves no room for it.
    ``count_tokens`` counts the tokens of a formatted turn, at least 1. Bytes, the default,
    are never fewer than the tokens of a vocabulary made of bytes or characters. ``n_context``
    counts its repeated turns; ``loss_spans`` are the start (from 0) and length, in code
    points, of the assistant texts among its new turns. ``window`` rises within a
    conversation, with gaps.

    Turns go by ``turn`` (null last), then role and text; rows that repeat a turn are
    turns of their own. Null roles and texts are empty. Rows with a null ``conv_id`` form
    one conversation. An empty table gives an empty result; other columns are not read.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    by_start = Window.partitionBy("conv_id").orderBy("start")
    is_system = (F.col("start") == 0) & (F.col("role") == SYSTEM)
    room = max_tokens - F.coalesce(F.first("system_tokens").over(in_order), F.lit(0))
    # A turn that crosses a multiple of the budget is a window of its own; those between two multiples share one.
    cell, last_cell = F.floor(F.col("start") / F.col("budget")), F.floor((F.col("start") + F.col("tokens") - 1) / F.col("budget"))
    placed = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("head", _role_line(F.col("role")))
        .withColumn("body", escaped(F.col("text")))
        .withColumn("tokens", count_tokens(F.concat("head", "body", F.lit(CLOSE))).cast("long"))
        .withColumn("start", F.sum("tokens").over(in_order) - F.col("tokens"))
        .withColumn("system_tokens", F.when(is_system, F.col("tokens")))
        .withColumn("system", F.first(F.when(is_system, F.concat("head", "body", F.lit(CLOSE)))).over(in_order))
        .withColumn("room", room)
        .withColumn("has_history", F.col("room") > history_tokens)
        .withColumn("budget", F.greatest(F.lit(1), F.col("room") - F.when(F.col("has_history"), history_tokens).otherwise(0)))
        .withColumn("window", cell * 2 + (last_cell > cell).cast("long"))
        .withColumn("starts_window", F.coalesce(F.lag("window").over(by_start) != F.col("window"), F.lit(True)))
        .withColumn(
            "later_windows",
            F.collect_list(F.when(F.col("starts_window") & F.col("has_history") & (F.col("tokens") <= F.col("budget")), F.col("window"))).over(by_start.rangeBetween(1, history_tokens)),
        )
    )
    own = F.struct(F.col("window"), F.lit(False).alias("repeated"))
    later = F.transform("later_windows", lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))
    members = placed.select(
        "conv_id", "start", "role", "head", "body", "system",
        F.explode(F.when(is_system, F.array(own)).otherwise(F.concat(F.array(own), later))).alias("in"),
    ).select("*", "in.window", "in.repeated")
    target = ~F.col("repeated") & (F.col("role") == ASSISTANT)
    windows = members.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("start", "head", "body", target.alias("target")))).alias("turns"),
        F.count_if("repeated").alias("n_repeated"),
        F.min("start").alias("first_start"),
        F.first("system").alias("system"),
    )
    # The window that has the system turn itself does not repeat it.
    windows = windows.withColumn("context", F.when(F.col("first_start") > 0, F.col("system")))
    span = "struct<start:int,length:int>"
    spans = F.aggregate(
        "turns",
        F.struct(
            F.coalesce(F.length("context"), F.lit(0)).alias("at"), F.array().cast(f"array<{span}>").alias("spans")
        ),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(CLOSE)).alias("at"),
            F.when(
                t["target"],
                F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    return windows.select(
        "conv_id",
        "window",
        F.concat(F.coalesce("context", F.lit("")), joined).alias("text"),
        (F.col("n_repeated") + F.col("context").isNotNull().cast("long")).alias("n_context"),
        spans.alias("loss_spans"),
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows alone.

    ``turns`` are the original turns (``role, text``) in order, ``loss_text`` is all text
    under the loss mask, ``formatted_chars`` the length of all windows. A conversation
    is put together in one row.
    """
    marked = F.regexp_extract_all("text", F.lit(r"(?s)<turn>(.*?)</turn>\n"), F.lit(1))
    read = windows.withColumn("marked", marked).select(
        "conv_id",
        "window",
        F.transform(
            F.slice("marked", F.col("n_context").cast("int") + 1, F.greatest(F.size("marked"), F.lit(1))),
            lambda turn: F.struct(
                _role_of(turn).alias("role"),
                unescaped(F.substr(turn, F.position(F.lit("\n"), turn) + 1)).alias("text"),
            ),
        ).alias("turns"),
        F.transform(
            "loss_spans", lambda span: unescaped(F.substr(F.col("text"), span["start"] + 1, span["length"]))
        ).alias("losses"),
        F.length("text").alias("chars"),
    )
    parts = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "losses"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    return parts.select(
        "conv_id",
        F.flatten("parts.turns").alias("turns"),
        F.array_join(F.flatten("parts.losses"), "").alias("loss_text"),
        "formatted_chars",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of conversations that ``read_conversations`` returned.

    ``turns_sha256`` covers role, line break, text and line break of each turn.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
