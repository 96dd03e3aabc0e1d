"""Conversations as training text, in windows of a limited number of tokens.

Running totals of the turns' tokens cut a conversation between turns.  Every
window begins with the system turn and the last turns of the window before,
as far as they are short.  Only assistant texts that a window does not repeat
are training targets.  Everything is expressed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and of the turns it may repeat from the one before.
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: Windows of a conversation that are filled together.
STRETCH_WINDOWS = 64

# A turn is written as <|role|>, a line break, its text, </s> and a line break.
# Inside roles and texts, control strings get a backslash after their first
# character (and those that have some already, one more).
_CONTROL = r"<(?=\\{n}(?:/?s>|\|))|\[(?=\\{n}/?INST\])|\|(?=\\{n}>)"
_ESCAPE = "(" + _CONTROL.replace("{n}", "*") + ")"
_UNESCAPE = "(" + _CONTROL.replace("{n}", "+") + r")\\"
_OPEN, _TEXT, _CLOSE = "<|", "|>\n", "</s>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, F.lit(_ESCAPE), F.lit(r"$1\\"))


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, F.lit(_UNESCAPE), F.lit("$1"))


def token_estimate(text: Column) -> Column:
    """Tokens of a text: its words, by four letters each, and its other signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def _filled(rows: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """``rows`` with the ``window`` of its ``stretch`` that each turn is new in.

    A window takes turns until the next would exceed what the repeated turns
    leave of its budget.  Stretches of ``STRETCH_WINDOWS`` windows are filled
    on their own, so that no row holds more of a long conversation.
    """
    turn = ["place", "role", "text", "tokens", "until"]
    stretches = (rows.withColumn("stretch", F.floor((F.col("until") - 1) / (STRETCH_WINDOWS * window_tokens)))
                 .groupBy("conv_id", "stretch").agg(F.first("system").alias("system"), F.array_sort(F.collect_list(F.struct(*turn))).alias("turns")))
    room = F.greatest(window_tokens - history_tokens - F.coalesce("system", F.lit(0)), F.lit(1)).cast("long")
    start = F.col("turns")[0]["until"] - F.col("turns")[0]["tokens"]
    begin = F.struct(F.when(start == 0, F.lit(window_tokens).cast("long")).otherwise(start + room).alias("end"), F.array().cast("array<int>").alias("starts"))
    full = lambda s, t: F.when(t["until"] > s["end"], F.struct(
        (t["until"] - t["tokens"] + room).alias("end"), F.concat(s["starts"], F.array(t["place"])).alias("starts"))).otherwise(s)
    starts = F.aggregate(F.transform("turns", lambda t: F.struct(t["place"].alias("place"), t["tokens"].cast("long").alias("tokens"), t["until"].alias("until"))),
                         begin, full, lambda s: s["starts"])
    return (stretches.withColumn("starts", starts).select("conv_id", "stretch", "system", "starts", F.inline("turns"))
            .withColumn("window", F.size(F.filter("starts", lambda s: s <= F.col("place")))).drop("starts"))


def format_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``part`` (from 1), ``text``, ``repeated`` and ``loss``.

    ``repeated`` is the number of turns at the start that earlier windows have
    too.  ``loss`` lists the stretches of ``text`` to train on (``start``,
    ``end``, in characters from 0, end exclusive).

    Turns are taken by ``turn``, ties by role and text; repeated rows are
    turns of their own.  Null roles and texts are empty.  No turn is ever cut:
    one that is longer than a window makes that window longer.  A system turn
    that would leave next to no room for others is not repeated.
    """
    own = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    first = F.first(F.when(F.col("role") == "system", F.col("tokens"))).over(own)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("place", F.row_number().over(own)).withColumn("tokens", token_estimate(F.col("text")) + 4)
            .withColumn("until", F.sum("tokens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("system", F.when(first <= window_tokens - 2 * history_tokens, first)))
    rows = (_filled(rows, window_tokens, history_tokens)
            .withColumn("part", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("stretch", "window")))
            .withColumn("parts", F.max("part").over(Window.partitionBy("conv_id")))
            .withColumn("left", F.max("until").over(Window.partitionBy("conv_id", "part")) - F.col("until") + F.col("tokens")))
    later = (F.when(F.col("part") == F.col("parts"), F.array().cast("array<int>"))
             .when((F.col("place") == 1) & F.col("system").isNotNull(), F.sequence(F.col("part") + 1, F.col("parts")))
             .when(F.col("left") <= history_tokens, F.array(F.col("part") + 1)).otherwise(F.array().cast("array<int>")))
    head = F.concat(F.lit(_OPEN), escaped(F.col("role")), F.lit(_TEXT))
    placed = (rows.withColumn("in", F.explode(F.concat(F.array("part"), later)))
              .select("conv_id", F.col("in").alias("part"), "place", (F.col("in") != F.col("part")).alias("again"), "role",
                      head.alias("head"), escaped(F.col("text")).alias("body")))
    before = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(_CLOSE)
    end = F.sum(size).over(before) - len(_CLOSE)
    target = F.when((F.col("role") == "assistant") & ~F.col("again"), F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    return (placed.withColumn("end", end).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(_CLOSE)).alias("written")))).alias("pieces"),
        F.count_if("again").alias("repeated"), F.array_sort(F.collect_list(target)).alias("loss"))
        .select("conv_id", "part", F.array_join("pieces.written", "").alias("text"), "repeated", "loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows' texts: its ``turns`` (``role``, ``text``) and ``targets``, the texts under the loss."""
    pieces = F.split("text", F.lit(_CLOSE))
    turn = lambda p: F.struct(
        unescaped(F.substring_index(p, _TEXT, 1).substr(F.lit(len(_OPEN) + 1), F.length(p))).alias("role"),
        unescaped(p.substr(F.instr(p, _TEXT) + len(_TEXT), F.length(p))).alias("text"))
    fresh = F.slice("pieces", F.col("repeated").cast("int") + 1, F.greatest(F.size("pieces") - 1 - F.col("repeated").cast("int"), F.lit(0)))
    return (windows.withColumn("pieces", pieces).select(
        "conv_id", "part", F.length("text").alias("chars"), F.transform(fresh, turn).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.col("text").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))).alias("targets"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "turns", "targets"))).alias("parts"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations, reads them back, and returns digests of what was read."""
    back = read_windows(format_windows(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("targets", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
