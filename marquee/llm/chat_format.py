"""Conversations as training text, checked by reading them back.

A user turn is ``[INST] text [/INST]``, an assistant turn ``<s> text </s>``, and a
turn of any other role ``[SYS role] text [/SYS]``. A parser for this grammar reads
every rendered turn; where it doesn't recover exactly the source, the text holds
control strings, and those are escaped with a backslash. ``[INST]`` becomes
``[\\INST]`` and ``[\\INST]`` becomes ``[\\\\INST]``, so unescaping is exact and the
second reading always agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The rest of a control string behind its first character and any backslashes.
_TAIL = r"/?(?:INST\]|s>|SYS[\x20\]])"
CONTROL = rf"([\[<])({_TAIL})"
ESCAPABLE = rf"([\[<])(\\*{_TAIL})"
ESCAPED = rf"([\[<])\\(\\*{_TAIL})"
TURN = r"(?s)\[INST\] .*? \[/INST\]|<s> .*? </s>|\[SYS [^\]]*\] .*? \[/SYS\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def opening(role: Column) -> Column:
    """The mark before a turn's text."""
    return F.when(role == "user", "[INST] ").when(role == "assistant", "<s> ").otherwise(F.concat(F.lit("[SYS "), F.url_encode(role), F.lit("] ")))


def closing(role: Column) -> Column:
    """The mark behind a turn's text."""
    return F.when(role == "user", " [/INST]").when(role == "assistant", " </s>").otherwise(" [/SYS]")


def parse_turn(turn: Column) -> Column:
    """struct(role, text) of one rendered turn; the text is NULL if a control
    string stands in it."""
    role = F.when(turn.startswith("[INST] "), "user").when(turn.startswith("<s> "), "assistant").otherwise(
        F.url_decode(F.regexp_extract(turn, r"^\[SYS ([^\]]*)\]", 1)))
    head = F.when(turn.startswith("[INST] "), 7).when(turn.startswith("<s> "), 4).otherwise(F.length(F.regexp_extract(turn, r"^\[SYS [^\]]*\] ", 0)))
    tail = F.when(turn.startswith("<s> "), 5).when(turn.startswith("[INST] "), 8).otherwise(7)
    inner = F.substring(turn, head + 1, F.length(turn) - head - tail)
    return F.struct(role.alias("role"), F.when(~inner.rlike(CONTROL), unescape(inner)).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of struct(role, text)."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parse_turn)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Columns (conv_id, formatted, loss_spans), one row for each conversation.

    ``loss_spans`` holds (start, end) in code points of every assistant text, which
    is what a model learns to write. Turns follow their number, then role and
    text; repeated rows are repeated turns. A NULL role or text is an empty one,
    a NULL turn number comes first, and rows without a conversation id form one.
    A conversation that couldn't be read back would fail the job.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = F.concat(opening(F.col("role")), "text", closing(F.col("role")))
    read = parse(plain)
    survives = (F.size(read) == 1) & F.get(read, 0)["text"].eqNullSafe(F.col("text"))
    rendered = rows.withColumn("inner", F.when(survives, F.col("text")).otherwise(escape(F.col("text"))))
    rendered = rendered.withColumn("piece", F.concat(opening(F.col("role")), "inner", closing(F.col("role"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length(opening(F.col("role")))
    placed = rendered.select("conv_id", F.struct("turn", "role", "text", start.alias("start"), (start + F.length("inner")).alias("end"), "piece").alias("at"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    formatted = whole.select("conv_id", "turns", F.array_join("turns.piece", "").alias("formatted"))
    same = parse(F.col("formatted")).eqNullSafe(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL")))))
    return formatted.select("conv_id", checked.alias("formatted"), spans.alias("loss_spans"))
