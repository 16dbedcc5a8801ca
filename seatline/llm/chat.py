"""Chat transcripts as training text that parses back to the same turns.

A turn is written as ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line end. Texts can
hold these control strings themselves. So each rendered turn is parsed again; where the parser does
not recover the turn, the text is escaped: every ``<`` and ``|`` with nothing but backslashes between
them get one backslash more. The parser takes one off, which restores every text. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Characters that can't stand in the role line, with what stands for them there.
ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and the ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns with the same number are ordered by role and
    text, repeated ones stay; missing roles and texts are empty; turns without a ``conv_id`` make one
    conversation. The spans (``start`` from 0 and ``length``, in characters of ``formatted``) cover the texts of
    ``learned_role``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("written", _recoverable(F.col("role"), F.col("text")))
    rows = rows.withColumn("rendered", _render(F.col("role"), F.col("written")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    length = F.length("written")
    start = before + F.length("rendered") - F.length(F.lit(END + "\n")) - length
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), length.cast("long").alias("length")))
    rows = rows.select("conv_id", F.row_number().over(order).alias("n"), "rendered", span.alias("span"))
    turns_in_order = F.array_sort(F.collect_list(F.struct("n", "rendered", "span")))
    return rows.groupBy("conv_id").agg(turns_in_order.alias("turns")).select(
        "conv_id", F.array_join("turns.rendered", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(line) + 2)
        return F.struct(_decoded_role(line).alias("role"), _unescaped(F.substring_index(body, END, 1)).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were in the source."""
    return F.transform(loss_spans, lambda s: _unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what is read back from the formatted text.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_chars`` and ``loss_sha256`` the
    texts under the loss mask, one after the other.
    """
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def _recoverable(role: Column, text: Column) -> Column:
    """The text as it is where the parser recovers the turn from it, else escaped."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    escaped = F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")
    return (F.when(parse_turns(_render(role, text)) == source, text)
            .when(parse_turns(_render(role, escaped)) == source, escaped)
            .otherwise(F.raise_error(F.lit("a turn can't be recovered from its rendered text"))))


def _render(role: Column, written: Column) -> Column:
    for char, code in ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return F.concat(F.lit(START), role, F.lit("\n"), written, F.lit(END + "\n"))


def _decoded_role(line: Column) -> Column:
    for char, code in reversed(ROLE_CODES):
        line = F.replace(line, F.lit(code), F.lit(char))
    return line


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")
