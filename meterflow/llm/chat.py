"""Format conversations as training text, with Spark expressions only.

The turns of a conversation are collected as structs and sorted. Adjacent
turns of one role become one block, in which a separator stands between the
texts. The result is kept as segments, each with a flag that says whether it
bears loss; their concatenation is the formatted text. Control strings inside
a text are escaped so that the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C"}


def escaped(text: Column) -> Column:
    """No ``<|`` is left: a backslash more goes between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_code(role: Column) -> Column:
    for sign, code in _ROLE_CODES.items():
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _role_of(code: Column) -> Column:
    for sign, part in reversed(_ROLE_CODES.items()):
        code = F.replace(code, F.lit(part), F.lit(sign))
    return code


def formatted_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by
    ``turn``, then role and text; repeated rows are repeated turns. A null text
    or role counts as empty, a null ``turn`` comes first, and rows with a null
    conv_id are one conversation. ``segments`` is an array of (text, loss);
    texts of ``loss_role`` bear loss, marks and separators never do.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns_of = F.col("turns")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(this: Column, at: Column) -> Column:
        before, after = F.get(turns_of, at - 1)["role"], F.get(turns_of, at + 1)["role"]
        opening = F.when(before.eqNullSafe(this["role"]), SEPARATOR).otherwise(
            F.concat(F.lit(START), _role_code(this["role"]), F.lit("\n"))
        )
        closing = F.when(after.eqNullSafe(this["role"]), "").otherwise(END + "\n")
        return F.array(
            segment(opening, F.lit(False)),
            segment(escaped(this["text"]), this["role"] == loss_role),
            segment(closing, F.lit(False)),
        )

    segments = F.filter(F.flatten(F.transform("turns", pieces)), lambda s: (s["text"] != "") | s["loss"])
    return rows.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = _role_of(F.substring(header, len(START) + 1, F.length(header)))
        body = F.substring(block, F.length(header) + 2, F.length(block))
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from the text and the loss mask.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` the texts under the loss mask with nothing between.
    """
    loss = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", loss)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
