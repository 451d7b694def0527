"""Chat formatting with a grammar round trip, in SQL expressions only.

A conversation becomes one text of marked turns.  The text is parsed again and the
recovered turns are compared with the source; where they differ, conflicting turns
are escaped, then all turns, until the parse gives the source back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Break every ``<|``: one backslash more between ``<`` and ``|``.  Undone by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line end, so a line end inside it becomes ``<n>``."""
    return escape(F.replace(F.regexp_replace(role, r"<(\\*)n>", r"<\\$1n>"), F.lit("\n"), F.lit("<n>")))


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(unescape(role), F.lit("<n>"), F.lit("\n")), r"<\\(\\*)n>", r"<$1n>")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, escapes undone."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = F.substr(piece, F.length(role) + 2)
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substring_index(rest, END, 1)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, escaped``.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then role
    and text; NULL turns come first.  NULL roles and texts count as empty, rows
    without conv_id form one conversation, and repeated rows are repeated turns.
    ``loss_spans`` holds start and length, in characters from 0, of each assistant
    text in ``formatted``.  ``escaped`` counts the turns that needed escaping.
    """
    blank = F.lit("")
    talks = turns.groupBy(F.col("conv_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce(F.col("role"), blank).alias("role"),
                    F.coalesce(F.col("text"), blank).alias("text"),
                )
            )
        ).alias("source")
    )
    talks = talks.select("conv_id", F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))

    def pieces(conflicts) -> Column:
        def piece(t: Column) -> Column:
            hit = conflicts(t)
            role = F.when(hit, _escape_role(t["role"])).otherwise(t["role"])
            text = F.when(hit, escape(t["text"])).otherwise(t["text"])
            return F.struct(t["role"].alias("role"), role.alias("shown"), text.alias("body"), hit.cast("int").alias("hit"))

        return F.transform("source", piece)

    def joined(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p: _render(p["shown"], p["body"])), "")

    def alone_fails(t: Column) -> Column:
        return parse(_render(t["role"], t["text"])) != F.array(F.struct(t["role"].alias("role"), t["text"].alias("text")))

    tries = talks.select(
        "*",
        pieces(lambda t: F.lit(False)).alias("plain"),
        pieces(alone_fails).alias("partly"),
        pieces(lambda t: F.lit(True)).alias("fully"),
    )
    def same(parts: str) -> Column:
        return parse(joined(F.col(parts))) == F.col("source")

    chosen = tries.select(
        "conv_id",
        F.when(same("plain"), F.col("plain")).when(same("partly"), F.col("partly")).otherwise(F.col("fully")).alias("parts"),
    )
    sized = chosen.select(
        "*",
        F.transform("parts", lambda p: F.length(_render(p["shown"], p["body"]))).alias("sizes"),
    )
    spans = F.filter(
        F.transform(
            "parts",
            lambda p, i: F.struct(
                (
                    F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, n: a + n)
                    + F.length(F.concat(F.lit(START), p["shown"], F.lit("\n")))
                ).alias("start"),
                F.length(p["body"]).alias("length"),
                (p["role"] == "assistant").alias("learn"),
            ),
        ),
        lambda s: s["learn"],
    )
    return sized.select(
        "conv_id",
        joined(F.col("parts")).alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        F.aggregate("parts", F.lit(0), lambda a, p: a + p["hit"]).alias("escaped"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read from the formatted text.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` covers the unescaped texts under the loss spans.
    """
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
