"""Formatting conversations with typed content parts as training text.

Each turn holds parts: text, images, audio and documents.  A visitor with one
method per type flattens them in order.  Text is escaped, every other part
becomes a placeholder, and its reference goes to the conversation's list of
attachments with the number of tokens that the placeholder will expand to.

Marks and placeholders start with ``<|``.  Inside texts that string gets a
backslash, as does a backslash itself, so every text can be read back exactly.

Defined results: NULL texts and roles are empty; turns with equal numbers are
ordered by role and text; repeated rows are turns of their own; rows without a
conversation id form one conversation; an empty table gives no conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = ("struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>")


class PartVisitor:
    """What each type of part becomes: ``<type>_mark`` its text, ``<type>_tokens`` its expanded length.

    Subclass it for other types or for another model's token counts.
    """

    types = ("text", "image", "audio", "document")

    def text_mark(self, part: Column) -> Column:
        """The escaped text."""
        return escape(part["text"])

    def image_mark(self, part: Column) -> Column:
        """A placeholder."""
        return F.lit("<|image|>")

    def image_tokens(self, part: Column) -> Column:
        """One token for each started square of 28 by 28 pixels."""
        return F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28)

    def audio_mark(self, part: Column) -> Column:
        """A placeholder."""
        return F.lit("<|audio|>")

    def audio_tokens(self, part: Column) -> Column:
        """25 tokens a second."""
        return F.ceil(part["seconds"] * 25)

    def document_mark(self, part: Column) -> Column:
        """A placeholder."""
        return F.lit("<|document|>")

    def document_tokens(self, part: Column) -> Column:
        """1,024 tokens a page."""
        return part["pages"] * 1024

    def visit(self, part: Column, what: str) -> Column:
        """The type's mark or tokens; a part of unknown type stops the job."""
        cases = [(part["type"] == name, getattr(self, f"{name}_{what}")(part))
                 for name in self.types if hasattr(self, f"{name}_{what}")]
        chosen = reduce(lambda chain, case: chain.when(*case), cases[1:], F.when(*cases[0]))
        return chosen.otherwise(F.raise_error(F.concat(F.lit("unknown part type: "), F.coalesce(part["type"], F.lit("NULL")))))


def text_part(text: str) -> Column:
    """A column of plain text as a list with one part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def escape(text: Column) -> Column:
    """``text`` with a backslash before each backslash and inside each ``<|``."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn_from: str = "assistant", visitor: PartVisitor | None = None
                         ) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.
    ``loss_spans`` has the start and length, in characters, of each text whose
    role is ``learn_from``; the loss is taken there.
    """
    visitor = visitor or PartVisitor()
    body = F.array_join(F.transform("parts", lambda part: visitor.visit(part, "mark")), "")
    attached = F.transform(F.filter("parts", lambda part: part["type"] != "text"), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        F.coalesce(visitor.visit(part, "tokens").cast("long"), F.lit(0)).alias("tokens")))
    flat = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce(body, F.lit("")).alias("body"),
                        F.coalesce(attached, F.array().cast("array<struct<type:string, ref:string, tokens:bigint>>"))
                        .alias("attached"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attached")
    whole = F.concat(head, "body", F.lit(END))
    placed = flat.select(
        "conv_id", F.row_number().over(order).alias("place"), whole.alias("whole"), "attached",
        F.when(F.col("role") == learn_from, F.struct(
            (F.sum(F.char_length(whole)).over(order.rowsBetween(Window.unboundedPreceding, 0))
             - F.char_length("body") - len(END)).alias("start"),
            F.char_length("body").cast("long").alias("length"))).alias("span"))
    parts = F.sort_array(F.collect_list(F.struct("place", "whole", "span", "attached")))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return placed.groupBy("conv_id").agg(parts.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["whole"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were.

    Placeholders stay in the text.
    """
    pieces = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 1 << 30), SAYS, 1)).alias("role"),
        unescape(F.substring_index(piece, SAYS, -1)).alias("text")))


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, one after the other, as it was."""
    return F.array_join(F.transform(spans, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, for comparing them with their source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": read_turns(), "loss": loss_text()}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
