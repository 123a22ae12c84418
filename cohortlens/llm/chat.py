"""Conversations as training text with a loss mask.

A turn is a list of typed content parts. Text is written out; images, audio
and documents leave a placeholder in their place and a reference, with the
number of tokens that the placeholder will expand to. Control strings inside
texts are escaped, so turns can always be read back from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
#: Tokens that a placeholder expands to: per image tile, second of audio and document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 640}

#: What replaces each reserved string inside roles and texts; "&" must come first.
_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "&#10;"))


def escape(text: Column, escapes: tuple = _ESCAPES) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: tuple = _ESCAPES) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """``parts`` of a turn that is plain text; null is empty."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(None).cast("int").alias("units"),
        )
    )


def _written(parts: Column) -> Column:
    """Placeholders and escaped texts in order.

    Neighbouring texts are joined before they are escaped, so that no control
    string can be put together from their pieces.
    """
    plain = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        text = F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(so_far["done"], escape(so_far["open"]), placeholder)
        return F.when(
            part["kind"] == "text", F.struct(so_far["done"].alias("done"), text.alias("open"))
        ).otherwise(F.struct(closed.alias("done"), F.lit("").alias("open")))

    return F.aggregate(parts, plain, add, lambda end: F.concat(end["done"], escape(end["open"])))


def _known(part: Column) -> Column:
    """``part``, if its kind is one of those above; the job fails at any other."""
    unknown = F.raise_error(F.concat(F.lit("unknown kind of content part: "), part["kind"]))
    return F.when(part["kind"].isin("text", *TOKENS_PER_UNIT), part).otherwise(unknown.cast("void"))


def _attachment(turn: Column, part: Column) -> Column:
    tokens = F.lit(0)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * per_unit).otherwise(tokens)
    return F.struct(
        turn.alias("place"), part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    ``parts`` is an array of structs ``kind`` (text, image, audio or document),
    ``text``, ``reference`` and ``units`` (tiles, seconds or pages; null is 1).
    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start`` from 0 and
    ``length``, in characters: what assistants say) and ``attachments`` in
    order (``place`` of the turn from 1, ``kind``, ``reference``, ``tokens``).
    Turns follow ``turn``; equal ones follow role and text, and repeated rows
    are all kept. Null roles and parts are empty. A part of another kind fails the job.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = F.transform(F.filter(F.coalesce(F.col("parts"), F.array()), lambda p: p["kind"].isNotNull()), _known)
    header = F.concat(F.lit(TURN_START), escape(role, _ROLE_ESCAPES), F.lit("\n"))
    said = _written(parts)
    rows = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"), header.alias("header"), said.alias("said"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    length = F.length("header") + F.length("said") + F.lit(len(TURN_END))
    before = F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("place", F.row_number().over(in_order)).withColumn("begin", F.coalesce(before, F.lit(0)))
    turn = F.struct(
        "place",
        F.concat("header", "said", F.lit(TURN_END)).alias("written"),
        (F.col("role") == "assistant").alias("trained"),
        F.struct((F.col("begin") + F.length("header")).alias("start"), F.length("said").alias("length")).alias("span"),
        F.transform(
            F.filter("parts", lambda p: p["kind"] != "text"), lambda p: _attachment(F.col("place"), p)
        ).alias("attachments"),
    )
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: structs of ``role`` and ``text``, unescaped."""
    ended = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(ended, F.lit(1), F.size(ended) - 1)

    def parsed(turn: Column) -> Column:
        line = F.position(F.lit("\n"), turn)
        start = len(TURN_START) + 1
        return F.struct(
            unescape(F.substr(turn, F.lit(start), line - start), _ROLE_ESCAPES).alias("role"),
            unescape(F.substr(turn, line + 1)).alias("text"),
        )

    return F.transform(turns, parsed)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    parts = F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"])))
    return F.array_join(parts, "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text ``conversations`` and read turns and trained text back from the output.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text and line feed of every turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
