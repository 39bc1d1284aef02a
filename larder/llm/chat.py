"""Chat formatting: typed content parts to one training text per conversation.

A turn's content is an ordered list of parts.  ``visit_part`` lays out one part:
text is escaped, any other kind becomes a placeholder, and the attachment behind
it is recorded with the number of tokens the placeholder expands to.  A turn reads

    <|turn|>role<|says|>content<|end|>

Control strings inside roles and texts get a backslash after their first
character (one more if they have some), which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END, TEXT = "<|turn|>", "<|says|>", "<|end|>", "<|text|>"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

# Strings that steer common chat templates: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"
_MARKER = r"<\|[a-z]+\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def attachment_tokens(part: Column) -> Column:
    """Tokens a placeholder expands to: one per 28 x 28 pixel patch of an image,
    25 per second of audio, 512 per document page; 0 where the measure is absent."""
    patches = F.ceil(part.width / 28) * F.ceil(part.height / 28)
    tokens = (F.when(part.kind == "image", patches)
              .when(part.kind == "audio", F.ceil(part.seconds * 25))
              .when(part.kind == "document", part.pages.cast("long") * 512))
    return F.coalesce(tokens, F.lit(0)).cast("long")


def is_text(part: Column) -> Column:
    return F.coalesce(part.kind, F.lit("text")) == "text"


def visit_part(part: Column, place: Column) -> Column:
    """The layout of one part; a text that follows another part gets a marker,
    so that neighbouring texts can't form a control string together."""
    kind = F.when(part.kind.isin("image", "audio", "document"), part.kind).otherwise("file")
    text = F.concat(F.when(place > 0, TEXT).otherwise(""), escape(F.coalesce(part.text, F.lit(""))))
    return F.when(is_text(part), text).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    absent = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), absent.cast("string").alias("uri"), absent.cast("int").alias("width"),
        absent.cast("int").alias("height"), absent.cast("double").alias("seconds"), absent.cast("int").alias("pages")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts), parts
    being an array of ``PART_TYPE``.

    Returns conv_id, formatted, loss_spans (start and length, in code points, of
    what assistants say), attachments (kind, uri, n_tokens, in the order of
    their placeholders) and attachment_tokens.

    Turns go by number, those without one last, equal numbers by role and
    text; repeated rows are repeated turns.  A null role or text counts as
    empty, a null content list as no content, a null conv_id as one
    conversation.  Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    attached = F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.struct(
        p.kind.alias("kind"), p.uri.alias("uri"), attachment_tokens(p).alias("n_tokens")))
    return _assemble(turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, visit_part), "").alias("body"), attached.alias("attached")))


def _assemble(turns: DataFrame) -> DataFrame:
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    laid = (turns.withColumn("head", head)
            .withColumn("piece", F.concat("head", "body", F.lit(END)))
            .withColumn("stop", F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.struct((F.col("stop") - F.char_length("piece") + F.char_length("head")).alias("start"),
                    F.char_length("body").cast("long").alias("length"))
    rows = laid.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "stop", "piece", "attached", F.when(F.col("role") == "assistant", span).alias("span")))).alias("turns"))
    attachments = F.flatten(F.col("turns.attached"))
    return rows.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a.n_tokens).alias("attachment_tokens"))


def plain_text(body: Column) -> Column:
    """A turn's text without placeholders, as it was before escaping."""
    return F.array_join(F.transform(F.split(body, _MARKER), unescape), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
        plain_text(F.substring_index(piece, SAYS, -1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, one turn after the other."""
    return F.array_join(F.transform(spans, lambda s: plain_text(
        F.substring(formatted, s.start.cast("int") + 1, s.length.cast("int")))), "")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format text conversations and check them by reading the result back.

    Returns per conversation what was read from the formatted text: the number
    of turns and SHA-256 of their roles and texts, length and SHA-256 of the
    text that counts for the loss, and the length of the whole.
    """
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
