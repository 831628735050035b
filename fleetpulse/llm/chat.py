"""Conversations as training text with marked turns.

Each content part of a turn is visited by its type: text is taken over, an image,
audio or document part becomes a placeholder, with its reference and the tokens it
will expand to kept beside the text in the same order. Control strings start with
``<|``. Inside texts these two characters are kept apart by a backslash, and one
that already stands so gets one more, so that every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
ROLE_BREAK = "<|break|>"
TRAINED_ROLE = "assistant"
#: Content parts of a turn. Fields that don't apply to a part's type are null.
PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
#: What attachments expand to: tokens per square of an image with sides of PATCH pixels, per second, per page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1000


def escaped(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _visited(part: Column) -> Column:
    """The text that stands for a content part. An unknown type counts as a document."""
    kind = F.when(part["type"].isin("image", "audio"), part["type"]).otherwise("document")
    return F.when(part["type"] == "text", escaped(part["text"])).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))


def _expanded(part: Column) -> Column:
    """Tokens of an attachment; a missing measure counts as one unit."""
    sides = [F.ceil(F.coalesce(part[side], F.lit(1)) / PATCH) for side in ("width", "height")]
    seconds, pages = (F.coalesce(part[x], F.lit(1)) for x in ("seconds", "pages"))
    return F.when(part["type"] == "image", sides[0] * sides[1]).when(part["type"] == "audio", F.ceil(seconds * PER_SECOND)).otherwise(pages * PER_PAGE).cast("long")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation with its training text.

    ``turns`` has conv_id, turn, role, text, and may have ``parts`` (see PARTS),
    which count instead of the text where they aren't null. Turns come in order of
    ``turn``, nulls first, then of role and content; repeated rows stay. A null role
    or text is empty. Other columns are ignored.

    Returns conv_id, formatted, turns (per turn: its length in ``formatted`` and the
    start and length of the part to learn, which is the content of assistant turns),
    attachments (type, ref, tokens in order of their placeholders) and
    expanded_tokens, their sum.
    """
    text_only = F.array(F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"), *(F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))
    parts = F.coalesce(F.col("parts").cast(PARTS), text_only) if "parts" in turns.columns else text_only
    attached = F.filter("_parts", lambda p: ~p["type"].eqNullSafe("text"))
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    rows = turns.select("conv_id", "turn", role.alias("_role"), parts.alias("_parts")).select(
        "conv_id",
        "turn",
        "_role",
        F.concat(F.lit(TURN), "_role", F.lit("\n")).alias("_head"),
        F.array_join(F.transform("_parts", _visited), "").alias("_body"),
        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))).alias("_attached"),
    )
    learned = F.when(F.col("_role") == TRAINED_ROLE, F.length("_body")).otherwise(0)
    spans = F.struct((F.length("_head") + F.length("_body") + len(END)).alias("chars"), F.length("_head").alias("start"), learned.alias("learned"))
    turn = F.struct("turn", "_role", F.concat("_head", "_body", F.lit(END)).alias("block"), spans.alias("spans"), "_attached")
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    attachments = F.flatten("_turns._attached")
    return chats.select(
        "conv_id",
        F.array_join("_turns.block", "").alias("formatted"),
        F.col("_turns.spans").alias("turns"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of role, text (placeholders included)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substring(block, F.lit(len(TURN) + 1), F.length(block)), "\n", 1)
        text = F.substring(block, F.length(role) + len(TURN) + 2, F.length(block))
        return F.struct(unescaped(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(blocks, turn)


def learned_text(formatted: Column, turns: Column) -> Column:
    """All text under the loss mask, in order."""
    blocks = F.split(formatted, r"(?<=<\|end\|>\n)")
    return F.array_join(F.zip_with(F.slice(blocks, 1, F.size(turns)), turns, lambda b, t: unescaped(F.substring(b, t["start"] + 1, t["learned"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and learned text back from the result, as counts and digests."""
    chats = formatted_chats(turns).select("conv_id", "formatted", read_back(F.col("formatted")).alias("_read"), learned_text(F.col("formatted"), F.col("turns")).alias("_learned"), "attachments", "expanded_tokens")
    content = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
