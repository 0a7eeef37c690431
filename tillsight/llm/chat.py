"""Chat conversations as training text, built from DataFrame expressions alone.

A message holds typed content parts. Text goes in as it is; each image, audio or
document part becomes a placeholder at its place, and its reference is recorded
together with the number of tokens that the placeholder stands for. The template is

    <|im_start|>role
    content<|im_end|>

followed by a line break. Texts may hold control strings themselves: in a text, a
backslash is put into every "<|" (and one more where backslashes stand between the two
characters), so "<|" appears in the output only where the template put it, and
:func:`unescaped` gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TRAINED_ROLES = ("assistant",)

# Tokens that a placeholder stands for: one for each tile of an image, for each slice of
# sound, and a fixed number for each page of a document.
TILE_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """One text part, for messages that are plain text."""
    none = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                    *(F.lit(None).cast(kind).alias(name) for name, kind in none.items()))


def _shown(parts: Column) -> Column:
    """What all parts amount to as text. A part of unknown kind shows as a placeholder of that kind.

    Neighbouring texts are joined before they are escaped, as they may hold a control string between them."""
    def add(state: Column, part: Column) -> Column:
        kind = F.coalesce(part["kind"], F.lit("text"))
        placeholder = F.concat(F.lit("<|"), F.regexp_replace(kind, r"[^\p{L}\p{N}_]", "_"), F.lit("|>"))
        return F.when(kind == "text", F.struct(state["done"].alias("done"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
                      ).otherwise(F.struct(F.concat(state["done"], escaped(state["open"]), placeholder).alias("done"), F.lit("").alias("open")))
    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), add,
                       lambda state: F.concat(state["done"], escaped(state["open"])))


def _expanded_tokens(part: Column) -> Column:
    kind = part["kind"]
    tiles = F.ceil(part["width"] / TILE_PIXELS) * F.ceil(part["height"] / TILE_PIXELS)
    return F.coalesce(F.when(kind == "image", tiles)
                      .when(kind == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
                      .when(kind == "document", part["pages"].cast("long") * TOKENS_PER_PAGE), F.lit(1)).cast("long")


def format_chats(messages: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """One row per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``parts``
    (an array of ``PART_TYPE``).

    * ``pieces``: the output text in order, as (start, text, loss). ``loss`` is true for the
      contents of trained roles; ``start`` counts characters from the conversation's beginning.
    * ``attachments``: (piece_start, part, kind, uri, tokens) for each placeholder, in order.
    * ``attachment_tokens``: the sum of their tokens; 1 for each one of unknown size.

    Turns are ordered by ``turn``, NULL first; rows of equal turn by role and content, and repeated
    rows stay. NULL roles, texts and parts count as empty. Conversations without an id form one.
    Other columns are ignored. A conversation is one value in the end, so it must fit into a task."""
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"),
        F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n")).alias("head"),
        _shown(parts).alias("content"),
        F.filter(F.transform(parts, lambda part, place: F.struct(
            place.alias("part"), part["kind"].alias("kind"), part["uri"].alias("uri"), _expanded_tokens(part).alias("tokens"))),
            lambda part: part["kind"] != "text").alias("attached"))
    length = F.length("head") + F.length("content") + len(END)
    earlier = W.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(W.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0)))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("start", "head", "content", F.col("role").isin(*trained_roles).alias("loss"), "attached"))).alias("turns"))
    content_start = lambda turn: turn["start"] + F.length(turn["head"])
    piece = lambda start, text, loss: F.struct(start.alias("start"), text.alias("text"), loss.alias("loss"))
    pieces = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(turn["start"], turn["head"], F.lit(False)),
        piece(content_start(turn), turn["content"], turn["loss"]),
        piece(content_start(turn) + F.length(turn["content"]), F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda turn: F.transform(turn["attached"], lambda part: F.struct(
        content_start(turn).alias("piece_start"), part["part"].alias("part"), part["kind"].alias("kind"),
        part["uri"].alias("uri"), part["tokens"].alias("tokens")))))
    return (grouped.select("conv_id", pieces.alias("pieces"), attachments.alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b)))


def read_chats(chats: DataFrame) -> DataFrame:
    """The output of :func:`format_chats` read back: ``formatted`` (the whole text), ``turns``
    (role, text), parsed from it, and ``loss_texts``, the texts under the loss mask."""
    formatted = chats.select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                             F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])).alias("loss_texts"))
    bodies = F.split("formatted", r"<\|im_end\|>\n")

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))
    return formatted.select("conv_id", "formatted", "loss_texts",
                            F.transform(F.slice(bodies, 1, F.size(bodies) - 1), turn).alias("turns"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages (conv_id, turn, role, text) and return, per conversation, sizes and
    digests of what a reader of the output finds."""
    chats = format_chats(messages.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
