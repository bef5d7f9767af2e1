r"""Chat transcripts as training text, by Spark expressions only.

The template marks turns with control strings::

    [INST]system[SAYS]Be brief.[/INST][INST]user[SAYS]Hello[NEXT]Anyone?[/INST]<s>Hi.</s>

Adjacent turns of one role form one block, with ``[NEXT]`` between their texts.
A control string inside a text or role gets a backslash after its first
character, and so does one that already has backslashes there. No text can then
imitate a mark, and taking one backslash away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
RESULT = ("segments", "formatted")
_CONTROL = r"([<\[])%s(\\*)(/?s>|/?INST\]|SAYS\]|NEXT\])"


def escape(text: Column) -> Column:
    """A text without control strings, from which ``unescape`` restores it."""
    return F.regexp_replace(text, _CONTROL % "", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL % r"\\", "$1$2$3")


def _segment(text: Column | str, loss: bool) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _blocks(turns: Column) -> Column:
    """Adjacent turns of one role merged: the role, and the array of its texts."""
    last = F.size(turns)

    def role(i: Column) -> Column:
        return F.get(turns, i)["role"]

    starts = F.filter(F.sequence(F.lit(0), last - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    return F.transform(starts, lambda s, k: F.struct(
        role(s).alias("role"),
        F.slice(turns["text"], s + 1, F.coalesce(F.get(starts, k + 1), last) - s).alias("texts")))


def _block_segments(block: Column) -> Column:
    said = F.flatten(F.transform(block["texts"], lambda t, i: F.when(i == 0, F.array(_segment(t, True)))
                                 .otherwise(F.array(_segment("[NEXT]", False), _segment(t, True)))))
    learned = F.concat(F.array(_segment("<s>", False)), said, F.array(_segment("</s>", False)))
    given = F.concat(F.lit("[INST]"), block["role"], F.lit("[SAYS]"), F.array_join(block["texts"], "[NEXT]"), F.lit("[/INST]"))
    return F.when(block["role"] == ASSISTANT, learned).otherwise(F.array(_segment(given, False)))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: its ``formatted`` text, and the same text as ``segments`` with a loss flag.

    Turn structs are collected per conversation and sorted by turn, then role,
    then text, so repeated turn numbers have a fixed order; a null turn comes
    first. A null text or role counts as empty. Rows without a conversation id
    form one conversation. Only assistant texts carry the loss flag. Other
    input columns are ignored, and an empty table gives an empty result. A
    conversation becomes one string, so its turns have to fit in one row.
    """
    row = F.struct(F.col(turn_col).alias("turn"), escape(F.coalesce(role_col, F.lit(""))).alias("role"),
                   escape(F.coalesce(text_col, F.lit(""))).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    blocks = chats.select(id_col, _blocks(F.col("turns")).alias("blocks"))
    segments = blocks.select(id_col, F.flatten(F.transform("blocks", _block_segments)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments")["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.regexp_extract_all(formatted, F.lit(r"(?s)(?:<s>|\[INST\]).*?(?:</s>|\[/INST\])"), F.lit(0))

    def turns(block: Column) -> Column:
        learned = F.startswith(block, F.lit("<s>"))
        body = F.regexp_replace(block, r"^(<s>|\[INST\])|(</s>|\[/INST\])$", "")
        role = F.when(learned, F.lit(ASSISTANT)).otherwise(F.substring_index(body, "[SAYS]", 1))
        texts = F.when(learned, body).otherwise(F.regexp_replace(body, r"(?s)^.*?\[SAYS\]", ""))
        return F.transform(F.split(texts, r"\[NEXT\]", -1),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each from its formatted text: turns, loss text and sizes."""
    done = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
