"""Chat formatting: conversations as training text with a loss flag on every segment.

A template states, as data, the markers around each turn, which roles may follow which, and
whose text the model learns from.  A finite-state machine over the roles checks the order of
turns.  Control strings that occur inside a role or a text are broken up by a backslash after
their first character, so a text can never open or close a turn, and ``read_back`` recovers
every role and text exactly.

Everything runs as built-in column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAT_ORDER = {
    "start": {"system": "system", "user": "user"},
    "system": {"user": "user"},
    "user": {"assistant": "assistant"},
    "assistant": {"user": "user", "tool": "tool"},
    "tool": {"assistant": "assistant"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, turn order and loss of a chat format; ``reserved`` are further strings to break up."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    order: dict[str, dict[str, str]] = field(default_factory=lambda: CHAT_ORDER)
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with backslashes doubled and every control string broken after its first character."""
    controls = "|".join(re.escape(c) for c in template.control_strings())
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"(?s)(?={controls})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its segments and its validity.

    ``segments`` is the formatted text in order, cut where the loss flag changes its meaning:
    array of (text, loss).  ``is_valid`` tells whether the roles follow the template's order and
    end in a final state; ``first_wrong_turn`` is the position (from 0) of the first role that
    may not come there.  Invalid conversations are formatted like the others, so the caller
    decides what to do with them.

    Turns are ordered by turn, then role and text, with nulls first; repeated rows stay.  A null
    role or text counts as empty.  Extra columns are ignored.  A conversation is one training
    example, so its turns meet in one row.
    """
    steps = F.create_map(*[F.lit(x) for state, follow in template.order.items()
                           for role, then in follow.items() for x in (f"{state}\n{role}", then)])
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("_turns"))
    walked = F.aggregate(
        "_turns",
        F.struct(F.lit("start").alias("state"), F.lit(0).alias("right")),
        lambda s, t: F.struct(
            F.coalesce(F.element_at(steps, F.concat(s["state"], F.lit("\n"), t["role"])), F.lit("wrong")).alias("state"),
            (s["right"] + F.element_at(steps, F.concat(s["state"], F.lit("\n"), t["role"])).isNotNull().cast("int"))
            .alias("right"),
        ),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), escape(t["role"], template), F.lit(template.role_end)), F.lit(False)),
        segment(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
        segment(F.lit(template.turn_end), F.lit(False)),
    )))
    return chats.select("conv_id", segments.alias("segments"), F.size("_turns").alias("_n"), walked.alias("_walk")).select(
        "conv_id", "segments",
        F.col("_walk.state").isin(*template.final_states).alias("is_valid"),
        F.when(F.col("_walk.right") < F.col("_n"), F.col("_walk.right")).alias("first_wrong_turn"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, parsed from its text: array of (role, text)."""
    parts = F.filter(F.split(formatted, re.escape(template.turn_start)), lambda p: p != "")
    marker = re.escape(template.role_end)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.get(F.split(p, marker), F.lit(0))).alias("role"),
        unescape(F.regexp_replace(F.get(F.split(p, marker), F.lit(1)), re.escape(template.turn_end) + r"\z", ""))
        .alias("text"),
    ))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and SHA-256 digests of every formatted conversation, read back from the formatted text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` covers
    the unescaped text under the loss mask.  They let two formats, or two runs, be compared
    without moving the texts.
    """
    chats = format_chats(turns, template)
    read = chats.select("conv_id", "is_valid", "first_wrong_turn", formatted_text(F.col("segments")).alias("formatted"),
                        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                 lambda s: unescape(s["text"])), "").alias("loss_text"))
    parsed = read.withColumn("parsed", read_back(F.col("formatted"), template))
    whole = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "is_valid", "first_wrong_turn",
    )
