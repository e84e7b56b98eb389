"""Chats as training text, with a loss flag for each segment.

A template states the marks around a turn, which roles are learned, and a
finite-state machine over roles: where a chat may begin and what may follow
each role.  Marks inside texts are escaped, so that a formatted chat can be
read back exactly.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders of roles are valid."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each state; "start" is the state before any turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """Break up marks: a backslash doubles, and one goes between ``<`` and ``|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Take one backslash from each pair of a backslash and a character."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _next_state(template: ChatTemplate, state: Column, role: Column) -> Column:
    """The role if it may follow the state, else the final state ``invalid``."""
    allowed = F.lit(False)
    for before, roles in template.follows.items():
        allowed = allowed | ((state == before) & role.isin(*roles))
    return F.when(allowed, role).otherwise(F.lit("invalid"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` holds texts with a loss flag; joined, they are the formatted
    chat.  ``valid`` tells whether the roles follow the template's machine.
    Turns are taken in order of ``turn``, then role and text; repeated rows are
    turns of their own.  A null role or text is written as an empty one, and
    rows with a null conv_id form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    state = F.aggregate("turns", F.lit("start"), lambda state, x: _next_state(template, state, x["role"]))

    def written(x: Column) -> Column:
        role = F.replace(escape(x["role"]), F.lit("\n"), F.lit("\\\n"))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        no = F.lit(False)
        return F.array(segment(F.concat(F.lit(template.begin), role, F.lit("\n")), no),
                       segment(escape(x["text"]), x["role"].isin(*template.learned)),
                       segment(F.lit(template.end + "\n"), no))

    return chats.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"), (state != "invalid").alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Roles and texts of a formatted chat, in order; the inverse of formatting."""
    end = "".join("\\" + c if not c.isalnum() and c != "_" else c for c in template.end)
    parts = F.split(formatted, end + "\n", -1)
    head = r"(?s)^((?:[^\\\n]|\\.)*)\n"
    body = lambda x: F.substring(x, len(template.begin) + 1, F.length(x))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        unescape(F.regexp_extract(body(x), head, 1)).alias("role"), unescape(F.regexp_replace(body(x), head, "")).alias("text")))
