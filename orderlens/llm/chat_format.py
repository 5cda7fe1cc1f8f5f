"""Turning conversations into training text, with the parts to learn marked.

A declarative template names the strings that open and close a turn of each role, which
roles are to be learned, and the moves of a finite-state machine that checks the order of
turns. Built-in functions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Put into a text after the first character of a control string, so that it no longer is one.
_ESCAPE = "\\"
_BROKEN = "broken"


@dataclass(frozen=True)
class Turn:
    """How the turns of a role are written. The opening string may be empty for one role only."""

    opens: str
    closes: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` holds the next state by state and role; each other move breaks the order.

    Roles that are not in ``turns`` are written between ``other.opens`` and ``other.closes``
    with their name, ``named`` and the text.
    """

    turns: dict[str, Turn]
    moves: dict[tuple[str, str], str]
    start: str = "start"
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    named: str = "[SAYS]"

    def __post_init__(self):
        control = self.control_strings
        if any(c[0] in d[1:] or (c != d and d.startswith(c)) for c in control for d in control) or any(_ESCAPE in c for c in control):
            raise ValueError("control strings must begin with a character that none has further on, and hold no backslash")
        if sum(not t.opens for t in self.turns.values()) > 1 or not all(t.closes for t in [*self.turns.values(), self.other]):
            raise ValueError("every turn needs a closing string, and all but one role an opening one")

    @property
    def control_strings(self) -> list[str]:
        turns = [*self.turns.values(), self.other]
        return sorted({s for t in turns for s in (t.opens, t.closes) if s} | {self.named})


# Instructions in brackets; answers end with the end-of-text mark.
INSTRUCTIONS = ChatTemplate(
    turns={"system": Turn("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("", "</s>", learned=True)},
    moves={("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
           ("asked", "assistant"): "answered", ("answered", "user"): "asked"},
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    found = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in template.control_strings)
    return F.regexp_replace(text, found, r"$0\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    found = "|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in template.control_strings)
    return F.regexp_replace(text, found, "")


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation from its rows conv_id, turn, role and text.

    Returns conv_id; ``segments``, an array of text and whether it is to be learned, which
    joined make up the formatted conversation; ``state``, in which the turns end, or
    ``broken``; and ``broken_at``, the number (from 0) of the first turn out of order, else
    null. Conversations out of order are formatted all the same, for the caller to judge.

    Turns are ordered by turn, then role and text; repeated rows stay. A null text or role
    is empty, rows without conv_id form one conversation, and other columns are not read. A
    conversation is one value of the result, so its text has to fit into a row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _walk(F.col("turns"), template).alias("walked")).select("conv_id", "segments", "walked.state", "walked.broken_at")


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The opening string, the text and the closing string of a turn."""
    def written(opens: Column, closes: str, learned: bool) -> Column:
        parts = (opens, False), (escape(turn["text"], template), learned), (F.lit(closes), False)
        return F.array(*[F.struct(text.alias("text"), F.lit(flag).alias("learned")) for text, flag in parts])

    other = template.other
    out = written(F.concat(F.lit(other.opens), escape(turn["role"], template), F.lit(template.named)), other.closes, other.learned)
    for role, t in template.turns.items():
        out = F.when(turn["role"] == role, written(F.lit(t.opens), t.closes, t.learned)).otherwise(out)
    return out


def _walk(turns: Column, template: ChatTemplate) -> Column:
    """The state after all turns, and the first turn for which there is no move."""
    moves = F.create_map(*[F.lit(x) for (state, role), then in template.moves.items() for x in (f"{state}\n{role}", then)])

    def move(at: Column, turn: Column) -> Column:
        then = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), turn["role"])), F.lit(_BROKEN))
        broken_at = F.coalesce(at["broken_at"], F.when(then == _BROKEN, at["seen"]))
        return F.struct(then.alias("state"), (at["seen"] + 1).alias("seen"), broken_at.alias("broken_at"))

    start = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("broken_at"))
    return F.aggregate(turns, start, move)


def joined(segments: str) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """All text to be learned, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted conversation as an array of role and text: undoes ``format_conversations``."""
    by_opening = sorted([*template.turns.items(), (None, template.other)], key=lambda item: item[1].opens == "")
    pattern = "|".join(f"{re.escape(t.opens)}.*?{re.escape(t.closes)}" for _, t in by_opening)

    def parts(turn: Column) -> Column:
        out = None
        for role, t in reversed(by_opening):
            inner = turn.substr(F.lit(len(t.opens) + 1), F.length(turn) - len(t.opens) - len(t.closes))
            says = F.split(inner, re.escape(template.named), 2)
            role, text = (F.lit(role), inner) if role is not None else (unescape(says[0], template), says[1])
            read = F.struct(role.alias("role"), unescape(text, template).alias("text"))
            out = read if out is None else F.when(turn.startswith(t.opens), read).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0)), parts)
