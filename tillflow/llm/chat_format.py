"""Write chats as training text with a loss flag for every segment.

A :class:`ChatTemplate` declares the markers, whose texts are learned from and
which role may follow which.  Control strings inside texts are escaped, so that
the turns can be read back from the formatted text exactly.  All work is done by
Spark's own expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State of a chat in which nobody has spoken, and the one after a forbidden turn.
START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and rules of a chat format.

    Every marker begins with ``opener``, two different characters, and holds no
    ``escape``.  ``follows`` maps a state (``start`` or the last role) to the
    roles that may speak next; a chat is complete after one of ``last``.
    """

    opener: str = "<|"
    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    escape: str = "\\"
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        markers = (self.turn, self.says, self.end)
        if len(self.opener) != 2 or self.opener[0] == self.opener[1] or self.escape in self.opener:
            raise ValueError("the opener must be two different characters other than the escape")
        if len(set(markers)) < 3 or any(m.rfind(self.opener) != 0 or self.escape in m for m in markers):
            raise ValueError("markers must differ, begin with the opener and hold no escape")

    def escaped(self, text: Column) -> Column:
        """``text`` without any marker in it."""
        doubled = F.replace(text, F.lit(self.escape), F.lit(self.escape * 2))
        return F.replace(doubled, F.lit(self.opener), F.lit(self.escape.join(self.opener)))

    def unescaped(self, text: Column) -> Column:
        """The text that :meth:`escaped` was given."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def _state_after(template: ChatTemplate, turns: Column) -> Column:
    """Run the template's state machine over the roles of all turns."""
    moves = [F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles]
    allowed = F.array(*moves)

    def step(state: Column, turn: Column) -> Column:
        move = F.concat(state, F.lit("\n"), turn["role"])
        return F.when(F.array_contains(allowed, move), turn["role"]).otherwise(F.lit(BROKEN))

    return F.aggregate(turns, F.lit(START), step)


def formatted_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per chat of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid`` (turn order allowed and complete), and
    ``segments``, an array of ``struct<text, loss>`` whose texts joined are the
    formatted chat.  Texts of learned roles are segments of their own with ``loss``
    true; markers never are.

    Turns stand by number, nulls first; ties by role, then text, and repeated rows
    stay.  Null roles and texts count as empty.  Chats with a forbidden turn order
    are formatted all the same.  Rows with a null id make one chat.  A chat is one
    row, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(template.turn), template.escaped(turn["role"]), F.lit(template.says))
        parts = [(opening, F.lit(False)), (template.escaped(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(template.end), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return chats.select(
        "conv_id",
        _state_after(template, F.col("turns")).isin(*template.last).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns of a formatted chat as an array of ``struct<role, text>``."""
    turns = F.split(formatted, re.escape(template.turn))

    def parts(turn: Column) -> Column:
        text = F.substring_index(F.substring_index(turn, template.says, -1), template.end, 1)
        role = F.substring_index(turn, template.says, 1)
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text"))

    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), parts)


def chat_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all chats and summarise what can be read back, to compare it with the source.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` the learned text.
    """
    chats = formatted_chats(conversations, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments"), template).alias("learned")
    )
    chats = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
