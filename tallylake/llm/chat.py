"""Chat formatting: replay an event log into messages and render training text with a loss mask.

An event has ``conv_id, turn, seq, kind, role, text``, where ``seq`` is its sequence number in the
conversation's log. The kinds are:

- ``message`` starts a message in the turn.
- ``delta`` appends streamed text to the turn's most recent message.
- ``edit`` replaces the turn's content.
- ``regenerate`` replaces the turn's content and discards later turns that replied to the old text.
- ``delete`` removes the turn's content.

Conversations are partitioned into parts of consecutive turns, so that a very long one is spread
over many tasks. Replay and rendering share a single shuffle of the texts.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallylake.functions.columns import int_div
from tallylake.llm.corpus import sanitise_text

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside a role or text, these delimiters and the ``reserved`` strings are escaped with a
    backslash after their first character, in addition to any backslashes already there. All other
    text is unchanged.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError("control strings must not overlap, or contain a backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, one per turn."""
        delimiters = map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        turn_pattern = lit("(?s)" + "(.*?)".join(delimiters))
        roles, texts = (
            regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _opener(self) -> str:
        """Return a regex matching the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(patterns)})"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed ``conv_id, turn, role, text`` rows to events, ready to union with a log."""
    seq = lit(None).cast("bigint").alias("seq")
    kind = lit("message").alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay events into final messages: ``conv_id, part, place, turn, role, text``.

    ``part`` and ``place`` give the message order. Events identical in every column are treated as
    redeliveries and deduplicated. Events without ``seq`` predate the log and are never
    deduplicated. Ties are broken by role, then text.

    Null turns sort last, a null ``conv_id`` is an ordinary key, a null kind defaults to
    ``message``, and unknown kinds are ignored. Null texts and roles become empty strings, except
    that edits, regenerations and deltas inherit their turn's role. Other columns are dropped, and
    an empty log yields no messages.
    """
    seq, kind = col("seq"), col("kind")
    event_log = events.select(
        "conv_id",
        int_div(col("turn").cast("bigint"), turns_per_part).alias("part"),
        "turn",
        "seq",
        coalesce(kind, lit("message")).alias("kind"),
        "role",
        sanitise_text().alias("text"),
    ).filter(kind.isin(*EVENT_KINDS))

    part_window = Window.partitionBy(*_PART_KEY)
    turn_window = Window.partitionBy(*_PART_KEY, "turn")
    ordered_window = part_window.orderBy(
        asc_nulls_last("turn"), seq, kind == "delta", kind, "role", "text"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event = struct("turn", "seq", "kind", "role", "text")
    superseded_before = greatest(
        F.max(_seq_for_kinds("edit", "regenerate", "delete")).over(turn_window),
        F.max(_seq_for_kinds("regenerate")).over(running_window),
        F.max("rewound_at").over(part_window),
    )
    inherited_role = when(kind != "message", F.min("role").over(turn_window))
    annotated_events = (
        event_log.unionByName(
            _propagate_regenerations(event_log), allowMissingColumns=True
        )
        .withColumn(
            "is_repeat",
            seq.isNotNull() & event.eqNullSafe(lag(event).over(ordered_window)),
        )
        .filter(~col("is_repeat"))
        .select(
            "*",
            row_number().over(ordered_window).alias("place"),
            count_if(kind != "delta").over(running_window).alias("message"),
            ((kind == "delete") | (array(seq) < array(superseded_before))).alias(
                "is_gone"
            ),
            coalesce("role", inherited_role, lit("")).alias("speaker"),
        )
    )
    pieces = sort_array(collect_list(struct("place", "speaker", "text")))
    return (
        annotated_events.filter(kind.isNotNull())
        .groupBy(*_PART_KEY, "turn", "message")
        .agg(pieces.alias("pieces"), bool_or("is_gone").alias("is_gone"))
        .filter(~col("is_gone"))
        .select(
            *_PART_KEY,
            col("pieces")[0].place.alias("place"),
            "turn",
            col("pieces")[0].speaker.alias("role"),
            array_join("pieces.text", "").alias("text"),
        )
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_turn_end: bool = False,
) -> DataFrame:
    """Apply the chat template, returning ``conv_id, part, formatted, loss_spans``.

    To rebuild a conversation, concatenate its parts in order, nulls last.

    ``loss_spans`` holds the ``start`` and exclusive ``end`` of each ``trained_role`` text in
    ``formatted``, in code points. With ``train_turn_end``, spans include the end-of-turn delimiter.
    Texts are never truncated, and an empty text has an empty span.
    """
    start, role_end, end = map(lit, template.controls[:3])
    escaped = messages.withColumn("text", template.escape(col("text"))).withColumn(
        "piece", concat(start, template.escape(col("role")), role_end, "text", end)
    )
    turn_end = F.sum(length("piece")).over(
        Window.partitionBy(*_PART_KEY).orderBy("place")
    )
    text_end = turn_end - len(template.turn_end)
    span = struct(
        (text_end - length("text")).alias("start"),
        (turn_end if train_turn_end else text_end).alias("end"),
    )
    pieces = sort_array(collect_list(struct("place", "piece")))
    return (
        escaped.withColumn("span", when(col("role") == trained_role, span))
        .groupBy(*_PART_KEY)
        .agg(
            array_join(pieces.piece, "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def _seq_for_kinds(*kinds: str) -> Column:
    return when(col("kind").isin(*kinds), col("seq"))


def _propagate_regenerations(event_log: DataFrame) -> DataFrame:
    """Return the latest regeneration ``seq`` from earlier parts, for each part that has one."""
    conv_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    last_regenerate_seq = F.max("latest").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        event_log.groupBy(*_PART_KEY)
        .agg(F.max(_seq_for_kinds("regenerate")).alias("latest"))
        .select(*_PART_KEY, last_regenerate_seq.alias("rewound_at"))
        .filter(col("rewound_at").isNotNull())
    )
