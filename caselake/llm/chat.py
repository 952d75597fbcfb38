"""Convert chat session event logs to training text with a loss mask, using only built-in DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.llm.corpus import text_or_empty

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
ASSISTANT_ROLE = "assistant"
# Spark locates a character by scanning from the start of the string, so long texts are read in slices of this length.
SLICE_LENGTH = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    When a marker or a ``reserved`` control string starts inside a role or text, its first character is escaped as
    a numeric character reference such as ``&#60;``. The ``&`` of anything resembling a reference is escaped too.
    This prevents turn injection, leaves all other content unchanged, and is exactly reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d][^&]*", control) for control in self._controls
        ):
            raise ValueError(
                "A control string cannot be empty, hold '&', or start with '#', ';' or a digit"
            )
        markers = self._controls[:3]
        if any(
            marker.startswith(other[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(other))
        ):
            raise ValueError("No marker may end with the beginning of a marker")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self._controls})

    def escape(self, text: Column) -> Column:
        text = F.regexp_replace(text, r"&(?=#\d+;)", "&#38;")
        for first_char in self._initials:
            suffix_pattern = "|".join(
                re.escape(control[1:])
                for control in self._controls
                if control[0] == first_char
            )
            text = F.regexp_replace(
                text,
                f"{re.escape(first_char)}(?={suffix_pattern})",
                f"&#{ord(first_char)};",
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in [*self._initials, "&"]:
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages: ``conv_id``, ``message_id``, ``position``, ``role`` and ``text``.

    Events have ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``, and may arrive out of order.
    They are applied in ``seq`` order: ``start``, ``edit`` and ``regenerate`` replace the message text, ``delta``
    appends to it, and ``delete`` removes the message until a later event replaces it. A message's position is the
    ``seq`` of its first event, and its role is the first non-null role.

    Duplicate events are dropped and unknown kinds are ignored. Null ids are valid keys, and null texts and roles
    become empty strings. A null ``seq`` sorts last; ties on ``seq`` put deltas last, then sort by kind and text.
    The log is partitioned by conversation and message, so a long conversation is spread across many tasks.
    """
    is_delta = F.col("kind") == DELTA
    valid_events = events.filter(
        F.col("kind").isin(START, DELTA, EDIT, REGENERATE, DELETE)
    )
    log = valid_events.select(
        "conv_id", "message_id", "seq", "kind", "role", text_or_empty().alias("text")
    ).distinct()

    message_window = Window.partitionBy("conv_id", "message_id")
    sequence_window = message_window.orderBy(
        F.asc_nulls_last("seq"), is_delta, "kind", "text", "role"
    )
    log = log.withColumn("step", F.row_number().over(sequence_window))
    step = F.col("step")
    last_reset = F.col("last_reset")
    log = log.withColumn(
        "last_reset", F.max(F.when(is_delta, 0).otherwise(step)).over(message_window)
    )
    fragments = F.sort_array(
        F.collect_list(F.when(step >= last_reset, F.struct("step", "text")))
    )
    messages = log.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.coalesce(
            F.min_by("role", F.when(F.isnotnull("role"), step)), F.lit("")
        ).alias("role"),
        F.array_join(fragments["text"], "").alias("text"),
        F.bool_or((step == last_reset) & (F.col("kind") == DELETE)).alias("deleted"),
    )
    return messages.filter("NOT deleted").drop("deleted")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_span: int | None = None,
) -> DataFrame:
    """Render each conversation as ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``.

    A loss span holds the ``start`` and ``end`` offsets, in code points, of one assistant text within ``formatted``.
    By default a conversation is a single row (part 0), which must fit in memory. If it might not, set ``part_span``
    to start a new row every ``part_span`` sequence numbers; concatenating the parts in order gives the same text.
    """
    part = (
        F.floor(F.col("position") / part_span) if part_span else F.lit(0).cast("long")
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(text_or_empty("role")),
        F.lit(template.role_end),
    )
    turns = messages.select(
        "conv_id",
        part.alias("part"),
        "position",
        "message_id",
        (F.col("role") == ASSISTANT_ROLE).alias("learned"),
        F.length(header).alias("header_chars"),
        F.concat(
            header, template.escape(text_or_empty()), F.lit(template.turn_end)
        ).alias("turn"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("position"), "message_id", "turn"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "offset", F.zeroifnull(F.sum(F.length("turn")).over(preceding_window))
    )
    span = F.struct(
        (F.col("offset") + F.col("header_chars")).alias("start"),
        (F.col("offset") + F.length("turn") - len(template.turn_end)).alias("end"),
    )
    return turns.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias(
            "loss_spans"
        ),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_span: int | None = None,
) -> DataFrame:
    """Replay an event log and render its conversations. Those with no remaining messages produce no rows."""
    return render_conversations(replay_events(events), template, part_span)


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and ``loss_text``, the concatenated text of all loss spans, to rendered rows."""

    def extract_span_text(span: Column) -> Column:
        first = F.floor(span.start / SLICE_LENGTH).cast("int")
        last = F.floor(span.end / SLICE_LENGTH).cast("int")
        enclosing_text = F.array_join(
            F.transform(F.sequence(first, last), lambda i: F.get("pieces", i)), ""
        )
        start = span.start % SLICE_LENGTH + 1
        length = span.end - span.start
        return template.unescape(
            F.substr(enclosing_text, start.cast("int"), length.cast("int"))
        )

    # Use a generator so the optimizer cannot inline the slicing into ``extract_span_text`` and repeat it per span.
    slices = F.explode(
        F.array(
            F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{SLICE_LENGTH}}}"), 0)
        )
    )
    sliced_df = rendered.withColumn("pieces", slices)
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return sliced_df.withColumns(
        {"turns": template.parse(F.col("formatted")), "loss_text": loss_text}
    ).drop("pieces")
