"""Convert a chat service's event log into training text with a loss mask.

An event log has the columns in ``EVENT_COLUMNS``. ``seq`` orders the events of a conversation, ``turn`` is a message's
position in the conversation, and ``message_id`` distinguishes messages with the same turn. The event types are:

- ``message``: starts a message with its ``role`` and optional initial ``text``.
- ``delta``: appends streamed ``text``.
- ``edit``: replaces the full text.
- ``regenerate``: discards the text generated so far and restarts generation from ``text``.
- ``delete``: deletes the message. Any later event other than a delta restores it.

Conversations are split into parts of ``TURNS_PER_PART`` turns, so very long ones are spread across tasks and rows.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import iter_text_slices
from rankshelf.sources.scratch import Workspace, materialize

EVENT_COLUMNS = ("conv_id", "seq", "turn", "message_id", "event", "role", "text")
EVENT_TYPES = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256
MAX_LONG = (1 << 63) - 1
PART_EXPR = f"coalesce(turn, {MAX_LONG}) DIV {TURNS_PER_PART}"
AUDIT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
AUDIT_ROWS_PER_BATCH = 4096
# Opening and closing turn markers for each role.
INSTRUCTION_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit turns. An unlisted role's name goes between the first two ``other_role`` markers.

    In message text, the first character of a control string is escaped as a character reference (``&#91;INST]``), as
    is the ``&`` of a literal ``&#``. This prevents marker injection and keeps the escaping reversible.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[\[<][^\[\]<>&]+[\]>]", marker)
            for marker in self.control_strings
        ):
            raise ValueError(
                "A control string is one pair of [] or <> around text without brackets or &"
            )
        if len(
            {opening for opening, _ in self.markers.values()} - {self.other_role[0]}
        ) < len(self.markers):
            raise ValueError("Each role needs an opening marker of its own")

    @property
    def control_strings(self) -> list[str]:
        """All distinct markers, sorted."""
        return sorted(
            {
                *self.other_role,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def _references(self) -> list[tuple[Column, Column]]:
        return [
            (lit(raw), lit(f"&#{ord(raw[0])};{raw[1:]}"))
            for raw in ("&#", *self.control_strings)
        ]

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return reduce(lambda acc, pair: replace(acc, *pair), self._references(), text)

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return reduce(
            lambda acc, pair: replace(acc, *pair[::-1]), self._references()[::-1], text
        )

    def around(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for a turn of ``role``."""
        role_start, role_end, closing = map(lit, self.other_role)
        opening = concat(role_start, self.escape(role), role_end)
        for role_name, (prefix, suffix) in self.markers.items():
            opening = when(role == role_name, prefix).otherwise(opening)
            closing = when(role == role_name, suffix).otherwise(closing)
        return opening, closing

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""
        role_start, role_end, other_closing = map(re.escape, self.other_role)
        openings, closings = (
            "|".join(map(re.escape, markers)) for markers in zip(*self.markers.values())
        )
        opening_regex = f"({openings}|{role_start}.*?(?={role_end}))(?:{role_end})?"
        regex = lit(f"(?s){opening_regex}(.*?)(?:{closings}|{other_closing})")

        def to_turn(opening: Column, text: Column) -> Column:
            role = self.unescape(substr(opening, lit(len(self.other_role[0]) + 1)))
            for role_name, (prefix, _) in self.markers.items():
                role = when(opening == prefix, role_name).otherwise(role)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return zip_with(
            regexp_extract_all(formatted, regex, 1),
            regexp_extract_all(formatted, regex, 2),
            to_turn,
        )


def turns_to_events(conversations: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) into a log of ``message`` events.

    Every row becomes a message, including duplicates. Rows with the same turn are ordered by role, then text. The
    output is already partitioned for ``replay_events``, which then needs no shuffle.
    """
    return conversations.repartition("conv_id", expr(PART_EXPR)).selectExpr(
        "conv_id",
        "0L AS seq",
        "turn",
        f"row_number() OVER (PARTITION BY conv_id, {PART_EXPR}, turn ORDER BY role, text) AS message_id",
        "'message' AS event",
        "role",
        "text",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log into final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are broken by ``EVENT_TYPES`` order, then by
    text; a null ``seq`` sorts first. Unknown and null event types are ignored, and null text is treated as empty. A
    message takes the first non-null role among its events, defaulting to the empty string. A null ``turn`` sorts
    last, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    valid_events = events.select(*EVENT_COLUMNS).where(col("event").isin(*EVENT_TYPES))
    event_log = valid_events.repartition("conv_id", expr(PART_EXPR)).withColumns(
        {
            "part": expr(PART_EXPR),
            "text": expr("coalesce(text, '')"),
            "precedence": array_position(lit(list(EVENT_TYPES)), col("event")),
        }
    )
    later_window = (
        f"PARTITION BY {', '.join(message_key)} ORDER BY seq DESC, precedence DESC, text DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged = event_log.distinct().withColumn(
        "stands", expr(f"count_if(event != 'delta') OVER ({later_window}) = 0")
    )
    messages = flagged.groupBy(*message_key).agg(
        *named_exprs(
            role="coalesce((min(struct(seq, role)) FILTER (WHERE role IS NOT NULL)).role, '')",
            pieces="collect_list(struct(seq, precedence, text)) FILTER (WHERE stands)",
            is_deleted="bool_or(stands AND event = 'delete')",
        )
    )
    text_expr = "array_join(sort_array(pieces).text, '') AS text"
    return messages.where("NOT is_deleted").selectExpr(*message_key, "role", text_expr)


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``replay_events`` output as ``conv_id``, ``part``, ``text`` and ``loss_spans``, with no extra shuffle.

    A conversation's full text is its parts concatenated in order; most have only part 0. ``loss_spans`` holds the
    zero-based ``start`` and the ``length`` of each message from the trained role, excluding markers. Both are measured
    in code points of the part's text.
    """
    opening, closing = template.around(col("role"))
    rendered = messages.select(
        "conv_id",
        "part",
        expr("struct(turn IS NULL, turn, message_id) AS place"),
        (col("role") == template.trained_role).alias("is_trained"),
        opening.alias("opening"),
        template.escape(col("text")).alias("body"),
        closing.alias("closing"),
    ).withColumn("text", concat("opening", "body", "closing"))
    end_offset = "sum(length(text)) OVER (PARTITION BY conv_id, part ORDER BY place ROWS UNBOUNDED PRECEDING)"
    with_offsets = rendered.withColumn(
        "start", expr(f"{end_offset} - length(text) + length(opening)")
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        *named_exprs(
            text="array_join(sort_array(collect_list(struct(place, text))).text, '')",
            loss_spans="sort_array(collect_list(struct(start, length(body) AS length)) FILTER (WHERE is_trained))",
        )
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replay an event log and render its messages in a single shuffle. An empty log returns no rows."""
    return render_messages(replay_events(events), template)


def _hash_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_sha, loss_sha, totals = (
        hashlib.sha256(),
        hashlib.sha256(),
        {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0},
    )
    for part in parts:
        turns_sha.update(part["turns"])
        loss_sha.update(part["loss"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        **totals,
        "turns_sha256": turns_sha.hexdigest(),
        "loss_sha256": loss_sha.hexdigest(),
    }


def _hash_conversation_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in iter_text_slices(batches, column="turns")
        for part in batch.to_pylist()
    )
    audit_rows = (
        _hash_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(audit_rows, AUDIT_ROWS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(list(rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _parse_formatted_parts(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's parsed ``turns`` and unescaped ``loss`` span text as bytes, with turn and character counts."""
    text = col("text")
    loss_texts = transform(
        "loss_spans",
        lambda span: text.substr(span["start"].cast("int") + 1, span["length"]),
    )
    parsed = formatted.select(
        "conv_id",
        "part",
        length(text).alias("formatted_chars"),
        template.parse(text).alias("turns"),
        array_join(
            transform(loss_texts, lambda span_text: template.unescape(span_text)), ""
        ).alias("loss"),
    )
    return parsed.select(
        "conv_id",
        "part",
        "formatted_chars",
        *named_exprs(
            n_turns="size(turns)",
            turns=r"binary(array_join(transform(turns, each -> concat(each.role, '\n', each.text, '\n')), ''))",
            loss_chars="length(loss)",
            loss="binary(loss)",
        ),
    )


def _hash_sorted_parts(parts: DataFrame) -> DataFrame:
    metrics_schema = "n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _hash_conversation_batches, f"conv_id long, {metrics_schema}"
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the formatted output, for reconciliation with the source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` parsed turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask. Rows with a null ``conv_id``
    form one conversation.

    The text is materialized and read back. Conversations with only part 0 are hashed without a shuffle; the rest are
    repartitioned by conversation and hashed incrementally, one part at a time.
    """
    with Workspace() as workspace:
        projected = formatted.selectExpr(
            "bigint(conv_id) AS conv_id", "part", "text", "loss_spans"
        )
        texts = workspace.materialize(projected, "formatted-chats")
        multipart_ids = (
            texts.where("part != 0").selectExpr("conv_id AS long_id").distinct()
        )
        multipart_lookup = workspace.lookup(multipart_ids, "long-conversations")
        join_cond = expr("conv_id <=> long_id")
        single_part = _parse_formatted_parts(
            texts.join(multipart_lookup, join_cond, "left_anti"), template
        )
        multipart = _parse_formatted_parts(
            texts.join(multipart_lookup, join_cond, "left_semi"), template
        )
        hashed = single_part.select(
            "*",
            *named_exprs(
                turns_sha256="sha2(turns, 256)", loss_sha256="sha2(loss, 256)"
            ),
        )
        return materialize(
            hashed.select(*AUDIT_COLUMNS).unionByName(_hash_sorted_parts(multipart)),
            "chat-audit",
        )
