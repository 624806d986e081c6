"""Reconstruct conversations from event logs and render them for training.

A log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. Within a
turn, events are applied in ``seq`` order:

- ``message`` starts a message with its role and initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the accumulated text and restarts from the event's text;
- ``delete`` removes the message, unless an edit or a regeneration follows.

Conversations are split into *parts* with a fixed number of turns, so very long ones are distributed
across tasks. Compaction and rendering share one shuffle and use only built-in functions.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    length,
    lit,
    make_valid_utf8,
    max_by,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

# Every special token starts with "<|", so escaping ensures the text never contains that prefix.
_TEXT_ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns to a log with one ``message`` event per row, keeping duplicates."""
    event_columns = lit(None).cast("long").alias("seq"), lit("message").alias("kind")
    return turns.select("conv_id", "turn", *event_columns, "role", "text")


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compact an event log into the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``place``, ``role`` and ``text``. Multiple messages
    in a turn are all retained, with ``place`` giving their order.

    Identical events with a non-null ``seq`` are treated as redeliveries and deduplicated. A null
    ``seq`` sorts first; ties put ``message`` events first, then sort by kind, role and text. Events
    before the first ``message`` event form their own message, and events with an unknown or null
    kind are ignored. Each message takes the last non-null role from its events.

    Null roles and texts become empty strings, null IDs form one conversation, and a null turn has
    a null part. Extra input columns are ignored.
    """
    kind = col("kind")
    events = events.where(
        kind.isin("message", "delta", "edit", "regenerate", "delete")
    ).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        "kind",
        col("role").cast("string"),
        coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text"),
    )
    turn_keys = ["conv_id", "part", "turn"]
    turn_window = Window.partitionBy(*turn_keys).orderBy(
        "seq", kind != "message", "kind", "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event = struct("seq", "kind", "role", "text")
    is_duplicate = isnotnull("seq") & lag(event).over(turn_window).eqNullSafe(event)
    numbered_events = (
        events.repartition("conv_id", "part")
        .withColumn("again", is_duplicate)
        .where(~col("again"))
        .withColumns(
            {
                "step": row_number().over(turn_window),
                "place": count_if(kind == "message").over(cumulative_window),
                "version": count_if(kind != "delta").over(cumulative_window),
            }
        )
    )
    messages = numbered_events.groupBy(*turn_keys, "place").agg(
        max_by("role", when(isnotnull("role"), col("step"))).alias("role"),
        F.max("version").alias("latest"),
        sort_array(collect_list(struct("step", "version", "kind", "text"))).alias(
            "steps"
        ),
    )
    latest_steps = F.filter("steps", lambda step: step.version == col("latest"))
    messages = messages.withColumn("steps", latest_steps).where(
        col("steps")[0].kind != "delete"
    )
    role = coalesce(make_valid_utf8("role"), lit("")).alias("role")
    return messages.select(
        *turn_keys, "place", role, array_join("steps.text", "").alias("text")
    )


def render_messages(messages: DataFrame, train_on_turn_end: bool = False) -> DataFrame:
    """Render the output of :func:`compact_events` as one row per ``conv_id`` and ``part``.

    ``formatted`` contains ``n_turns`` turns delimited by ``TURN_START`` and ``TURN_END``, with
    special tokens escaped; :func:`parse_turns` is the inverse. To rebuild a conversation,
    concatenate its parts in ascending order, nulls last. ``loss_spans`` contains the half-open
    character ranges of assistant text, including ``TURN_END`` if ``train_on_turn_end`` is set.
    Empty input produces no rows.
    """
    header = concat(lit(TURN_START), _escape_column("role", _ROLE_ESCAPES), lit("\n"))
    turns = messages.withColumns(
        {"header": header, "body": _escape_column("text", _TEXT_ESCAPES)}
    )
    turns = turns.withColumn("rendered", concat("header", "body", lit(f"{TURN_END}\n")))
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "place")
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body_end = F.sum(length("rendered")).over(cumulative_window) - len(TURN_END) - 1
    turns = turns.withColumn("size", length("body")).withColumn("end", body_end)
    span = struct(
        (col("end") - col("size")).alias("start"),
        (col("end") + len(TURN_END) * train_on_turn_end).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("end", "rendered")))
    loss_spans = sort_array(collect_list(when(col("role") == "assistant", span)))
    return turns.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns.rendered, "").alias("formatted"),
        loss_spans.alias("loss_spans"),
    )


def format_conversations(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    train_on_turn_end: bool = False,
) -> DataFrame:
    """Convert a log to training text with :func:`compact_events` and :func:`render_messages`."""
    return render_messages(compact_events(events, turns_per_part), train_on_turn_end)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered text back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the escaping applied to a rendered role or text."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def compute_conversation_digests(rendered: DataFrame) -> DataFrame:
    """Parse and hash rendered conversations to audit them against their source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each role and text,
    both newline-terminated), the length and digest of the unescaped text under the loss mask, and
    ``formatted_chars``. Hashing is sequential, so all parts of a conversation are streamed through
    a single task in batches.
    """
    parts = rendered.select("conv_id", "part", "formatted", "loss_spans").repartition(
        "conv_id"
    )
    schema = f"{parts.select('conv_id').schema.toDDL()}, {from_arrow_schema(_DIGEST_SCHEMA).toDDL()}"
    sorted_parts = parts.sortWithinPartitions("conv_id", asc_nulls_last("part"))
    return sorted_parts.mapInArrow(_digest_batches, schema)


def _escape_column(name: str, escapes: tuple[tuple[str, str], ...]) -> Column:
    column = col(name)
    for raw, escaped in escapes:
        column = replace(column, lit(raw), lit(escaped))
    return column


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema_holder = []

    def iter_parts() -> Iterator[dict]:
        for batch in batches:
            schema_holder[:] = [_DIGEST_SCHEMA.insert(0, batch.schema.field("conv_id"))]
            for start in range(0, len(batch), 256):
                yield from batch.slice(start, 256).to_pylist()

    rows = (
        _digest_conversation(*group)
        for group in groupby(iter_parts(), itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, 1024)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema_holder[0])


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row["formatted_chars"] += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            row["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["formatted"][span["start"] : span["end"]])
            row["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
