"""Chat logs folded into final messages and rendered for training.

A conversation arrives as events: a message opens, its text streams in as
deltas, an edit replaces the text so far, a regeneration discards it. The events
of one message are sorted by sequence number and folded into its final text;
messages fold apart from each other, so a conversation with a large share of all
events spreads over many tasks. Each message is then rendered as one segment of
the chat template, and a conversation's training text is its segments in order.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What opens and closes a turn in the rendered text.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Events after which only what follows counts.
RESETS = ("open", "edit", "regenerate")


def escape_text(text: Column) -> Column:
    r"""Make control strings harmless: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    """The text that ``escape_text`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    r"""Escape a role, which also must not hold a line break: that becomes ``\n``, and ``\`` becomes ``\s``."""
    return escape_text(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """The role that ``escape_role`` was given."""
    return F.replace(F.replace(unescape_text(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of an event log.

    ``events`` has ``conv_id``, ``turn``, ``message`` (tells messages of one turn
    apart), ``seq``, ``kind`` (``open``, ``delta``, ``edit`` or ``regenerate``),
    ``role`` and ``text``. Returns ``conv_id``, ``turn``, ``message``, ``role``
    and ``text``. A null text adds nothing; a null role counts as empty; keys may
    be null and then group together; events repeated in full count once.
    """
    message = ["conv_id", "turn", "message"]
    narrow = events.select(*message, "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = narrow.groupBy(*message).agg(
        F.max(F.when(F.col("kind") == "open", F.coalesce("role", F.lit("")))).alias("role"),
        F.array_sort(F.collect_set(F.struct("seq", "kind", "text"))).alias("log"),
    )
    last_reset = F.array_max(F.transform(F.filter("log", lambda e: e.kind.isin(*RESETS)), lambda e: e.seq))
    kept = F.filter("log", lambda e: F.col("last").isNull() | (e.seq >= F.col("last")))
    return folded.withColumn("last", last_reset).select(
        *message,
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"),
    )


def render_segments(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each message as a segment of the chat template.

    Returns ``conv_id``, ``turn``, ``message``, ``segment``, and the loss mask of
    the segment as code points ``loss_start`` and ``loss_end``, null where the
    role isn't the trained one. A conversation's text is its segments by turn,
    then message.
    """
    head = F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n"))
    body = escape_text(F.col("text"))
    trained = F.col("role") == trained_role
    return messages.select(
        "conv_id",
        "turn",
        "message",
        F.concat(head, body, F.lit(TURN_END + "\n")).alias("segment"),
        F.when(trained, F.length(head)).alias("loss_start"),
        F.when(trained, F.length(head) + F.length(body)).alias("loss_end"),
    )


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Fold an event log into messages and render them; see the two steps for columns.

    An empty log gives no segments.
    """
    return render_segments(fold_messages(events), trained_role)


def read_segments(segments: DataFrame) -> DataFrame:
    """Read roles, texts and the text under the loss mask back from rendered segments."""
    role = F.regexp_extract("segment", r"^<\|im_start\|>([^\n]*)\n", 1)
    start = F.length(F.lit(TURN_START)) + F.length(role) + 2
    body = F.substring("segment", start, F.length("segment") - start - F.length(F.lit(TURN_END)))
    masked = F.substring("segment", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return segments.select(
        "conv_id",
        "turn",
        "message",
        unescape_role(role).alias("role"),
        unescape_text(body).alias("text"),
        unescape_text(masked).alias("loss_text"),
        F.length("segment").alias("chars"),
    )


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its segments.

    A digest needs a conversation's texts in order. Sorted rows are hashed as
    they stream by, so memory stays small however long a conversation is.
    """
    turns = read_segments(segments)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
            n_turns = loss_chars = chars = 0
            said, trained = hashlib.sha256(), hashlib.sha256()
            for turn in turns:
                said.update(f"{turn['role']}\n{turn['text']}\n".encode())
                loss = turn["loss_text"] or ""
                trained.update(loss.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(loss), chars + turn["chars"]
            values = [conv_id, n_turns, said.hexdigest(), loss_chars, trained.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields)], schema=fields)

    fields = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                        "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
    return ordered.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
