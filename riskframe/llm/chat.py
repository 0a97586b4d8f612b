"""Chat logs folded into final conversations and rendered as training text.

A chat service logs events: whole messages, streamed pieces of answers, edits, answers asked for
again.  `fold_events` replays them into the turns that stood at the end, and
`format_turns` renders each conversation as text in which every turn is marked and only the
assistant's words count towards the training loss.  Everything is DataFrame functions.

The template of a turn, each part on its own lines:

    <turn>role
    text
    </turn>

A backslash is set before every such mark inside a text, so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "\n</turn>\n"
LEARNED_ROLE = "assistant"


def turn_events(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The events of finished conversations that are stored as one row for each turn.

    Every row becomes a `message` event, numbered by turn, then role, then text: repeated rows stay turns of their own.
    """
    number = F.row_number().over(Window.partitionBy("conversation").orderBy("turn", "role", "text")).cast("bigint")
    named = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return named.select("conversation", number.alias("sequence"), number.alias("message"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay chat events into the final turns: `conversation`, `position`, `role`, `text`.

    Columns of `events`: `conversation`, `sequence`, `message` (which message an event is about), `role`, `text`, and
    `kind`, one of

    - `message`, `edit`: the whole text of the message from now on;
    - `delta`: a piece that is added to its end;
    - `regenerate`: the message begins anew, and the turns that had followed it fall away.

    An event that was sent twice counts once.  A null text adds nothing, a missing role is empty text.  Messages whose number
    is null form one message of their conversation, and so do conversations without a key.  Events are first
    folded message by message, so a conversation with a large share of the log is spread over many tasks, and texts that were
    replaced go before anything is gathered.
    """
    one = Window.partitionBy("conversation", "message")
    whole = F.col("kind") != "delta"
    live = events.select(
        "*",
        F.min("sequence").over(one).alias("position"),
        F.max(F.when(whole, F.col("sequence"))).over(one).alias("start"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("sequence"))).over(one).alias("again"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("sequence", "role"))).over(one)["role"].alias("speaker"),
    ).where("start is null or sequence >= start")
    pieces = F.array_sort(F.collect_set(F.struct("sequence", (~whole).alias("added"), F.coalesce("text", F.lit("")).alias("text"))))
    folded = live.groupBy("conversation", "message").agg(
        F.min("position").alias("position"),
        F.max("again").alias("again"),
        F.max("speaker").alias("role"),
        F.array_join(pieces["text"], "").alias("text"),
    )
    earlier = Window.partitionBy("conversation").orderBy("position", "message").rowsBetween(Window.unboundedPreceding, -1)
    kept = folded.withColumn("cut", F.max("again").over(earlier)).where("cut is null or position > cut")
    return kept.select("conversation", "position", F.coalesce("role", F.lit("")).alias("role"), "text")


def format_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation with `segments`, an array of (`text`, `learn`).

    The segments joined give the training text; those with `learn` are the loss mask: the assistant's texts and nothing else.
    A conversation is one training text, so it must fit in a row.  Expects the columns that `fold_events` returns; ties in
    `position` are ordered by role and text.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "role", "text")))
    segments = F.transform(ordered, lambda t: F.array(
        _segment(F.concat(F.lit(OPEN), _escape_role(t["role"]), F.lit("\n"))),
        _segment(escape(t["text"]), t["role"] == LEARNED_ROLE),
        _segment(F.lit(CLOSE)),
    ))
    return turns.groupBy("conversation").agg(F.flatten(segments).alias("segments"))


def training_text(segments: str = "segments") -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (`role`, `text`)."""
    parts = F.split(text, CLOSE)
    head = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _unescape_role(F.substr(head(part), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(part, F.length(head(part)) + 2)).alias("text"),
    ))


def escape(text: Column) -> Column:
    """Set one more backslash before each mark of a turn."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn>)", "$1")


def _segment(text: Column, learn: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if learn is None else learn).alias("learn"))


def _escape_role(role: Column) -> Column:
    """A role on one line without any mark."""
    for sign, name in (("\\", "\\b"), ("\n", "\\n"), ("<", "\\l")):
        role = F.replace(role, F.lit(sign), F.lit(name))
    return role


def _unescape_role(role: Column) -> Column:
    for sign, name in (("<", "\\l"), ("\n", "\\n"), ("\\", "\\b")):
        role = F.replace(role, F.lit(name), F.lit(sign))
    return role
