"""Chat events, folded and formatted, against a replay in plain Python.  All chat turns here are made up for the test."""

import random

import pytest

from riskframe.llm.chat import fold_events, format_turns, read_turns, training_text, turn_events
from riskframe.llm.queries import formatted_conversations

EVENTS = "conversation bigint, sequence bigint, message bigint, kind string, role string, text string"


def replay(events):
    """The final (role, text) turns of one conversation's events."""
    turns = {}
    for _, sequence, message, kind, role, text in sorted(set(events), key=lambda e: e[1]):
        turn = turns.setdefault(message, {"at": sequence, "role": "", "text": ""})
        if kind == "regenerate":
            for other in [m for m, t in turns.items() if t["at"] > turn["at"]]:
                del turns[other]
        turn["text"] = (turn["text"] if kind == "delta" else "") + (text or "")
        turn["role"] = role or turn["role"]
    return [(t["role"], t["text"]) for t in sorted(turns.values(), key=lambda t: t["at"])]


def final_turns(df):
    rows = format_turns(df).select("conversation", read_turns(training_text()).alias("turns")).collect()
    return {r["conversation"]: [tuple(t) for t in r["turns"]] for r in rows}


def made_up_log(rng, conversation):
    """Events of a conversation in which only messages that still stand are amended."""
    standing, log = [], []
    for sequence in range(rng.randrange(1, 25)):
        kind = rng.choice(["message", "delta", "delta", "edit", "regenerate"]) if standing else "message"
        if kind == "message":
            standing.append(sequence)
        message = standing[-1] if kind in ("message", "delta") else rng.choice(standing)
        if kind == "regenerate":
            standing = standing[: standing.index(message) + 1]
        role = rng.choice(["user", "assistant"]) if kind == "message" else None
        log.append((conversation, sequence, message, kind, role, rng.choice(["a", "", None, "\\</turn>", "b\n"])))
    return log


def test_events_fold_like_a_replay(spark):
    rng = random.Random(5)
    logs = {c: made_up_log(rng, c) for c in range(60)}
    sent = [event for log in logs.values() for event in log]
    found = final_turns(fold_events(spark.createDataFrame(sent + sent[::3], EVENTS)))
    assert found == {c: replay(log) for c, log in logs.items()}


def test_streamed_answer_is_edited_and_asked_for_again(spark):
    log = [
        (1, 1, 1, "message", "user", "hi"),
        (1, 2, 2, "delta", "assistant", "Hel"),
        (1, 3, 2, "delta", None, "lo"),
        (1, 4, 3, "message", "user", "more"),
        (1, 5, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, " day"),
        (1, 6, 2, "delta", None, "Good"),
        (1, 8, 1, "edit", None, "hello"),
        (1, 9, 4, "message", "user", "thanks"),
    ]
    assert final_turns(fold_events(spark.createDataFrame(log, EVENTS))) == {1: [("user", "hello"), ("assistant", "Good day"), ("user", "thanks")]}


@pytest.mark.parametrize("text", ["<turn>", "</turn>", "\n</turn>\n", "\\", "\\\\</turn>\\", "<turn>user\nhi\n</turn>\n", "", "\n", "<tur", "é東😀\\<turn>", "\\" * 5000, "x" * 200_000])
def test_any_text_and_role_come_back(spark, text):
    turns = spark.createDataFrame([(1, 0, text, text), (1, 1, "assistant", text)], "conv_id bigint, turn bigint, role string, text string")
    formatted = format_turns(fold_events(turn_events(turns)))
    assert final_turns(fold_events(turn_events(turns))) == {1: [(text, text), ("assistant", text)]}
    (row,) = formatted.collect()
    assert [s.learn for s in row.segments] == [False] * 4 + [True, False]


def test_odd_rows(spark):
    import hashlib

    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (2, None, None, None, 0), (None, 0, "user", "x", 0)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segments int")
    found = {r.conv_id: r for r in formatted_conversations(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {k: r.n_turns for k, r in found.items()} == {1: 3, 2: 1, None: 1}
    assert found[1].turns_sha256 == digest("user\na\nassistant\nb\nassistant\nb\n") and found[1].loss_sha256 == digest("bb") and found[1].loss_chars == 2
    assert found[2].turns_sha256 == digest("\n\n") and found[2].loss_sha256 == digest("")
    assert formatted_conversations(table.where("false")).collect() == []


def test_formatting_runs_without_python_workers(spark):
    table = spark.createDataFrame([(1, 0, "user", "a")], "conv_id bigint, turn bigint, role string, text string")
    plan = formatted_conversations(table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
