"""Conversation repair against a search that compares whole edit strings. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from tempest.llm import conversations

ACCEPTED = {"": "su", "s": "u", "u": "a", "a": "u"}


def restated(turns):
    """The audit of one conversation's turns (turn, role, text), by memoized search."""
    spaced = [(turn is not None, turn or 0, *(" " if value is None else value for value in rest)) for turn, *rest in turns]
    rows = [(role, text) for _, _, role, text in sorted(spaced)]
    faults, seen = [], set()
    for row in rows:
        bare = row[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if row in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add(row)

    @lru_cache(None)
    def best(k, state, may_insert):
        speaker = "a" if state == "u" else "u"
        options = []
        if may_insert:
            rest = best(k, speaker, False)
            options.append((rest[0] + 2, "I" + rest[1]))
        if k == len(rows):
            options += [(0, "")] if state in ("", "a") else []
        else:
            cut = faults[k] == "truncated"
            rest = best(k + 1, state, True)
            options.append((rest[0] + 3, "D" + rest[1]))
            if faults[k] not in ("blank", "duplicate"):
                rest = best(k + 1, speaker, True)
                options.append((rest[0] + 2 + cut, "R" + rest[1]))
                if rows[k][0] and rows[k][0][0] in ACCEPTED[state]:
                    rest = best(k + 1, rows[k][0][:1], True)
                    options.append((rest[0] + cut, "K" + rest[1]))
        return min(options, default=(10**9, ""))

    cost, audit = best(0, "", True)
    lines, k, state = [], 0, ""
    for letter in audit:
        speaker = "a" if state == "u" else "u"
        name = {"a": "assistant", "u": "user"}[speaker]
        if letter in "IR":
            lines.append(f"{name}:{rows[k][1] if letter == 'R' else ''}")
            state = speaker
        elif letter == "K":
            lines.append(":".join(rows[k]))
            state = rows[k][0][0]
        k += letter != "I"
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("bits", [12, 2])
def test_repairs_equal_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    draw = random.Random(bits)
    rows = []
    for conversation in range(150):
        for turn in range(draw.randrange(1, 9) if conversation else 60):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "Who?", "and then", "", None, " \n", "é. "]) if draw.random() < 0.5 else f"Turn {turn}."
            rows.append((conversation, draw.choice([turn, turn, turn + 1, None]), role, text, "x"))
    turns = defaultdict(list)
    for conversation, *turn, _ in rows:
        turns[conversation].append(tuple(turn))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(7)
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.conversation_audit(df).collect()}
    for conversation, own in turns.items():
        assert found[conversation] == restated(own), own
    assert len(found) == len(turns)


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_audit(df).count() == 0
