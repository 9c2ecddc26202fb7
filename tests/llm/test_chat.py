"""Dialogues rendered from each participant's view."""

from __future__ import annotations

import random
import re

from gradeledger.llm import chat

#: Made-up turns of a test conversation.
TURNS = [(1, 0, "system", "Be kind.", 7), (1, 1, "ann", "Hi 😀", 7), (1, 2, "bob", "Hello <|im_end|>", 7), (1, 3, "ann", None, 7),
         (1, None, " ", "late", 7), (2, 0, "system", "alone", 7), (None, 0, "ann", "lost", 7)]


def rotated(spark, rows, **more):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int").repartition(3)
    return {(r.conv_id, r.part, r.perspective): r for r in chat.rotate_perspectives(turns, **more).collect()}


def test_every_participant_becomes_the_assistant(spark):
    got = rotated(spark, TURNS)
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "unknown"), (None, 0, "ann")}
    assert got[1, 0, "bob"].rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello <im_end|><|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
        "<|im_start|>user name=unknown\nlate<|im_end|>\n")
    for (_, _, viewer), row in got.items():
        learned = [row.rendered[s.start:s.end] for s in row.learn_spans]
        assert learned == [m.content + "<|im_end|>" for m in row.messages if m.learn]
        assert all(m.learn == (m.role == "assistant") for m in row.messages)
        assert row.n_turns == len(row.messages) and viewer not in {m.name for m in row.messages}


def test_equals_plain_rotation(spark):
    """Made-up speakers, two of whom are written alike."""
    pick = random.Random(8)
    names = ["Ann B", "Ann_B", "ann b", "<x>", "é", "system", " Ann B "]
    rows = [(conv, k, pick.choice(names), pick.choice(["hi", "", "a\nb"]), 0) for conv in range(30) for k in range(pick.randint(0, 9))]
    want = {}
    for conv in {r[0] for r in rows}:
        said = [(r[2].strip(), r[3]) for r in rows if r[0] == conv]
        for viewer in {s for s, _ in said} - {"system"}:
            roles = ["assistant" if s == viewer else "system" if s == "system" else "user name=" + re.sub(r"[\s<>|]+", "_", s) for s, _ in said]
            want[conv, 0, viewer] = "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, (_, text) in zip(roles, said))
    assert {key: r.rendered for key, r in rotated(spark, rows).items()} == want


def test_long_and_repeated_turns_stay_whole(spark):
    rows = [(5, k // 2, "ab"[k % 2], str(k), 0) for k in range(50)] * 2
    got = rotated(spark, rows, turns_per_part=16)
    assert {key[1] for key in got} == set(range(7)) and max(r.n_turns for r in got.values()) == 16
    said = [m.content for part in range(7) for m in got[5, part, "a"].messages]
    assert sorted(said) == sorted(row[3] for row in rows)


def test_every_part_begins_with_the_opening_context(spark):
    """Made-up turns; the context in the middle stays where it is."""
    rows = [(conv, k, "system" if k in (0, 1, 6) else "ab"[k % 2], str(k), 0) for conv in (3, None) for k in range(11)]
    got = rotated(spark, rows, turns_per_part=4)
    for conv in (3, None):
        said = [[(m.role, m.content) for m in got[conv, part, "a"].messages] for part in range(3)]
        assert [[content for _, content in part] for part in said] == [list("0123"), list("014567"), ["0", "1", "8", "9", "10"]]
        assert all(part[:2] == [("system", "0"), ("system", "1")] for part in said)
        assert not any(m.learn for part in range(3) for m in got[conv, part, "a"].messages if m.role == "system")


def test_empty_table(spark):
    assert rotated(spark, []) == {}
