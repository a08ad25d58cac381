"""Earlier snapshots of chats go, the last ones are rendered. The turns are made up for the test."""

from __future__ import annotations

import random

from edi_spark.llm.snapshots import format_conversations


def test_only_the_longest_snapshot_stays(spark):
    talk = ["hi", "hello", "how are you", "fine"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", talk[t]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (6, None, None, None), (None, 0, "user", "lost"), (5, 1, "assistant", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["text"]) for r in format_conversations(turns, "{role}: {text}\n").collect()}
    assert found == {
        2: (4, "user: hi\nassistant: hello\nuser: how are you\nassistant: fine\n"), 5: (2, "user: hi\nassistant: bye\n"), 6: (1, ": \n"),
    }
    assert format_conversations(turns.limit(0)).count() == 0


def test_kept_conversations_equal_brute_force(spark):
    rng = random.Random(4)
    talks = {c: [(rng.choice("ab"), rng.choice(["", "x", "y"])) for _ in range(rng.randint(1, 5))] for c in range(300)}
    rows = [(c, t, *turn) for c, talk in talks.items() for t, turn in enumerate(talk)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r["text"] for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "{role}{text};").collect()}
    begins = lambda short, long: len(short) < len(long) and long[: len(short)] == short
    kept = {
        c: talk for c, talk in talks.items()
        if not any(begins(talk, other) or (talk == other and d < c) for d, other in talks.items())
    }
    assert found == {c: "".join(f"{role}{text};" for role, text in talk) for c, talk in kept.items()}
