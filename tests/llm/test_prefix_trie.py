"""The trie of conversation beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tidewater.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows: list[tuple], others: list[int]) -> set[tuple]:
    turns = defaultdict(list) | {c: [] for c in others}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * (len(path[-1][1]) if path else 0)
    return {
        (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(path)).encode()).hexdigest())
        for path, own in members.items()
    }


# Chat turns made up for the test: shared beginnings, a chain of 70 turns shared to its end and
# one shared only in part, copies, turns without number, role or text, and repeated rows.
CHAIN = [(turn, "user" if turn % 2 else "assistant", f"turn {turn}") for turn in range(70)]
TURNS = (
    [(c, *turn, "kept out") for c in (1, 5, 10_000) for turn in CHAIN]
    + [(7, *turn, None) for turn in CHAIN[:40]]
    + [(8, *turn, None) for turn in CHAIN[:40]] + [(8, 40, "user", "another way", None)]
    + [(c, 0, "user", "héllo 👋", None) for c in range(20, 60)]
    + [(c, 1, "assistant", f"answer {c % 3}", None) for c in range(20, 50)]
    + [(61, None, None, None, None), (61, None, "user", None, None), (61, 3, "", "", None), (62, None, None, None, None)]
    + [(63, 2, "user", "same", None)] * 2 + [(-5, 2, "user", "same", None)] + [(None, 0, "user", "nobody's", None)]
)


@pytest.mark.parametrize("rows, others", [(TURNS, [3, 20]), (TURNS[:1], []), ([], [9]), ([], [])])
def test_equals_the_plain_trie(spark, rows, others):
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3),
                        spark.createDataFrame([(c,) for c in others], "conv_id long")).collect()
    expected = plain_trie(rows, others) if rows or others else set()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected
