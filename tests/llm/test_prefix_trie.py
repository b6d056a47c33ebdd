"""The prefix trie against sets of plain prefixes. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from varzea.llm.prefix_trie import add_up, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members.setdefault(tuple(said[conv][:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        branch = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(node))
        out.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(n != () and n[:-1] == node for n in members), sum(n not in inner for n in branch),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in branch if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    said = {}
    for conv in range(120):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "wörld", "", "yes " * 9])) for _ in range(rng.randrange(9))]
        copied = said.get(rng.randrange(conv + 1), [])
        said[conv * 7 + 3] = copied[: rng.randrange(12)] + turns
    said[9_999] = said[10_001] = [("user", f"turn {i}") for i in range(60)]  # a long chain
    for copy in range(40):
        said[5_000 + copy] = [("user", "hi"), ("assistant", "hello")]  # a conversation that many copy
    return said


@pytest.fixture(scope="module")
def frames(spark):
    said = made_up_conversations(3)
    rows = [(c, i, role, text) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    return said, spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(c,) for c in said], "conv_id long")


@pytest.mark.parametrize("part_turns", [5, 2_000])
def test_equals_plain_prefixes(frames, part_turns):
    said, turns, conversations = frames
    got = [tuple(r) for r in prefix_trie(turns, conversations, part_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(said)


def test_sums_over_a_part():
    rng = random.Random(1)
    parents = [None] + [rng.randrange(max(0, i - 3), i) for i in range(1, 400)]
    own = [(1, rng.randrange(50)) for _ in parents]
    want = [list(x) for x in own]
    for at in range(len(parents) - 1, 0, -1):
        want[parents[at]] = [a + b for a, b in zip(want[parents[at]], want[at])]
    assert add_up(parents, [w[0] for w in want], own) == want


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 1, "user", "a"), (None, 0, "user", "lost"), (3, 4, "user", "b"), (3, 4, "user", "b")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
