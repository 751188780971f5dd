"""Conversation repair against trying every list of edits.

All turns are made up for the tests; many are broken on purpose.
"""

import hashlib
import itertools
import random
import re

from tillroll.llm.turn_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
BLANK = "[\x20\x09-\x0d]"


def every_repair(turns, faults):
    """All lists of edits with up to two insertions in a row, as cost, letters and turns left."""
    inserted = [[("I", 3, [(r, "")]) for r in some] for some in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))]
    steps = [inserted]
    for (role, text), fault in zip(turns, faults, strict=True):
        ways = [("D", 4, [])]
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            ways += [("K", more, [(role, text)]), ("R", 3 + more, [("user", text)]), ("R", 3 + more, [("assistant", text)])]
        steps += [[[way] for way in ways], inserted]
    for choice in itertools.product(*steps):
        edits = [edit for some in choice for edit in some]
        left = [turn for *_, some in edits for turn in some]
        if re.fullmatch("(s?(ua)+)?", "".join((role or "?")[0] for role, _ in left)):
            yield sum(cost for _, cost, _ in edits), "".join(letter for letter, *_ in edits), left


def expected(rows):
    rows = [(turn, role if role is not None else " ", " " if text is None else text) for turn, role, text in rows]
    turns, faults = [row[1:] for row in rows], []
    for i, (role, text) in enumerate(turns):
        ended = re.sub(f"{BLANK}+\\Z", "", text)
        faults.append(
            "blank" if not ended else "duplicate" if (role, text) in turns[:i] else "" if ended[-1] in ".!?" else "truncated"
        )
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [(a[0][:1] + b[0][:1]) for a, b in itertools.pairwise(turns)]
    cost, audit, left = min(every_repair(turns, faults))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, digest)


def test_repairs_are_the_cheapest_of_all(spark):
    random.seed(4)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No! \n", "But", "", " \t", None, "é. "]
    conversations = {
        i: [(k * random.choice([1, 2]), random.choice(roles[: 3 + i % 4]), random.choice(texts) if random.random() < 0.5 else f"{i} {k}.")
            for k in range(i % 4)]
        for i in range(150)
    }
    conversations = {i: sorted(rows, key=lambda row: row[0]) for i, rows in conversations.items()}
    conversations = {i: rows for i, rows in conversations.items() if len({turn for turn, *_ in rows}) == len(rows)}
    conversations[None] = [(None, "user", "first?"), (0, "assistant", "then.")]
    conversations[900] = [(None, "user", "same."), (None, "user", "same.")]
    rows = [(i, *row, "clash") for i, found in conversations.items() for row in found]
    random.shuffle(rows)
    ids = spark.createDataFrame([(i, 1) for i in conversations] * 2, "conv_id bigint, turn bigint")
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(conversations)
    for row in found:
        assert tuple(row)[1:] == expected(conversations[row.conv_id]), conversations[row.conv_id]


def test_long_common_and_absent_conversations(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", None) for i in range(20001)]
    rows += [(i, k, role, f"{k}.", None) for i in range(100, 400) for k, role in enumerate(["user", "assistant"])]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 301
    assert (found[1].audit, found[1].cost) == ("K" * 20001 + "I", 3)
    assert {(r.audit, r.cost) for i, r in found.items() if i != 1} == {("KK", 0)}
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
