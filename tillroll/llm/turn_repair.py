"""Repairs the order of roles in conversations with the cheapest edits.

Each turn is written as one sign for its role and fault, and a conversation as
the word of its signs.  Read from the end, words with the same last turns share
them, so all conversations form one automaton.  What an ending costs to repair
is found once for each of its nodes and each state of the grammar of roles.

Conversations are streamed in sorted order, so none has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\x0b\x0c\r"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}  # delete, insert, keep and give another role
UNFINISHED = 3  # for a truncated turn that stays

# The roles left must be an optional s before pairs of ua, or nothing at all.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SPOKEN = ("u", "u", "a", "u")  # in each state, the speaker that may come next
ENDINGS = ("", "II", "I", "")
ROLES = {"u": "user", "a": "assistant"}

# One sign for each role initial (o: any other) and fault.
FAULTS = ("", "blank", "duplicate", "truncated")
SIGNS = {"".join((initial, fault)): chr(65 + i * 4 + j) for i, initial in enumerate("suao") for j, fault in enumerate(FAULTS)}
MEANINGS = {sign: (name[0], name[1:]) for name, sign in SIGNS.items()}


@lru_cache(maxsize=None)
def node(sign: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...], tuple[int, ...]]:
    """The automaton's node for a turn before an ending that costs ``later`` more in each state than in the cheapest.

    Returns the same costs from this turn on, and for each state the best edits up to this turn and the state
    after them.  Of equally cheap edits the first in the alphabet win; they differ in their first letter.
    """
    initial, fault = MEANINGS[sign]
    stays = UNFINISHED if fault == "truncated" else 0
    best = []
    for state, spoken in enumerate(SPOKEN):
        ways = [(COSTS["D"] + later[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            other = FOLLOWS[state][spoken]
            ways.append((COSTS["R"] + stays + later[other], "R", other))
            if initial in FOLLOWS[state]:
                same = FOLLOWS[state][initial]
                ways.append((COSTS["K"] + stays + later[same], "K", same))
        best.append(min(ways))
    for _ in SPOKEN:
        for state, spoken in enumerate(SPOKEN):
            cost, edits, end = best[FOLLOWS[state][spoken]]
            best[state] = min(best[state], (COSTS["I"] + cost, "I" + edits, end))
    costs, edits, ends = zip(*best, strict=True)
    return tuple(cost - min(costs) for cost in costs), edits, ends


def cheapest_edits(words: Iterable[str]) -> Iterator[str]:
    """The best edits for each of ``words``; each node is made once if the words are sorted by their reverse."""
    end = (tuple(COSTS["I"] * len(edits) for edits in ENDINGS), ENDINGS, None)
    nodes, before, audit = [end], "", ""
    for word in words:
        backwards = word[::-1]
        if backwards != before:
            del nodes[len(commonprefix([before, backwards])) + 1 :]
            for sign in backwards[len(nodes) - 1 :]:
                nodes.append(node(sign, nodes[-1][0]))
            before, state, edits = backwards, START, []
            for _, best, ends in reversed(nodes[1:]):
                edits.append(best[state])
                state = ends[state]
            audit = "".join(edits) + ENDINGS[state]
        yield audit


def cost_of(word: str, audit: str) -> int:
    """What the edits ``audit`` of ``word`` cost, with the truncated turns that stay."""
    stay = sum(MEANINGS[sign][1] == "truncated" for sign, edit in zip(word, audit.replace("I", ""), strict=True) if edit != "D")
    return sum(COSTS[edit] * audit.count(edit) for edit in COSTS) + UNFINISHED * stay


def repaired_turns(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[str]:
    """``role:text`` of each turn after the edits ``audit``."""
    turns, state = iter(turns), START
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else SPOKEN[state]
        state = FOLLOWS[state][initial]
        yield f"{role if edit == 'K' else ROLES[initial]}:{text}"


def stream(work, schema: T.StructType):
    """``work``, from rows to rows, as a function for ``mapInArrow`` that holds few rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows = work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while some := list(islice(rows, 1000)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

    return run


def words_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The word of each conversation and the turns missing from it; ``rows`` come in order, without a sign for no turn."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        signs, first, last, distinct = [], None, None, 0
        for _, turn, sign in turns:
            signs.append(sign or "")
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        yield conversation, 0 if first is None else last - first + 1 - distinct, "".join(signs)


def reports_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults, cost and edits of each conversation, for ``rows`` sorted by their reversed words."""
    seen = []

    def words():
        for row in rows:
            seen.append(row)
            yield row[2]

    for audit in cheapest_edits(words()):
        conversation, gaps, word = seen.pop()
        faults = [MEANINGS[sign][1] for sign in word]
        initials = "".join(MEANINGS[sign][0] for sign in word)
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        illegal = max(len(word) - 1, 0) - legal
        yield conversation, gaps, *(faults.count(f) for f in FAULTS[1:]), illegal, cost_of(word, audit), audit


def digests_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's report, which comes before its turns, with the digest of the repaired text."""
    for _, found in groupby(rows, itemgetter(0)):
        *report, _, _ = next(found)
        digest = hashlib.sha256()
        for i, line in enumerate(repaired_turns((row[-2:] for row in found), report[-1])):
            digest.update(("\n" if i else "").encode() + line.encode())
        yield *report, digest.hexdigest()


def signed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``sign`` and a total order within the conversation: ``turn, copy, nth``."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    found = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ended = F.rtrim("text", F.lit(BLANKS))
    found = found.select("*", F.xxhash64("role", "text").alias("copy"), F.right(ended, F.lit(1)).alias("last"))
    same = Window.partitionBy("conv_id", "copy").orderBy(F.col("turn").asc_nulls_first())
    found = found.withColumn("nth", F.row_number().over(same))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    signs = F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair])
    return found.withColumn("sign", signs[F.concat(initial, fault)]).drop("last")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation in ``turns`` (``conv_id, turn, role, text``), and its cheapest repair.

    Turns are taken in order of ``turn``, nulls first.  The first fault of a
    turn counts: ``blank`` without a character other than ASCII white space,
    ``duplicate`` with the role and text of an earlier turn, or ``truncated``
    without a final ``.``, ``!`` or ``?``.  ``gaps`` are the numbers missing
    between the first and last turn, and ``illegal`` the neighbours whose role
    initials are not su, ua or au.

    ``audit`` lists the edits in order: K keeps a turn, R makes it the user's or
    assistant's, D deletes it, which blank and duplicate turns need, and I
    inserts an empty one.  Then the roles are an optional system turn and pairs
    of user and assistant, or no turn is left.  It is the cheapest list, and of
    several the first in the alphabet.  ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.

    One row per ``conv_id``, a null one included; a null role or text counts as
    one space.  ``conversations`` may name more of them by ``conv_id``: those
    without turns get zeros, an empty audit and the digest of an empty text.
    Turns equal in ``turn`` are ordered by a hash of role and text.
    """
    signed, key = signed_turns(turns), T.StructField("conv_id", turns.schema["conv_id"].dataType)
    order = [F.col("turn").asc_nulls_first(), "copy", "nth"]
    slim = signed.select("conv_id", "turn", "copy", "nth", "sign")
    if conversations is not None:
        slim = slim.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    worded = T.StructType([key, T.StructField("gaps", T.LongType()), T.StructField("word", T.StringType())])
    words = slim.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "sign")
    words = words.mapInArrow(stream(words_of, worded), worded)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    reported = T.StructType([key, *(T.StructField(c, T.LongType()) for c in counts), T.StructField("audit", T.StringType())])
    # Words with the same last turns meet in one task, and a very common word is dealt to several.
    backwards = F.reverse("word")
    words = words.repartitionByRange(F.left(backwards, F.lit(64)), F.xxhash64("conv_id")).sortWithinPartitions(backwards)
    reports = words.mapInArrow(stream(reports_of, reported), reported)

    told = signed.select("conv_id", "turn", "copy", "nth", "role", "text")
    both = reports.withColumn("nth", F.lit(0)).unionByName(told, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("nth") > 0, *order)
    digested = T.StructType([*reported.fields, T.StructField("repaired_sha256", T.StringType())])
    return both.select(*reported.names, "role", "text").mapInArrow(stream(digests_of, digested), digested)
