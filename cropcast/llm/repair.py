"""Repairing the structure of conversations at the lowest cost.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn, or nothing at all. Keeping a turn is free; giving it another
role, deleting it and inserting an empty turn cost something, and so does
leaving a turn that was cut short. The cheapest edits are found by dynamic
programming from the end: for each turn, what the rest costs from every state
of the pattern. Only the vectors of every n-th of about n*n turns are stored;
walking forward, each block's other vectors are computed again from the next
stored one, so a very long conversation takes little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.llm.encoding import in_batches, rows

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: What can be wrong with a turn; the first that fits counts.
FAULTS = ("", "blank", "duplicate", "truncated")
#: States by the last turn's role: none yet, system, user, assistant. From each, the state that a user or assistant turn leads to.
FOLLOWING = (2, 2, 3, 2)
NAMES = (None, None, "user", "assistant")
NEVER = float("inf")
#: Costs after the last turn: a conversation may end empty or with an assistant's turn.
END = (0, INSERT + INSERT, INSERT, 0)

REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                      ("fault", pa.string()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPAIRED_DDL = "conv_id long, turn long, edit string, cost long, fault string, old_role string, role string, text string"
REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")


def _kept(state: int, initial: int) -> int | None:
    """The state after a turn whose role starts with ``initial``, if it may follow."""
    if initial == 0:
        return 1 if state == 0 else None
    return FOLLOWING[state] if initial == FOLLOWING[state] - 1 else None


#: What a turn is to the repair: its role's initial (0 system, 1 user, 2 assistant, 3 other) times 4, plus its fault.
KEPT = [[_kept(state, initial) for state in range(4)] for initial in range(4)]


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from a turn on, by the state before it, given those after it."""
    initial, fault = divmod(turn, 4)
    stays = NEVER if fault in (1, 2) else CUT_SHORT if fault == 3 else 0
    costs = []
    for state, kept in enumerate(KEPT[initial]):
        keep = after[kept] if kept is not None else NEVER
        costs.append(min(DELETE + after[state], stays + keep, stays + REROLE + after[FOLLOWING[state]]))
    for _ in range(2):  # one or two inserted turns before this one
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def cheapest_edits(turns: bytes) -> Iterator[tuple[str, int, str | None]]:
    """The cheapest edits of ``turns``, of equally cheap ones those whose initials come first in ASCII.

    Each turn is a byte (see :data:`KEPT`). Yields the edit (D, I, K or R), its
    cost and the new role of an inserted or changed turn.
    """
    span = max(isqrt(len(turns)), 1)
    stored, costs = {len(turns): END}, END
    for at in range(len(turns) - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % span == 0:
            stored[at] = costs
    state = 0
    for start in range(0, len(turns), span):
        end = min(start + span, len(turns))
        block = [stored[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(_before(turns[at], block[-1]))
        for at in range(start, end):
            here, after = block[end - at], block[end - at - 1]
            initial, fault = divmod(turns[at], 4)
            stays = CUT_SHORT if fault == 3 else 0
            while DELETE + after[state] != here[state] and INSERT + here[FOLLOWING[state]] == here[state]:
                state = FOLLOWING[state]
                yield "I", INSERT, NAMES[state]
            kept = KEPT[initial][state]
            if DELETE + after[state] == here[state]:
                yield "D", DELETE, None
            elif kept is not None and fault not in (1, 2) and stays + after[kept] == here[state]:
                state = kept
                yield "K", stays, None
            else:
                state = FOLLOWING[state]
                yield "R", stays + REROLE, NAMES[state]
    while END[state]:
        state = FOLLOWING[state]
        yield "I", INSERT, NAMES[state]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that makes ``turns`` (conv_id, turn, role, text) sound conversations.

    Returns one row for each edit, in order, a conversation's rows in one
    partition: conv_id, turn, edit (K keep, R other role, D delete, I insert),
    cost, fault (blank, duplicate, truncated or empty), old_role, and the new
    role and text, which are null for a deleted turn. Blank turns and those
    that repeat an earlier one's role and text are always deleted; a turn is
    truncated if it does not end in a full stop, exclamation or question mark.

    Turns are ordered by turn, then role and text, nulls first. A null role or
    text counts as one space. Rows without a conv_id make one conversation.
    Other columns are ignored, and an empty table gives no rows. Rows are
    streamed: a task holds one byte for each turn of a conversation.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    order = ("turn", "role", "text")
    said = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text")).repartition("conv_id")
    earlier = F.lag(F.lit(True), 1, False).over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    fault = F.when(last == "", 1).when(earlier, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    marked = said.withColumn("mark", ((F.when(initial == 0, 4).otherwise(initial) - 1) * 4 + fault).cast("int"))
    # every turn comes twice: first all marks of a conversation, then its texts
    passes = marked.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass")).withColumn(
        "said", F.when(F.col("pass") == 1, F.col("text")))

    def repaired(batches):
        def records():
            for (conv_id, is_text), own in groupby(rows(batches, "conv_id", "pass", "mark", "turn", "role", "said"), key=lambda r: r[:2]):
                if not is_text:
                    edits = cheapest_edits(bytes(r[2] for r in own))
                    continue
                for _, _, mark, turn, role, text in own:
                    for edit, cost, new in edits:
                        if edit != "I":
                            break
                        yield conv_id, None, edit, cost, "", None, new, ""
                    gone = edit == "D"
                    yield conv_id, turn, edit, cost, FAULTS[mark % 4], role, None if gone else new or role, None if gone else text
                for edit, cost, new in edits:
                    yield conv_id, None, edit, cost, "", None, new, ""

        return in_batches(records(), REPAIRED)

    return passes.sortWithinPartitions("conv_id", "pass", *order).select("conv_id", "pass", "mark", "turn", "role", "said").mapInArrow(
        repaired, REPAIRED_DDL)


def report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did, from the output of :func:`repair_conversations`.

    Returns conv_id; gaps, the turn numbers missing between the lowest and the
    highest; the blank, duplicate and truncated turns; illegal, the pairs of
    neighbours whose roles can't follow each other; the repair's cost; audit,
    its edits' letters; and repaired_sha256, of ``role:text`` of all turns
    that are left, joined by line feeds.
    """
    def reported(batches):
        def records():
            columns = ("conv_id", "turn", "edit", "cost", "fault", "old_role", "role", "text")
            for conv_id, own in groupby(rows(batches, *columns), key=lambda r: r[0]):
                faults, illegal, total, audit = dict.fromkeys(FAULTS, 0), 0, 0, []
                low = high = before = None
                distinct, digest, between = 0, sha256(), ""
                for _, turn, edit, cost, fault, old_role, role, text in own:
                    audit.append(edit)
                    total += cost
                    faults[fault] += 1
                    if edit != "I":
                        illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                        before = old_role[:1]
                        if turn is not None and turn != high:
                            low, high, distinct = turn if low is None else low, turn, distinct + 1
                    if edit != "D":
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                gaps = high - low + 1 - distinct if distinct else 0
                yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total,
                       "".join(audit), digest.hexdigest())

        return in_batches(records(), REPORT)

    return edits.mapInArrow(reported, REPORT_DDL)
