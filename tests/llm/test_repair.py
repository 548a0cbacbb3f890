import heapq
import random
import re

import pytest

from cropcast.llm import repair


def by_search(turns):
    """Cost and letters of the cheapest edits, the first in ASCII order, by a search over all edits."""
    may_start = re.compile("(s?(ua)*u?)?").fullmatch
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(3, "I", 0, new) for new in "ua"]
        if at < len(turns):
            initial, fault = divmod(turns[at], 4)
            more = 3 if fault == 3 else 0
            steps.append((4, "D", 1, ""))
            if fault in (0, 3):
                steps += [(more, "K", 1, "sua?"[initial]), *((more + 3, "R", 1, new) for new in "ua")]
        for price, letter, taken, role in steps:
            if may_start(roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, at + taken, roles + role))


@pytest.mark.parametrize("seed", range(4))
def test_edits_match_a_search_over_all(seed):
    draw = random.Random(seed)
    for _ in range(150):
        turns = bytes(draw.choice((0, 4, 8, 4, 8, 12)) + draw.choice((0, 0, 0, 1, 2, 3)) for _ in range(draw.randint(0, 12)))
        edits = list(repair.cheapest_edits(turns))
        assert (sum(cost for _, cost, _ in edits), "".join(edit for edit, *_ in edits)) == by_search(turns)


def test_long_conversations_need_few_stored_vectors():
    turns = bytes((4, 8)) * 50_000
    assert {edit for edit, *_ in repair.cheapest_edits(turns)} == {"K"}


def test_repaired_turns_and_report(spark):
    # made-up turns with every fault
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!"), (1, 5, "user", " \n"),
            (2, None, "user", "cut sho"), (2, 3, "user", "Why?"), (3, 0, None, None), (None, 0, "tool", "4."), (None, 1, "assistant", "Four. \t")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn int, role string, text string, cost string, mark int")
    edits = repair.repair_conversations(turns)
    left = {}
    for r in edits.collect():
        if r.edit != "D":
            left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left == {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")], 2: [("user", "cut sho"), ("assistant", "Why?")],
                    None: [("user", "4."), ("assistant", "Four. \t")]}
    found = {r.conv_id: tuple(r)[1:8] for r in repair.report(edits).collect()}
    assert found[1] == (2, 1, 1, 0, 1, 8, "KKDKD")
    assert found[2] == (0, 0, 0, 1, 1, 6, "KR")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 1, 3, "RK")
    assert repair.report(repair.repair_conversations(turns.limit(0))).count() == 0
