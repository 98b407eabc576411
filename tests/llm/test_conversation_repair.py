"""Repairs against a search over all edits.  The chat turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from ledgerline.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, cost int, line string"
HASH_OF_NOTHING = hashlib.sha256().hexdigest()


def all_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cheapest edits first, then the smallest letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(roles) and last in ("", "a"):
            return cost, letters
        turn = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", i, turn))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last))
            if faults[i] != "x":
                extra = 5 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 1 + extra, letters + "R", i + 1, turn))
                if roles[i] == turn or (roles[i] == "s" and not last):
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, roles[i]))


def test_edits_are_the_cheapest_and_smallest():
    pick = random.Random(4)
    for size in [*range(9)] * 150 + [150]:
        roles = "".join(pick.choice("suuuaaao") for _ in range(size))
        faults = "".join(pick.choice("---tx") for _ in range(size))
        assert cheapest_edits(roles, faults) == all_edits(roles, faults), (roles, faults)


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "First?"), (2, 1, "user", "First?"), (2, 4, "assistant", "cut off in the"), (2, 5, "assistant", " \n"), (2, 6, "user", "Second?"), (2, 7, "assistant", "Yes."),
        (3, None, "user", "When?"), (3, 0, "user", "When?"), (3, None, None, None),
        (None, 3, "tool", "Done."), (None, 4, "assistant", "Done!"),
        (4, 2, "user", "Again."), (4, 2, "user", "Again."), (4, 2, "assistant", "Sure."),
    ]
    messages = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    return messages, {r.conv_id: r for r in repair_report(messages).collect()}


def test_faults_and_edits_of_made_up_conversations(report):
    found = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in report[1].items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 8, "DDDDKK"),
        3: (0, 1, 1, 0, 2, 6, "DDD"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
        4: (0, 0, 1, 0, 1, 4, "RRD"),  # within a turn, assistant comes before user
    }


def test_repaired_text(report):
    messages, found = report
    text = "user:Second?\nassistant:Yes."
    assert found[2].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[3].repaired_sha256 == HASH_OF_NOTHING
    rows = repaired_messages(messages, plan_repairs(messages)).where("conv_id IS NULL").orderBy("place").collect()
    assert [(r.place, r.edit, r.role, r.text) for r in rows] == [(0, "R", "user", "Done."), (1, "K", "assistant", "Done!")]


def test_an_unanswered_last_question_goes(spark):
    turns = [("user", "A?"), ("assistant", "A."), ("user", "B?"), ("assistant", "C."), ("user", "D?")]
    messages = spark.createDataFrame([(1, k, *t, 1, "x") for k, t in enumerate(turns)], SCHEMA)
    plan = plan_repairs(messages).first()
    assert (plan.cost, plan.audit) == (2, "KKKKD")
    assert cheapest_edits("u", "-") == (2, "D")
    assert plan_repairs(messages.where("turn > 9")).count() == 0
    assert repair_report(messages.where("turn > 9")).count() == 0


def test_a_long_conversation_spans_blocks_of_turns(spark):
    n = 9001
    messages = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    r = repair_report(messages).first()
    text = "\n".join(f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(n - 1))
    assert (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256) == (0, 0, 2, "K" * (n - 1) + "D", hashlib.sha256(text.encode()).hexdigest())
