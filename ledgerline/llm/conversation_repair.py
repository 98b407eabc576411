"""Repair of a conversation's structure by the cheapest edits.

A conversation may open with a system message; after that, user and assistant
take turns, and the assistant has the last word.  Messages that are blank,
repeated or cut off, missing turns and wrong roles break this.  The repair
keeps, relabels, deletes or inserts messages so that the total cost is least:

==========  ====  =================================================
edit        cost  meaning
==========  ====  =================================================
``K``eep       0  as it is; 5 more if its text is cut off
``R``erole     1  made a user or assistant message; 5 more as above
``D``elete     2  blank and repeated messages must go
``I``nsert     5  an empty user or assistant message
==========  ====  =================================================

What may follow depends on the last role alone, so four states suffice, and
the costs of repairing the rest of a conversation are a vector of four.  The
vectors are computed from the end and kept only at every ``sqrt(n)``-th
message.  Walking forward, each block's vectors are computed again from the
checkpoint behind it, and the walk takes the edit with the smallest letter
that stays on a cheapest path.

Spark reduces each message to two characters before a conversation is brought
together, so even a very long one is short; texts are streamed past the
finished edits in a sorted pass and never held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import materialized
from ledgerline.llm.text import BLANKS

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
CUT_OFF = 5
TURNS_PER_BLOCK = 4096
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role of what has been repaired so far
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (0, 10**15, 10**15, 0)
ORDER = ["turn", "role", "head", "line"]


def with_inserts(costs: list[int]) -> list[int]:
    """Costs when messages may be inserted before the next one."""
    for _ in range(3):
        costs = [min(own, INSERT + costs[NEXT[state]]) for state, own in enumerate(costs)]
    return costs


@lru_cache(maxsize=None)
def edits_of(role: str, fault: str) -> tuple:
    """For each state, the edits of such a message: letter, cost and state after it, by letter."""
    extra = CUT_OFF if fault == "t" else 0
    keeps = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}.get(role, ())
    states = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault != "x":
            if state in keeps:
                edits.append(("K", KEEP + extra, SYSTEM if role == "s" else NEXT[state]))
            edits.append(("R", REROLE + extra, NEXT[state]))
        states.append(tuple(edits))
    return tuple(states)


def costs_before(role: str, fault: str, after: list[int]) -> list[int]:
    return with_inserts([min(cost + after[to] for _, cost, to in edits) for edits in edits_of(role, fault)])


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the letters of its edits, the smallest such string.

    ``roles`` has each message's initial; ``faults`` has ``x`` where it must go, ``t`` where it is cut off.
    """
    n = len(roles)
    block = isqrt(n) + 1
    costs = with_inserts(list(ENDS))
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = costs_before(roles[i], faults[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    total, letters, state = costs[START], [], START
    for first in range(0, n, block):
        last = min(first + block, n)
        ahead = [checkpoints[last]]  # ahead[k]: the costs before message last - k
        for i in range(last - 1, first - 1, -1):
            ahead.append(costs_before(roles[i], faults[i], ahead[-1]))
        for i in range(first, last):
            now, then, letter = ahead[last - i], ahead[last - i - 1], "I"
            while letter == "I":
                options = [("I", INSERT + now[NEXT[state]], NEXT[state])] + [(x, cost + then[to], to) for x, cost, to in edits_of(roles[i], faults[i])[state]]
                letter, _, state = min(option for option in options if option[1] == now[state])
                letters.append(letter)
    while checkpoints[n][state]:
        letters.append("I")
        state = NEXT[state]
    return total, "".join(letters)


@lru_cache(maxsize=100_000)
def known_edits(roles: str, faults: str) -> tuple[int, str]:
    """``cheapest_edits`` for short conversations, most of which have one of few patterns."""
    return cheapest_edits(roles, faults)


def message_features(messages: DataFrame) -> DataFrame:
    """Each message without its text: what orders it, its role's initial and its own fault."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    ended = F.rtrim(text, F.lit(BLANKS))
    fault = F.when(F.ltrim(ended, F.lit(BLANKS)) == "", "b").when(F.right(ended, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.left(role, F.lit(1))
    return messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("head"), F.xxhash64(role, text).alias("line"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), fault.alias("fault"), text.alias("text"),
    )


def plan_repairs(messages: DataFrame) -> DataFrame:
    """The faults and cheapest edits of every conversation in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Messages are taken by turn, null turns first; those of one turn by role and
    text.  Nulls in ``role`` and ``text`` count as one space, a null ``conv_id``
    as a conversation.  A message that is blank, repeats an earlier one (role and
    text) or is cut off (its last character is none of ``.!?``) counts once, under
    the first of these.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit`` (the edits' letters).
    """
    features = message_features(messages).drop("text")
    found = materialized(features.groupBy("conv_id", *ORDER).agg(F.count(F.lit(1)).cast("int").alias("n"), F.first("initial").alias("initial"), F.first("fault").alias("fault")), "messages")

    # Repeats are found by their earliest turn, so that a line repeated without end never meets in one task.
    turn_order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    firsts = found.groupBy("conv_id", "line").agg(F.min(turn_order)["turn"].alias("turn"), F.lit(True).alias("first"))
    left, right = found.alias("m"), firsts.alias("f")
    same = F.col("m.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("m.line") == F.col("f.line")) & F.col("m.turn").eqNullSafe(F.col("f.turn"))
    marked = left.join(right, same, "left").select("m.*", (F.col("first").isNotNull() & (F.col("fault") != "b")).alias("stays"))

    blank = F.when(F.col("fault") == "b", F.col("n")).otherwise(0)
    message = F.struct(
        *ORDER, F.repeat("initial", F.col("n")).alias("roles"),
        F.when(F.col("stays"), F.concat("fault", F.repeat(F.lit("x"), F.col("n") - 1))).otherwise(F.repeat(F.lit("x"), F.col("n"))).alias("faults"),
    )
    joined = lambda name, part: F.array_join(F.transform(name, lambda x: x[part]), "").alias(part)
    blocks = marked.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(message)).alias("messages"), F.sum(blank).alias("blank"), F.sum("n").alias("n"), F.sum(F.col("stays").cast("int")).alias("stay"),
        F.sum((F.col("stays") & (F.col("fault") == "t")).cast("int")).alias("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    ).select("*", joined("messages", "roles"), joined("messages", "faults"))
    conversations = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "roles", "faults"))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        F.sum("blank").alias("blank"), (F.sum("n") - F.sum("blank") - F.sum("stay")).alias("duplicate"), F.sum("truncated").alias("truncated"),
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", joined("blocks", "roles"), joined("blocks", "faults"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plans = [(known_edits if len(r) < 100 else cheapest_edits)(r, f) for r, f in zip(batch["roles"], batch["faults"], strict=True)]
            batch["illegal"] = [sum(r[i : i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)) for r in batch["roles"]]
            batch["cost"], batch["audit"] = [cost for cost, _ in plans], [letters for _, letters in plans]
            yield batch.drop(columns=["roles", "faults"])

    return conversations.mapInPandas(repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that are left after the edits in ``plans`` (from ``plan_repairs``), with inserted ones.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.  A
    conversation's rows follow each other in order within one partition.
    """
    rows = message_features(messages).select("conv_id", F.lit(1).alias("part"), *ORDER, "text", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", F.lit(0).alias("part"), *[F.lit(None).cast(t).alias(c) for c, t in zip([*ORDER, "text"], ["long", "string", "string", "long", "string"], strict=True)], "audit")
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER).select("conv_id", "part", "role", "text", "audit")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            made = []
            for conv_id, part, role, text, letters in zip(batch["conv_id"].astype("Int64"), batch["part"], batch["role"], batch["text"], batch["audit"], strict=True):
                if part == 0:
                    audit, at, place, last = letters, 0, 0, ""
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
                        made.append((conv_id, place, letter, last, text))
                        place += 1
                while audit[at : at + 1] == "I":
                    last = "assistant" if last[:1] == "u" else "user"
                    made.append((conv_id, place, "I", last, ""))
                    at, place = at + 1, place + 1
            yield pd.DataFrame(made, columns=["conv_id", "place", "edit", "role", "text"]).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(edit, "conv_id long, place long, edit string, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the SHA-256 of each repaired conversation's ``role:text`` lines."""
    plans = materialized(plan_repairs(messages), "repairs")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(batch["conv_id"].astype("Int64"), batch["place"], batch["role"], batch["text"], strict=True):
                if place == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame({"conv_id": pd.array([current], "Int64"), "repaired_sha256": [state.hexdigest()]})

    digests = repaired_messages(messages, plans).mapInPandas(digest, "conv_id long, repaired_sha256 string").alias("d")
    joined = plans.alias("p").join(digests, F.col("p.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return joined.select("p.*", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
