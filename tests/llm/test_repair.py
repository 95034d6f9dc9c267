"""Repair of conversations against a search over all repairs (turns made up for the tests)."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from pubshare.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, _x int"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(rows):
    """Dijkstra over (turns read, last role), with the repaired turns; ties by the edits' initials."""
    seen_text, faults = set(), []
    for role, text in rows:
        last = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen_text else "truncated" if last not in ".!?" else "")
        seen_text.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, said = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, said, faults
        for new in "ua":
            if new in NEXT[last]:
                heapq.heappush(heap, (cost + 3, audit + "I", at, new, (*said, (repair.ROLES[new], ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, said))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                if (role or "")[:1] in NEXT[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*said, (role, text))))
                for new in "ua":
                    if new in NEXT[last]:
                        heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, new, (*said, (repair.ROLES[new], text))))


def made_up(seed, conversations, longest):
    draw = random.Random(seed)
    for conv in range(conversations):
        for _ in range(draw.randint(1, longest)):
            turn = draw.choice([None, *range(longest)])
            role = draw.choices(["user", "assistant", "system", None, " "], [8, 8, 2, 1, 1])[0]
            yield conv, turn, role, draw.choices(["Yes.", "No!", "Why?", "cut", " \n", None, "", f"Say {turn}."], [4, 4, 4, 3, 1, 1, 1, 9])[0], 1


def order(row):
    return [(v is not None, v) for v in row[1:4]]


@pytest.mark.parametrize(("conversations", "longest", "partitions"), [(300, 9, 8), (1, 400, 8), (3, 200, 5), (40, 12, 40)])
def test_repairs_are_the_cheapest(spark, conversations, longest, partitions):
    rows = list(made_up(conversations, conversations, longest))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edited = repair.turn_edits(spark.createDataFrame(rows, SCHEMA)).cache()
        audits = {r["conv_id"]: r for r in repair.conversation_audits(edited).collect()}
        turns = repair.repaired_turns(edited).orderBy("place", "step").collect()
        parts = edited.select(F.shiftright("place", repair.PLACE_BITS)).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    for conv in range(conversations):
        mine = sorted((r for r in rows if r[0] == conv), key=order)
        cost, audit, said, faults = cheapest([r[2:4] for r in mine])
        got = audits[conv]
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert [(t["role"], t["text"]) for t in turns if t["conv_id"] == conv] == list(said)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {r[1] for r in mine} - {None}
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(r[2] or "")[:1] for r in mine]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_and_missing_conversations(spark):
    long = [(None, i, "user" if i % 2 == 0 else "assistant", f"{'word ' * 40_000}{i}." if i < 2 else " ", 1) for i in range(3_000)]
    edited = repair.turn_edits(spark.createDataFrame(long, SCHEMA))
    row = repair.conversation_audits(edited).first()
    assert (row["conv_id"], row["cost"], row["audit"]) == (None, 4 * 2_998, "KK" + "D" * 2_998)
    assert repair.conversation_audits(repair.turn_edits(spark.createDataFrame([], SCHEMA))).count() == 0
