"""Repair of invented conversations against a search of all edits."""

import hashlib
import heapq
import random

from slicewise.llm.repair import hash_conversations, repair_conversations

NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def cheapest(turns):
    """Faults, cost, edits and turns of the cheapest repair, by search in order of cost and letters."""
    seen, kinds = set(), []
    for _, role, text in turns:
        words = text.split()
        kinds.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "assistant"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        to = NEXT[last]
        heapq.heappush(queue, (cost + 5, edits + "I", i, to, (*out, (to, ""))))
        if i == len(turns):
            continue
        role, text = turns[i][1:]
        heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last, out))
        if kinds[i] in ("", "truncated"):
            cost += 5 * (kinds[i] == "truncated")
            heapq.heappush(queue, (cost + 1, edits + "R", i + 1, to, (*out, (to, text))))
            if role == to or (role == "system" and not last):
                heapq.heappush(queue, (cost, edits + "K", i + 1, role, (*out, (role, text))))
    initials = [role[0] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    written = "\n".join(f"{role}:{text}" for role, text in out)
    faults = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256(written.encode()).hexdigest() if out else None)


def repaired(rows, block_turns):
    summary, turns = repair_conversations(rows, block_turns)
    hashes = {r.conv_id: r.sha256 for r in hash_conversations(turns).collect()}
    return {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in summary.collect()}


def test_equals_search_of_all_edits(spark):
    pick = random.Random(5)
    chats = {}
    for conv in range(60):
        texts = ["Yes.", "No!", "And", " \t", "", *[f"Line {i}." for i in range(20)]]
        length = 90 if conv == 7 else pick.randint(1, 12)
        chats[conv] = [(i + i // 5, pick.choice(["user", "assistant", "user", "assistant", "system", "tool"]), pick.choice(texts)) for i in range(length)]
    rows = [(conv, *turn, "x") for conv, turns in chats.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, place string").repartition(3)
    expected = {conv: cheapest(turns) for conv, turns in chats.items()}
    # Blocks of four turns have every longer conversation worked on in parts.
    assert repaired(table, 4) == expected
    assert repaired(table, 4096) == expected


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello " * 50_000 + "."), (2, None, "user", "What?")]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")
    got = {conv: row[:-1] for conv, row in repaired(table, 4096).items()}
    assert got == {None: (0, 1, 0, 0, 0, 2, "D"), 1: (0, 0, 1, 0, 1, 2, "KDK"), 2: (0, 0, 0, 0, 0, 2, "D")}
    assert [t.count() for t in repair_conversations(table.limit(0))] == [0, 0]
