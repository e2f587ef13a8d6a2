"""Repair of conversations: the cheapest edits that leave alternating turns.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn, or nothing at all. A turn can be kept, given the role its place
asks for, or deleted; empty turns can be inserted. Blank turns and turns that
repeat an earlier one must go; a turn cut off in mid-sentence costs extra to keep.

The edits come from a dynamic programme over four states. Walking backwards it
keeps the vector of costs to the end only at checkpoints, about a square root of
the turns apart; walking forwards it works out one stretch between checkpoints at
a time and takes, among the cheapest edits, the least letter. Long conversations
are cut into blocks that are worked on in parallel: first every block tells what
it costs to pass through it, which gives the vector at its end, then it is walked
from each of the four states, and last the walks are put together.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.sources.storage import shared_dir

BLOCK_TURNS = 4096
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEVER = 1 << 40

# States: nothing written yet, or the last turn written is system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
END = (0, 2 * INSERT, INSERT, 0)
SPACES = " \t\n\x0b\x0c\r"


def _keep(kind: str, state: int) -> int | None:
    """The state after keeping a turn, if its role may stand there."""
    to = INITIALS.get(kind.lower())
    return to if to == NEXT[state] or (to == SYSTEM and state == START) else None


def _turn_cost(kind: str) -> int:
    return CUT_OFF if kind.isupper() else 0


@lru_cache(maxsize=100_000)
def _step(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    costs = [DELETE + c for c in after]
    if kind != "-":
        for state in range(4):
            kept = _keep(kind, state)
            options = [REROLE + after[NEXT[state]]] + ([] if kept is None else [after[kept]])
            costs[state] = min(costs[state], _turn_cost(kind) + min(options))
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


def _before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, given those after it."""
    least = min(after)
    # Vectors differ by a constant in most places, so few have to be worked out.
    return tuple(least + c for c in _step(kind, tuple(c - least for c in after)))


def pass_costs(kinds: str) -> list[int]:
    """What it costs to get through the turns, for every state after and before them."""
    costs = []
    for end in range(4):
        vector = tuple(0 if state == end else NEVER for state in range(4))
        for kind in reversed(kinds):
            vector = _before(kind, vector)
        costs += vector
    return costs


def vectors_after(blocks: list[list[int]]) -> list[list[int]]:
    """The costs to the end after each block of a conversation, from what each block costs."""
    after, found = list(END), []
    for costs in reversed(blocks):
        found.append(after)
        after = [min(costs[4 * end + state] + after[end] for end in range(4)) for state in range(4)]
    return found[::-1]


def walk(kinds: str, end: list[int], state: int, last: bool) -> tuple[str, int, int]:
    """The cheapest edits from a state, the state they reach, and what is left to pay before them.

    Every edit is two letters: its initial and that of the role it writes, or a dash.
    `end` holds the costs after the turns; `last` says that nothing follows them.
    """
    spacing = isqrt(len(kinds)) + 1
    checkpoints, vector = {len(kinds): tuple(end)}, tuple(end)
    for i in range(len(kinds) - 1, -1, -1):
        vector = _before(kinds[i], vector)
        if i % spacing == 0:
            checkpoints[i] = vector
    cost, edits = vector[state], []
    for start in range(0, len(kinds), spacing):
        stop = min(start + spacing, len(kinds))
        stretch = [checkpoints[stop]]
        for kind in reversed(kinds[start:stop]):
            stretch.append(_before(kind, stretch[-1]))
        for kind in kinds[start:stop]:
            here, after = stretch.pop(), stretch[-1]
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[NEXT[state]]:
                state = NEXT[state]
                edits.append("I" + "-sua"[state])
            kept = _keep(kind, state)
            if here[state] == DELETE + after[state]:
                edits.append("D-")
                continue
            keeps = kept is not None and here[state] == _turn_cost(kind) + after[kept]
            state = kept if keeps else NEXT[state]
            edits.append("RK"[keeps] + "-sua"[state])
    while last and END[state]:
        state = NEXT[state]
        edits.append("I" + "-sua"[state])
    return "".join(edits), state, cost


def _walks(kinds: str, end: list[int], last: bool) -> list[tuple[str, int, int]]:
    return [walk(kinds, end, state, last) for state in range(4)]


def _chain(blocks: list[list[tuple[str, int, int]]]) -> list[tuple[str, int]]:
    """The walk taken through each block, from the first one's start on."""
    state, taken = START, []
    for walks in blocks:
        edits, state, cost = walks[state]
        taken.append((edits, cost))
    return taken


def _apply(function, kind: str, *columns: str) -> Column:
    return F.udf(function, kind, useArrow=True)(*columns)


def _per_conversation(blocks: DataFrame, value: str, name: str, function, kind: str) -> DataFrame:
    """Add what the function makes of a conversation's blocks, in order, to each of them."""
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", value))).alias("b"))
    made = whole.select("b.start", _apply(function, f"array<{kind}>", f"b.{value}").alias("made"), F.array_max("b.start").alias("final"))
    each = made.select(F.explode(F.arrays_zip("start", "made")).alias("x"), "final")
    last = (F.col("x.start") == F.col("final")).alias("last")
    return blocks.drop("last").join(each.select("x.start", F.col("x.made").alias(name), last), "start")


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with `place`, a number that grows along each conversation.

    Sorted by ranges, so one long conversation spreads over tasks; a random last
    key also parts the copies of one turn. Written once, as numbers depend on it.
    """
    shared_dir(turns.sparkSession)
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "role", "tie", "copy"]
    keyed = filled.withColumn("tie", F.xxhash64("text")).withColumn("copy", F.rand(7))
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie", "copy")
    return ordered.checkpoint().withColumn("place", F.monotonically_increasing_id())


def _faults(ordered: DataFrame) -> DataFrame:
    """Per turn, without its text: the initial of its role and its first fault, if any."""
    same = F.sha1(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    end = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    rows = ordered.select(
        "conv_id",
        "turn",
        "place",
        F.when(initial.isin(*INITIALS), initial).otherwise("o").alias("initial"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("own"),
        same.alias("same"),
    )
    first = rows.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("own") == "blank", "blank").when(F.col("first").isNull(), "duplicate").otherwise(F.col("own"))
    return rows.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def _blocks(faults: DataFrame, size: int) -> DataFrame:
    """Up to `size` turns of a conversation in a row, as a letter for each turn's role and kind."""
    kind = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    turns = F.sort_array(F.collect_list(F.struct("place", "initial", kind.alias("kind"))))
    blocks = faults.groupBy("conv_id", F.floor(F.col("place") / size).alias("block")).agg(turns.alias("t"))
    return blocks.select(
        "conv_id",
        F.col("t")[0]["place"].alias("start"),
        F.array_join("t.initial", "").alias("initials"),
        F.array_join("t.kind", "").alias("kinds"),
    )


def _summary(faults: DataFrame, taken: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the edits taken."""
    kinds = ("blank", "duplicate", "truncated")
    # Equal turn numbers meet first, so a long conversation is counted in parts.
    numbers = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counts = numbers.groupBy(F.col("conv_id").alias("id")).agg(gaps.alias("gaps"), *[F.sum(k).alias(k) for k in kinds])
    whole = taken.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "initials", "edits", "cost"))).alias("b"))
    # What remains once every turn with a rightful follower is gone: the illegal pairs and the last turn.
    strays = F.regexp_replace(F.array_join("b.initials", ""), "s(?=u)|u(?=a)|a(?=u)", "")
    edits = whole.select(
        "conv_id",
        (F.length(strays) - 1).cast("long").alias("illegal"),
        F.col("b")[0]["cost"].alias("cost"),
        F.regexp_replace(F.array_join("b.edits", ""), "(.).", "$1").alias("audit"),
    )
    joined = edits.join(counts, F.col("conv_id").eqNullSafe(F.col("id")))
    return joined.select("conv_id", "gaps", *kinds, "illegal", "cost", "audit")


def _repaired(ordered: DataFrame, taken: DataFrame) -> DataFrame:
    """The turns that the edits leave or write."""
    # The edits of one turn: empty turns before it, its own edit, and empty turns at the very end.
    own = F.regexp_extract_all("edits", F.lit(r"(?:I.)*[DKR].(?:(?:I.)+$)?"), F.lit(0))
    each = taken.select("start", F.posexplode(own).alias("i", "own")).select((F.col("start") + F.col("i")).alias("place"), "own")
    parts = F.posexplode(F.regexp_extract_all("own", F.lit(".."), F.lit(0))).alias("part", "e")
    turns = each.join(ordered, "place").select("conv_id", "place", "role", "text", parts).where("e != 'D-'")
    edit, to = F.left("e", F.lit(1)), F.right("e", F.lit(1))
    role = F.when(edit == "K", F.col("role")).when(to == "u", "user").otherwise("assistant")
    text = F.when(edit == "I", "").otherwise(F.col("text"))
    return turns.select("conv_id", "place", "part", edit.alias("edit"), role.alias("role"), text.alias("text"))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that mend its order of roles.

    `turns` has conv_id, a whole-numbered turn, role and text; other columns are
    ignored. Turns are taken by number, those without one first, equal numbers by role
    and a hash of the text. A missing role or text counts as one space, so the turn has
    no known role or is blank; turns without conv_id form one conversation. Repeated
    rows are duplicates. An empty table gives two empty tables.

    Returns two tables. The first has a row per conversation: conv_id, `gaps` (turn
    numbers missing between the first and the last), how many turns are `blank`,
    `duplicate` and `truncated`, the `illegal` pairs of neighbours, the `cost` of the
    edits and `audit`, their initials in order (Keep, Rerole, Delete, Insert). The second
    has the repaired turns: conv_id, `place` and `part` (their order), edit, role, text.
    Letters are gathered by conversation, texts never; blocks of `block_turns` turns are
    worked on one by one.
    """
    ordered = _in_order(turns)
    faults = _faults(ordered).checkpoint()
    blocks = _blocks(faults, block_turns).withColumn("costs", _apply(pass_costs, "array<long>", "kinds"))
    blocks = _per_conversation(blocks, "costs", "after", vectors_after, "array<long>")
    walks = _apply(_walks, "array<struct<edits: string, state: int, cost: long>>", "kinds", "after", "last")
    taken = _per_conversation(blocks.withColumn("walks", walks), "walks", "taken", _chain, "struct<edits: string, cost: long>")
    taken = taken.select("conv_id", "start", "initials", "taken.edits", "taken.cost").checkpoint()
    return _summary(faults, taken), _repaired(ordered, taken)


def hash_conversations(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every repaired conversation, written as `role:text` lines.

    The turns of a conversation stream through one task in order; none holds them all.
    """

    def digest(batches):
        conv, state, schema = None, None, None
        for batch in batches:
            schema = batch.schema.field("conv_id")
            ids, hashes = [], []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state is not None:
                        ids.append(conv)
                        hashes.append(state.hexdigest())
                    conv, state = row["conv_id"], sha256()
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, schema.type), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], schema.type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")
