"""Turns of a chat recovered from its raw transcript, and written in one canonical form.

A hidden Markov model walks over the lines of a transcript. Its states are the
roles, each at the first line of a turn or within it. A line shows the role its
speaker marker names, if it has one, whether the line before is blank, its length
and whether it asks something. Chances are counted on labelled transcripts, and
the Viterbi algorithm finds the likeliest series of states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ["system", "user", "assistant"]
# What transcripts call each role.
SPEAKERS = {
    "system": "system instructions context",
    "user": "user human question q customer prompt you",
    "assistant": "assistant ai bot answer a model agent",
}
_ROLE_OF = {name: role for role, names in enumerate(SPEAKERS.values()) for name in names.split()}
_MARKER = re.compile(r"^[\s#*<|\[(]*(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")\s*[*|\])]*\s*[:>\]][*\s]*", re.I)

STATES = 2 * len(ROLES)
# Marker (none or a role), after a blank line or not, length class, question or not.
SHAPE = (len(ROLES) + 1, 2, 4, 2)
KINDS = int(np.prod(SHAPE))


def _marked(line: str) -> tuple[int, str]:
    """The role that a line's marker names, from 1, or 0; and the line without its marker."""
    found = _MARKER.match(line)
    return (_ROLE_OF[found[1].lower()] + 1, line[found.end() :]) if found else (0, line)


def line_kinds(lines: list[str]) -> np.ndarray:
    """The observation of every line as one number."""
    out = []
    for i, line in enumerate(lines):
        length = 0 if not line.strip() else 1 if len(line) < 80 else 2 if len(line) < 400 else 3
        after_blank = int(i == 0 or not lines[i - 1].strip())
        out.append(np.ravel_multi_index((_marked(line)[0], after_blank, length, int(line.rstrip().endswith("?"))), SHAPE))
    return np.array(out, np.int64)


@dataclass(frozen=True)
class RoleModel:
    """Log chances of the first state, of each state after each other, and of each observation in each state."""

    first: np.ndarray
    follows: np.ndarray
    shows: np.ndarray

    def states(self, kinds: np.ndarray) -> np.ndarray:
        """The likeliest states of a transcript's lines."""
        best, back = self.first + self.shows[:, kinds[0]], []
        for kind in kinds[1:]:
            ways = best[:, None] + self.follows
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + self.shows[:, kind]
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])


def fit_roles(transcripts: DataFrame, text_col: str = "text", turns_col: str = "line_turns", roles_col: str = "line_roles") -> RoleModel:
    """Count the model's chances on transcripts whose lines are labelled.

    `turns_col` numbers the turn of each line and `roles_col` names its role.
    Transcripts without text or labels, and lines with other roles, count nothing.
    """
    rows = transcripts.select(F.col(text_col).alias("text"), F.col(turns_col).alias("turns"), F.col(roles_col).alias("roles"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 + STATES, STATES + KINDS), np.int64)
        for batch in batches:
            for text, turns, roles in zip(*(batch[c].to_pylist() for c in ("text", "turns", "roles")), strict=True):
                before, last = 0, None
                lines = text.split("\n")
                for kind, turn, role in zip(line_kinds(lines), turns, roles, strict=False):
                    if role not in ROLES:
                        before, last = 0, None
                        continue
                    state = 2 * ROLES.index(role) + (turn == last)
                    seen[before, state] += 1
                    seen[1 + state, STATES + kind] += 1
                    before, last = 1 + state, turn
        at = np.argwhere(seen)
        yield pa.record_batch({"place": pa.array(at[:, 0] * seen.shape[1] + at[:, 1]), "n": pa.array(seen[tuple(at.T)])})

    whole = rows.where("text is not null and turns is not null and roles is not null")
    counted = whole.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    seen = np.full((1 + STATES, STATES + KINDS), 0.1)
    for row in counted:
        seen[np.unravel_index(row["place"], seen.shape)] += row["n"]
    moves, shows = seen[:, :STATES], seen[1:, STATES:]
    moves[:, 1::2] *= np.concatenate([[0], np.arange(STATES) // 2])[:, None] == np.arange(len(ROLES))
    moves[0, 1::2] = 0
    with np.errstate(divide="ignore"):
        moves = np.log(moves / moves.sum(axis=1, keepdims=True))
    return RoleModel(moves[0], moves[1:], np.log(shows / shows.sum(axis=1, keepdims=True)))


def parse(text: str | None, model: RoleModel) -> tuple[list[dict[str, str]], list[str]]:
    """The turns of a transcript, and the role of each of its lines."""
    if not text or not text.strip():
        return [], []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    roles = []
    for line, state in zip(lines, model.states(line_kinds(lines)), strict=True):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns:
            turns.append((role, []))
            line = _marked(line)[1]
        turns[-1][1].append(line)
        roles.append(role)
    return [{"role": role, "text": "\n".join(parts).strip()} for role, parts in turns], roles


def format_chats(transcripts: DataFrame, model: RoleModel, text_col: str = "text") -> DataFrame:
    """Parse every transcript and render it canonically.

    Returns one row per input row: `row` (the input row), `turns` (role and text
    of each), `roles` (the role of each line) and `chat`: per turn a line
    `<|role|>`, the text, and a line `<|end|>`. Null and blank transcripts have
    no turns and an empty chat.
    """
    rows = transcripts.select(F.struct("*").alias("row"))
    turn = T.StructType().add("role", "string").add("text", "string")
    schema = T.StructType(rows.schema.fields[:]).add("turns", T.ArrayType(turn)).add("roles", T.ArrayType(T.StringType()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [parse(x.as_py(), model) for x in batch["row"].field(text_col)]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "turns": pa.array([t for t, _ in found], kind),
                    "roles": pa.array([r for _, r in found], pa.list_(pa.string())),
                }
            )

    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return rows.mapInArrow(read, schema).withColumn("chat", F.array_join(rendered, ""))
