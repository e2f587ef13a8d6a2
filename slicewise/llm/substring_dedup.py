"""Removal of word sequences that occur more than once in a collection.

Seed and extend. Every window of `length` consecutive words holds at least one
anchor: the short word sequence with the smallest hash in it. Equal windows pick
the same anchor, so

1. documents are joined on their anchors, and anchors that occur once end there;
2. around each repeated anchor the match is extended both ways, to every window
   that picked it, and these windows are compared by hash;
3. overlapping repeated windows merge into maximal repeats, which are cut.

Documents are dealt into blocks of bounded size. A block sends each of its
anchors and windows once, however often they occur in it, so a passage that a
third of all documents share costs one value per block and no pair of
documents is ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.words import (
    deal_into_blocks,
    sequence_hashes,
    sliding_argmin,
    word_hashes,
    word_spans,
)

ANCHOR_WORDS = 8
VALUES_PER_BUCKET = 1_000_000


def _anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor sequences' hashes, and for each window the index of its anchor."""
    short = min(ANCHOR_WORDS, length)
    grams = sequence_hashes(words, short)
    return grams, sliding_argmin(grams, length - short + 1)


def _document_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = word_spans(data)
    return starts, ends, word_hashes(data, starts, ends)


def _distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and whether each occurs more than once."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    return values, counts > 1


def _sent(block: int, values: np.ndarray, repeated: np.ndarray, buckets: int) -> pa.Table:
    """A block's sorted values as one row per bucket; buckets split the hash range evenly."""
    bounds = [(i << 64) // buckets for i in range(1, buckets)]
    cuts = [0, *np.searchsorted(values, np.array(bounds, np.uint64)).tolist(), len(values)]
    filled = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    return pa.table(
        {
            "bucket": pa.array(filled, pa.int64()),
            "block": pa.array([block] * len(filled), pa.int32()),
            "sent": pa.array([values[cuts[b] : cuts[b + 1]].tobytes() for b in filled], pa.binary()),
            "again": pa.array([np.packbits(repeated[cuts[b] : cuts[b + 1]]).tobytes() for b in filled], pa.binary()),
        }
    )


_SENT = "bucket long, block int, sent binary, again binary"


def _repeated(sent: DataFrame) -> DataFrame:
    """Per block and bucket, the values that occur more than once in the whole collection."""

    def compare(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, np.uint64) for x in table["sent"].to_pylist()]
        local = [
            np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)).astype(bool)
            for x, v in zip(table["again"].to_pylist(), rows, strict=True)
        ]
        # What a block holds twice counts twice, so it also stands for other blocks.
        twice, more = _distinct([*rows, *(v[a] for v, a in zip(rows, local, strict=True))])
        twice = twice[more]
        found = [v[np.isin(v, twice, assume_unique=True)].tobytes() for v in rows]
        return pa.table({"block": table["block"], "found": pa.array(found, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(compare, "block int, found binary").where(F.length("found") > 0)


def _found(table: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint64) for x in table["found"].to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of `length` words that starts at one of `starts`."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """The text without the words that are gone; what stays keeps its own white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    runs = zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist(), strict=True)
    return b" ".join(data[a:b] for a, b in runs).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Cut every word that lies in a window of `length` words which occurs again anywhere.

    "Anywhere" includes the same document. Windows are judged on the input, so
    every copy of a passage goes. Returns one row per input row: `row` (the input
    row without its text), `n_words`, `n_removed` and `kept_text`. Texts without
    repeats come back unchanged. A null text has no words and stays null; an
    empty table gives an empty result; two equal rows are copies of each other.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    rows, size = deal_into_blocks(rows, "text", f"row.`{id_col}`")
    schema = rows.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    # A bucket of the hash range holds a bounded number of values at any size of the input.
    buckets = max(12, size // 6 // VALUES_PER_BUCKET)

    def send_anchors(texts: pa.Table) -> pa.Table:
        parts = []
        for item in texts["text"]:
            _, _, words = _document_words((item.as_py() or "").encode())
            grams, picked = _anchors(words, length)
            if len(picked):
                parts.append(grams[np.unique(picked)])
        return _sent(texts["block"][0].as_py(), *_distinct(parts), buckets)

    def send_windows(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        known = _found(anchors)
        parts = []
        for item in texts["text"] if len(known) else ():
            _, _, words = _document_words((item.as_py() or "").encode())
            grams, picked = _anchors(words, length)
            if len(picked):
                parts.append(sequence_hashes(words, length)[_member(grams, known)[picked]])
        return _sent(texts["block"][0].as_py(), *_distinct(parts), buckets)

    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        known = _found(windows)
        counts, removed, kept = [], [], []
        for item in texts["text"]:
            text = item.as_py()
            data = (text or "").encode()
            starts, ends, words = _document_words(data)
            again = np.flatnonzero(_member(sequence_hashes(words, length), known))
            gone = covered(again, length, len(words))
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(_cut(data, starts, ends, gone) if len(again) else text)
        return pa.table(
            {
                "row": texts["row"],
                "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    by_block = rows.groupBy("block")
    anchors = _repeated(by_block.applyInArrow(send_anchors, _SENT))
    windows = _repeated(by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, _SENT))
    return by_block.cogroup(windows.groupBy("block")).applyInArrow(cut, schema)
