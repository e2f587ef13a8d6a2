"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most.

Two differing bits touch two of the eight bytes at most, so near fingerprints
share at least six bytes in place. The inverted index lists fingerprints under
the bytes they hold at given positions. Its postings take two of four byte pairs
together, because near fingerprints always agree in two pairs, and a posting of
one single byte would hold a 256th of all fingerprints. For every pair that
meets in a posting the bytes shared in place are tallied, pairs below six are
dropped, and the rest are verified bit by bit.

Groups of near copies can make a posting long. Fingerprints of long postings are
linked without pairs: two fingerprints within two bits have a common neighbour
within one bit of both, and no value has more than 65 such neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.components import connected_components
from slicewise.llm.words import word_spans
from slicewise.sources.storage import shared_dir

MAX_BITS = 2
SHARED_BYTES = 8 - MAX_BITS
LONG_POSTING = 16
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of all word
    shingles, repeats included. A text shorter than a shingle is one shingle.
    """
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return 0
    starts, ends = word_spans(data)
    last = min(shingle_words, len(starts)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist(), strict=False)
    hashes = b"".join([xxhash.xxh64_digest(data[a:b], SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(">i8")[0])


def _byte(value: Column, place: int) -> Column:
    return F.shiftrightunsigned(value, 8 * place).bitwiseAND(F.lit(255))


def _links(prints: DataFrame) -> DataFrame:
    """Pairs of distinct fingerprints that connect all within two bits of each other."""
    value = F.col("print")
    pairs = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    places = [
        F.struct(F.lit(10 * i + j).alias("place"), (pairs[i] * 65536 + pairs[j]).alias("bytes"))
        for i, j in combinations(range(4), 2)
    ]
    entries = prints.select("print", F.inline(F.array(*places)))
    sizes = entries.groupBy("place", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    posted = entries.join(sizes, ["place", "bytes"]).checkpoint()

    short = posted.where(F.col("n") <= LONG_POSTING).select("place", "bytes", "print")
    other = short.withColumnRenamed("print", "near")
    apart = F.col("print").bitwiseXOR(F.col("near"))
    shared = reduce(add, [(_byte(apart, i) == 0).cast("int") for i in range(8)])
    tallied = (
        short.join(other, ["place", "bytes"])
        .where("print < near")
        .where(shared >= SHARED_BYTES)
        .where(F.bit_count(apart) <= MAX_BITS)
        .select("print", "near")
    )

    flips = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    common = (
        posted.where(F.col("n") > LONG_POSTING)
        .select("print")
        .distinct()
        .select("print", F.explode(F.array(value, *[value.bitwiseXOR(f) for f in flips])).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_list("print").alias("around"))
        .where(F.size("around") > 1)
        .select(F.array_min("around").alias("print"), F.explode("around").alias("near"))
        .where("print < near")
    )
    return tallied.unionByName(common)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies.

    Documents are near copies if their fingerprints differ in two bits at most;
    groups follow chains of near copies. Returns the id column, `fingerprint`
    (a signed 64-bit number) and `component_id`, one row per input row. Null and
    blank texts have fingerprint 0 and are linked like others; a row with a null
    id gets the group's smallest id, or null if no row of it has one. Other
    columns of `docs` are not read.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "print": pa.array(values, pa.int64())})

    marked = rows.mapInArrow(prints, f"id {id_type}, print long").checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("id"))
    roots = connected_components(_links(distinct.select("print"))).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.select("print", "root").join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )
