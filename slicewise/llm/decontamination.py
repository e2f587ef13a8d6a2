"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every run of WINDOW words one fingerprint at least is kept: the smallest hash
among the sequences of GRAM words in it. Equal runs keep the same one, so every
shared span of WINDOW words or more shows in a join of the kept fingerprints.
Each hit is then extended both ways to the windows that hold it, and these are
compared with the windows of the benchmark.

Everything is a DataFrame expression. Only documents with a hit are read again,
and the windows compared grow with the hits, not with the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 5
# A fingerprint and its place share one number: 40 bits of hash, then 24 of place.
PLACE_BITS = 24
PLACES = 1 << PLACE_BITS

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    # Splitting takes one pass; extracting all matches copies the text for each of them.
    found = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _by_place(count: Column, value) -> Column:
    """An array of `value(place)` for the places from 0 up to `count`; null if there is none."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), value))


def _run(items: Column, place: Column, length: int) -> list[Column]:
    """The items from a place on; null past the end. Reads single items, as slices copy the array."""
    return [F.get(items, place + i) for i in range(length)]


def _placed_hashes(items: Column, length: int) -> Column:
    """The hash of every run of `length` words, joined with the place where it starts."""
    return _by_place(
        F.size(items) - length + 1,
        lambda i: F.xxhash64(*_run(items, i, length))
        .bitwiseAND(F.lit(-PLACES))
        .bitwiseOR(i.cast("long").bitwiseAND(F.lit(PLACES - 1))),
    )


def _winnowed(hashes: Column) -> Column:
    """The smallest hash of every run of WINDOW words, each place once."""
    width = WINDOW - GRAM + 1
    smallest = _by_place(F.size(hashes) - width + 1, lambda i: F.least(*_run(hashes, i, width)))
    return F.array_distinct(smallest)


def _fingerprints(items: DataFrame, short: list[int]) -> DataFrame:
    """`print` and `place` of all kept fingerprints of `words`; of the lengths in `short`, every sequence."""
    others = [c for c in items.columns if c != "words"]
    hashed = items.select(*others, "words", _placed_hashes(F.col("words"), GRAM).alias("hashes"))
    lists = [_winnowed(F.col("hashes")), *[_placed_hashes(F.col("words"), n) for n in short]]
    nothing = F.array().cast("array<long>")
    kept = F.concat(*[F.coalesce(x, nothing) for x in lists]) if short else lists[0]
    return hashed.select(*others, F.explode(kept).alias("kept")).select(
        *others,
        F.shiftright("kept", PLACE_BITS).alias("print"),
        F.col("kept").bitwiseAND(F.lit(PLACES - 1)).cast("int").alias("place"),
    )


def _join_rows(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found to its rows; null ids match each other."""
    found = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & F.col("version").eqNullSafe(F.col("found_version"))
    return rows.join(found, same, how).drop("found_id", "found_version")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Count the words of each document that lie in a window of a benchmark item.

    A window is WINDOW consecutive words of an item; an item with fewer words is
    one window. Returns one row per input row: `row` (the input row), `n_words`,
    `n_hit` and `items`, the items whose windows occur. Null and wordless texts
    have no words and no hits, and null or wordless items match nothing. Rows
    with equal id and text get equal results.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    is_short = F.col("length") < WINDOW
    # Items below the window length are matched whole, so documents show their sequences of these lengths.
    short = sorted(r["length"] for r in items.where(is_short).select("length").distinct().collect())

    # A hash skips nulls, so that of an item below the window length covers its words alone.
    runs = _by_place(F.size("words") - F.col("length") + 1, lambda i: F.xxhash64(*_run(F.col("words"), i, WINDOW)))
    whole = F.xxhash64(*_run(F.col("words"), F.lit(0), WINDOW))
    windows = items.select("item", F.explode(runs).alias("window")).groupBy("window")
    windows = windows.agg(F.collect_set("item").alias("items"))
    prints = (
        _fingerprints(items.where(~is_short).select("length", "words"), [])
        .select("length", "print")
        .unionByName(items.where(is_short).select("length", F.shiftright(whole, PLACE_BITS).alias("print")))
        .distinct()
    )

    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"),
    )
    hits = (
        _fingerprints(rows.select("id", "version", words(F.col("text")).alias("words")), short)
        .join(prints, "print")
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("length", "place")).alias("hits"))
    )

    def around(hit: Column) -> Column:
        """The windows that hold a hit, each as 16 times its start plus its length."""
        reach = F.when(hit["length"] == WINDOW, WINDOW - GRAM).otherwise(0)
        # Places repeat in texts of more than PLACES words.
        places = F.sequence(hit["place"], F.greatest(F.size("words"), hit["place"]), F.lit(PLACES))
        starts = F.flatten(F.transform(places, lambda p: F.sequence(F.greatest(p - reach, F.lit(0)), p)))
        return F.transform(starts, lambda s: s.cast("long") * 16 + hit["length"])

    def window(span: Column) -> Column:
        """Start, end and hash of a window."""
        start, length = F.shiftright(span, 4).cast("int"), span.bitwiseAND(F.lit(15)).cast("int")
        run = [F.when(length > i, word) for i, word in enumerate(_run(F.col("words"), start, WINDOW))]
        return F.struct(start.alias("start"), (start + length).alias("stop"), F.xxhash64(*run).alias("window"))

    near = (
        _join_rows(rows, hits, "inner")
        .select("id", "version", words(F.col("text")).alias("words"), "hits")
        .select("id", "version", "words", F.array_distinct(F.flatten(F.transform("hits", around))).alias("spans"))
        # The outer form keeps Spark from computing the windows once more in a filter.
        .select("id", "version", F.size("words").alias("n_words"), F.inline_outer(F.transform("spans", window)))
        .where(F.col("stop") <= F.col("n_words"))
    )

    def join_span(done: Column, span: Column) -> Column:
        """Add the words of a span that earlier spans have not reached."""
        fresh = F.greatest(span["stop"] - F.greatest(span["start"], done["reached"]), F.lit(0))
        return F.struct(
            (done["n"] + fresh).alias("n"), F.greatest(done["reached"], span["stop"]).alias("reached")
        )

    found = (
        near.join(windows, "window")
        .groupBy("id", "version")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .withColumn(
            "n_hit",
            F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")), join_span)["n"],
        )
    )
    counted = rows.select("row", "id", "version", F.size(words(F.col("text"))).alias("n_words"))
    return _join_rows(counted, found, "left").select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(windows.schema["items"].dataType)).alias("items"),
    )
