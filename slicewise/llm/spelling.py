"""Groups of spelling variants: words one letter apart, led by the commonest spelling.

Near words are found through an index of grams of variable length. A dictionary
keeps the frequent grams longer than two letters; a word is taken apart into the
longest dictionary gram at each position, or the pair of letters there, leaving out
grams that lie inside another. One edit can only affect so many of a word's grams,
and that number plus one of its rarest grams are enough to meet every near word, so
only these are listed. Words that meet are compared letter by letter.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import ceil, log, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.sources.storage import shared_dir

LONGEST_GRAM = 12
# A gram is kept if it makes up this share of all grams, so at most 1 / GRAM_SHARE are kept.
GRAM_SHARE = 1 / 100_000


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The frequent grams of two letters and more, with the number of words' places they stand at."""
    # A gram is used in words of twice its length and more, so it is counted in those.
    longest = F.least(F.floor(F.length("word") / 2), F.lit(LONGEST_GRAM)).cast("int")
    grams = F.transform(
        F.sequence(F.lit(2), longest),
        lambda n: F.transform(F.sequence(F.lit(1), F.length("word") - n + 1), lambda i: F.substring("word", i, n)),
    )
    counts = words.where(F.length("word") >= 4).select(F.explode(F.flatten(grams)).alias("gram")).groupBy("gram").count()
    places = F.sum((longest - 1) * F.length("word"))
    total = words.where(F.length("word") >= 4).agg(F.coalesce(places, F.lit(0))).first()[0]
    return {row["gram"]: row["count"] for row in counts.where(F.col("count") >= F.lit(total * GRAM_SHARE)).collect()}


class GramIndex:
    """Takes words apart into grams and tells which of them to list."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        # By the longest gram allowed: the dictionary, and how its grams can start and end.
        self.parts = {}
        for longest in range(2, LONGEST_GRAM + 1):
            grams = {g for g in counts if 2 < len(g) <= longest}
            starts = {g[:i] for g in grams for i in range(1, len(g))}
            ends = {g[i:] for g in grams for i in range(1, len(g))}
            self.parts[longest] = grams, starts, ends

    def grams(self, word: str, longest: int) -> list[tuple[int, int]]:
        """Start and end of each gram of the word."""
        known, found, reached = self.parts[longest][0], [], 0
        for start in range(len(word) - 1):
            size = next((n for n in range(longest, 2, -1) if word[start : start + n] in known and start + n <= len(word)), 2)
            if start + size > reached:
                reached = start + size
                found.append((start, reached))
        return found

    def affected(self, word: str, grams: list[tuple[int, int]], longest: int) -> int:
        """The largest number of the word's grams that one edit can change or hide."""
        _, starts, ends = self.parts[longest]
        size = len(word)
        # How far a gram of the edited word that crosses the edit can reach to either side.
        first = [
            next((i - n for n in range(min(longest - 1, i), 0, -1) if word[i - n : i] in starts), i) for i in range(size + 1)
        ]
        last = [
            next((i + n for n in range(min(longest - 1, size - i), 0, -1) if word[i : i + n] in ends), i) for i in range(size + 1)
        ]
        # Grams are in order of both start and end, so those left alone are counted by searching.
        begin, end = [g[0] for g in grams], [g[1] for g in grams]
        alone = min(
            min(bisect_right(end, left), bisect_left(begin, first[left]))
            + len(grams)
            - max(bisect_left(begin, right), bisect_right(end, last[right]))
            for left in range(size + 1)
            for right in (left, left + 1)  # nothing, or one letter, lies between the two sides
            if right <= size
        )
        return len(grams) - alone

    def listed(self, word: str, shorter: int) -> list[tuple[int, str]]:
        """The rarest grams, with their places, by which a word meets the near words.

        `shorter` is the length of the shorter word of a pair. Grams of at most half
        that length leave one untouched by any edit.
        """
        longest = min(LONGEST_GRAM, max(shorter // 2, 2))
        grams = self.grams(word, longest)
        rarest = sorted((self.counts.get(word[s:e], 0), word[s:e], s) for s, e in grams)
        return [(place, gram) for _, gram, place in rarest[: self.affected(word, grams, longest) + 1]]


def _near_pairs(words: DataFrame, shortest: int) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, once."""
    index = GramIndex(frequent_grams(words))

    def keys(word: str) -> list[tuple[str, bool, bool]]:
        """Keys to meet words of the same length and longer ones; whether to look up and to be found."""
        n = len(word)
        found = []
        for place, gram in index.listed(word, n):
            found.append((f"{n}={place}{gram}", True, True))
            # A longer word has its extra letter after the gram or before it.
            found += [(f"{n}+{place}{gram}", True, False), (f"{n}+{place + 1}{gram}", True, False)]
        if n > shortest:
            found += [(f"{n - 1}+{place}{gram}", False, True) for place, gram in index.listed(word, n - 1)]
        return found

    listed = F.explode(F.udf(keys, "array<struct<key: string, seeks: boolean, found: boolean>>", useArrow=True)("word"))
    entries = words.select("word", "n", listed.alias("k")).select("word", "n", "k.*").checkpoint()
    a = entries.where("seeks").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = entries.where("found").select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # Compared within the join, so words that merely share a gram are never written out.
    near = once & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "key").where(near).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow every word's form to the last one; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return roots


def group_spellings(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its near words, its leading form and the root of its group.

    `words` has one row per occurrence in the column `word`; nulls and other columns
    are ignored. Words of fewer than `shortest` letters (at least 4) or `least`
    occurrences are left out. Returns word, n (occurrences), n_near (near words), form,
    form_n and root. The form is the commonest near word, the first in code-point order
    on a tie, if it is at least `ratio` (2 or more) times as common as the word, else null;
    the root is where the forms lead. An empty table gives an empty table.
    """
    shared_dir(words.sparkSession)
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= least).checkpoint()
    pairs = _near_pairs(counts, shortest).checkpoint()
    both = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    lead = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("lead")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), lead)
    leads = -F.col("lead.n") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("lead.near")).alias("form"),
        F.when(leads, -F.col("lead.n")).alias("form_n"),
    )
    # Each form is `ratio` times as common as the one before, which bounds the way to the last.
    most = counts.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    roots = _roots(found.where("form is not null"), int(log(max(most / least, 1), ratio)) + 1)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
