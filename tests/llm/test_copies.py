"""Repeated passages, near copies and benchmark passages, against brute force on invented words."""

import random
from collections import Counter

import pytest
import xxhash

from slicewise.llm.components import connected_components
from slicewise.llm.decontamination import find_contamination, words
from slicewise.llm.simhash import fingerprint, near_duplicates
from slicewise.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, row string, id long, n_words string"


def made_up_texts():
    """Random words, shared passages, copies, blanks, nulls and one long text."""
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["La", "lo", "mi", "é", "x1", "Zu,", "ka"]) + str(rng.randrange(40)) for _ in range(n))
    shared, long = draw(50), draw(3000)
    texts = [draw(60) + "\n" + shared + " " + draw(9) for _ in range(12)]
    texts += [long, long + " end", shared, shared[:200], "", " \t\n", None, "one", "one", draw(34), "a " * 80]
    return [(i, t, "clash", 7, None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("length", [5, 35])
def test_repeats_go_wherever_they_stand(spark, length):
    rows = made_up_texts()
    split = {i: (t or "").split() for i, t, *_ in rows}
    windows = Counter(tuple(w[k : k + length]) for w in split.values() for k in range(len(w) - length + 1))
    got = {r["row"]["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        gone = set()
        for k in range(len(split[i]) - length + 1):
            if windows[tuple(split[i][k : k + length])] > 1:
                gone |= set(range(k, k + length))
        assert (got[i].n_words, got[i].n_removed) == (len(split[i]), len(gone))
        assert (got[i].kept_text or "").split() == [w for k, w in enumerate(split[i]) if k not in gone]
        if not gone:
            assert got[i].kept_text == text


def test_fingerprint_is_the_majority_of_shingle_hashes():
    shingles = ["a b c", "b c d", "c d e"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint("A b\nC  d e") % 2**64 == expected
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Two words") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)


def test_groups_follow_chains_of_near_fingerprints(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(250)]
    texts = []
    for i in range(160):  # many near copies, so that postings grow long
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(250)] = f"new{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [f"other {i} text {i * 7}" for i in range(30)] + [None, "", "other 1 text 7"]
    prints = [fingerprint(t) % 2**64 for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    docs = spark.createDataFrame([(i, t, "clash", 7, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "x long, y long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_benchmark_windows_of_any_length(spark):
    rows = made_up_texts()
    items = [(1, " ".join(rows[0][1].split()[5:30])), (2, "ONE"), (3, "one"), (4, None), (5, "!?"), (6, rows[12][1][900:990])]
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda df, key: {r[0]: r[1] for r in df.select(key, words(df["text"])).collect()}
    texts, windows = cut(docs, "doc_id"), {}
    for item, found in cut(bench, "item_id").items():
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(item)
    got = {r["row"]["doc_id"]: (r.n_words, r.n_hit, set(r["items"])) for r in find_contamination(docs, bench).collect()}
    for i, found in texts.items():
        hit, named = set(), set()
        for window, names in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= names
        assert got[i] == (len(found), len(hit), named)
    assert {r.n_hit for r in find_contamination(docs, bench.limit(0)).collect()} == {0}
