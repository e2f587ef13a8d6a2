"""Spelling groups against a comparison of all pairs."""

import random

from slicewise.llm.spelling import group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return found


def test_equals_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    stems = ["".join(pick.choice("abcé😀") for _ in range(pick.randint(6, 13))) for _ in range(40)] + ["aaaaaaa", "abababab"]
    counts = {stem: pick.choice([5, 30, 200]) for stem in stems} | {"linkage": 150, "linkages": 30, "linkagess": 6}
    for stem in stems * 3:
        i = pick.randrange(len(stem) + 1)
        word = pick.choice([stem[:i] + "b" + stem[i:], stem[:i] + stem[i + 1 :], stem[:i] + "a" + stem[i + 1 :]])
        counts.setdefault(word, pick.choice([4, 5, 6, 25]))
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("short", 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_spellings(words).collect()}
    frequent = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert got == brute_force(frequent)
    assert any(v[2] and v[4] != v[2] for v in got.values())
    assert group_spellings(words.limit(0)).count() == 0
