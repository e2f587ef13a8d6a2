"""Models on small invented texts: held-out accuracy, exact sums, and odd rows."""

import itertools
import random

import numpy as np
import pytest

from slicewise.llm.chat import fit_roles, format_chats
from slicewise.llm.extraction import extract_text, main_text
from slicewise.llm.language import _cut, _forward, fit_languages, identify_language, word_scores
from slicewise.llm.neighbours import nearest
from slicewise.llm.toxicity import fit_toxicity, marginals, score_toxicity


def test_marginals_equal_the_sum_over_all_label_series():
    field = np.array([-1.0, 0.3, 0.8, -0.5, 0.2, 0.9])
    marked, evidence = [1, 2, 5], [1.0, 2.0, 0.5]
    chances, partition = marginals(field, np.array([3]), np.array([1.0, 0, 2]), np.array(evidence), np.array([1.0]))
    weights = {}
    for labels in itertools.product([0, 1], repeat=7):
        score, before = 0.0, 0
        for i, label in enumerate(labels):
            score += {(0, 0): 0, (0, 1): field[3], (1, 0): field[4], (1, 1): field[5]}[before, label]
            if label:
                score += field[1] + field[2] * evidence[marked.index(i)] if i in marked else field[0]
            before = label
        weights[labels] = np.exp(score)
    total = sum(weights.values())
    assert partition[0] == pytest.approx(np.log(total))
    assert chances == pytest.approx([sum(w for x, w in weights.items() if x[i]) / total for i in marked])


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = random.Random(5)
    plain = [f"word{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    # "grmpf" is an invented insult.
    texts = [[rng.choice(plain) for _ in range(30)] + ["Grmpfo"] * (i % 5 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7000, 1), (None, 1), (8, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    unseen = [(1, "This is word, GRMPFA!", "x"), (2, "worda words", "x"), (3, None, "x"), (4, "", "x")]
    got = {r["row"]["doc_id"]: r for r in score_toxicity(spark.createDataFrame(unseen, docs.schema), model).collect()}
    assert got[1].score > 0.7 > 0.5 > max(got[i].score for i in (2, 3, 4))
    assert [(s.start, s.stop) for s in got[1].spans] == [(14, 20)] and not got[2].spans
    assert score_toxicity(docs.limit(2), fit_toxicity(docs, labels.limit(0))).where("score < 0.5").count() == 2


def test_forward_sums_all_segmentations():
    index = {"a": 0, "b": 1, "ab": 2, "ba": 3}
    chances = np.array([[0.2], [0.3], [0.25], [0.15], [0.1], [0.0]])
    by_hand = 0.2 * 0.3 * 0.2 + 0.25 * 0.2 + 0.2 * 0.15
    assert _forward(_cut(["aba"], index, 2), chances)[-1, 0, 0] == pytest.approx(by_hand)


def test_long_words_and_pieces():
    index = {"a": 0, "b": 1, "abababababab": 2}
    chances = np.array([[0.2, 0.1], [0.3, 0.1], [1e-3, 1e-20], [1e-7, 1e-7], [0.0, 0.0]])
    # The start mark is unknown, then single letters or a piece of twelve lead on.
    short = word_scores([b"abababababab"], index, chances)[0]
    assert short == pytest.approx(np.log(1e-7 * (chances[0] * chances[1]) ** 6 + 1e-7 * chances[2]))
    # A word far beyond the range of numbers: every letter has the same chance, and no other way to cut it.
    assert word_scores([b"a" * 5000], index, chances)[0] == pytest.approx(np.log(1e-7) + 5000 * np.log(chances[0]))


def test_languages_known_by_copies_of_few_texts(spark):
    make = lambda parts, seed: " ".join("".join(random.Random(f"{seed}{i}").choices(parts, k=3)) for i in range(40))
    rows = [(make(["the", "ing", "wh"], i % 3), "aa") for i in range(3000)] + [(make(["que", "nho", "lha"], i), "bb") for i in range(900)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.names == ["aa", "bb"]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    kinds = {"aa": ["the", "ing", "wh"], "bb": ["ção", "que", "nh"]}
    rows = [(i, make(kinds[k]), k) for i in range(40) for k in kinds] + [(99, "thing", None), (98, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tests = [(1, make(kinds["aa"]), "x"), (2, make(kinds["bb"]), "x"), (3, None, "x"), (4, "12 !?", "x"), (5, "", "x")]
    found = identify_language(spark.createDataFrame(tests, "doc_id long, text string, language string"), fit_languages(docs))
    got = {r["row"]["doc_id"]: (r.language, r.confidence > 0.9) for r in found.collect()}
    assert got == {1: ("aa", True), 2: ("bb", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 8))
    vectors[50:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        assert got[q] == np.lexsort((np.arange(300), -near))[:5].tolist()
    assert nearest(table.limit(0), table).count() == 0


def test_article_without_its_surroundings(spark):
    page = (
        "<body><header>Site</header><nav><a href=/>Home</a></nav><div class='post'><h1>T &amp; t</h1>"
        "<p>One <b>bo</b>ld\n text that says something.<p>And more <a href=x>here</a> of it.</div>"
        "<div class=comments><p>Nice text, really nice</p></div><script>var a='<p>no</p>'</script><footer>F</footer>"
    )
    assert main_text(page) == "T & t One bold text that says something. And more here of it."
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "<div>" * 3000 + "deep", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, main_text string")).collect()
    assert [r.main_text for r in got] == ["", "", "<p", "deep"]


def test_article_spread_over_sections():
    menu = "<ul>" + "<li><a href=/x>Some page</a></li>" * 12 + "</ul>"
    long, short = [[f"{k}{i} " + "plain words " * n for i in range(3)] for k, n in (("a", 25), ("b", 4))]
    texts = [*long, *short, *long[:2]]
    parts = ["".join(f"<p>{t}</p>" for t in part) for part in (long, short, long[:2])]
    for tag in ("section", "div", "article"):
        page = f"<body>{menu}<h1>Title</h1><p>Monday</p><div>" + menu.join(f"<{tag}>{p}</{tag}>" for p in parts) + f"</div>{menu}<div>Imprint</div>"
        assert main_text(page) == " ".join(" ".join(["Title", "Monday", *texts]).split())


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "social-science", "share-price-report"])
def test_names_that_only_mention_noise(name):
    text = "A sentence that says something. " * 9
    page = f"<body><nav><a href=/>Home</a></nav><div class='{name}'><p>{text}</p></div><div class='sidebar-left'><p>{text}</p></div></body>"
    assert main_text(page) == text.strip()


def test_short_sections_and_references_belong_to_the_article():
    text = "A sentence that says something. " * 20
    parts = f"<section><p>Opening.</p></section><section><p>{text}</p></section><section><p>Closing.</p></section>"
    assert main_text(f"<body><div>{parts}</div><footer>F</footer></body>") == f"Opening. {text}Closing."
    references = "<ul>" + "".join(f"<li><a href=/{i}>Reference {i}</a></li>" for i in range(20)) + "</ul>"
    got = main_text(f"<body><ul><li><a href=/>Menu</a></li></ul><article><p>{text}</p>{references}</article></body>")
    assert got == text + " ".join(f"Reference {i}" for i in range(20))


def test_repeated_queries_and_other_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.standard_normal(8).tolist()) for i in range(30)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    once, twice = (nearest(table, table.where("vec_id = 0").union(more)).orderBy("rank").collect() for more in (table.limit(0), table.where("vec_id = 0")))
    assert once == twice and len(once) == 5
    short = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], table.schema)
    assert [r.query_id for r in nearest(table, short.union(table.where("vec_id = 9"))).collect()] == [9] * 5


def test_roles_of_unmarked_turns(spark):
    # Invented chats; the marker of the second question is missing.
    text = "User: How far is it?\n\nAssistant: Two miles.\nMaybe three.\n\nHow long?\n\nAssistant: An hour."
    turns, roles = [0, 0, 1, 1, 1, 2, 2, 3], ["user"] * 2 + ["assistant"] * 3 + ["user"] * 2 + ["assistant"]
    known = spark.createDataFrame([(text, turns, roles)] * 20, "text string, line_turns array<int>, line_roles array<string>")
    rows = spark.createDataFrame([(1, text), (2, None), (3, " \n")], "conv_id long, text string")
    got = {r["row"]["conv_id"]: r for r in format_chats(rows, fit_roles(known)).collect()}
    assert [(t.role, t.text) for t in got[1].turns][2:] == [("user", "How long?"), ("assistant", "An hour.")]
    assert got[1].chat.startswith("<|user|>\nHow far is it?\n<|end|>\n<|assistant|>\nTwo miles.\nMaybe three.\n<|end|>\n")
    assert got[2].chat == got[3].chat == ""
