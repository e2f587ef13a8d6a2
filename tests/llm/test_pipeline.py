"""The corpus pipeline on invented documents: what each stage keeps, and that each runs once."""

import random

import corpus_pipeline


def made_up_corpus(spark, root):
    """Clean texts, toxic ones, near copies, a shared passage and a benchmark leak; all words are made up."""
    pick = random.Random(8)
    words = lambda n, stock="clean": " ".join(f"{stock}{pick.randrange(4000)}" for _ in range(n))
    texts = {i: words(60) for i in range(200)}
    toxic = {i: words(30) + " " + " ".join(pick.choice(["vilest", "scum", "filth"]) for _ in range(8)) + " " + words(20) for i in range(200, 260)}
    shared, item = words(50), words(20, "exam")
    special = {
        300: texts[0],  # a copy
        301: words(20) + " " + shared,
        302: shared + " " + words(20),
        303: words(20) + " " + item + " " + words(20),
        304: None,
        305: "",
    }
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in (texts | toxic | special).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in [*range(150), *range(200, 250)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return texts, toxic


def test_stages(spark, scratch, monkeypatch):
    texts, toxic = made_up_corpus(spark, scratch)
    kept, inputs = {}, []

    def watched(name, stage):
        def run(spark, docs, root):
            # A stage reads what the one before it wrote, not its plan.
            inputs.append(len(docs.inputFiles()) > 0 and "Scan parquet" in docs._jdf.queryExecution().executedPlan().toString())
            kept[name] = stage(spark, docs, root)
            return kept[name]

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    result = corpus_pipeline.run(spark, scratch)
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert inputs == [True] * 5
    assert not ids["toxicity"] & toxic.keys() and texts.keys() <= ids["toxicity"]
    # Blank texts are near copies of each other too.
    assert ids["toxicity"] - ids["near copies"] == {300, 305}
    lengths = {r.doc_id: len((r.text or "").split()) for r in kept["repeated passages"].collect()}
    assert lengths[301] == lengths[302] == 20 and lengths[5] == 60
    assert ids["repeated passages"] - ids["benchmark leaks"] == {303}
    assert {r.doc_id for r in result.select("doc_id").collect()} <= ids["benchmark leaks"]
