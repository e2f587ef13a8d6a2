"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the documents that the stage before it kept, and
the folder that holds the tables; all but the last return the columns of
`documents`. `run` applies the stages in order and writes what each one keeps to the
shared checkpoint folder, so no stage is computed twice or lost with an executor.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.decontamination import find_contamination
from slicewise.llm.mixing import mix_sources, training_order
from slicewise.llm.simhash import near_duplicates
from slicewise.llm.substring_dedup import remove_repeats
from slicewise.llm.toxicity import fit_toxicity, score_toxicity
from slicewise.sources.storage import job_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likely toxic, judged by a model of the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and of equal rows one.

    A document without an id can't be named as a copy and stays.
    """
    copies = near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 words and more that occur again anywhere, and count characters anew."""
    cut = remove_repeats(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in training order, each as often as its source's target asks for."""
    return training_order(mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the `documents` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = job_dir(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
