"""From raw documents to a training corpus.

Each stage takes the documents that the one before has kept and returns those it keeps, with the
same columns. `run` writes every stage's result below the shared checkpoint folder, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import benchmark_matches
from marquee.llm.jaccard_join import similar_documents
from marquee.llm.line_dedup import without_repeated_lines
from marquee.llm.mixture import MIXTURE, sample_mixture, with_topic
from marquee.llm.toxicity import fit_toxicity, toxicity
from marquee.session import new_folder
from marquee.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under one half, learned from the labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity(spark, model, F.col("text"))["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand in an earlier one. One with no other lines goes."""
    found = without_repeated_lines(docs).where("NOT emptied").withColumn("n_chars", F.length("text").cast("long"))
    return found.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    others = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return docs.where(F.size(benchmark_matches(read_table(spark, folder, "benchmark"), F.col("text"))) == 0)


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return sample_mixture(with_topic(docs), MIXTURE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark),
    ("mixture", draw_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
