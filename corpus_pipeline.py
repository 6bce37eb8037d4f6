"""From raw documents to a training mix.

Every stage takes the documents that the one before it kept and returns those that it keeps; the
last returns the mix, as runs of words dealt to output shards. ``run`` writes each stage's result as
Parquet below ``spark.checkpoint.dir`` and starts the next one from these files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import without_benchmark_items
from millrace.llm.exact_dedup import unique_documents
from millrace.llm.mixing import mix_sources
from millrace.llm.ngram_join import one_of_each_component
from millrace.llm.storage import stored
from millrace.llm.toxicity import fit_toxicity, held_out, without_toxic
from millrace.plans.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples don't mark as toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return unique_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources, with its text."""
    return mix_sources(docs, with_text=True).pieces


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
