"""Training-corpus pipeline: cleans the documents stage by stage and mixes what is left.

Every stage takes the session, the documents that the stage before kept, and the folder of
the other tables. ``run`` stores each stage's result before the next one reads it, so a lost
executor repeats at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import lines, mixing, phrases, simhash, toxicity
from tripwise.llm.lineage import stored
from tripwise.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the toxicity model, trained on the labelled ones, scores 0.5 or more."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes from each text the lines that over a hundredth of its source's documents share."""
    cleaned = lines.drop_site_boilerplate(docs, F.col("source"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked by at most 3 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats 13-word windows of the benchmark."""
    return phrases.drop_contaminated(docs, read_table(spark, root, "benchmark"), width=13)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that each source's words come near its weighted share."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5)


STAGES = [
    ("toxicity", reject_toxic),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark contamination", remove_benchmark_copies),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mixed training table made of the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
