"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, data folder) and returns a DataFrame. ``run``
writes every stage's result to the shared folder and reads it back, so a stage
can be repeated alone and a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstar.llm import contamination, jobs, mixing, sequences, simhash, toxicity
from cabstar.llm.common import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below one half; the model learns from the labels' training part."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    return toxicity.with_score(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-copy group."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_leaks(docs, jobs.read(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in mix order; sources too small for their weight appear again."""
    return mixing.in_mix_order(mixing.mixed(docs)).drop("mix_slot", "mix_epoch")


def token_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token sequences in training order, written as binary shards."""
    return sequences.in_shards(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token sequences", token_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
