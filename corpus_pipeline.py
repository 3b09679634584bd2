"""From raw documents to token files for training.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  Stages are written as Parquet and read again, so a
run can be inspected or resumed between any two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import one_of_each_group
from tessera.llm.phrase_index import without_phrases
from tessera.llm.quality import labelled_texts, score_quality, train_quality
from tessera.llm.queries import KEEP_SCORE, token_file_digest
from tessera.llm.source_mixing import mix_sources
from tessera.llm.tables import sent_if_small, written
from tessera.session import table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject.

    Only the keys of rejected texts are written; the documents never pass through Python
    as a whole.
    """
    model = train_quality(labelled_texts(docs, table(spark, sf_dir, "labels")))
    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    rejected = written(score_quality(keyed, model).filter(F.col("score") < KEEP_SCORE)
                       .select("text_key").distinct(), "rejected")
    return (docs.withColumn("text_key", F.xxhash64("text"))
            .join(sent_if_small(rejected), "text_key", "left_anti").select(*docs.columns))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_phrases(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, shuffled."""
    return mix_sources(docs).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Digests of the token files written for the documents."""
    return token_file_digest(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_text),
    ("source mixing", mixed_sources),
    ("token ids", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
