"""The operators applied to the tables of a data folder.

Every function takes the session and the folder that holds the Parquet tables
and covers the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat_perspectives import rotate_perspectives
from tessera.llm.collocations import collocations
from tessera.llm.fingerprints import add_fingerprint, likeness, with_next
from tessera.llm.html_text import extract_main_text
from tessera.llm.language_model import score_texts
from tessera.llm.near_duplicates import similar_documents
from tessera.llm.phrase_index import phrase_matches
from tessera.llm.private_data import replace_private_data
from tessera.llm.quality import labelled_texts, score_quality, train_quality
from tessera.llm.repeated_text import without_repeats
from tessera.llm.source_mixing import mix_sources
from tessera.llm.token_files import digest_token_ids, write_token_ids
from tessera.session import table, work_dir

#: Decides the surrogates of personal data.  Without a secret of your own, every
#: process draws another one and its surrogates differ from those of other runs.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
#: Documents with a lower quality score are rejected.
KEEP_SCORE = 0.3


def fold(key: str, folds: int) -> Column:
    """Number from 0 to ``folds - 1`` that a row's key fixes for good."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are at least 80 % alike."""
    return similar_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item.

    ``items_sha256`` identifies the set of leaked items in one short column.
    """
    found = phrase_matches(table(spark, data_dir, "documents"),
                           table(spark, data_dir, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones.

    A fifth of the documents (``held_out``) never takes part in training, so
    their scores can be compared with their labels.
    """
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", fold("doc_id", 5).alias("fold"))
    labels = table(spark, data_dir, "labels").filter(fold("doc_id", 5) != 0)
    model = train_quality(labelled_texts(docs, labels))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the corpus.

    One document in seven (``held_out``) takes no part in training.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as compressed files and read back."""
    return token_file_digest(spark, table(spark, data_dir, "documents"))


def token_file_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the work folder; digests of what they hold."""
    path = work_dir(spark, "token-ids")
    write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return digest_token_ids(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in shuffled order."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edited copy ends with the beginning of the next document instead of its
    own second half, so the likeness columns show how fingerprints follow a
    known change.
    """
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = add_fingerprint(docs, "text", "fingerprint").withColumn("text_hash", F.xxhash64("text"))
    docs = with_next(docs, ["text", "fingerprint"]).withColumn(
        "n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substr("next_text", F.lit(1), half))
    docs = docs.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    return add_fingerprint(docs, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_private_data(table(spark, data_dir, "documents"), key=SURROGATE_KEY)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language of the documents."""
    return collocations(table(spark, data_dir, "documents"), least=100, longest=5, top=2000)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones.

    ``kept_sha256`` identifies the remaining bytes in one short column.
    """
    cut = without_repeats(table(spark, data_dir, "documents"), width=50)
    return cut.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                      F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
