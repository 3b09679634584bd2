"""A weighted word index of texts, and ranked searches over it.

The index is a Parquet table in folders by word bucket, sorted by word.  A search
opens the folders of its words only, and within their files only the row groups
whose range of words holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_words
from tessera.operators.counts import with_totals
from tessera.operators.sequence import top_k

#: Folders of an index.
BUCKETS = 64
#: How fast repeated words lose value, and how much long texts lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75
INDEX_SCHEMA = "word string, file string, line_no long, count long, weight double, bucket int"


def _bucket(word, buckets: int):
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def weighted_postings(texts: DataFrame) -> DataFrame:
    """One row per word and text: ``word, file, line_no, count, weight``.

    ``texts`` has ``file, line_no, text``.  The weight (BM25) grows with the word's count
    in the text and falls with the number of texts that hold the word and with the
    text's length.  Texts without words count towards the number and mean length.
    """
    words = texts.select("file", "line_no", letter_words("text").alias("words"))
    sizes = words.withColumn("length", F.size("words"))
    totals = sizes.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
    counts = (sizes.select("file", "line_no", "length", F.explode("words").alias("word"))
              .groupBy("file", "line_no", "length", "word").agg(F.count(F.lit(1)).alias("count")))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rows = with_totals(counts.join(holding, "word"), totals)
    rarity = F.log(1 + (F.col("texts") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length")
    weight = (rarity * F.col("count") * (SATURATION + 1)
              / (F.col("count") + SATURATION * relative))
    return rows.select("word", "file", "line_no", "count", weight.alias("weight"))


def write_index(postings: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write postings so that a word's rows lie together; frequent words span files."""
    order = ["bucket", "word", "file", "line_no"]
    (postings.withColumn("bucket", _bucket("word", buckets))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("bucket").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All postings of a written index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search(spark: SparkSession, path: str, words: list[str], k: int | None = 10,
           buckets: int = BUCKETS) -> DataFrame:
    """The ``k`` texts most relevant to ``words``: ``rank, file, line_no, score``.

    ``buckets`` must be that of the written index.  Searched words are split and
    lower-cased like the texts, and each counts once.
    """
    asked = spark.createDataFrame([(w,) for w in words], "text string")
    asked = (asked.select(F.explode(letter_words("text")).alias("word")).distinct()
             .select("word", _bucket("word", buckets).alias("bucket"))).collect()
    hits = read_index(spark, path).filter(
        F.col("bucket").isin([r.bucket for r in asked]) & F.col("word").isin([r.word for r in asked]))
    scores = hits.groupBy("file", "line_no").agg(F.sum("weight").alias("score"))
    return top_k(scores, [F.desc("score"), F.asc("file"), F.asc("line_no")], k).select(
        "rank", "file", "line_no", "score")
