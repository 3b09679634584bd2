"""Corpus jobs: tokens, word and n-gram counts, reports, sorting, heads, runs,
count files and abstracts.

Every job takes a session and the folder holding the tables (``corpus_lines``,
``count_lines``, ``abstract_triples``: line tables ``file, line_no, line``) and
returns a DataFrame.  Jobs that also write files take ``out_dir``; by default
they write below the shared checkpoint folder of the session.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_words
from tessera.operators import counts as C
from tessera.operators import text as X
from tessera.operators.ingest import extract_abstracts
from tessera.operators.sequence import rank_within, top_k
from tessera.operators.sketches import approx_distinct, frequent_items
from tessera.session import checkpoint_root, table, work_dir
from tessera.sources.lines import read_lines, write_lines
from tessera.sources.tsv import parse_counts, read_counts, tuple_line, write_counts

LOG = logging.getLogger(__name__)


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "corpus_lines")


def _check_k(k):
    if k is not None and k < 0:
        raise ValueError("k must not be negative")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter words of every line with their 0-based positions."""
    return X.tokenize_words(_corpus(spark, data_dir)).select(
        "file", "line_no", F.col("pos").cast("int"), "word")


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space tokens of every line (case, punctuation, inner empties kept)."""
    return X.tokenize_spaces(_corpus(spark, data_dir)).select(
        "file", "line_no", F.col("pos").cast("int"), "token")


def row_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Word n-grams inside each line, never crossing a line break."""
    return X.row_ngrams(_corpus(spark, data_dir), n).select(
        "file", "line_no", F.col("pos").cast("int"), "ngram")


def ngram_count_row_scope(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Counts of word n-grams formed within single lines."""
    return C.count_keys(X.row_ngrams(_corpus(spark, data_dir), n), "ngram")


def ngram_count_corpus_scope(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Counts of word n-grams of the corpus read as one word stream."""
    return X.ngram_count(_corpus(spark, data_dir), n=n)


def _words(spark, data_dir):
    return X.tokenize_words(_corpus(spark, data_dir), keep=())


def corpus_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and exact distinct number of words."""
    return C.key_stats(_words(spark, data_dir), "word")


def corpus_ngram_stats(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Total and exact distinct number of corpus-scope word n-grams."""
    return X.corpus_stats(_corpus(spark, data_dir), n=n)


def word_count_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words with the corpus's total and distinct words."""
    _check_k(k)
    checkpoint_root(spark)
    # the count table feeds both the totals and the top k: checkpoint it once
    counts = C.count_keys(_words(spark, data_dir), "word").checkpoint(eager=True)
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_total"),
                        F.count(F.lit(1)).cast("long").alias("n_unique"))
    top = C.rank_counts(counts, "word", k)
    return C.with_totals(top, totals).select(
        F.col("rank").cast("int"), "word", "count", "n_total", "n_unique")


def ngram_count_report(spark: SparkSession, data_dir: str, n: int = 2,
                       k: int = 10) -> DataFrame:
    """The k most frequent corpus-scope n-grams with total and distinct counts."""
    _check_k(k)
    checkpoint_root(spark)
    # the count table feeds both the totals and the top k: checkpoint it once
    counts = X.ngram_count(_corpus(spark, data_dir), n=n).checkpoint(eager=True)
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_total"),
                        F.count(F.lit(1)).cast("long").alias("n_unique"))
    top = C.rank_counts(counts, "ngram", k)
    return C.with_totals(top, totals).select(
        F.col("rank").cast("int"), "ngram", "count", "n_total", "n_unique")


def rarest_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k least frequent words, ascending by count then word."""
    _check_k(k)
    counts = C.count_keys(_words(spark, data_dir), "word")
    return C.rank_counts(counts, "word", k, ascending=True).select(
        F.col("rank").cast("int"), "word", "count")


def word_count_sorted(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Count words, write ``word<TAB>count`` files, read them back and write
    them again sorted by descending count (ties by word)."""
    out_dir = out_dir or work_dir(spark, "word-count-sorted")
    counts = C.count_keys(_words(spark, data_dir), "word")
    write_counts(counts, f"{out_dir}/counts", key="word")
    reread = read_counts(spark, f"{out_dir}/counts").withColumnRenamed("key", "word")
    ranked = rank_within(reread, C.count_order("word"), "rank")
    write_counts(ranked, f"{out_dir}/sorted", key="word")  # already in rank order
    return ranked.select("word", "count", "rank")


def space_word_count(spark: SparkSession, data_dir: str, keep_trailing: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Count single-space tokens and write ``(token,count)`` tuple lines."""
    toks = X.tokenize_spaces(_corpus(spark, data_dir), keep=(), keep_trailing=keep_trailing)
    checkpoint_root(spark)
    counts = C.count_keys(toks, "token", out_key="word").checkpoint()  # written and returned
    out_dir = out_dir or work_dir(spark, "space-word-count")
    counts.select(tuple_line("word", "count").alias("value")).write.text(f"{out_dir}/tuples")
    return counts


def head_lines(spark: SparkSession, data_dir: str, k: int | None = 10,
               out_dir: str | None = None, gzip: bool = False) -> DataFrame:
    """The first k lines of every file, written per file in file order."""
    _check_k(k)
    lines = _corpus(spark, data_dir)
    kept = lines if k is None else lines.filter(F.col("line_no") <= k)
    out_dir = out_dir or work_dir(spark, "head-lines")
    (kept.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no")
     .select("file", F.col("line").alias("value")).write
     .option("compression", "gzip" if gzip else "none").partitionBy("file").text(out_dir))
    return kept.select("file", "line_no", "line")


def sorted_lines(spark: SparkSession, data_dir: str, reverse: bool = False,
                 k: int | None = None, out_dir: str | None = None,
                 gzip: bool = False) -> DataFrame:
    """All lines sorted by their UTF-8 bytes (duplicates kept), with ranks.

    The sort key carries the line's origin as a tie-break so a line repeated
    a billion times still spreads over many range partitions.
    """
    _check_k(k)
    lines = _corpus(spark, data_dir)
    if k is not None:
        key = F.col("line").desc() if reverse else F.col("line").asc()
        ranked = top_k(lines, [key, F.col("file").asc(), F.col("line_no").asc()], k)
    else:
        ranked = X.sort_lines(lines, reverse)
    out_dir = out_dir or work_dir(spark, "sorted-lines")
    # a full ranking already lies in rank order, partition by partition
    write_lines(ranked, out_dir, gzip=gzip, order_by=None if k is None else "rank")
    return ranked.select(F.col("rank").cast("long"), "line")


def line_run_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    gzip: bool = False) -> DataFrame:
    """Runs of consecutive identical lines per file, zero-padded counts."""
    checkpoint_root(spark)
    runs = X.run_lengths(_corpus(spark, data_dir)).checkpoint()  # written and returned
    out_dir = out_dir or work_dir(spark, "line-runs")
    out = runs.withColumn("value", F.concat_ws("\t", "padded_count", "line"))
    write_lines(out, out_dir, col="value", gzip=gzip,
                order_by=[F.col("file"), F.col("first_line_no")])
    return runs


def ngram_extraction(spark: SparkSession, data_dir: str, n: int = 4,
                     k: int | None = None, out_dir: str | None = None,
                     gzip: bool = False) -> DataFrame:
    """Every word n-gram of the corpus stream in reading order."""
    _check_k(k)
    checkpoint_root(spark)
    grams = X.stream_ngrams(_corpus(spark, data_dir), n, limit=k).checkpoint()  # written and returned
    out_dir = out_dir or work_dir(spark, "ngrams")
    write_lines(grams, out_dir, col="ngram", gzip=gzip, order_by="pos")
    return grams


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact word total and a HyperLogLog estimate of distinct words."""
    return approx_distinct(_words(spark, data_dir), "word")


def approx_top_ngrams(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Frequent in-line word bigrams by a mergeable sketch."""
    grams = X.row_ngrams(_corpus(spark, data_dir), 2, keep=())
    return frequent_items(grams, "ngram", phi).withColumnRenamed("item", "ngram")


def count_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/count lines of earlier runs as typed rows, odd keys kept."""
    return parse_counts(table(spark, data_dir, "count_lines"), keep=("file", "line_no"))


def count_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts of all key/count files by key."""
    parsed = parse_counts(table(spark, data_dir, "count_lines"))
    return C.merge_counts(parsed)


def _abstracts(spark, data_dir):
    return extract_abstracts(table(spark, data_dir, "abstract_triples"))


def abstract_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        gzip: bool = False) -> DataFrame:
    """Spanish abstracts of N-Triples lines, written as a line file in order."""
    checkpoint_root(spark)
    abstracts = _abstracts(spark, data_dir).checkpoint()
    out_dir = out_dir or work_dir(spark, "abstracts")
    write_lines(abstracts, out_dir, col="text", gzip=gzip, order_by=["file", "line_no"])
    LOG.info("%d lines read, %d written", table(spark, data_dir, "abstract_triples").count(),
             abstracts.count())
    return abstracts


def abstract_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all Spanish abstracts."""
    words = _abstracts(spark, data_dir).select(F.explode(letter_words("text")).alias("word"))
    return C.count_keys(words, "word")


def top_abstract_ngrams(spark: SparkSession, data_dir: str, n: int = 4, k: int = 5,
                        out_dir: str | None = None) -> DataFrame:
    """Extract abstracts to a line file, then rank the n-grams of that corpus
    read as one stream; the full count table is kept before ranking."""
    out_dir = out_dir or work_dir(spark, "abstract-ngrams")
    abstracts = _abstracts(spark, data_dir)
    write_lines(abstracts, f"{out_dir}/abstracts", col="text", order_by=["file", "line_no"])
    corpus = abstracts.select("file", "line_no", F.col("text").alias("line"))
    counts = X.ngram_count(corpus, n=n)
    write_counts(counts, f"{out_dir}/counts", key="ngram")
    kept = read_counts(spark, f"{out_dir}/counts").withColumnRenamed("key", "ngram")
    return C.rank_counts(kept, "ngram", k).select(F.col("rank").cast("int"), "ngram",
                                                  "count")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line files below ``path`` (plain or gzip) as ``file, line_no, line``."""
    return read_lines(spark, path)


# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables registered as views under their names;
# they state what the jobs above return and serve as their tests.  DuckDB's
# lower() uses simple case mapping, so the word expression spells out the two
# full-mapping cases that occur in letter words: a final capital sigma and a
# dotted capital I.

def sql_words(col: str) -> str:
    return (f"list_transform(regexp_extract_all({col}, '\\p{{L}}+'), lambda w: "
            "CASE WHEN length(w) > 1 AND right(w, 1) = 'Σ' "
            "THEN lower(replace(left(w, length(w) - 1), 'İ', 'i' || chr(775))) || 'ς' "
            "ELSE lower(replace(w, 'İ', 'i' || chr(775))) END)")


WORDS_SQL = f"""
SELECT file, line_no, CAST(p - 1 AS INTEGER) AS pos, ws[p] AS word
FROM (SELECT file, line_no, {sql_words('line')} AS ws FROM corpus_lines)
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(ws))) AS p)
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({sql_words('line')}) AS word FROM corpus_lines)
GROUP BY word
"""

CORPUS_WORD_STATS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_total, CAST(count(DISTINCT word) AS BIGINT) AS n_unique
FROM ({WORDS_SQL})
"""

WORD_COUNT_REPORT_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL}),
t AS (SELECT CAST(sum(count) AS BIGINT) AS n_total, CAST(count(*) AS BIGINT) AS n_unique FROM c),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
SELECT rank, word, count, n_total, n_unique FROM r, t WHERE rank <= 10
"""

RAREST_WORDS_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count, word) AS INTEGER) AS rank, word, count
               FROM c) WHERE rank <= 20
"""

WORD_COUNT_SORTED_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
FROM ({WORD_COUNTS_SQL})
"""

ROW_NGRAMS_SQL = f"""
SELECT file, line_no, CAST(p - 1 AS INTEGER) AS pos, array_to_string(ws[p:p + 1], ' ') AS ngram
FROM (SELECT file, line_no, {sql_words('line')} AS ws FROM corpus_lines)
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(ws) - 1)) AS p)
"""

NGRAM_COUNT_ROW_SCOPE_SQL = f"""
SELECT ngram, count(*) AS count FROM (
  SELECT array_to_string(ws[p:p + 3], ' ') AS ngram
  FROM (SELECT {sql_words('line')} AS ws FROM corpus_lines)
  CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(ws) - 3)) AS p))
GROUP BY ngram
"""

STREAM_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY file, line_no, p) - 1 AS pos, ws[p] AS word
FROM (SELECT file, line_no, {sql_words('line')} AS ws FROM corpus_lines)
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(ws))) AS p)
"""

STREAM_TRIGRAMS_SQL = f"""
SELECT pos, ngram FROM (
  SELECT pos, word || ' ' || lead(word, 1) OVER (ORDER BY pos) || ' '
              || lead(word, 2) OVER (ORDER BY pos) AS ngram
  FROM ({STREAM_WORDS_SQL})) WHERE ngram IS NOT NULL
"""

NGRAM_COUNT_CORPUS_SCOPE_SQL = f"""
SELECT ngram, count(*) AS count FROM ({STREAM_TRIGRAMS_SQL}) GROUP BY ngram
"""

CORPUS_NGRAM_STATS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_total, CAST(count(DISTINCT ngram) AS BIGINT) AS n_unique
FROM ({STREAM_TRIGRAMS_SQL})
"""

NGRAM_EXTRACTION_SQL = f"""
SELECT pos, ngram FROM (
  SELECT pos, word || ' ' || lead(word, 1) OVER (ORDER BY pos) || ' '
              || lead(word, 2) OVER (ORDER BY pos) || ' '
              || lead(word, 3) OVER (ORDER BY pos) AS ngram
  FROM ({STREAM_WORDS_SQL})) WHERE ngram IS NOT NULL
"""

NGRAM_COUNT_REPORT_SQL = f"""
WITH g AS (
  SELECT word || ' ' || lead(word, 1) OVER (ORDER BY pos) AS ngram FROM ({STREAM_WORDS_SQL})),
c AS (SELECT ngram, count(*) AS count FROM g WHERE ngram IS NOT NULL GROUP BY ngram),
t AS (SELECT CAST(sum(count) AS BIGINT) AS n_total, CAST(count(*) AS BIGINT) AS n_unique FROM c),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, ngram) AS INTEGER) AS rank, ngram, count FROM c)
SELECT rank, ngram, count, n_total, n_unique FROM r, t WHERE rank <= 10
"""

HEAD_LINES_SQL = "SELECT file, line_no, line FROM corpus_lines WHERE line_no <= 10"

SORTED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line) AS rank, line FROM corpus_lines
"""

LINE_RUN_COUNTS_SQL = """
WITH g AS (
  SELECT file, line_no, line,
         line_no - row_number() OVER (PARTITION BY file, line ORDER BY line_no) AS grp
  FROM corpus_lines)
SELECT file, min(line_no) AS first_line_no, line, count(*) AS count,
       lpad(CAST(count(*) AS VARCHAR), 10, '0') AS padded_count
FROM g GROUP BY file, line, grp
"""

SPACE_WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM corpus_lines)
SELECT tok AS word, count(*) AS count FROM (SELECT unnest(toks) AS tok FROM t) GROUP BY tok
"""

COUNT_LINES_PARSE_SQL = """
SELECT file, line_no, string_split(line, chr(9))[1] AS key,
       CASE WHEN regexp_full_match(coalesce(string_split(line, chr(9))[2], ''), '-?[0-9]+')
            THEN TRY_CAST(string_split(line, chr(9))[2] AS BIGINT) END AS count
FROM count_lines
"""

COUNT_TABLE_MERGE_SQL = f"""
SELECT key, CAST(sum(count) AS BIGINT) AS count FROM ({COUNT_LINES_PARSE_SQL})
WHERE count IS NOT NULL GROUP BY key
"""

ABSTRACTS_SQL = """
SELECT file, line_no,
       replace(substr(line, instr(line, ' "') + 2,
                      instr(line, '"@es .') - instr(line, ' "') - 2), '\\"', '"') AS text
FROM abstract_triples
WHERE instr(line, ' "') > 1 AND instr(line, '"@es .') > instr(line, ' "')
"""

ABSTRACT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({sql_words('text')}) AS word FROM ({ABSTRACTS_SQL}))
GROUP BY word
"""
