"""Text generators: word and space tokens, n-grams within a row or across a
whole corpus, and runs of identical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import letter_words, ngrams_of, space_tokens, zero_padded
from tessera.operators.sequence import (DEFAULT_BLOCK, DEFAULT_BUCKET, lag_within,
                                       leads_within, running_offsets)
from tessera.session import checkpoint_root

def tokenize_words(df: DataFrame, col: str = "line", keep=("file", "line_no")) -> DataFrame:
    """One row per letter word: ``keep`` columns, ``pos`` (0-based), ``word``."""
    return df.select(*keep, F.posexplode(letter_words(col)).alias("pos", "word"))


def tokenize_spaces(df: DataFrame, col: str = "line", keep=("file", "line_no"),
                    keep_trailing: bool = False) -> DataFrame:
    """One row per single-space token: ``keep`` columns, ``pos``, ``token``."""
    return df.select(*keep, F.posexplode(space_tokens(col, keep_trailing))
                     .alias("pos", "token"))


def row_ngrams(df: DataFrame, n: int = 2, col: str = "line",
               keep=("file", "line_no")) -> DataFrame:
    """N-grams that never cross a row: ``keep`` columns, ``pos``, ``ngram``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    # the words are projected once; the n-gram lambda then reads the column
    words = df.select(*keep, letter_words(col).alias("__w"))
    return words.select(*keep, F.posexplode(ngrams_of(F.col("__w"), n))
                        .alias("pos", "ngram"))


def stream_words(df: DataFrame, col: str = "line", file_col: str = "file",
                 seq_col: str = "line_no", block: int = DEFAULT_BLOCK) -> DataFrame:
    """The corpus as one word stream: ``pos`` (0-based stream position), ``word``.

    The stream is ordered by file name (binary), then ``seq_col``, then the
    word's place in its row.  Stream positions come from a blocked prefix sum
    of words per row, so no task ever holds a whole file.
    """
    # lines without words add 0 to the offsets and explode to nothing; no
    # filter here, since a pushed-down filter would run the regex twice
    lines = (df.select(file_col, seq_col, letter_words(col).alias("__w"))
             .withColumn("__nw", F.size("__w")))
    lines = running_offsets(lines, "__nw", "__start", seq_col, chain_col=file_col,
                            block=block)
    words = lines.select("__start", F.posexplode("__w").alias("__p", "word"))
    return words.select((F.col("__start") + F.col("__p")).alias("pos"), "word")


def stream_ngrams(df: DataFrame, n: int = 2, col: str = "line", file_col: str = "file",
                  seq_col: str = "line_no", limit: int | None = None,
                  block: int = DEFAULT_BLOCK, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """N-grams of the corpus word stream, crossing rows and files.

    Returns ``pos`` (stream position of the first word) and ``ngram``.  With T
    words there are ``max(T - n + 1, 0)`` rows.  ``limit`` keeps ``pos <
    limit`` (None: all, 0: none).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    words = stream_words(df, col, file_col, seq_col, block)
    if limit is not None:
        # the n-grams before `limit` need only the words before limit + n - 1
        words = words.filter(F.col("pos") < limit + n - 1)
    nexts = [f"__n{j}" for j in range(1, n)]
    shifted = leads_within(words, "pos", "word", n - 1, nexts, bucket=bucket)
    if nexts:
        shifted = shifted.filter(F.col(nexts[-1]).isNotNull())
    out = shifted.select("pos", F.concat_ws(" ", "word", *nexts).alias("ngram"))
    if limit is not None:
        out = out.filter(F.col("pos") < limit)
    return out


def stream_ngram_counts(df: DataFrame, n: int = 2, col: str = "line", file_col: str = "file",
                        seq_col: str = "line_no", block: int = DEFAULT_BLOCK,
                        bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """``ngram, count`` over the corpus word stream, crossing rows and files.

    N-grams inside a row are counted where the row is read.  Only a row's first and
    last ``n - 1`` words travel on, to meet those of the neighbouring rows.
    """
    if n == 1:
        return word_count(df, col).withColumnRenamed("word", "ngram")
    words, size = F.col("__w"), F.size("__w")
    whole = size <= 2 * (n - 1)  # short rows travel as they are
    edge = F.struct(F.col(file_col).alias("file"), F.col(seq_col).alias("line_no"), size.alias("n"),
                    F.when(whole, words).otherwise(F.slice(words, 1, n - 1)).alias("head"),
                    F.when(~whole, F.slice(words, 1 - n, n - 1)).alias("tail"))
    rows = df.select(file_col, seq_col, letter_words(col).alias("__w"))
    checkpoint_root(df.sparkSession)
    edges = rows.select(edge.alias("e")).select("e.*").checkpoint()  # read twice below
    edges = running_offsets(edges, "n", "start", "line_no",
                            chain_col="file", block=block)
    row = F.struct("file", "line_no").alias("row")
    parts = F.array(F.struct(F.col("start").alias("at"), F.col("head").alias("words")),
                    F.struct((F.col("start") + F.col("n") - (n - 1)).alias("at"),
                             F.coalesce("tail", F.array().cast("array<string>")).alias("words")))
    ends = edges.select(row, F.explode(parts).alias("p")).select(
        "row", "p.at", F.posexplode("p.words").alias("i", "word"))
    ends = ends.select((F.col("at") + F.col("i")).alias("pos"), "row", "word")
    nexts = [f"__n{j}" for j in range(1, n)]
    shifted = leads_within(ends, "pos", F.struct("pos", "row", "word"), n - 1, nexts, bucket=bucket)
    last = F.col(nexts[-1])
    crossing = shifted.filter((last["pos"] == F.col("pos") + (n - 1)) & (last["row"] != F.col("row")))
    crossing = crossing.select(F.concat_ws(" ", "word", *[f"{c}.word" for c in nexts]).alias("ngram"))
    return (row_ngrams(df, n, col, keep=()).select("ngram").unionByName(crossing)
            .groupBy("ngram").agg(F.count(F.lit(1)).alias("count")))


def run_lengths(df: DataFrame, line_col: str = "line", file_col: str = "file",
                seq_col: str = "line_no", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Runs of consecutive identical lines per file, like ``uniq -c``.

    A row starts a run when the line before it (``seq_col - 1``) differs or is
    absent; null lines equal each other.  Run ids are a blocked prefix sum of
    run starts; the final grouping is a combinable aggregation, so even a run
    holding a third of all rows is reduced map-side.  Returns file,
    first_line_no, line, count, padded_count.
    """
    rows = lag_within(df.select(file_col, seq_col, line_col), seq_col,
                      F.struct(F.col(seq_col).alias("seq"), F.col(line_col).alias("line")), 1,
                      "__prev", part_cols=[file_col], bucket=block)
    repeats = ((F.col("__prev.seq") == F.col(seq_col) - 1)
               & F.col("__prev.line").eqNullSafe(F.col(line_col)))
    marked = rows.select(file_col, seq_col, line_col,
                         F.when(repeats, 0).otherwise(1).alias("__start"))
    marked = running_offsets(marked, "__start", "__before", seq_col, part_cols=[file_col],
                             block=block)
    runs = (marked.withColumn("__run", F.col("__before") + F.col("__start"))
            .groupBy(file_col, "__run", F.col(line_col).alias("line"))
            .agg(F.min(seq_col).alias("first_line_no"), F.count(F.lit(1)).alias("count")))
    return runs.select(F.col(file_col).alias("file"), "first_line_no", "line",
                       "count", zero_padded("count").alias("padded_count"))


def extract_ngrams(df: DataFrame, col: str = "line", n: int = 2, scope: str = "corpus",
                   limit: int | None = None, file_col: str = "file",
                   seq_col: str = "line_no") -> DataFrame:
    """Word n-grams: ``scope='corpus'`` reads the table as one word stream
    (``pos, ngram``); ``scope='row'`` keeps each row apart (the row keys,
    ``pos``, ``ngram``).  ``limit`` keeps the first ``limit`` corpus n-grams."""
    if scope == "corpus":
        return stream_ngrams(df, n, col, file_col, seq_col, limit)
    if scope == "row":
        out = row_ngrams(df, n, col, keep=(file_col, seq_col))
        if limit is not None:
            raise ValueError("limit applies to the corpus scope only")
        return out
    raise ValueError("scope must be 'corpus' or 'row'")


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, count`` of the letter words of ``col``."""
    words = df.select(F.explode(letter_words(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def space_word_count(df: DataFrame, col: str = "line", keep_trailing: bool = False) -> DataFrame:
    """``word, count`` of the single-space tokens of ``col``."""
    toks = df.select(F.explode(space_tokens(col, keep_trailing)).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ngram_count(df: DataFrame, col: str = "line", n: int = 2, scope: str = "corpus",
                file_col: str = "file", seq_col: str = "line_no") -> DataFrame:
    """``ngram, count`` in either scope (see :func:`extract_ngrams`)."""
    if scope == "corpus":
        return stream_ngram_counts(df, n, col, file_col, seq_col)
    grams = extract_ngrams(df, col, n, scope, None, file_col, seq_col)
    return grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def corpus_stats(df: DataFrame, col: str = "line", n: int = 1, scope: str = "corpus",
                 file_col: str = "file", seq_col: str = "line_no") -> DataFrame:
    """One row: total and exact distinct words (``n=1``) or n-grams."""
    per_key = (word_count(df, col) if n == 1
               else ngram_count(df, col, n, scope, file_col, seq_col))
    return per_key.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_total"),
                       F.count(F.lit(1)).cast("long").alias("n_unique"))


def sort_lines(lines: DataFrame, reverse: bool = False, col: str = "line",
               tie_cols=("file", "line_no")) -> DataFrame:
    """Every line in byte order (or reversed) with a dense 1-based ``rank``.

    ``tie_cols`` break ties inside the sort key, so repeated lines spread
    over many range partitions instead of one.
    """
    from tessera.operators.sequence import rank_within
    key = F.col(col).desc() if reverse else F.col(col).asc()
    return rank_within(lines, [key, *[F.col(c).asc() for c in tie_cols]], "rank")


def head(df: DataFrame, k: int | None, order_by=None, part_col: str | None = "file",
         seq_col: str = "line_no") -> DataFrame:
    """The first ``k`` rows: per ``part_col`` in ``seq_col`` order (a line
    table's file order, a plain filter on dense line numbers), or overall in
    ``order_by`` order (a bounded top-k).  ``None`` keeps all, 0 none, and a
    negative ``k`` is an error."""
    from tessera.operators.sequence import top_k
    if k is not None and k < 0:
        raise ValueError("k must not be negative")
    if order_by is None:
        return df if k is None else df.filter(F.col(seq_col) <= k)
    keys = [order_by] if isinstance(order_by, (str,)) else list(order_by)
    keys = [F.col(c) if isinstance(c, str) else c for c in keys]
    return top_k(df, keys, k).drop("rank") if k is not None else df
