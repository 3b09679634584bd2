"""Reports that combine tables: a search index of the abstracts, influence and ratings
of films and performers, telling word pairs, and earthquakes seen through tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import EARTHQUAKE_KEYWORDS
from tessera.operators import cleaning as K
from tessera.operators import films as M
from tessera.operators import influence, search
from tessera.operators.counts import with_totals
from tessera.operators.events import burst_events
from tessera.operators.ingest import extract_abstracts
from tessera.operators.sequence import rank_within
from tessera.operators.text import row_ngrams
from tessera.plans import corpus, films, tweets
from tessera.session import table, work_dir


def abstract_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the Spanish abstracts by word; search it with :func:`search_abstracts`."""
    out_dir = out_dir or work_dir(spark, "abstract-index")
    abstracts = extract_abstracts(table(spark, data_dir, "abstract_triples"))
    search.write_index(search.weighted_postings(abstracts), out_dir)
    return search.read_index(spark, out_dir).drop("bucket")


def search_abstracts(spark: SparkSession, index_dir: str, words: list[str],
                     k: int | None = 10) -> DataFrame:
    """The abstracts most relevant to the given words, best first."""
    return search.search(spark, index_dir, words, k)


def costar_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well connected every performer is, counting well-connected co-stars more."""
    return influence.costar_influence(table(spark, data_dir, "film_roles"))


def title_catalogue(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per title of either list: cast size, episodes, votes and score.

    Everything counted is made distinct first, so a series that holds a large share
    of all credits is summed by many tasks.
    """
    keys = [*M.TITLE_KEY, "type"]
    none = F.lit(None)
    member = F.struct(F.lit("cast").alias("kind"), F.col("gender").alias("a"), F.col("star").alias("b"))
    episode = F.struct(F.lit("episode").alias("kind"), F.col("episode").alias("a"), none.cast("string").alias("b"))
    rated = F.struct(F.lit("title").alias("kind"), none.cast("string").alias("a"), none.cast("string").alias("b"))
    rating = F.when(F.col("episode").isNull(), F.struct("votes", "score"))
    facts = credits.select(*keys, none.cast("struct<votes: long, score: double>").alias("rating"),
                           F.explode(F.array(member, episode)).alias("fact"))
    facts = facts.unionByName(ratings.select(*keys, rating.alias("rating"),
                                             F.explode(F.array(rated, episode)).alias("fact")))
    distinct = facts.groupBy(*keys, "fact").agg(F.max("rating").alias("rating"))
    kind = F.col("fact.kind")
    return distinct.groupBy(*keys).agg(
        F.count_if(kind == "cast").alias("cast_size"),
        F.count_if((kind == "episode") & F.col("fact.a").isNotNull()).alias("episodes"),
        F.max("rating").alias("rating")).select(
            *keys, "cast_size", "episodes", F.col("rating.votes").alias("votes"),
            F.col("rating.score").alias("score"))


def title_catalogue_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the title table from the raw performer and rating lists and write it."""
    out_dir = out_dir or work_dir(spark, "title-catalogue")
    titles = title_catalogue(films.cast_list_ingestion(spark, data_dir),
                             films.rating_list_ingestion(spark, data_dir))
    titles.write.parquet(out_dir)
    return spark.read.schema(titles.schema).parquet(out_dir)


def movie_rating_chart(spark: SparkSession, data_dir: str, trusted_votes: int = 10001) -> DataFrame:
    """Theatrical movies ranked by score, pulled towards the mean where votes are few."""
    ratings = M.title_ratings(table(spark, data_dir, "film_ratings")
                              .filter(F.col("type") == M.THEATRICAL).withColumn("episode", F.lit("")))
    units = F.sum(F.round(F.col("score") * 10_000).cast("long")).cast("double")
    mean = ratings.agg((units / (F.count("score") * 10_000)).alias("mean"))
    weighted = ((F.col("votes") * F.col("score") + trusted_votes * F.col("mean"))
                / (F.col("votes") + trusted_votes))
    rows = with_totals(ratings, mean).select(*M.TITLE_KEY, "votes", "score", weighted.alias("weighted"))
    order = [F.desc("weighted"), *[F.asc_nulls_first(k) for k in M.TITLE_KEY]]
    return rank_within(rows, order, "rank").select("rank", *M.TITLE_KEY, "votes", "score", "weighted")


def word_collocations(spark: SparkSession, data_dir: str, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand together more often than chance explains.

    The score is the log-likelihood ratio of the pair's two-by-two table; 10.83 is its
    0.1 % significance level.
    """
    pairs = (row_ngrams(table(spark, data_dir, "corpus_lines"), 2, keep=())
             .groupBy("ngram").agg(F.count(F.lit(1)).alias("both"))
             .select("ngram", "both", F.substring_index("ngram", " ", 1).alias("a"),
                     F.substring_index("ngram", " ", -1).alias("b")))
    firsts = pairs.groupBy("a").agg(F.sum("both").alias("first"))
    seconds = pairs.groupBy("b").agg(F.sum("both").alias("second"))
    total = firsts.agg(F.sum("first").alias("n"))
    rows = with_totals(pairs.join(firsts, "a").join(seconds, "b"), total)
    both, first, second, n = (F.col(c).cast("double") for c in ("both", "first", "second", "n"))

    def cell(observed, row, column):
        return F.when(observed > 0, observed * F.log(observed * n / (row * column))).otherwise(0.0)

    score = 2 * (cell(both, first, second) + cell(first - both, first, n - second)
                 + cell(second - both, n - first, second)
                 + cell(n - first - second + both, n - first, n - second))
    return (rows.filter(both * n > first * second)
            .select("ngram", F.col("both").alias("count"), score.alias("score"))
            .filter(F.col("score") >= min_score))


def quake_event_report(spark: SparkSession, data_dir: str, keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """The earthquakes of a tweet dump: when, how strong, how many tweeted, and where."""
    kept, _ = K.split_uneven_rows(table(spark, data_dir, "raw_tweets"), max(K.TWEET_FIELDS) + 1)
    rows = K.keyword_filter(K.project_fields(kept, {**K.TWEET_FIELDS, 29: "country"}), "text", keywords)
    known = F.when((F.col("country") != "") & (F.col("country") != K.MISSING), F.col("country"))
    records = rows.select(F.unix_seconds(K.parse_event_time("event_time")).alias("second"), "user_id",
                          known.alias("country")).filter("second is not null")
    return burst_events(records)


def quake_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the posters of earthquake tweets live, by their latest profile.

    Tweets are summed per poster before the join, so a heavy poster is one row there.
    """
    posters = (tweets.keyword_filter_tweets(spark, data_dir).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("tweets")))
    users, _ = K.clean_users(table(spark, data_dir, "raw_users"))
    latest = users.groupBy(F.col("c1").alias("user_id")).agg(
        F.max_by("c6", F.struct("file", "line_no")).alias("place"))
    place = F.when((F.col("place") != "") & (F.col("place") != K.MISSING), F.col("place"))
    return (posters.join(latest, "user_id", "left").groupBy(place.alias("location"))
            .agg(F.sum("tweets").alias("tweets"), F.count("user_id").alias("posters")))


# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables registered as views under their names.

ABSTRACT_SEARCH_INDEX_SQL = f"""
WITH docs AS (SELECT file, line_no, {corpus.sql_words('text')} AS ws FROM ({corpus.ABSTRACTS_SQL})),
     stats AS (SELECT count(*) AS n, avg(len(ws)) AS mean FROM docs),
     tf AS (SELECT file, line_no, len(ws) AS size, unnest(ws) AS word FROM docs),
     post AS (SELECT word, file, line_no, size, count(*) AS count FROM tf GROUP BY ALL),
     df AS (SELECT word, count(*) AS df FROM post GROUP BY word)
SELECT word, file, line_no, count,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * count * 2.2
       / (count + 1.2 * (0.25 + 0.75 * size / mean)) AS weight
FROM post JOIN df USING (word) CROSS JOIN stats
"""

TITLE_CATALOGUE_BUILD_SQL = f"""
WITH c AS ({films.CAST_LIST_INGESTION_SQL}), r AS ({films.RATING_LIST_INGESTION_SQL}),
     both_lists AS (
       SELECT title, year, num, type, episode, {{'g': gender, 's': star}} AS member,
              NULL AS votes, NULL AS score FROM c
       UNION ALL SELECT title, year, num, type, episode, NULL, votes, score FROM r)
SELECT title, year, num, type, count(DISTINCT member) AS cast_size, count(DISTINCT episode) AS episodes,
       arg_max(votes, {{'v': votes, 's': score}}) FILTER (episode IS NULL AND votes IS NOT NULL) AS votes,
       arg_max(score, {{'v': votes, 's': score}}) FILTER (episode IS NULL AND votes IS NOT NULL) AS score
FROM both_lists GROUP BY title, year, num, type
"""

MOVIE_RATING_CHART_SQL = """
WITH best AS (SELECT title, year, num, max({'v': votes, 's': score}) AS b FROM film_ratings
              WHERE type = 'THEATRICAL_MOVIE' GROUP BY title, year, num),
     m AS (SELECT CAST(sum(CAST(round(b.s * 10000) AS BIGINT)) AS DOUBLE) / (count(*) * 10000) AS mean FROM best),
     w AS (SELECT title, year, num, b.v AS votes, b.s AS score,
                  (b.v * b.s + 10001 * mean) / (b.v + 10001) AS weighted FROM best CROSS JOIN m)
SELECT row_number() OVER (ORDER BY weighted DESC, title NULLS FIRST, year NULLS FIRST, num NULLS FIRST) AS rank, *
FROM w
"""

WORD_COLLOCATIONS_SQL = f"""
WITH w AS (SELECT {corpus.sql_words('line')} AS ws FROM corpus_lines),
     p AS (SELECT unnest(list_zip(ws[:-2], ws[2:])) AS p FROM w WHERE len(ws) > 1),
     c AS (SELECT p[1] AS a, p[2] AS b, CAST(count(*) AS DOUBLE) AS k FROM p GROUP BY p),
     t AS (SELECT a, b, k, sum(k) OVER (PARTITION BY a) AS r, sum(k) OVER (PARTITION BY b) AS s,
                  sum(k) OVER () AS n FROM c),
     cells AS (SELECT a, b, k, r * s / n AS chance, unnest([
                 {{'o': k, 'e': r * s / n}}, {{'o': r - k, 'e': r * (n - s) / n}},
                 {{'o': s - k, 'e': (n - r) * s / n}}, {{'o': n - r - s + k, 'e': (n - r) * (n - s) / n}}]) AS x
               FROM t)
SELECT a || ' ' || b AS ngram, CAST(k AS BIGINT) AS count,
       2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) AS score
FROM cells WHERE k > chance GROUP BY a, b, k
HAVING 2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) >= 10.83
"""

QUAKE_EVENT_REPORT_SQL = f"""
WITH k AS (SELECT q.*, r.event AS seen FROM ({tweets.KEYWORD_FILTER_TWEETS_SQL}) q JOIN
             (SELECT file, line_no, timestamp AS event FROM ({tweets.TWEET_RECORD_PUBLISH_SQL})) r
             USING (file, line_no)),
     place AS (SELECT file, line_no, {tweets._sql_field(29, 'country')} FROM raw_tweets),
     s AS (SELECT *, row_number() OVER (ORDER BY seen, file, line_no) AS i FROM k LEFT JOIN place USING (file, line_no)),
     w AS (SELECT a.i AS first, b.i AS last, epoch(b.seen) - epoch(a.seen) AS span
           FROM s a JOIN s b ON b.i = a.i + 49 WHERE epoch(b.seen) - epoch(a.seen) <= 50),
     e AS (SELECT *, sum(fresh) OVER (ORDER BY first) AS event FROM
             (SELECT *, CAST(coalesce(first > lag(last) OVER (ORDER BY first), true) AS INTEGER) AS fresh FROM w)),
     spans AS (SELECT event, min(first) AS a, max(last) AS b, min(span) AS span FROM e GROUP BY event),
     m AS (SELECT event, span, s.* FROM spans JOIN s ON s.i BETWEEN a AND b),
     c AS (SELECT event, country, row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, country) AS nth
           FROM m WHERE country <> '' AND country <> 'NULL' GROUP BY event, country)
SELECT min(seen) AS started_at, max(seen) AS ended_at, CASE WHEN span <= 25 THEN 'major' ELSE 'minor' END AS level,
       count(*) AS tweets, count(DISTINCT user_id) AS users, any_value(c.country) AS country
FROM m LEFT JOIN c ON c.event = m.event AND nth = 1 GROUP BY m.event, span
"""

QUAKE_LOCATION_REPORT_SQL = f"""
WITH u AS (SELECT c1, arg_max({{'place': c6}}, {{'f': file, 'l': line_no}}).place AS c6
           FROM ({tweets.CLEAN_USERS_SQL}) GROUP BY c1)
SELECT CASE WHEN c6 <> '' AND c6 <> 'NULL' THEN c6 END AS location, count(*) AS tweets,
       count(DISTINCT user_id) AS posters
FROM ({tweets.KEYWORD_FILTER_TWEETS_SQL}) LEFT JOIN u ON c1 = user_id GROUP BY location
"""
