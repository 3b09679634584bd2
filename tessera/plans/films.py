"""Film jobs over the typed ``film_roles`` / ``film_ratings`` tables and over
the raw performer and rating list files (``cast_list_lines``,
``rating_list_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import films as M
from tessera.operators import ingest as I
from tessera.operators.counts import count_order
from tessera.operators.graph import costar_components as _components
from tessera.operators.graph import costar_hops
from tessera.operators.sequence import rank_within, top_k
from tessera.session import checkpoint_root, table, work_dir
from tessera.sources.tsv import RATINGS_SCHEMA, ROLES_SCHEMA, read_tsv, write_tsv


def _roles(spark, data_dir):
    return table(spark, data_dir, "film_roles")


def _ratings(spark, data_dir):
    return table(spark, data_dir, "film_ratings")


def theatrical_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theatrical credits: title key and star."""
    return M.theatrical_roles(_roles(spark, data_dir))


def rated_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-episode ratings of TV series."""
    return M.rated_episodes(_ratings(spark, data_dir))


def good_movies(spark: SparkSession, data_dir: str, min_votes: int = 10001,
                min_score: float = 7.8) -> DataFrame:
    """Theatrical movies with enough votes and a high enough score."""
    return M.good_movies(_ratings(spark, data_dir), min_votes, min_score)


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different stars per theatrical movie, once per pair of rows."""
    return M.costar_pairs(_roles(spark, data_dir))


def cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position pairs of every sorted theatrical cast, self-pairs included."""
    return M.cast_pairs(_roles(spark, data_dir))


def costar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint theatrical credits per pair of different stars."""
    return M.costar_count(_roles(spark, data_dir))


def top_costar_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k pairs with the most joint theatrical credits."""
    counts = M.costar_count(_roles(spark, data_dir))
    order = [F.col("count").desc(), F.col("star_a").asc(), F.col("star_b").asc()]
    return top_k(counts, order, k).select(F.col("rank").cast("int"), "star_a", "star_b",
                                          "count")


def _pair_order():
    return [F.col("count").desc(), F.col("star_a").asc(), F.col("star_b").asc()]


def costar_count_sorted(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Count co-star pairs and store ``count<TAB>star_a##star_b`` lines in rank
    order."""
    out_dir = out_dir or work_dir(spark, "costar-count")
    ranked = rank_within(M.costar_count(_roles(spark, data_dir)), _pair_order(), "rank")
    line = F.concat_ws("\t", F.col("count").cast("string"),
                       F.concat_ws("##", "star_a", "star_b"))
    # the ranking already lies in rank order, partition by partition
    ranked.select(line.alias("value")).write.text(f"{out_dir}/sorted")
    return ranked.select("star_a", "star_b", "count", "rank")


def coactor_count_sorted(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Per cast, write its pair lines; sum them into ``pair<TAB>count``
    files; write the pairs sorted by rank (self-pairs included)."""
    out_dir = out_dir or work_dir(spark, "coactor-count")
    roles = _roles(spark, data_dir)
    checkpoint_root(spark)
    mult = M.cast_multiplicity(roles).checkpoint()  # both the lines and the counts start from it
    pairs = M.cast_pairs(roles, mult).select(F.concat_ws("##", "star_a", "star_b").alias("value"))
    pairs.write.text(f"{out_dir}/pairs")
    # the summed counts come from the weighted pairs, not by re-reading every line
    counts = M.coactor_count(roles, mult).checkpoint()
    line = F.concat_ws("\t", F.concat_ws("##", "star_a", "star_b"),
                       F.col("count").cast("string"))
    counts.select(line.alias("value")).write.text(f"{out_dir}/counts")
    ranked = rank_within(counts, _pair_order(), "rank")
    ranked.select(line.alias("value")).write.text(f"{out_dir}/sorted")
    return ranked.select("star_a", "star_b", "count", "rank")


def series_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean episode score per series keyed by (title, year, num)."""
    return M.series_avg_rating(_ratings(spark, data_dir))


def series_average_job(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Mean episode score per series, written as ``(series,avg_score)`` tuples."""
    from tessera.sources.tsv import write_tuples
    checkpoint_root(spark)
    out = M.series_avg_rating(_ratings(spark, data_dir)).checkpoint()  # written and returned
    label = F.concat_ws("#", F.col("title"), F.coalesce(F.col("year"), F.lit(-1)).cast("string"),
                        F.coalesce(F.col("num"), F.lit("null")))
    write_tuples(out.withColumn("series", label), out_dir or work_dir(spark, "series-avg"),
                 ["series", "avg_score"])
    return out


def series_avg_rating_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean episode score per (title, year), merging series that differ in num."""
    return M.series_avg_rating(_ratings(spark, data_dir), keys=("title", "year"))


def best_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score and all episodes reaching it, per series."""
    return M.best_episodes(_ratings(spark, data_dir))


def series_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, best episodes, best score and mean score per series."""
    return M.series_info(_ratings(spark, data_dir))


def series_info_job(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """:func:`series_info`, also written as one tuple per series."""
    from tessera.sources.tsv import write_tuples
    checkpoint_root(spark)
    info = M.series_info(_ratings(spark, data_dir)).checkpoint()  # written and returned
    write_tuples(info, out_dir or work_dir(spark, "series-info"),
                 ["label", "best_episodes", "best_score", "avg_score"])
    return info


def star_good_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit with whether it is a theatrical credit of a good movie."""
    return M.star_good_movies(_roles(spark, data_dir), _ratings(spark, data_dir))


def costar_good_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good movies shared by each pair of different stars."""
    return M.costar_good_movies(_roles(spark, data_dir), _ratings(spark, data_dir))


def _rank_stars(counts: DataFrame, out_dir: str) -> DataFrame:
    order = [F.col("good_movies").desc(), F.col("star").asc()]
    ranked = rank_within(counts, order, "rank", part_cols=["gender"])
    (ranked.repartitionByRange("gender", "rank").sortWithinPartitions("gender", "rank")
     .select("gender", F.concat_ws("\t", "star", F.col("good_movies").cast("string"))
             .alias("value"))
     .write.partitionBy("gender").text(out_dir))
    return ranked.select("gender", "star", "good_movies", "rank")


def top_stars_by_gender(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stars ranked per gender by good theatrical movies, zeros included;
    one sorted output per gender."""
    counts = M.good_movie_counts(_roles(spark, data_dir), _ratings(spark, data_dir))
    return _rank_stars(counts, out_dir or work_dir(spark, "top-stars"))


def rated_top_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performers ranked per gender by good theatrical movies among rated
    ones (then by good share, then name), with rated and good counts."""
    counts = M.rated_movie_counts(_roles(spark, data_dir), _ratings(spark, data_dir))
    order = [F.col("good_movies").desc(), F.col("good_share").desc_nulls_last(),
             F.col("star").asc()]
    return rank_within(counts, order, "rank", part_cols=["gender"])


def costar_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-star hops from the performer with the most theatrical credits."""
    return costar_hops(_roles(spark, data_dir)).select("star", F.col("hops").cast("int"))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of performers linked by shared theatrical movies."""
    return _components(_roles(spark, data_dir))


def film_tsv_roundtrip(spark: SparkSession, data_dir: str, gzip: bool = False,
                       out_dir: str | None = None) -> DataFrame:
    """Export credits as list-convention TSV and read the export back typed."""
    out_dir = out_dir or work_dir(spark, "roles-tsv")
    write_tsv(_roles(spark, data_dir), out_dir, ROLES_SCHEMA, gzip=gzip)
    return read_tsv(spark, out_dir, ROLES_SCHEMA)


def ratings_tsv_roundtrip(spark: SparkSession, data_dir: str, gzip: bool = False,
                          out_dir: str | None = None) -> DataFrame:
    """Export ratings as list-convention TSV and read the export back typed."""
    out_dir = out_dir or work_dir(spark, "ratings-tsv")
    write_tsv(_ratings(spark, data_dir), out_dir, RATINGS_SCHEMA, gzip=gzip)
    return read_tsv(spark, out_dir, RATINGS_SCHEMA)


def series_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per TV series and season: rated episodes, mean score and the change
    from the previous rated season, to show rising or falling series."""
    return M.season_scores(_ratings(spark, data_dir))


def star_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every performer's credited titles joined to their ratings: titles,
    rated titles, mean score and total votes, ranked by total votes (then
    mean score, then name) to compare careers by rated output."""
    summary = M.star_rating_summary(_roles(spark, data_dir), _ratings(spark, data_dir))
    order = [F.col("total_votes").desc(), F.col("avg_score").desc_nulls_last(),
             F.col("star").asc()]
    return rank_within(summary, order, "rank")


# ---------------------------------------------------------------- raw lists

def _cast_lines(spark, data_dir):
    return table(spark, data_dir, "cast_list_lines")


def _rating_lines(spark, data_dir):
    return table(spark, data_dir, "rating_list_lines")


def cast_list_ingestion(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Performer list files into typed credits; rejects written apart."""
    rows = I.classify_cast_list(_cast_lines(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "cast-list")
    I.write_split(rows, out_dir)
    return I.read_accepted(spark, rows, out_dir)


def rating_list_ingestion(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Rating list files into typed ratings; rejects written apart."""
    rows = I.classify_rating_list(_rating_lines(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "rating-list")
    I.write_split(rows, out_dir)
    return I.read_accepted(spark, rows, out_dir)


def credit_normalization(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Parsed credit strings of the performer lists; the rejected ones are
    written to ``out_dir`` with their reason."""
    ok, bad = I.cast_list_credits(_cast_lines(spark, data_dir))
    bad.write.parquet(out_dir or work_dir(spark, "rejected-credits"))
    return ok


def filmography_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each performer's sorted list of distinct credits from the raw lists."""
    ok, _ = I.ingest_cast_list(_cast_lines(spark, data_dir))
    return I.filmographies(ok)


def cast_list_costar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-star pair counts from the raw performer lists."""
    ok, _ = I.ingest_cast_list(_cast_lines(spark, data_dir))
    return M.costar_count(ok)


def rating_list_series_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series summaries from the raw rating lists."""
    ok, _ = I.ingest_rating_list(_rating_lines(spark, data_dir))
    return M.series_info(ok)


def cast_list_top_stars(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stars of the raw lists ranked per gender by good movies."""
    credits, _ = I.ingest_cast_list(_cast_lines(spark, data_dir))
    ratings, _ = I.ingest_rating_list(_rating_lines(spark, data_dir))
    counts = M.good_movie_counts(credits, ratings)
    return _rank_stars(counts, out_dir or work_dir(spark, "list-top-stars"))


# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables registered as views under their names;
# they state what the jobs above return and serve as their tests.

_TH = "SELECT title, year, num, star FROM film_roles WHERE type = 'THEATRICAL_MOVIE'"
_KEY_EQ = ("a.title = b.title AND a.year IS NOT DISTINCT FROM b.year "
           "AND a.num IS NOT DISTINCT FROM b.num")

THEATRICAL_ROLES_SQL = _TH

RATED_EPISODES_SQL = """
SELECT title, year, num, episode, score FROM film_ratings
WHERE type = 'TV_SERIES' AND episode IS NOT NULL
"""

GOOD_MOVIES_SQL = """
SELECT title, year, num, votes, score FROM film_ratings
WHERE type = 'THEATRICAL_MOVIE' AND votes >= 10001 AND score >= 7.8
"""

COSTAR_PAIRS_SQL = f"""
SELECT a.title, a.year, a.num, a.star AS star_a, b.star AS star_b
FROM ({_TH}) a JOIN ({_TH}) b ON {_KEY_EQ} AND a.star < b.star
"""

CAST_PAIRS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY title, year, num ORDER BY star) AS i
           FROM ({_TH}))
SELECT a.title, a.year, a.num, a.star AS star_a, b.star AS star_b
FROM c a JOIN c b ON {_KEY_EQ} AND a.i < b.i
"""

COSTAR_COUNT_SQL = f"""
SELECT star_a, star_b, count(*) AS count FROM ({COSTAR_PAIRS_SQL}) GROUP BY star_a, star_b
"""

TOP_COSTAR_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, star_a, star_b) AS INTEGER) AS rank,
         star_a, star_b, count FROM ({COSTAR_COUNT_SQL})) WHERE rank <= 10
"""

COSTAR_COUNT_SORTED_SQL = f"""
SELECT star_a, star_b, count, row_number() OVER (ORDER BY count DESC, star_a, star_b) AS rank
FROM ({COSTAR_COUNT_SQL})
"""

COACTOR_COUNT_SORTED_SQL = f"""
WITH p AS (SELECT star_a, star_b, count(*) AS count FROM ({CAST_PAIRS_SQL}) GROUP BY ALL)
SELECT star_a, star_b, count, row_number() OVER (ORDER BY count DESC, star_a, star_b) AS rank
FROM p
"""

_EPS = RATED_EPISODES_SQL

SERIES_AVG_SQL = f"""
SELECT title, year, num,
       CAST(sum(CAST(round(score * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10) AS avg_score
FROM ({_EPS}) GROUP BY title, year, num
"""

SERIES_AVG_TITLE_YEAR_SQL = f"""
SELECT title, year,
       CAST(sum(CAST(round(score * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10) AS avg_score
FROM ({_EPS}) GROUP BY title, year
"""

SERIES_INFO_SQL = f"""
WITH e AS ({_EPS}),
m AS (SELECT title, year, num, max(score) AS best_score,
             CAST(sum(CAST(round(score * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10) AS avg_score
      FROM e GROUP BY title, year, num)
SELECT m.title, m.year, m.num, m.title || '#' || CAST(coalesce(m.year, -1) AS VARCHAR) AS label,
       array_to_string(list_sort(list(e.episode)), '|') AS best_episodes,
       m.best_score, m.avg_score
FROM m JOIN e ON e.title = m.title AND e.year IS NOT DISTINCT FROM m.year
              AND e.num IS NOT DISTINCT FROM m.num AND e.score = m.best_score
GROUP BY m.title, m.year, m.num, m.best_score, m.avg_score
"""

BEST_EPISODES_SQL = f"""
SELECT title, year, num, best_episodes, best_score FROM ({SERIES_INFO_SQL})
"""

_GOOD_KEYS = f"SELECT DISTINCT title, year, num FROM ({GOOD_MOVIES_SQL})"

STAR_GOOD_MOVIES_SQL = f"""
SELECT r.star, r.gender, r.title, r.year, r.num,
       (r.type = 'THEATRICAL_MOVIE' AND EXISTS (
          SELECT 1 FROM ({_GOOD_KEYS}) g WHERE g.title = r.title
            AND g.year IS NOT DISTINCT FROM r.year AND g.num IS NOT DISTINCT FROM r.num)) AS is_good
FROM film_roles r
"""

COSTAR_GOOD_MOVIES_SQL = f"""
WITH c AS (SELECT DISTINCT t.title, t.year, t.num, t.star FROM ({_TH}) t
           JOIN ({_GOOD_KEYS}) g ON g.title = t.title AND g.year IS NOT DISTINCT FROM t.year
                                 AND g.num IS NOT DISTINCT FROM t.num)
SELECT a.star AS star_a, b.star AS star_b, count(*) AS good_movies
FROM c a JOIN c b ON {_KEY_EQ} AND a.star < b.star GROUP BY a.star, b.star
"""

TOP_STARS_BY_GENDER_SQL = f"""
WITH s AS (SELECT DISTINCT gender, star FROM film_roles),
h AS (SELECT r.gender, r.star, count(DISTINCT (r.title, r.year, r.num)) AS n
      FROM film_roles r JOIN ({_GOOD_KEYS}) g ON g.title = r.title
        AND g.year IS NOT DISTINCT FROM r.year AND g.num IS NOT DISTINCT FROM r.num
      WHERE r.type = 'THEATRICAL_MOVIE' GROUP BY r.gender, r.star),
c AS (SELECT s.gender, s.star, CAST(coalesce(h.n, 0) AS BIGINT) AS good_movies
      FROM s LEFT JOIN h ON h.gender = s.gender AND h.star = s.star)
SELECT gender, star, good_movies,
       row_number() OVER (PARTITION BY gender ORDER BY good_movies DESC, star) AS rank
FROM c
"""

FILM_TSV_ROUNDTRIP_SQL = """
SELECT nullif(nullif(star, 'null'), '') AS star, nullif(nullif(title, 'null'), '') AS title,
       nullif(year, -1) AS year, nullif(nullif(num, 'null'), '') AS num,
       nullif(nullif(type, 'null'), '') AS type, nullif(nullif(episode, 'null'), '') AS episode,
       nullif(billing, -1) AS billing, nullif(nullif(role, 'null'), '') AS role,
       nullif(nullif(gender, 'null'), '') AS gender
FROM film_roles
"""

RATINGS_TSV_ROUNDTRIP_SQL = """
SELECT nullif(nullif(dist, 'null'), '') AS dist, votes, score,
       nullif(nullif(title, 'null'), '') AS title, nullif(year, -1) AS year,
       nullif(nullif(num, 'null'), '') AS num, nullif(nullif(type, 'null'), '') AS type,
       nullif(nullif(episode, 'null'), '') AS episode
FROM film_ratings
"""


def _sql_trim(expr: str) -> str:
    ctrl = " || ".join(f"chr({i})" for i in range(33))
    return f"trim({expr}, {ctrl})"


def _sql_between(details: str, o: str, c: str) -> str:
    pat = f"(?s)^[^\\{o}]*\\{o}([^\\{c}]*)\\{c}"
    return f"CASE WHEN regexp_matches({details}, '{pat}') THEN regexp_extract({details}, '{pat}', 1) END"


_KNOWN_RE = r"(?s)^(.*).(\([12][890][0-9]{2}/?[IVX]*\))(.*)$"
_UNKNOWN_RE = r"(?s)^(.*?).(\(\?{4}[^)]*\))(.*)$"


def _sql_parsed(src: str, credit: str = "credit") -> str:
    """Parsed credit columns over ``src`` (which has a ``credit`` column)."""
    part = (lambda g: f"CASE WHEN regexp_matches({credit}, '{_KNOWN_RE}') "
            f"THEN regexp_extract({credit}, '{_KNOWN_RE}', {g}) "
            f"WHEN regexp_matches({credit}, '{_UNKNOWN_RE}') "
            f"THEN regexp_extract({credit}, '{_UNKNOWN_RE}', {g}) END")
    return f"""
    SELECT *, (regexp_matches({credit}, '{_KNOWN_RE}') OR regexp_matches({credit}, '{_UNKNOWN_RE}')) AS found,
           regexp_matches({credit}, '{_KNOWN_RE}') AS known,
           {part(1)} AS prefix, {part(2)} AS token, {part(3)} AS details,
           starts_with({credit}, '"') AS tv
    FROM ({src})"""


def _sql_credit_fields(credit: str = "credit") -> str:
    return f"""
      CASE WHEN tv THEN substr(prefix, 2, greatest(length(prefix) - 2, 0)) ELSE prefix END AS title,
      CASE WHEN known THEN CAST(substr(token, 2, 4) AS INTEGER) END AS year,
      CASE WHEN length(token) > 6 THEN substr(token, 7, length(token) - 7) END AS num,
      CASE WHEN tv AND contains({credit}, '(mini') THEN 'TV_MINI_SERIES'
           WHEN tv THEN 'TV_SERIES'
           WHEN contains(details, '(TV)') THEN 'TV_MOVIE'
           WHEN contains(details, '(V)') THEN 'VIDEO_MOVIE'
           WHEN contains(details, '(VG)') THEN 'VIDEO_GAME'
           ELSE 'THEATRICAL_MOVIE' END AS type,
      CASE WHEN tv THEN {_sql_between('details', '{', '}')} END AS episode,
      CASE WHEN regexp_full_match(coalesce({_sql_between('details', '<', '>')}, ''), '[+-]?[0-9]+')
           THEN TRY_CAST({_sql_between('details', '<', '>')} AS INTEGER) END AS billing,
      {_sql_between('details', '[', ']')} AS role"""


_CAST_BODY_SQL = f"""
SELECT file, line_no, line, instr(line, chr(9)) AS tab,
       (line <> '' AND NOT starts_with(line, chr(9)) AND instr(line, chr(9)) > 0) AS star_line,
       CASE WHEN line <> '' AND NOT starts_with(line, chr(9)) AND instr(line, chr(9)) > 0
            THEN {_sql_trim("substr(line, 1, instr(line, chr(9)) - 1)")} END AS star_here,
       CASE WHEN instr(line, chr(9)) > 0
            THEN {_sql_trim("substr(line, instr(line, chr(9)) + 1)")} END AS credit
FROM cast_list_lines WHERE line_no > 239
"""

_CAST_STARRED_SQL = f"""
WITH b AS ({_CAST_BODY_SQL}),
m AS (SELECT *, max(CASE WHEN star_line OR line = '' THEN line_no END)
                OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS mark
      FROM b)
SELECT m.file, m.line_no, m.line, m.tab, m.credit, s.star_here AS star,
       CASE WHEN starts_with(m.file, 'actresses') THEN 'FEMALE'
            WHEN starts_with(m.file, 'actors') THEN 'MALE' END AS gender
FROM m LEFT JOIN b s ON s.file = m.file AND s.line_no = m.mark
WHERE m.line <> ''
"""

CAST_LIST_INGESTION_SQL = f"""
SELECT star, {_sql_credit_fields()}, gender, file, line_no
FROM ({_sql_parsed(_CAST_STARRED_SQL)})
WHERE tab > 0 AND star IS NOT NULL AND star <> '' AND found
"""

CREDIT_NORMALIZATION_SQL = f"""
SELECT file, line_no, {_sql_credit_fields()}
FROM ({_sql_parsed(_CAST_STARRED_SQL)})
WHERE tab > 0 AND found
"""

_RATING_BODY_SQL = f"""
SELECT file, line_no, line, substr(line, 7, 10) AS dist,
       CASE WHEN regexp_full_match({_sql_trim("substr(line, 18, 8)")}, '-?[0-9]+')
            THEN TRY_CAST({_sql_trim("substr(line, 18, 8)")} AS BIGINT) END AS votes,
       CASE WHEN regexp_full_match({_sql_trim("substr(line, 27, 5)")},
                                   '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN TRY_CAST({_sql_trim("substr(line, 27, 5)")} AS DOUBLE) END AS score,
       {_sql_trim("substr(line, 33)")} AS credit
FROM rating_list_lines WHERE line_no > 296
"""

RATING_LIST_INGESTION_SQL = f"""
SELECT dist, votes, score, title, year, num, type, episode, file, line_no FROM (
  SELECT *, {_sql_credit_fields()} FROM ({_sql_parsed(_RATING_BODY_SQL)}))
WHERE length(line) >= 33 AND votes IS NOT NULL AND score IS NOT NULL AND found
"""

CAST_LIST_COSTAR_COUNT_SQL = f"""
WITH t AS (SELECT title, year, num, star FROM ({CAST_LIST_INGESTION_SQL})
           WHERE type = 'THEATRICAL_MOVIE')
SELECT a.star AS star_a, b.star AS star_b, count(*) AS count
FROM t a JOIN t b ON {_KEY_EQ} AND a.star < b.star GROUP BY a.star, b.star
"""

RATING_LIST_SERIES_INFO_SQL = SERIES_INFO_SQL.replace(
    "FROM film_ratings", f"FROM ({RATING_LIST_INGESTION_SQL})")

CAST_LIST_TOP_STARS_SQL = TOP_STARS_BY_GENDER_SQL.replace(
    "FROM film_ratings", f"FROM ({RATING_LIST_INGESTION_SQL})").replace(
    "FROM film_roles", f"FROM ({CAST_LIST_INGESTION_SQL})")

FILMOGRAPHY_BUILD_SQL = f"""
WITH c AS ({CAST_LIST_INGESTION_SQL}),
k AS (SELECT star, gender, title, year, type, role, billing,
             arg_min_null(num, (file, line_no)) AS num,
             arg_min_null(episode, (file, line_no)) AS episode
      FROM c
      GROUP BY star, gender, title, year, type, role, billing)
SELECT star, gender,
       list({{'title': title, 'year': year, 'num': num, 'type': type, 'episode': episode,
              'billing': billing, 'role': role}}
            ORDER BY title NULLS FIRST, year NULLS FIRST,
                     list_position(['THEATRICAL_MOVIE', 'TV_SERIES', 'TV_MINI_SERIES', 'TV_MOVIE',
                                    'VIDEO_MOVIE', 'VIDEO_GAME'], type) NULLS FIRST,
                     role NULLS FIRST, billing NULLS FIRST) AS credits
FROM k GROUP BY star, gender
"""

SERIES_SEASON_TREND_SQL = f"""
WITH s AS (
  SELECT title, year, num, score,
         TRY_CAST(regexp_extract(episode, '#([0-9]+)\\.([0-9]+)\\)?$', 1) AS INTEGER) AS season
  FROM ({_EPS})),
g AS (
  SELECT title, year, num, season, count(*) AS episodes,
         CAST(sum(CAST(round(score * 10) AS BIGINT)) AS DOUBLE) / (count(*) * 10) AS avg_score
  FROM s WHERE season IS NOT NULL GROUP BY title, year, num, season)
SELECT title, year, num, season, episodes, avg_score,
       lag(avg_score) OVER w AS prev_avg_score, avg_score - lag(avg_score) OVER w AS change
FROM g WINDOW w AS (PARTITION BY title, year, num ORDER BY season)
"""

STAR_RATING_SUMMARY_SQL = """
WITH r AS (
  SELECT title, year, num, type, episode, votes, score FROM (
    SELECT *, row_number() OVER (PARTITION BY title, year, num, type, episode
                                 ORDER BY votes DESC, score DESC) AS i
    FROM film_ratings) WHERE i = 1),
c AS (SELECT DISTINCT star, title, year, num, type, episode FROM film_roles),
j AS (
  SELECT c.star, r.votes, r.score FROM c LEFT JOIN r
    ON c.title IS NOT DISTINCT FROM r.title AND c.year IS NOT DISTINCT FROM r.year
   AND c.num IS NOT DISTINCT FROM r.num AND c.type IS NOT DISTINCT FROM r.type
   AND c.episode IS NOT DISTINCT FROM r.episode),
s AS (
  SELECT star, count(*) AS titles, count(score) AS rated_titles,
         CASE WHEN count(score) > 0
              THEN CAST(sum(CAST(round(score * 10) AS BIGINT)) AS DOUBLE) / (count(score) * 10)
         END AS avg_score,
         CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
  FROM j GROUP BY star)
SELECT *, row_number() OVER (ORDER BY total_votes DESC, avg_score DESC NULLS LAST, star) AS rank
FROM s
"""

RATED_TOP_STARS_SQL = """
WITH s AS (SELECT DISTINCT gender, star FROM film_roles),
k AS (SELECT title, year, num,
             max(CASE WHEN votes >= 10001 AND score >= 7.8 THEN 1 ELSE 0 END) AS good
      FROM film_ratings WHERE type = 'THEATRICAL_MOVIE' GROUP BY title, year, num),
c AS (SELECT DISTINCT gender, star, title, year, num FROM film_roles
      WHERE type = 'THEATRICAL_MOVIE'),
h AS (SELECT c.gender, c.star, count(*) AS rated, sum(k.good) AS good
      FROM c JOIN k ON c.title = k.title AND c.year IS NOT DISTINCT FROM k.year
       AND c.num IS NOT DISTINCT FROM k.num
      GROUP BY c.gender, c.star),
x AS (SELECT s.gender, s.star, CAST(coalesce(h.rated, 0) AS BIGINT) AS rated_movies,
             CAST(coalesce(h.good, 0) AS BIGINT) AS good_movies
      FROM s LEFT JOIN h ON h.gender = s.gender AND h.star = s.star),
y AS (SELECT *, CASE WHEN rated_movies > 0
                     THEN CAST(good_movies AS DOUBLE) / CAST(rated_movies AS DOUBLE) END
                  AS good_share FROM x)
SELECT *, row_number() OVER (PARTITION BY gender
                             ORDER BY good_movies DESC, good_share DESC NULLS LAST, star) AS rank
FROM y
"""
