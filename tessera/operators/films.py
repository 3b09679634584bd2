"""Film credit and rating analytics.

A title is identified only by ``(title, year, num)``; ``year`` and ``num`` may
be null and null equals null in every join and grouping here.

Pair operators never expand a cast row by row.  Credits are first reduced to
``(title key, star, m)`` with ``m`` the star's number of rows in that cast,
and the self-join runs on those reduced rows; a pair of distinct stars then
stands for ``m_a * m_b`` pairs of credit rows and a star with itself for
``m * (m - 1) / 2``.  Counting sums these weights, so repeated credits cost
nothing extra, and only :func:`costar_pairs` / :func:`cast_pairs`, whose
output *is* one row per pair of credit rows, expand them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import join_null_safe

TITLE_KEY = ("title", "year", "num")
THEATRICAL = "THEATRICAL_MOVIE"


def theatrical_roles(roles: DataFrame) -> DataFrame:
    """Theatrical credits projected to title key and star; repeats kept."""
    return roles.filter(F.col("type") == THEATRICAL).select(*TITLE_KEY, "star")


def rated_episodes(ratings: DataFrame) -> DataFrame:
    """Per-episode TV series ratings (whole-series rows and minis drop out)."""
    return (ratings.filter((F.col("type") == "TV_SERIES") & F.col("episode").isNotNull())
            .select(*TITLE_KEY, "episode", "score"))


def good_movies(ratings: DataFrame, min_votes: int = 10001,
                min_score: float = 7.8) -> DataFrame:
    """Theatrical rating rows with enough votes and a high enough score."""
    return (ratings.filter((F.col("type") == THEATRICAL) &
                           (F.col("votes") >= min_votes) &
                           (F.col("score") >= min_score))
            .select(*TITLE_KEY, "votes", "score"))


def cast_multiplicity(roles: DataFrame) -> DataFrame:
    """``(title key, star, m)``: each star's number of theatrical rows per cast."""
    return (theatrical_roles(roles).groupBy(*TITLE_KEY, "star")
            .agg(F.count(F.lit(1)).alias("m")))


def _distinct_star_pairs(mult: DataFrame) -> DataFrame:
    """Pairs of different stars of one cast with weight ``m_a * m_b``."""
    def side(s: str) -> DataFrame:
        # both sides in the same form, so that Spark shuffles them once
        return mult.select(*[F.col(k).alias(f"__{s}_{k}") for k in TITLE_KEY],
                           F.col("star").alias(f"star_{s}"), F.col("m").alias(f"m_{s}"))

    a, b = side("a"), side("b")
    cond = [a[f"__a_{k}"].eqNullSafe(b[f"__b_{k}"]) for k in TITLE_KEY] + [a["star_a"] < b["star_b"]]
    return a.join(b, cond).select(*[F.col(f"__a_{k}").alias(k) for k in TITLE_KEY], "star_a", "star_b",
                                  (F.col("m_a") * F.col("m_b")).alias("w"))


def _self_pairs(mult: DataFrame) -> DataFrame:
    """A star credited m >= 2 times in a cast pairs with themself C(m, 2) times."""
    return (mult.filter(F.col("m") >= 2)
            .select(*TITLE_KEY, F.col("star").alias("star_a"), F.col("star").alias("star_b"),
                    (F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("w")))


def _expand(weighted: DataFrame) -> DataFrame:
    return (weighted.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))
            .select(*TITLE_KEY, "star_a", "star_b"))


def costar_pairs(roles: DataFrame) -> DataFrame:
    """One row per pair of theatrical credit rows of different stars
    (``star_a < star_b``) in the same movie."""
    return _expand(_distinct_star_pairs(cast_multiplicity(roles)))


def cast_pairs(roles: DataFrame, mult: DataFrame | None = None) -> DataFrame:
    """One row per position pair ``i < j`` of each sorted theatrical cast, so
    a repeated star also pairs with themself.  ``mult`` is the stored
    :func:`cast_multiplicity` of ``roles``, if several jobs share it."""
    mult = cast_multiplicity(roles) if mult is None else mult
    return _expand(_distinct_star_pairs(mult).unionByName(_self_pairs(mult)))


def costar_count(roles: DataFrame) -> DataFrame:
    """Edge table ``star_a, star_b, count`` of joint theatrical credit rows."""
    return (_distinct_star_pairs(cast_multiplicity(roles))
            .groupBy("star_a", "star_b").agg(F.sum("w").cast("long").alias("count")))


def coactor_count(roles: DataFrame, mult: DataFrame | None = None) -> DataFrame:
    """Like :func:`costar_count` but counting cast position pairs, self-pairs
    included.  ``mult`` is as in :func:`cast_pairs`."""
    mult = cast_multiplicity(roles) if mult is None else mult
    return (_distinct_star_pairs(mult).unionByName(_self_pairs(mult))
            .groupBy("star_a", "star_b").agg(F.sum("w").cast("long").alias("count")))


def good_title_keys(ratings: DataFrame, min_votes: int = 10001,
                    min_score: float = 7.8) -> DataFrame:
    """Distinct title keys of good movies."""
    return good_movies(ratings, min_votes, min_score).select(*TITLE_KEY).distinct()


def costar_good_movies(roles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct good movies shared by each pair of different stars."""
    good = good_title_keys(ratings)
    credits = join_null_safe(theatrical_roles(roles), good, list(TITLE_KEY), "left_semi")
    cast = credits.select(*TITLE_KEY, "star").distinct().withColumn("m", F.lit(1))
    return (_distinct_star_pairs(cast).groupBy("star_a", "star_b")
            .agg(F.count(F.lit(1)).alias("good_movies")))


def star_good_movies(roles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every credit row with ``is_good``: a theatrical credit of a good movie."""
    good = good_title_keys(ratings).withColumn("__good", F.lit(True))
    marked = roles.withColumn("__t", F.col("type") == THEATRICAL)
    good = good.withColumn("__t", F.lit(True))
    out = join_null_safe(marked, good, list(TITLE_KEY) + ["__t"], "left")
    return out.select("star", "gender", *TITLE_KEY,
                      F.coalesce(F.col("__good"), F.lit(False)).alias("is_good"))


def good_movie_counts(roles: DataFrame, ratings: DataFrame) -> DataFrame:
    """``gender, star, good_movies`` for every distinct (gender, star) of
    ``roles``, zeros included."""
    good = good_title_keys(ratings)
    credits = roles.filter(F.col("type") == THEATRICAL).select("gender", "star", *TITLE_KEY)
    hits = (join_null_safe(credits, good, list(TITLE_KEY), "left_semi").distinct()
            .groupBy("gender", "star").agg(F.count(F.lit(1)).alias("good_movies")))
    stars = roles.select("gender", "star").distinct()
    out = join_null_safe(stars, hits, ["gender", "star"], "left")
    return out.select("gender", "star",
                      F.coalesce("good_movies", F.lit(0)).cast("long").alias("good_movies"))


def rated_movie_counts(roles: DataFrame, ratings: DataFrame, min_votes: int = 10001,
                       min_score: float = 7.8) -> DataFrame:
    """``gender, star, rated_movies, good_movies, good_share`` for every
    distinct (gender, star) of ``roles``, zeros included.

    Only theatrical movies with a rating row count, so an unrated movie no
    longer looks like a bad one; ``good_share`` is good over rated (null when
    nothing is rated).  A movie is good when any of its rating rows is.
    """
    flag = ((F.col("votes") >= min_votes) & (F.col("score") >= min_score)).cast("int")
    rated = (ratings.filter(F.col("type") == THEATRICAL).groupBy(*TITLE_KEY)
             .agg(F.max(flag).alias("__good")))
    credits = roles.filter(F.col("type") == THEATRICAL).select("gender", "star",
                                                               *TITLE_KEY).distinct()
    hits = (join_null_safe(credits, rated, list(TITLE_KEY))
            .groupBy("gender", "star")
            .agg(F.count(F.lit(1)).alias("__rated"), F.sum("__good").alias("__good")))
    stars = roles.select("gender", "star").distinct()
    out = join_null_safe(stars, hits, ["gender", "star"], "left")
    n_rated = F.coalesce("__rated", F.lit(0)).cast("long")
    n_good = F.coalesce("__good", F.lit(0)).cast("long")
    return out.select("gender", "star", n_rated.alias("rated_movies"),
                      n_good.alias("good_movies"),
                      F.when(n_rated > 0, n_good.cast("double") / n_rated.cast("double"))
                      .alias("good_share"))


def series_avg_rating(ratings: DataFrame, keys=TITLE_KEY) -> DataFrame:
    """Mean episode score per series, unweighted by votes.

    Scores carry up to four decimals, so the mean is computed exactly as the sum
    of integer ten-thousandths, divided once.
    """
    eps = rated_episodes(ratings)
    keys = list(keys)
    return eps.groupBy(*keys).agg(_exact_mean("score").alias("avg_score"))


def _exact_mean(score: str):
    units = F.sum(F.round(F.col(score) * 10_000).cast("long"))
    return units.cast("double") / (F.count(score) * 10_000).cast("double")


def best_episodes(ratings: DataFrame) -> DataFrame:
    """Per series: its best score and all episodes reaching it (sorted, ``|``)."""
    return series_info(ratings).select(*TITLE_KEY, "best_episodes", "best_score")


def series_info(ratings: DataFrame) -> DataFrame:
    """Per series: label, best episodes, best score and mean score.

    Two combinable aggregations and one equi-join: the per-series maximum and
    exact mean (skew-proof partial aggregation), then the episodes at that
    maximum, joined on ``(series key, score)``, are gathered per series.
    """
    eps = rated_episodes(ratings)
    stats = eps.groupBy(*TITLE_KEY).agg(F.max("score").alias("best_score"),
                                        _exact_mean("score").alias("avg_score"))
    at_best = join_null_safe(eps, stats.withColumnRenamed("best_score", "score"),
                             list(TITLE_KEY) + ["score"])
    out = (at_best.groupBy(*TITLE_KEY)
           .agg(F.array_join(F.array_sort(F.collect_list("episode")), "|").alias("best_episodes"),
                F.first("score").alias("best_score"), F.first("avg_score").alias("avg_score")))
    label = F.concat_ws("#", F.col("title"), F.coalesce(F.col("year"), F.lit(-1)).cast("string"))
    return out.select(*TITLE_KEY, label.alias("label"), "best_episodes", "best_score",
                      "avg_score")


#: Season and episode numbers at the end of an episode label, in either of
#: the two shapes the rating lists use: ``Name (#3.11)`` and ``Episode #3.11``.
EPISODE_NUMBER = r"#(\d+)\.(\d+)\)?$"


def season_scores(ratings: DataFrame) -> DataFrame:
    """Per series and season: rated episodes, exact mean score, and the
    change from the series' previous rated season.

    Episodes are first reduced to one row per ``(series, season)`` with a
    combinable aggregation, so the window that looks back one season only
    ever holds a series' seasons, however many episodes it has.
    """
    eps = rated_episodes(ratings)
    season = F.regexp_extract("episode", EPISODE_NUMBER, 1).try_cast("int")
    per_season = (eps.withColumn("season", season).filter(F.col("season").isNotNull())
                  .groupBy(*TITLE_KEY, "season")
                  .agg(F.count(F.lit(1)).alias("episodes"),
                       _exact_mean("score").alias("avg_score")))
    w = Window.partitionBy(*TITLE_KEY).orderBy("season")
    prev = F.lag("avg_score").over(w)
    return per_season.select(*TITLE_KEY, "season", "episodes", "avg_score",
                             prev.alias("prev_avg_score"),
                             (F.col("avg_score") - prev).alias("change"))


def title_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per full credit key ``(title, year, num, type, episode)``:
    the row with the most votes, ties to the higher score.  A max over a
    struct is combinable, so a key listed many times is reduced map-side."""
    keys = list(TITLE_KEY) + ["type", "episode"]
    best = F.max(F.struct("votes", "score")).alias("__best")
    return (ratings.groupBy(*keys).agg(best)
            .select(*keys, F.col("__best.votes").alias("votes"),
                    F.col("__best.score").alias("score")))


def star_rating_summary(roles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per star: distinct credited titles, how many of them carry a rating,
    the exact mean score and the total votes of the rated ones.

    A credit is matched to a rating on the full credit key, so a series
    episode takes that episode's rating.  Credits are made distinct per
    ``(star, key)`` before the join, which keeps a star's repeated credits
    from weighting the mean twice.
    """
    keys = list(TITLE_KEY) + ["type", "episode"]
    credits = roles.select("star", *keys).distinct()
    rated = join_null_safe(credits, title_ratings(ratings), keys, "left")
    has = F.col("score").isNotNull()
    tenths = F.sum(F.when(has, F.round(F.col("score") * 10).cast("long")))
    n_rated = F.count(F.when(has, F.lit(1)))
    out = rated.groupBy("star").agg(
        F.count(F.lit(1)).alias("titles"), n_rated.alias("rated_titles"),
        F.when(n_rated > 0, tenths.cast("double") / (n_rated * 10).cast("double"))
        .alias("avg_score"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes"))
    return out
