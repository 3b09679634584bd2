"""Influence of performers in the co-star network.

A performer passes their score on to their co-stars, in proportion to the credits
they share.  The shares go through the movies: a movie sums what its cast sends and
every member takes the sum without their own part, so no pair of co-stars is built.

Links are equally strong in both directions, so the equations are solved by conjugate
gradients, which take far fewer passes over the credits than handing scores on until
they settle.  Performers and movies are numbers meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.operators.films import TITLE_KEY, cast_multiplicity


def _received(links: DataFrame, given: DataFrame) -> DataFrame:
    """``star, received``: what all members of a star's casts give per credit, times the
    star's own credits; ``given`` has ``star, each``."""
    pools = links.join(given, "star").groupBy("movie").agg(F.sum(F.col("m") * F.col("each")).alias("pool"))
    return links.join(pools, "movie").groupBy("star").agg(
        F.sum(F.col("m") * F.col("pool")).alias("received"))


def costar_influence(roles: DataFrame, passed_on: float = 0.85,
                     tolerance: float = 0.001) -> DataFrame:
    """``star, score`` for every performer of a theatrical movie; scores sum to 1.

    Every score is within the share ``tolerance`` of the exact solution.  What the
    equations still lack is handed on like the base that everyone holds, so where it is
    nowhere more than that share of the base, no score is further off.
    """
    cast = written(cast_multiplicity(roles).select(F.struct(*TITLE_KEY).alias("movie"), "star", "m"), "cast")
    movies = written(cast.groupBy("movie").agg(F.sum("m").alias("size"))
                     .withColumn("id", F.monotonically_increasing_id()), "movies")
    links = written(cast.join(movies, "movie").select(
        "star", F.col("id").alias("movie"), "m", (F.col("m") * (F.col("size") - F.col("m"))).alias("weight")), "links")
    stars = written(links.groupBy("star").agg(
        F.sum("weight").alias("total"),
        F.sum(F.when(F.col("weight") > 0, F.col("m") * F.col("m"))).alias("own"))
        .withColumn("id", F.monotonically_increasing_id()), "stars")
    n, alone = stars.agg(F.count(F.lit(1)), F.count_if(F.col("total") == 0)).first()
    if not n:
        return stars.select("star", F.lit(0.0).alias("score"))
    links = written(links.filter("weight > 0").join(stars, "star")
                    .select(F.col("id").alias("star"), "movie", "m"), "links")
    # performers without co-stars hold the same base each, so their sum is known
    lonely = alone / n
    to_all = lonely * (1 - passed_on) / (1 - passed_on * lonely)
    base = (1 - passed_on + passed_on * to_all) / n

    state = stars.filter("total > 0").select(
        F.col("id").alias("star"), "total", "own", F.lit(0.0).alias("score"),
        F.lit(base).alias("lack"), F.lit(base).alias("way"))
    squares = F.sum(F.col("lack") * F.col("lack") / F.col("total"))
    most, lacking = state.agg(F.coalesce(F.max("lack"), F.lit(0.0)), squares).first()
    while most > tolerance * base:
        each = F.col("way") / F.col("total")
        received = _received(links, state.select("star", each.alias("each")))
        state = written(state.join(received, "star").withColumn(
            "change", F.col("way") - passed_on * (F.col("received") - F.col("own") * each)).drop("received"), "state")
        step = lacking / state.agg(F.sum(F.col("change") * each)).first()[0]
        state = state.select("star", "total", "own", (F.col("score") + step * F.col("way")).alias("score"),
                             (F.col("lack") - step * F.col("change")).alias("lack"), "way")
        most, left = state.agg(F.max(F.abs("lack")), squares).first()
        state = state.withColumn("way", F.col("lack") + left / lacking * F.col("way"))
        lacking = left
    scores = state.select(F.col("star").alias("id"), "score")
    return stars.join(scores, "id", "left").select("star", F.coalesce("score", F.lit(base)).alias("score"))
