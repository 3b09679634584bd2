"""Co-star graph traversals: hop distances and connected components.

The graph is kept bipartite — performers linked to the movies they share —
so no pair of co-stars is ever materialised: a movie with a cast of c adds c
edges, not c^2.  Both traversals are iterative joins and aggregations driven
from the Spark driver one round at a time (only a row count comes back per
round); lineage is cut every few rounds with a reliable checkpoint to the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.films import TITLE_KEY, theatrical_roles
from tessera.session import checkpoint_root

#: Rounds between reliable checkpoints of the iteration state.
CHECKPOINT_EVERY = 4


def credit_edges(roles: DataFrame) -> DataFrame:
    """Distinct ``(star, movie)`` edges of theatrical credits; ``movie`` is a
    hash-free struct of the title key, so null year or num still match."""
    th = theatrical_roles(roles)
    return th.select("star", F.struct(*TITLE_KEY).alias("movie")).distinct()


def most_credited_star(roles: DataFrame) -> DataFrame:
    """One row: the star with the most theatrical rows, ties by name."""
    th = theatrical_roles(roles)
    counts = th.groupBy("star").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("star").asc()).limit(1).select("star")


def costar_hops(roles: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Breadth-first hop counts from ``seed`` (default: the most credited
    star).  Returns ``star, hops`` for every reachable star."""
    checkpoint_root(roles.sparkSession)
    edges = credit_edges(roles).checkpoint(eager=True)
    if seed is None:
        seed = most_credited_star(roles)
    visited = seed.select("star", F.lit(0).alias("hops")).checkpoint(eager=True)
    frontier = visited
    seen_movies = edges.limit(0).select("movie")
    hop = 0
    while frontier.limit(1).count() > 0:
        hop += 1
        # used twice (to reach stars and to grow the seen set): compute once
        movies = (frontier.join(edges, "star").select("movie").distinct()
                  .join(seen_movies, "movie", "left_anti")).checkpoint(eager=True)
        reached = movies.join(edges, "movie").select("star").distinct()
        new = reached.join(visited.select("star"), "star", "left_anti")
        frontier = new.select("star", F.lit(hop).alias("hops")).checkpoint(eager=True)
        visited = visited.unionByName(frontier)
        seen_movies = seen_movies.unionByName(movies)
        if hop % CHECKPOINT_EVERY == 0:
            visited = visited.checkpoint(eager=True)
            seen_movies = seen_movies.checkpoint(eager=True)
    return visited


def costar_components(roles: DataFrame) -> DataFrame:
    """Connected components of performers linked through shared movies.

    Min-label propagation on the bipartite graph: every movie takes the
    smallest label of its stars, every star the smallest label of its movies,
    until no label changes.  Returns ``star, component`` (the smallest star
    name of the component) and ``size``.
    """
    checkpoint_root(roles.sparkSession)
    edges = credit_edges(roles).checkpoint(eager=True)
    labels = edges.select("star").distinct().withColumn("label", F.col("star"))
    labels = labels.checkpoint(eager=True)
    while True:
        movie_label = (edges.join(labels, "star").groupBy("movie")
                       .agg(F.min("label").alias("mlabel")))
        star_label = (edges.join(movie_label, "movie").groupBy("star")
                      .agg(F.min("mlabel").alias("new")))
        updated = (labels.join(star_label, "star", "left")
                   .select("star", "label", F.least("label", F.coalesce("new", "label"))
                           .alias("next")))
        updated = updated.checkpoint(eager=True)
        changed = updated.filter(F.col("next") < F.col("label")).limit(1).count()
        labels = updated.select("star", F.col("next").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("star", F.col("label").alias("component"),
                                              F.col("size").cast("long"))
