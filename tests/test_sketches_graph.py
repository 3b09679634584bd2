"""Approximate counts against exact counts, and graph traversals against a
plain breadth-first search over the same small table."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from tessera.functions.text import letter_words
from tessera.operators.sketches import frequent_items
from tessera.plans import corpus, films
from tessera.session import table


def test_approx_distinct_within_five_percent(spark, sf01):
    got = corpus.approx_distinct_words(spark, sf01).collect()[0]
    exact = corpus.corpus_word_stats(spark, sf01).collect()[0]
    assert got.n_total == exact.n_total
    assert abs(got.n_unique_approx - exact.n_unique) <= 0.05 * exact.n_unique
    again = corpus.approx_distinct_words(spark, sf01).collect()[0]
    assert again.n_unique_approx == got.n_unique_approx


def test_frequent_bigrams_bounds(spark, sf01):
    phi = 0.001
    got = {r.ngram: r.count_approx for r in corpus.approx_top_ngrams(spark, sf01, phi).collect()}
    lines = table(spark, sf01, "corpus_lines").select(letter_words("line").alias("w")).collect()
    exact = Counter(f"{w[i]} {w[i + 1]}" for (w,) in lines for i in range(len(w) - 1))
    n = sum(exact.values())
    for gram, c in exact.items():
        if c >= phi * n:
            assert gram in got
    for gram, est in got.items():
        assert exact[gram] >= phi * n / 2
        assert abs(est - exact[gram]) <= phi * n / 2


def test_frequent_items_with_one_dominant_item(spark):
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "item string").repartition(8)
    got = {r.item: r.count_approx for r in frequent_items(df, "item", 0.01).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 50


def test_frequent_items_bounds_after_many_merges(spark):
    """Merging a sketch per small task keeps the bounds; nulls are no items."""
    phi = 0.02
    rows = ([("hot",)] * 2500 + [(f"w{i % 40}",) for i in range(4000)]
            + [(f"r{i}",) for i in range(1500)])
    df = spark.createDataFrame(rows + [(None,)] * 3000, "item string").repartition(40)
    exact = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.item: r.count_approx for r in frequent_items(df, "item", phi).collect()}
    for item, c in exact.items():
        if c >= phi * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= phi * n / 2
        assert est <= exact[item] and exact[item] - est <= phi * n / 2


def _casts(spark, sf):
    th = table(spark, sf, "film_roles").filter(F.col("type") == "THEATRICAL_MOVIE")
    casts = defaultdict(set)
    credits = Counter()
    for r in th.collect():
        casts[(r.title, r.year, r.num)].add(r.star)
        credits[r.star] += 1
    graph = defaultdict(set)
    for stars in casts.values():
        for s in stars:
            graph[s] |= stars - {s}
        for s in stars:
            graph.setdefault(s, set())
    return graph, credits


def test_separation_matches_breadth_first_search(spark, sf01):
    graph, credits = _casts(spark, sf01)
    seed = min(credits, key=lambda s: (-credits[s], s))
    dist = {seed: 0}
    queue = deque([seed])
    while queue:
        s = queue.popleft()
        for t in graph[s]:
            if t not in dist:
                dist[t] = dist[s] + 1
                queue.append(t)
    got = {r.star: r.hops for r in films.costar_separation(spark, sf01).collect()}
    assert got == dist


def test_components_match_search(spark, sf01):
    graph, _ = _casts(spark, sf01)
    comp = {}
    for s in sorted(graph):
        if s in comp:
            continue
        members, queue = {s}, deque([s])
        while queue:
            for t in graph[queue.popleft()]:
                if t not in members:
                    members.add(t)
                    queue.append(t)
        for m in members:
            comp[m] = (min(members), len(members))
    got = {r.star: (r.component, r.size) for r in films.costar_components(spark, sf01).collect()}
    assert got == comp


def test_frequent_items_of_nothing(spark):
    assert frequent_items(spark.createDataFrame([], "item string"), "item", 0.1).isEmpty()
