"""Reports against DuckDB, and influence and searches against direct computations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.operators import influence
from tessera.operators.events import burst_events
from tessera.operators.influence import costar_influence
from tessera.plans import reports as R
from tessera.session import table

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (R.abstract_search_index, R.ABSTRACT_SEARCH_INDEX_SQL),
    (R.title_catalogue_build, R.TITLE_CATALOGUE_BUILD_SQL),
    (R.movie_rating_chart, R.MOVIE_RATING_CHART_SQL),
    (R.quake_event_report, R.QUAKE_EVENT_REPORT_SQL),
    (R.quake_location_report, R.QUAKE_LOCATION_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, job, sql, data):
    path = os.path.join(data_root(), data)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_word_collocations_match_expected_sql(spark, data):
    path = os.path.join(data_root(), data)
    got = {r.ngram: (r["count"], r.score) for r in R.word_collocations(spark, path).collect()}
    want = {n: (c, s) for n, c, s in duck(path).execute(R.WORD_COLLOCATIONS_SQL).fetchall()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(got[n] == pytest.approx(want[n], rel=1e-6) for n in want)


def test_search_reads_its_words_only_and_ranks_by_weight(spark, sf01, scratch):
    path = os.path.join(scratch, "abstract-index")
    rows = R.abstract_search_index(spark, sf01, path).collect()
    words = [w for w, _ in Counter(r.word for r in rows).most_common(3)]
    scores = defaultdict(float)
    for r in rows:
        if r.word in words:
            scores[r.file, r.line_no] += r.weight
    want = sorted(scores, key=lambda k: (-round(scores[k], 9), k))[:7]
    found = R.search_abstracts(spark, path, [words[0].upper(), f"{words[1]} {words[2]}", words[1]], 7)
    assert [(r.file, r.line_no) for r in found.collect()] == want
    read = {os.path.basename(os.path.dirname(f)) for f in R.search_abstracts(
        spark, path, words[:1], None).inputFiles()}
    buckets = {f for f in os.listdir(path) if f.startswith("bucket=")}
    assert read <= buckets and len(buckets) > 1
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "PushedFilters: [" in plan
    assert R.search_abstracts(spark, path, ["nosuchword"]).count() == 0


def exact_influence(credits):
    """Solve the equations densely; ``credits`` are (movie, star) rows."""
    casts = defaultdict(Counter)
    for movie, star in credits:
        casts[movie][star] += 1
    stars = sorted({s for _, s in credits})
    at = {s: i for i, s in enumerate(stars)}
    n = len(stars)
    w = np.zeros((n, n))
    for cast in casts.values():
        for a, x in cast.items():
            for b, y in cast.items():
                if a != b:
                    w[at[a], at[b]] += x * y
    total = w.sum(axis=0)
    flow = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(stars, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def test_influence_equals_the_dense_solution(spark):
    draw = np.random.default_rng(4)
    credits = [(f"m{draw.integers(40)}", f"s{int(draw.exponential(12))}") for _ in range(160)]
    credits += [("solo", "alone"), ("solo", "alone"), ("pair", "p"), ("pair", "q"), ("pair", "q"),
                ("hub1", "h"), ("hub1", "i"), ("hub2", "h"), ("hub2", "j")]
    roles = spark.createDataFrame([(m, None, None, "THEATRICAL_MOVIE", s) for m, s in credits]
                                  + [("tv", 2000, None, "TV_SERIES", "unseen")],
                                  "title string, year int, num string, type string, star string")
    got = {r.star: r.score for r in costar_influence(roles).collect()}
    want = exact_influence(credits)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-3
    assert all(abs(got[s] - want[s]) <= 1e-3 * want[s] for s in want)
    assert costar_influence(roles.limit(0)).count() == 0


def test_influence_takes_no_more_passes_over_more_performers(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(influence, "written", lambda df, name: tables.append(name) or written(df, name))
    draw = np.random.default_rng(6)
    credits = [(f"m{draw.integers(12)}", f"s{int(draw.exponential(8))}") for _ in range(60)]
    passes = []
    for copies in (1, 200):
        rows = [(f"{m} {i}", None, None, "THEATRICAL_MOVIE", f"{s} {i}") for m, s in credits for i in range(copies)]
        tables.clear()
        scores = costar_influence(spark.createDataFrame(
            rows, "title string, year int, num string, type string, star string"))
        assert abs(scores.agg(F.sum("score")).first()[0] - 1) < 1e-3
        passes.append(tables.count("state"))
    assert 0 < passes[0] == passes[1] <= 20


def test_influence_covers_all_theatrical_performers(spark, sf01):
    scores = R.costar_influence(spark, sf01)
    stars = table(spark, sf01, "film_roles").filter(F.col("type") == "THEATRICAL_MOVIE").select("star").distinct()
    assert scores.count() == stars.count() == scores.join(stars, "star").count()
    assert abs(scores.agg(F.sum("score")).first()[0] - 1) < 1e-3


def test_events_equal_a_scan_over_all_windows(spark):
    draw = np.random.default_rng(9)
    for size in (2, 5):
        seconds = np.sort(np.cumsum(draw.choice([0, 1, 3, 20, 49, 51, 120], 300))).tolist()
        rows = [(t, f"u{draw.integers(4)}", str(draw.choice(["CL", "PE", ""])) or None) for t in seconds]
        covered, want = set(), []
        for i in range(len(rows) - size + 1):
            if seconds[i + size - 1] - seconds[i] <= 50:
                block = set(range(i, i + size))
                if not covered & block:
                    want.append(set())
                covered |= block
                want[-1] |= block
        got = burst_events(spark.createDataFrame(rows, "second long, user_id string, country string"), size)
        assert sorted((r.started_at.timestamp(), r.ended_at.timestamp(), r.tweets, r.users)
                      for r in got.collect()) == [
            (seconds[min(e)], seconds[max(e)], len(e), len({rows[i][1] for i in e})) for e in want]
