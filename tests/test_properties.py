"""Properties over random small inputs made in the test (odd characters,
empty lines, repeated lines, null title parts), checked against plain Python:
n-grams of the word stream, runs of identical lines, cast pair counts, and
word counts that do not depend on how the input is partitioned."""

from __future__ import annotations

import itertools
from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import films as M
from tessera.operators import text as X
from tessera.sources.tsv import ROLES_SCHEMA

SETTINGS = settings(max_examples=10, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

# letters with and without accents, digits, punctuation, spaces and tabs
line_text = st.text(alphabet="abÁñé xy1,.\t-", max_size=14)
files = st.fixed_dictionaries({"a.txt": st.lists(line_text, max_size=14),
                               "b.txt": st.lists(line_text, max_size=14)})


def words_of(line):
    return [w.lower() for w in regex.findall(r"\p{L}+", line)]


def lines_frame(spark, corpus):
    rows = [(f, i + 1, s) for f, lines in corpus.items() for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


@SETTINGS
@given(corpus=files, n=st.integers(1, 4), block=st.integers(1, 5), bucket=st.integers(3, 6))
def test_stream_ngrams_equal_the_sequential_stream(spark, corpus, n, block, bucket):
    stream = [w for f in sorted(corpus) for s in corpus[f] for w in words_of(s)]
    want = {(i, " ".join(stream[i:i + n])) for i in range(len(stream) - n + 1)}
    got = X.stream_ngrams(lines_frame(spark, corpus), n, block=block,
                          bucket=max(bucket, n)).collect()
    assert len(got) == max(len(stream) - n + 1, 0)
    assert {(r.pos, r.ngram) for r in got} == want


@SETTINGS
@given(corpus=st.fixed_dictionaries({
    "a.txt": st.lists(st.sampled_from(["x", "y", "", "x y"]), max_size=30),
    "b.txt": st.lists(st.sampled_from(["x", "y"]), max_size=10)}),
    block=st.integers(1, 4))
def test_runs_equal_a_sequential_scan(spark, corpus, block):
    want = set()
    for f, lines in corpus.items():
        i = 1
        for line, grp in itertools.groupby(lines):
            k = len(list(grp))
            want.add((f, i, line, k))
            i += k
    got = {(r.file, r.first_line_no, r.line, r["count"])
           for r in X.run_lengths(lines_frame(spark, corpus), block=block).collect()}
    assert got == want
    assert sum(r[3] for r in got) == sum(len(v) for v in corpus.values())


credit = st.tuples(st.sampled_from(["Ann", "Bo", "Cy", "Di"]),
                   st.sampled_from(["T1", "T2"]), st.sampled_from([None, 2001]),
                   st.sampled_from([None, "II"]),
                   st.sampled_from(["THEATRICAL_MOVIE", "THEATRICAL_MOVIE", "TV_MOVIE"]))


@SETTINGS
@given(credits=st.lists(credit, max_size=25))
def test_cast_pairs_are_all_position_pairs(spark, credits):
    rows = [(s, t, y, n, ty, None, None, None, "MALE") for s, t, y, n, ty in credits]
    roles = spark.createDataFrame(rows, ROLES_SCHEMA)
    sizes = Counter((t, y, n) for _, t, y, n, ty in credits if ty == "THEATRICAL_MOVIE")
    assert M.cast_pairs(roles).count() == sum(m * (m - 1) // 2 for m in sizes.values())
    distinct = Counter()
    for (t, y, n), _ in sizes.items():
        cast = [s for s, t2, y2, n2, ty in credits
                if (t2, y2, n2) == (t, y, n) and ty == "THEATRICAL_MOVIE"]
        for a, b in itertools.combinations(cast, 2):
            if a != b:
                distinct[tuple(sorted((a, b)))] += 1
    got = {(r.star_a, r.star_b): r["count"] for r in M.costar_count(roles).collect()}
    assert got == dict(distinct)


@SETTINGS
@given(corpus=files, parts=st.integers(1, 6))
def test_word_count_ignores_partitioning(spark, corpus, parts):
    want = Counter(w for lines in corpus.values() for s in lines for w in words_of(s))
    df = lines_frame(spark, corpus)
    for frame in (df, df.repartition(parts, "line"), df.repartition(parts)):
        got = {r.word: r["count"] for r in X.word_count(frame).collect()}
        assert got == dict(want)
