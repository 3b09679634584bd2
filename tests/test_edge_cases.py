"""Hand-written cases for tokenisers, n-grams, ranking, pairs, series,
parsing and cleaning, built from small rows made in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import letter_words, space_tokens
from tessera.operators import cleaning as K
from tessera.operators import films as M
from tessera.operators import ingest as I
from tessera.operators import text as X
from tessera.operators.counts import merge_counts, rank_counts
from tessera.sources.tsv import ROLES_SCHEMA, parse_counts


def lines_df(spark, lines, file="f.txt"):
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)],
                                 "file string, line_no long, line string")


def test_letter_words_split_then_lower(spark):
    df = spark.createDataFrame([("¡Región, l'eau x2y",), ("123",), ("a b",), ("ΟΔΟΣ",)], "line string")
    got = [r[0] for r in df.select(letter_words("line")).collect()]
    assert got == [["región", "l", "eau", "x", "y"], [], ["a", "b"], ["οδος"]]


def test_space_tokens_java_and_python_forms(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",)], "line string")
    java = [r[0] for r in df.select(space_tokens("line")).collect()]
    py = [r[0] for r in df.select(space_tokens("line", keep_trailing=True)).collect()]
    assert java == [["", "a", "", "b"], [""], []]
    assert py[0] == ["", "a", "", "b", "", ""]


def test_ngrams_cross_lines_only_in_corpus_scope(spark):
    df = lines_df(spark, ["a b", "", "123", "c"])
    corpus = [r.ngram for r in X.stream_ngrams(df, 2).orderBy("pos").collect()]
    row = [r.ngram for r in X.row_ngrams(df, 2).collect()]
    assert corpus == ["a b", "b c"]
    assert row == ["a b"]


def test_ngram_count_law_and_files_in_name_order(spark):
    a = lines_df(spark, ["x y", "z"], "b.txt")
    b = lines_df(spark, ["p"], "a.txt")
    grams = X.stream_ngrams(a.unionByName(b), 2).orderBy("pos").collect()
    assert [g.ngram for g in grams] == ["p x", "x y", "y z"]
    with pytest.raises(ValueError):
        X.stream_ngrams(a, 0)


def test_stream_ngrams_span_buckets(spark):
    from tessera.operators.sequence import leads_within
    words = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(40)]
    df = lines_df(spark, [" ".join(words[i:i + 3]) for i in range(0, 40, 3)])
    # buckets of four positions force most n-grams across a bucket edge
    shifted = leads_within(X.stream_words(df), "pos", "word", 2, ["n1", "n2"], bucket=4)
    rows = {r.pos: (r.word, r.n1, r.n2) for r in shifted.collect()}
    for i in range(38):
        assert rows[i] == (words[i], words[i + 1], words[i + 2])
    assert rows[39][1] is None


def test_run_lengths(spark):
    df = lines_df(spark, ["a", "a", "b", "a"])
    got = sorted((r.first_line_no, r.line, r["count"], r.padded_count)
                 for r in X.run_lengths(df).collect())
    assert got == [(1, "a", 2, "0000000002"), (3, "b", 1, "0000000001"), (4, "a", 1, "0000000001")]


def test_prefix_sums_cross_small_blocks(spark):
    from tessera.operators.sequence import fill_forward, running_offsets
    df = spark.createDataFrame([("f", i, 1) for i in range(1, 30)], "file string, line_no long, v int")
    got = {r.line_no: r.s for r in running_offsets(df, "v", "s", "line_no", ["file"], block=4).collect()}
    assert got == {i: i - 1 for i in range(1, 30)}
    marks = spark.createDataFrame(
        [("f", i, "m" if i in (2, 17) else None) for i in range(1, 30)],
        "file string, line_no long, v string")
    filled = {r.line_no: r.o for r in fill_forward(marks, "v", "o", "line_no", ["file"], block=4).collect()}
    assert filled[1] is None and filled[5] == "m" and filled[16] == "m" and filled[29] == "m"


def test_rank_counts_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "key string, count long")
    asc = [r.key for r in rank_counts(df, "key", 2).orderBy("rank").collect()]
    desc = [r.key for r in rank_counts(df, "key", 2, ties="desc").orderBy("rank").collect()]
    assert asc == ["c", "a"] and desc == ["c", "b"]
    assert rank_counts(df, "key", 0).count() == 0
    with pytest.raises(ValueError):
        rank_counts(df, "key", -1)
    full = [(r.key, r["rank"]) for r in rank_counts(df, "key").orderBy("rank").collect()]
    assert full == [("c", 1), ("a", 2), ("b", 3)]


def roles_df(spark, rows):
    return spark.createDataFrame(rows, ROLES_SCHEMA)


def credit(star, title="T", year=None, num=None, type_="THEATRICAL_MOVIE", gender="MALE"):
    return (star, title, year, num, type_, None, None, None, gender)


def test_pairs_with_repeated_credits_and_null_keys(spark):
    roles = roles_df(spark, [credit("B"), credit("A"), credit("A")])
    costar = sorted(tuple(r[3:]) for r in M.costar_pairs(roles).collect())
    cast = sorted(tuple(r[3:]) for r in M.cast_pairs(roles).collect())
    assert costar == [("A", "B"), ("A", "B")]
    assert cast == [("A", "A"), ("A", "B"), ("A", "B")]
    two = roles_df(spark, [credit("X", num=None), credit("Y", num=None)])
    assert M.costar_count(two).collect()[0]["count"] == 1


def test_series_info_example(spark):
    from tessera.sources.tsv import RATINGS_SCHEMA
    rows = [("d", 10, s, "No#1", 2001, None, "TV_SERIES", e)
            for e, s in (("b", 9.0), ("a", 9.0), ("c", 6.0))]
    info = M.series_info(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()[0]
    assert (info.label, info.best_episodes, info.best_score, info.avg_score) == \
        ("No#1#2001", "a|b", 9.0, 8.0)


def test_good_movie_thresholds_and_zero_stars(spark):
    from tessera.sources.tsv import RATINGS_SCHEMA
    ratings = spark.createDataFrame([
        ("d", 10001, 7.8, "G", None, None, "THEATRICAL_MOVIE", None),
        ("d", 10000, 9.0, "H", None, None, "THEATRICAL_MOVIE", None),
        ("d", 20000, 7.7, "I", None, None, "THEATRICAL_MOVIE", None)], RATINGS_SCHEMA)
    assert [r.title for r in M.good_movies(ratings).collect()] == ["G"]
    roles = roles_df(spark, [credit("A", "G"), credit("A", "G"), credit("T", "G", type_="TV_SERIES")])
    counts = {r.star: r.good_movies for r in M.good_movie_counts(roles, ratings).collect()}
    assert counts == {"A": 1, "T": 0}


def test_credit_rules(spark):
    cases = {
        "Alpha (1999)  [Ann]  <2>": ("Alpha", 1999, None, "THEATRICAL_MOVIE", None, 2, "Ann"),
        "Beta (2005/II) (TV)": ("Beta", 2005, "II", "TV_MOVIE", None, None, None),
        '"Gamma" (2001) {Pilot (#1.1)}  [Bo]': ("Gamma", 2001, None, "TV_SERIES", "Pilot (#1.1)", None, "Bo"),
        '"Eta" (2003) (mini)': ("Eta", 2003, None, "TV_MINI_SERIES", None, None, None),
        "Delta (????/I) (V)": ("Delta", None, "I", "VIDEO_MOVIE", None, None, None),
        "Zeta (1984) (1990) (VG)": ("Zeta (1984)", 1990, None, "VIDEO_GAME", None, None, None),
        "Q (2000)  <x3>": ("Q", 2000, None, "THEATRICAL_MOVIE", None, None, None),
    }
    df = spark.createDataFrame([("f", i, c) for i, c in enumerate([*cases, "No year"])],
                               "file string, line_no long, credit string")
    ok, bad = I.normalize_credits(df)
    got = {r.line_no: tuple(r)[2:] for r in ok.collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert [r.credit for r in bad.collect()] == ["No year"]


def test_cast_list_blocks(spark):
    body = ["Doe, Ann\tAlpha (1999)  [Ann]", "\t\t\tBeta (2005/II) (TV)", "",
            "\t\t\tOrphan (2000)", "Roe, Bo\tNo year here", "\t\t\tGamma (2001)",
            "footer line without tab", "\t\t\tDelta (2002)"]
    lines = lines_df(spark, ["header"] * 3 + body, "actresses-1.list")
    ok, bad = I.ingest_cast_list(lines, skip=3)
    got = sorted((r.line_no, r.star, r.title, r.gender) for r in ok.collect())
    assert got == [(4, "Doe, Ann", "Alpha", "FEMALE"), (5, "Doe, Ann", "Beta", "FEMALE"),
                   (9, "Roe, Bo", "Gamma", "FEMALE"), (11, "Roe, Bo", "Delta", "FEMALE")]
    reasons = sorted((r.line_no, r.reason) for r in bad.collect())
    assert reasons == [(7, "no star"), (8, "no year token"), (10, "no tab")]


def test_rating_list_lines(spark):
    good = "      0000001222     1234   7.8  Movie (1999)"
    lines = lines_df(spark, ["h", good, "", "short", good.replace("1234", " n/a")])
    ok, bad = I.ingest_rating_list(lines, skip=1)
    rows = ok.collect()
    assert [(r.dist, r.votes, r.score, r.title, r.year) for r in rows] == \
        [("0000001222", 1234, 7.8, "Movie", 1999)]
    assert sorted(r.reason for r in bad.collect()) == ["bad votes", "short line", "short line"]


def test_filmography_identity_and_order(spark):
    rows = [("S", "B", 2000, None, "THEATRICAL_MOVIE", "e1", None, None, "MALE", "f", 2),
            ("S", "B", 2000, "II", "THEATRICAL_MOVIE", "e2", None, None, "MALE", "f", 1),
            ("S", "A", None, None, "VIDEO_GAME", None, 3, "r", "MALE", "f", 5)]
    df = spark.createDataFrame(rows, "star string, title string, year int, num string, type string, "
                               "episode string, billing int, role string, gender string, "
                               "file string, line_no long")
    credits = I.filmographies(df).collect()[0].credits
    assert [(c.title, c.episode) for c in credits] == [("A", None), ("B", "e2")]


def test_counts_parse_and_merge(spark):
    # made-up count lines for the test, with odd keys and bad counts
    lines = lines_df(spark, ["Ann  Lee##Bo\t3", "null\t2", "\t5", "x\t12x", "x", "x\t-4\textra",
                             "y\t99999999999999999999"])
    parsed = [(r.key, r["count"]) for r in parse_counts(lines).collect()]
    assert parsed == [("Ann  Lee##Bo", 3), ("null", 2), ("", 5), ("x", None), ("x", None),
                      ("x", -4), ("y", None)]
    merged = {r.key: r["count"] for r in merge_counts(parse_counts(lines)).collect()}
    assert merged == {"Ann  Lee##Bo": 3, "null": 2, "": 5, "x": -4}


def test_uneven_and_geo_rows(spark):
    lines = lines_df(spark, ["a\tb\tc", "a\tb\t", "x\ty\tz"])
    widths = sorted((r.line_no, r.width) for r in K.uneven_rows(lines).collect())
    assert widths == [(2, 2)]
    geo_fields = ["x"] * 34

    def geo_line(nulls):
        f = list(geo_fields)
        for i in list(K.GEO_FIELDS)[:nulls]:
            f[i] = "NULL"
        return "\t".join(f)
    geo, _ = K.clean_geo(lines_df(spark, [geo_line(4), geo_line(5), geo_line(6)]))
    assert sorted(r.line_no for r in geo.collect()) == [1, 3]


def test_keyword_filter_and_event_times(spark):
    df = spark.createDataFrame([("SISMO y temblor",), ("Quaker",), ("calm",)], "text string")
    assert [r.text for r in K.keyword_filter(df, "text", ["terremoto", "temblor", "sismo", "quake"])
            .collect()] == ["SISMO y temblor", "Quaker"]
    times = spark.createDataFrame([("2017-09-30 05:17:00",), ("2017-09-31 05:17:00",),
                                   ("2017-09-30 05:17:00.0",)], "t string")
    got = [r[0] for r in times.select(K.parse_event_time("t")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None


def test_abstract_extraction(spark):
    # made-up N-Triples lines for the test
    lines = lines_df(spark, ['<s> <p> "di \\"hola\\""@es .', '<s> <p> "hi"@en .',
                             '<s> <p> "x"@es-419 .', '"@es . <s> "x"@es .'])
    got = [r.text for r in I.extract_abstracts(lines).collect()]
    assert got == ['di "hola"']


def test_operator_forms(spark):
    df = lines_df(spark, ["b a", "a", "c"])
    assert {r.word: r["count"] for r in X.word_count(df).collect()} == {"a": 2, "b": 1, "c": 1}
    assert {r.ngram: r["count"] for r in X.ngram_count(df, n=2).collect()} == \
        {"b a": 1, "a a": 1, "a c": 1}
    assert {r.ngram for r in X.ngram_count(df, n=2, scope="row").collect()} == {"b a"}
    assert tuple(X.corpus_stats(df).collect()[0]) == (4, 3)
    assert [r.line for r in X.sort_lines(df, reverse=True).orderBy("rank").collect()] == \
        ["c", "b a", "a"]
    assert [r.line for r in X.head(df, 2).collect()] == ["b a", "a"]
    assert X.head(df, 0).count() == 0
    with pytest.raises(ValueError):
        X.head(df, -1)
    assert [r.ngram for r in X.extract_ngrams(df, n=1, limit=2).orderBy("pos").collect()] == \
        ["b", "a"]
