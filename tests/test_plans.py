"""Plan checks: batch jobs stay in the JVM, never form a Cartesian product,
and push column pruning down to the Parquet scan."""

from __future__ import annotations

import os

import pytest

from tessera.plans import corpus, films, tweets

from .conftest import data_root

JVM_ONLY = [
    corpus.word_count_report, corpus.ngram_count_corpus_scope, corpus.ngram_count_row_scope,
    corpus.line_run_counts, corpus.sorted_lines, corpus.count_table_merge,
    corpus.top_abstract_ngrams, corpus.approx_top_ngrams, films.costar_count, films.cast_pairs, films.series_info_job,
    films.top_stars_by_gender, films.costar_good_movies, films.cast_list_ingestion,
    films.filmography_build, tweets.clean_tweets_job, tweets.uneven_rows_rejected,
    tweets.burst_levels_batch, tweets.keyword_burst_by_user, films.series_season_trend,
    films.star_rating_summary, films.rated_top_stars,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_cartesian_product(spark, job):
    plan = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    df = films.theatrical_roles(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<star:string,title:string,year:int,num:string,type:string>" in plan
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,THEATRICAL_MOVIE)]" in plan


def test_casts_are_shuffled_once_for_both_stars_of_a_pair(spark, sf01):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = films.costar_count(spark, sf01)
        pairs.collect()
        plan = plan_text(pairs).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_title = [line for line in plan.splitlines() if "Exchange hashpartitioning(coalesce(" in line]
    assert ["ReusedExchange" in line for line in by_title] == [False, True]


# nodes that keep a table's row count and pass it on unchanged in kind
_PASS_THROUGH = {"SortExec", "ProjectExec", "FilterExec", "ShuffleExchangeExec",
                 "ShuffleQueryStageExec", "AQEShuffleReadExec", "InputAdapter",
                 "WholeStageCodegenExec", "ReusedExchangeExec", "ColumnarToRowExec",
                 "WindowExec", "CoalesceExec"}
# nodes whose output is small by construction: one row per group, or k rows
_SMALL_SOURCES = {"HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec",
                  "TakeOrderedAndProjectExec", "GlobalLimitExec", "LocalLimitExec",
                  "CollectLimitExec"}


def _children(node):
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if name.endswith("QueryStageExec"):
        return [node.plan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _feeds_from_small_table(node) -> bool:
    for child in _children(node):
        name = child.getClass().getSimpleName()
        if name in _SMALL_SOURCES:
            continue
        if name not in _PASS_THROUGH or not _feeds_from_small_table(child):
            return False
    return True


def _unpartitioned_windows(node):
    out = []
    if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty():
        out.append(node)
    for child in _children(node):
        out.extend(_unpartitioned_windows(child))
    return out


ORDERED = JVM_ONLY + [films.costar_count_sorted, films.coactor_count_sorted,
                      corpus.word_count_report, corpus.rarest_words, corpus.head_lines,
                      films.top_costar_pairs]


@pytest.mark.parametrize("job", ORDERED, ids=[j.__name__ for j in ORDERED])
def test_unpartitioned_windows_only_over_small_tables(spark, job):
    """A window without partition keys runs in one task, so it may only read
    a table that is small by construction (one row per group, block or
    file, or a top k), never row-level data."""
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    for window in _unpartitioned_windows(plan):
        assert _feeds_from_small_table(window), window.toString()


def test_window_check_finds_row_level_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.session import table
    sf = os.path.join(data_root(), "sf0.001")
    bad = table(spark, sf, "corpus_lines").withColumn(
        "r", F.row_number().over(Window.orderBy("line")))
    bad.write.format("noop").mode("overwrite").save()
    found = _unpartitioned_windows(bad._jdf.queryExecution().executedPlan())
    assert found and not any(_feeds_from_small_table(w) for w in found)
    good = corpus.sorted_lines(spark, sf)
    good.write.format("noop").mode("overwrite").save()
    assert _unpartitioned_windows(good._jdf.queryExecution().executedPlan())
