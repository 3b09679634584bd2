"""Every job with an expected-result statement returns exactly its rows at sf0.01."""

from __future__ import annotations

import os

import pytest

from tessera.plans import corpus, films, tweets

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (corpus.word_tokens, corpus.WORDS_SQL),
    (corpus.corpus_word_stats, corpus.CORPUS_WORD_STATS_SQL),
    (corpus.word_count_report, corpus.WORD_COUNT_REPORT_SQL),
    (corpus.rarest_words, corpus.RAREST_WORDS_SQL),
    (corpus.word_count_sorted, corpus.WORD_COUNT_SORTED_SQL),
    (corpus.row_ngrams, corpus.ROW_NGRAMS_SQL),
    (corpus.ngram_count_row_scope, corpus.NGRAM_COUNT_ROW_SCOPE_SQL),
    (corpus.ngram_count_corpus_scope, corpus.NGRAM_COUNT_CORPUS_SCOPE_SQL),
    (corpus.corpus_ngram_stats, corpus.CORPUS_NGRAM_STATS_SQL),
    (corpus.ngram_extraction, corpus.NGRAM_EXTRACTION_SQL),
    (corpus.ngram_count_report, corpus.NGRAM_COUNT_REPORT_SQL),
    (corpus.head_lines, corpus.HEAD_LINES_SQL),
    (corpus.sorted_lines, corpus.SORTED_LINES_SQL),
    (corpus.line_run_counts, corpus.LINE_RUN_COUNTS_SQL),
    (corpus.space_word_count, corpus.SPACE_WORD_COUNT_SQL),
    (corpus.count_lines_parse, corpus.COUNT_LINES_PARSE_SQL),
    (corpus.count_table_merge, corpus.COUNT_TABLE_MERGE_SQL),
    (corpus.abstract_extraction, corpus.ABSTRACTS_SQL),
    (corpus.abstract_word_count, corpus.ABSTRACT_WORD_COUNT_SQL),
    (films.theatrical_roles, films.THEATRICAL_ROLES_SQL),
    (films.rated_episodes, films.RATED_EPISODES_SQL),
    (films.good_movies, films.GOOD_MOVIES_SQL),
    (films.costar_pairs, films.COSTAR_PAIRS_SQL),
    (films.cast_pairs, films.CAST_PAIRS_SQL),
    (films.costar_count, films.COSTAR_COUNT_SQL),
    (films.top_costar_pairs, films.TOP_COSTAR_PAIRS_SQL),
    (films.costar_count_sorted, films.COSTAR_COUNT_SORTED_SQL),
    (films.coactor_count_sorted, films.COACTOR_COUNT_SORTED_SQL),
    (films.series_average_job, films.SERIES_AVG_SQL),
    (films.series_avg_rating_title_year, films.SERIES_AVG_TITLE_YEAR_SQL),
    (films.best_episodes, films.BEST_EPISODES_SQL),
    (films.series_info_job, films.SERIES_INFO_SQL),
    (films.star_good_movies, films.STAR_GOOD_MOVIES_SQL),
    (films.costar_good_movies, films.COSTAR_GOOD_MOVIES_SQL),
    (films.top_stars_by_gender, films.TOP_STARS_BY_GENDER_SQL),
    (films.film_tsv_roundtrip, films.FILM_TSV_ROUNDTRIP_SQL),
    (films.ratings_tsv_roundtrip, films.RATINGS_TSV_ROUNDTRIP_SQL),
    (films.cast_list_ingestion, films.CAST_LIST_INGESTION_SQL),
    (films.credit_normalization, films.CREDIT_NORMALIZATION_SQL),
    (films.rating_list_ingestion, films.RATING_LIST_INGESTION_SQL),
    (films.cast_list_costar_count, films.CAST_LIST_COSTAR_COUNT_SQL),
    (films.rating_list_series_info, films.RATING_LIST_SERIES_INFO_SQL),
    (films.cast_list_top_stars, films.CAST_LIST_TOP_STARS_SQL),
    (films.filmography_build, films.FILMOGRAPHY_BUILD_SQL),
    (films.series_season_trend, films.SERIES_SEASON_TREND_SQL),
    (films.star_rating_summary, films.STAR_RATING_SUMMARY_SQL),
    (films.rated_top_stars, films.RATED_TOP_STARS_SQL),
    (tweets.keyword_tweet_word_count, tweets.KEYWORD_TWEET_WORD_COUNT_SQL),
    (tweets.tweet_record_publish, tweets.TWEET_RECORD_PUBLISH_SQL),
    (tweets.uneven_rows_rejected, tweets.UNEVEN_ROWS_REJECTED_SQL),
    (tweets.clean_tweets_job, tweets.CLEAN_TWEETS_SQL),
    (tweets.clean_users_job, tweets.CLEAN_USERS_SQL),
    (tweets.clean_geo_job, tweets.CLEAN_GEO_SQL),
    (tweets.keyword_filter_tweets, tweets.KEYWORD_FILTER_TWEETS_SQL),
    (tweets.burst_levels_batch, tweets.BURST_LEVELS_BATCH_SQL),
    (tweets.keyword_burst_levels, tweets.KEYWORD_BURST_LEVELS_SQL),
    (tweets.keyword_burst_by_user, tweets.KEYWORD_BURST_BY_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, job, sql):
    """The same on a small copy full of nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), duck(odd), sql)
