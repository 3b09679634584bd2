"""Laws of the list ingestion jobs on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import ingest as I
from tessera.plans import films
from tessera.session import table

from .oracle import rows_of_spark


def test_cast_list_accepted_plus_rejected_is_every_body_line(spark, sf01):
    lines = table(spark, sf01, "cast_list_lines")
    ok, bad = I.ingest_cast_list(lines)
    body = lines.filter((F.col("line_no") > I.CAST_LIST_HEADER) & (F.col("line") != ""))
    assert ok.count() + bad.count() == body.count()
    keys = ok.select("file", "line_no").unionByName(bad.select("file", "line_no"))
    assert keys.distinct().count() == body.count()
    assert rows_of_spark(films.cast_list_ingestion(spark, sf01)) == rows_of_spark(ok)


def test_rating_list_accepted_plus_rejected_is_every_body_line(spark, sf01):
    lines = table(spark, sf01, "rating_list_lines")
    ok, bad = I.ingest_rating_list(lines)
    body = lines.filter(F.col("line_no") > I.RATING_LIST_HEADER)
    assert ok.count() + bad.count() == body.count()
    assert rows_of_spark(films.rating_list_ingestion(spark, sf01)) == rows_of_spark(ok)


def test_every_accepted_credit_was_normalized(spark, sf01):
    ok, _ = I.ingest_cast_list(table(spark, sf01, "cast_list_lines"))
    norm = films.credit_normalization(spark, sf01)
    cols = ["file", "line_no", *I.CREDIT_FIELDS]
    assert ok.select(*cols).exceptAll(norm.select(*cols)).count() == 0
