"""Files that jobs write, read back in name order as a shell user would."""

from __future__ import annotations

import glob
import gzip
import os
import uuid

import pytest

from tessera.plans import corpus, films
from tessera.session import table


def lines_of(folder: str) -> list[str]:
    found = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        opened = gzip.open if path.endswith(".gz") else open
        with opened(path, "rb") as f:
            found += f.read().decode().split("\n")[:-1]
    return found


@pytest.fixture
def out(spark, scratch):
    """A new folder, while Spark keeps even small partitions apart."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield os.path.join(scratch, uuid.uuid4().hex)
    spark.conf.set(key, before)


@pytest.mark.parametrize("reverse", [False, True])
def test_sorted_lines(spark, sf01, out, reverse):
    corpus.sorted_lines(spark, sf01, reverse=reverse, out_dir=out, gzip=True)
    lines = [r.line for r in table(spark, sf01, "corpus_lines").select("line").collect()]
    assert len(glob.glob(f"{out}/part-*")) > 1
    assert lines_of(out) == sorted(lines, key=str.encode, reverse=reverse)


def test_sorted_word_counts(spark, sf01, out):
    ranked = corpus.word_count_sorted(spark, sf01, out_dir=out).orderBy("rank").collect()
    assert lines_of(f"{out}/sorted") == [f"{r.word}\t{r['count']}" for r in ranked]


def test_sorted_pair_counts(spark, sf01, out):
    ranked = films.costar_count_sorted(spark, sf01, out_dir=out).orderBy("rank").collect()
    assert lines_of(f"{out}/sorted") == [f"{r['count']}\t{r.star_a}##{r.star_b}" for r in ranked]


def test_line_runs(spark, sf01, out):
    corpus.line_run_counts(spark, sf01, out_dir=out)
    want, last = [], None
    for r in table(spark, sf01, "corpus_lines").orderBy("file", "line_no").collect():
        if (r.file, r.line) == last:
            want[-1][0] += 1
        else:
            want.append([1, r.line])
        last = (r.file, r.line)
    assert lines_of(out) == [f"{n:010d}\t{line}" for n, line in want]
