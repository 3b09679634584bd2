"""Order-dependent operators on skewed input with tiny blocks and buckets:
one file holds most lines, one line repeats in long runs, one topic partition
holds most records.  Results must equal a plain sequential computation."""

from __future__ import annotations

import datetime as dt
import random

from tessera.functions.text import letter_words
from tessera.operators import ingest as I
from tessera.operators import text as X
from tessera.operators.bursts import burst_levels

WORDS = ["alfa", "beta", "gama", "delta", "eco"]


def skewed_lines(seed=7):
    rnd = random.Random(seed)
    rows = []
    for file, n in (("a.txt", 3), ("hot.txt", 400), ("z.txt", 5)):
        i = 0
        while i < n:
            if rnd.random() < 0.1:
                run = rnd.randint(5, 40)
                for _ in range(min(run, n - i)):
                    i += 1
                    rows.append((file, i, ""))
                continue
            i += 1
            rows.append((file, i, " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(0, 4)))))
    return rows


def test_corpus_ngrams_across_many_blocks(spark):
    rows = skewed_lines()
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    stream = [w for _, _, line in sorted(rows) for w in line.split()]
    want = [" ".join(stream[i:i + 3]) for i in range(len(stream) - 2)]
    got = X.stream_ngrams(df, 3, block=8, bucket=4).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(len(want)))
    assert [r.ngram for r in got] == want


def test_runs_across_many_blocks(spark):
    rows = skewed_lines(11)
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    want = []
    for file, no, line in sorted(rows):
        if want and want[-1][0] == file and want[-1][2] == line:
            want[-1][3] += 1
        else:
            want.append([file, no, line, 1])
    got = sorted([r.file, r.first_line_no, r.line, r["count"]]
                 for r in X.run_lengths(df, block=8).collect())
    assert got == sorted(want)


def test_cast_blocks_across_many_blocks(spark):
    rnd = random.Random(3)
    lines, stars = [], {}
    for b in range(60):
        star = f"Star, N{b}"
        lines.append(f"{star}\tMovie{b} (1999)")
        stars[len(lines)] = star
        for j in range(rnd.randint(0, 12)):
            lines.append(f"\t\t\tFilm{b}x{j} (2001)")
            stars[len(lines)] = star
        lines.append("")
    rows = [("actors-1.list", i + 1, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    ok, bad = I.ingest_cast_list(df, skip=0, block=4)
    assert bad.count() == 0
    assert {r.line_no: r.star for r in ok.collect()} == stars


def test_bursts_on_a_hot_partition(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0.0
    for off in range(900):
        part = 0 if rnd.random() < 0.9 else 1
        t += rnd.choice([0.2, 0.5, 1.0, 3.0])
        rows.append((part, off * 3, base + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): (r.span_s, r.level)
           for r in burst_levels(df, size=10, major_s=5, minor_s=9, block=16, bucket=12).collect()}
    want = {}
    for part in (0, 1):
        seq = [(o, int(ts.timestamp() * 1000) // 1000) for p, o, ts in rows if p == part]
        for i in range(9, len(seq)):
            span = seq[i][1] - seq[i - 9][1]
            want[(part, seq[i][0])] = (span, "major" if span <= 5 else
                                       "minor" if span <= 9 else "none")
    assert got == want


def test_letter_words_keep_whole_long_lines(spark):
    line = " ".join(WORDS[i % 5] for i in range(5000))
    df = spark.createDataFrame([(line,)], "line string")
    assert len(df.select(letter_words("line")).first()[0]) == 5000
