"""Per-poster burst grades with a short window, against a plain sequential
computation over the collected keyword records."""

from __future__ import annotations

import os
from collections import defaultdict

from tessera.functions.text import EARTHQUAKE_KEYWORDS
from tessera.plans import tweets
from tessera.session import table

from .conftest import data_root


def sequential_grades(rows, size):
    seqs = defaultdict(list)
    for r in rows:
        fields = r["value"].split("\t")
        user = fields[3] if len(fields) > 3 else None
        sec = int(r["timestamp"].timestamp() * 1000) // 1000
        seqs[(r["partition"], user)].append((r["offset"], sec))
    out = set()
    for (part, user), recs in seqs.items():
        recs.sort()
        for i in range(size - 1, len(recs)):
            span = recs[i][1] - recs[i - size + 1][1]
            level = "major" if span <= 25 else "minor" if span <= 50 else "none"
            out.add((part, user, recs[i][0], span, level))
    return out


def test_short_window_equals_sequential(spark):
    for d in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root(), d)
        got = tweets.keyword_burst_by_user(spark, data_dir, size=5).collect()
        rows = [r for r in table(spark, data_dir, "tweet_stream").collect()
                if any(k in r["value"].lower() for k in EARTHQUAKE_KEYWORDS)]
        want = sequential_grades(rows, 5)
        assert len(got) == len(want) and want
        assert {tuple(r) for r in got} == want
