"""Info change history against a brute-force walk over made-up fetches."""

import datetime as dt
import random

import pytest

from seriesworks.operators.history import info_change_history
from seriesworks.schemas import SERIES_INFO


def brute_force(rows):
    out = []
    by_series = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by_series.setdefault(r[0], []).append(r)
    for sid, fetches in by_series.items():
        changes = []
        prev = None
        for i, (s, at, f, u, a) in enumerate(fetches):
            if i == 0 or (f, u, a) != prev:
                changes.append([s, at, None, f, u, a])
            prev = (f, u, a)
        for i in range(len(changes) - 1):
            changes[i][2] = changes[i + 1][1]
        out += [tuple(c) for c in changes]
    return sorted(out)


@pytest.mark.parametrize("bucket", ["day", "hour"])
def test_matches_brute_force(spark, bucket):
    rng = random.Random(5)
    states = [("M", "Percent", "SA"), ("M", "Percent", None), ("Monthly", "Percent", "SA"), (None, None, None)]
    rows = []
    for sid in ("AAA", "BBB", "CCC"):
        at = dt.datetime(2026, 1, 1, 8)
        for _ in range(40):
            at += dt.timedelta(minutes=rng.choice([5, 50, 600, 2000]))
            rows.append((sid, at) + rng.choice(states[:2] if sid == "AAA" else states))
    rows += rows[:5]  # landed twice
    df = spark.createDataFrame([(s, at, "made-up title", f, u, a, "2026-01-01 00:00:00-05", None)
                                for s, at, f, u, a in rows], SERIES_INFO)
    got = sorted((r.series_id, r.valid_from, r.valid_to, r.frequency_short, r.units, r.seasonal_adjustment_short)
                 for r in info_change_history(df, bucket).collect())
    assert got == brute_force(rows)
