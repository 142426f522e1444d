"""Recession probability: the Sahm-rule flags by brute force, and held-out accuracy of the fit."""

import datetime as dt
import math
import random
from decimal import Decimal

from seriesworks import schemas
from seriesworks.plans.recession import recession_features, recession_probability


def _months(n, start=(2000, 1)):
    y, m = start
    out = []
    for i in range(n):
        k = m - 1 + i
        out.append(dt.date(y + k // 12, k % 12 + 1, 1))
    return out


def _metrics(spark, unrate, spread, cpi):
    # Made-up monthly readings of the three input series.
    rows = []
    rid = 0
    for sid, col, values in (("UNRATE", "value", unrate), ("T10Y2Y", "value", spread),
                             ("CPIAUCSL", "yoy_change", cpi)):
        for d, v in zip(_months(len(values)), values):
            rid += 1
            val = Decimal(str(round(v, 4)))
            rows.append((rid, sid, d, val if col == "value" else Decimal("100"), None,
                         val if col == "yoy_change" else None, None, None, None, None, None))
    return spark.createDataFrame(rows, schemas.CALCULATED_METRICS)


def test_sahm_flags_match_brute_force(spark):
    rng = random.Random(3)
    unrate = [4 + math.sin(i / 9) * 1.5 + rng.uniform(-0.1, 0.1) for i in range(80)]
    df = _metrics(spark, unrate, [0.5] * 80, [2.0] * 80)
    got = {r.month: (r.sahm_recession, r.recession_ahead) for r in recession_features(df).collect()}
    u = [round(v, 4) for v in unrate]
    u3 = [sum(u[max(0, i - 2):i + 1]) / len(u[max(0, i - 2):i + 1]) for i in range(len(u))]
    flags = []
    for i in range(len(u)):
        prior = u3[max(0, i - 12):i]
        flags.append(None if not prior else int(u3[i] - min(prior) >= 0.5))
    months = _months(80)
    for i, d in enumerate(months):
        flag, ahead = got[d]
        assert flag == flags[i], d
        if i + 12 <= len(u) - 1:
            assert ahead == max((f or 0) for f in flags[i + 1:i + 13]), d
        else:
            assert ahead is None


def test_fit_separates_held_out_months(spark):
    rng = random.Random(11)
    n = 240
    unrate = [5 + math.sin(i / 14) * 2 for i in range(n)]
    df = _metrics(spark, unrate, [0.0] * n, [2.0] * n)
    feats = {r.month: r.recession_ahead for r in recession_features(df).collect()}
    spread = [(-0.8 if feats.get(d) == 1 else 1.2) + rng.uniform(-0.3, 0.3) for d in _months(n)]
    df = _metrics(spark, unrate, spread, [2.0 + rng.uniform(-0.5, 0.5) for _ in range(n)])
    cut = _months(n)[150]
    scored = recession_probability(df, fit_until=cut.isoformat()).where("recession_ahead IS NOT NULL").collect()
    held_out = [r for r in scored if r.month >= cut]
    assert len(held_out) > 50
    correct = sum((r.probability >= 0.5) == (r.recession_ahead == 1) for r in held_out)
    assert correct / len(held_out) >= 0.9
    assert all(0.0 <= r.probability <= 1.0 for r in scored)


def test_too_little_history_gives_no_probability(spark):
    df = _metrics(spark, [4.0, 4.1, 4.2], [0.5, 0.4, 0.3], [2.0, 2.1, 2.2])
    rows = recession_probability(df).collect()
    assert all(r.probability is None for r in rows)
