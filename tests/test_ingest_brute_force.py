"""Ingest and quarantine against a pure-Python walk over randomly generated dirty landings."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from seriesworks.operators.ingest import ingest_observations, quarantine
from seriesworks.schemas import INDICATOR_CATALOG, RAW_OBSERVATIONS

START = dt.date(2000, 1, 1)
SPACE = " \t\n\r\f\v"


def parse_date(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def parse_value(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 11 else None


def reason(row, tracked):
    sid, d, v, _, _ = row
    if sid not in tracked:
        return "untracked_series"
    date = parse_date(d)
    if date is None:
        return "bad_date"
    if date < START:
        return "before_start"
    if v is None or v.strip(SPACE) in ("", "."):
        return "missing_value"
    if parse_value(v) is None:
        return "bad_value"
    return None


def landed_rows(seed):
    # Made-up landed rows with deliberately broken dates and values.
    rng = random.Random(seed)
    dates = ["1999-12-01", "2001-02-28", "2001-02-29", "2004-02-29", " 2010-05-01 ", "2010-5-01", "31/12/2011",
             "", None, "2020-01-01", "2020-01-01\t", "2021-13-01"]
    values = ["1", "-2.5", " 3.14159 ", "0.00005", "-0.00005", "1e3", ".5", "5.", "NaN", "inf", "-", "#N/A", ".",
              "", None, "99999999999.99994", "99999999999.99995", "+7", "12345678901234"]
    rows, seq = [], 0
    fetches = [dt.datetime(2026, 1, 1) + dt.timedelta(days=k) for k in range(4)]
    for _ in range(400):
        seq += rng.randint(1, 3)
        row = (rng.choice(["AAA", "BBB", "ZZZ"]), rng.choice(dates), rng.choice(values), rng.choice(fetches), seq)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def test_ingest_and_quarantine_match_brute_force(spark):
    rows = landed_rows(17)
    tracked = {"AAA", "BBB"}
    raw = spark.createDataFrame(rows, RAW_OBSERVATIONS).repartition(3)
    catalog = spark.createDataFrame([("AAA", "a", None), ("BBB", "b", None)], INDICATOR_CATALOG)
    best = {}
    for row in rows:
        if reason(row, tracked) is None:
            key = (row[0], parse_date(row[1]))
            if key not in best or row[4] > best[key][0]:
                best[key] = (row[4], parse_value(row[2]))
    got = {(r.series_id, r.observation_date): r.value for r in ingest_observations(raw, catalog).collect()}
    assert got == {k: v for k, (_, v) in best.items()}
    order = lambda t: tuple("" if x is None else str(x) for x in t)
    want_q = sorted(((r[0], r[1], r[2], r[4], reason(r, tracked)) for r in rows if reason(r, tracked)), key=order)
    got_q = sorted(((r.series_id, r.observation_date, r.value, r.seq, r.reason)
                    for r in quarantine(raw, catalog).collect()), key=order)
    assert got_q == want_q
