"""Approximate jobs stay within their stated error bounds against exact DuckDB counts."""

from __future__ import annotations

import pytest

from basketcast.jobs import reports
from basketcast.jobs.common import VALID_EVENTS_CTE
from helpers import data_folder, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_item(spark, folder):
    path = data_folder(folder)
    got = {(r.time_day, r.item_id): r.users for r in reports.approx_distinct_users_per_item(spark, path).collect()}
    exact = duck(path).sql(
        f"WITH {VALID_EVENTS_CTE} SELECT time_day, item_id, count(DISTINCT user_id) AS n FROM cat GROUP BY 1, 2"
    ).fetchall()
    want = {(d, i): n for d, i, n in exact}
    assert set(got) == set(want)
    close = sum(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    assert close >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) <= max(0.15 * want[k], 2) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_pairs_per_day(spark, folder):
    path = data_folder(folder)
    got = {r.time_day: r.pairs for r in reports.approx_distinct_pairs_per_day(spark, path).collect()}
    exact = duck(path).sql(
        f"WITH {VALID_EVENTS_CTE} SELECT time_day, count(DISTINCT (user_id, item_id)) FROM valid GROUP BY 1"
    ).fetchall()
    want = dict(exact)
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.02 * want[d] for d in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_activity_quantiles(spark, folder):
    path = data_folder(folder)
    got = {r.time_day: (r.p50, r.p90, r.p99) for r in reports.approx_pair_activity_quantiles(spark, path).collect()}
    exact = duck(path).sql(
        f"WITH {VALID_EVENTS_CTE} SELECT time_day, list(n ORDER BY n) FROM "
        "(SELECT time_day, user_id, item_id, count(*) AS n FROM valid GROUP BY ALL) GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for day, values in exact:
        m = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[day]):
            lo, hi = (q - 0.01) * m, (q + 0.01) * m + 1
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(lo <= p <= hi for p in positions), (day, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_items(spark, folder):
    path = data_folder(folder)
    got = {r.item_id: r.events for r in reports.heavy_hitter_items(spark, path).collect()}
    con = duck(path)
    total = con.sql(f"WITH {VALID_EVENTS_CTE} SELECT count(*) FROM valid").fetchall()[0][0]
    counts = dict(con.sql(f"WITH {VALID_EVENTS_CTE} SELECT item_id, count(*) FROM valid GROUP BY 1").fetchall())
    assert len(got) <= 50
    assert all(abs(got[i] - counts[i]) <= 0.001 * total for i in got)
    fiftieth = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
    must = {i for i, n in counts.items() if n > fiftieth + 0.002 * total}
    assert must <= set(got)
