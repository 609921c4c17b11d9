"""Approximate summaries against exact answers, graph reach against a plain search, models by held-out quality."""

from collections import defaultdict, deque

import pytest

from auditlens.operators import models, normalize
from auditlens.plans import batch, duckdb_sql
from auditlens.sources import tables
from messages import access, write_tables
from sql_compare import assert_same_rows, duckdb_rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rank_ok(values, value, q, tolerance=0.01):
    """True when some rank of ``value`` in sorted ``values`` is within tolerance*n of q*n."""
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_approx_distinct_accounts(spark, folder):
    got = {(r.interface_no, r.event_date): r.approx_accounts
           for r in batch.approx_distinct_accounts(spark, folder).collect()}
    _, exact = duckdb_rows(folder, duckdb_sql.DISTINCT_ACCOUNTS)
    want = {(i, d): n for i, d, n in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.1 * n, (key, got[key], n)


def test_arrival_lag_quantiles(spark, folder):
    _, lags = duckdb_rows(folder, duckdb_sql.ROUTED_LAGS)
    by_producer = defaultdict(list)
    for producer, lag in lags:
        by_producer[producer].append(lag)
    rows = batch.arrival_lag_quantiles(spark, folder).collect()
    assert {(r.interface_no, r.q) for r in rows} == {(p, q) for p in by_producer for q in (0.5, 0.9, 0.99, 0.999)}
    for r in rows:
        assert _rank_ok(sorted(by_producer[r.interface_no]), r.lag_ms, r.q), r


def test_rows_affected_quantiles(spark, folder):
    _, rows = duckdb_rows(folder, duckdb_sql.SELECT_ROWS_AFFECTED)
    by_user = defaultdict(list)
    for user, n in rows:
        by_user[user].append(n)
    got = batch.rows_affected_quantiles(spark, folder).collect()
    assert {r.user_id for r in got} == set(by_user)
    for r in got:
        values = sorted(by_user[r.user_id])
        assert r.queries == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r, q)


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_hitter_accounts(spark, folder, share):
    _, counts = duckdb_rows(folder, duckdb_sql.ROUTED_ACCOUNT_ROWS)
    exact = dict(counts)
    total = sum(exact.values())
    got = {r.user_id: r.est_rows for r in batch.heavy_hitter_accounts(spark, folder, share).collect()}
    for user, n in exact.items():
        if n > share * total:
            assert user in got
        if n <= (share - 0.001) * total:
            assert user not in got
    for user, est in got.items():
        assert exact[user] - 0.001 * total <= est <= exact[user]


def test_account_activity_outliers(spark, folder):
    assert_same_rows(batch.account_activity_outliers(spark, folder), folder, duckdb_sql.ACCOUNT_ACTIVITY_OUTLIERS)


def _reach(edges, start):
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    hops = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in out[node]:
            if nxt not in hops:
                hops[nxt] = hops[node] + 1
                queue.append(nxt)
    del hops[start]
    return hops


def test_grant_chain_reach(spark, folder):
    _, edges = duckdb_rows(folder, duckdb_sql.GRANT_EDGES)
    starts = sorted({s for s, _ in edges})[:3]
    for start in starts:
        got = {r.user_id: r.hops for r in batch.grant_chain_reach(spark, folder, start).collect()}
        assert got == _reach(edges, start)
    got = {r.user_id: r.hops for r in batch.grant_chain_reach(spark, folder).collect()}
    assert got


def test_grant_chain_reach_on_a_made_up_chain(spark):
    # Made-up grant graph with a cycle, a shortcut and an unreachable account.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("x", "y")],
                                  "src string, dst string")
    from auditlens.operators import graph
    got = {r.user_id: r.hops for r in graph.grant_chain_reach(edges, "a").collect()}
    assert got == {"b": 1, "c": 1, "d": 2}


def test_behavior_clusters_cover_every_account(spark, sf001):
    rows = batch.account_behavior_clusters(spark, sf001).collect()
    users = [r.user_id for r in rows]
    assert len(users) == len(set(users)) > 0
    assert all(0 <= r.cluster < models.CLUSTERS and r.distance >= 0 for r in rows)
    assert sum(r.unusual for r in rows) < len(rows) / 2


def test_abnormal_model_learns_a_flag_that_follows_the_events(spark, tmp_tables):
    # Made-up events: producers flag night-time deletes and large night exports, nothing else.
    import random
    rng = random.Random(3)
    values = []
    for i in range(3000):
        hour = rng.randrange(24)
        action = rng.choice(["select", "delete", "insert", "export"])
        night = hour < 6
        flagged = night and action in ("delete", "export")
        affect = rng.randrange(1, 50) if action != "export" else rng.randrange(1000, 100000)
        values.append(access(f"user{i % 40}", f"2026-03-{1 + i % 28:02d}T{hour:02d}:{i % 60:02d}:00",
                             action=action, affect=affect, abnormal="made_up_reason" if flagged else ""))
    folder = write_tables(spark, tmp_tables, values)
    unified = normalize.unify_log_fields(tables.log_messages(spark, folder).select("msg_offset", "value"))
    assert models.holdout_auc(unified) > 0.9
    scored = batch.abnormal_event_model(spark, folder).collect()
    assert len(scored) == sum(1 for v in values if "made_up_reason" not in v)
    assert all(0.0 <= r.score <= 1.0 for r in scored)


def test_abnormal_model_scores_unflagged_events(spark, sf001):
    unified = normalize.unify_log_fields(tables.log_messages(spark, sf001).select("msg_offset", "value"))
    # The flags in these tables do not follow any event feature, so held-out
    # ranking can only be near chance; it must not be worse than chance.
    assert models.holdout_auc(unified) > 0.45
    scored = batch.abnormal_event_model(spark, sf001).collect()
    assert scored and all(0.0 <= r.score <= 1.0 for r in scored)
