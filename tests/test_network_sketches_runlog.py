"""Graph jobs and sketches against brute-force computations; run-log statistics on small cases."""

from __future__ import annotations

import datetime as dt
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightstats.functions import is_completed
from flightstats.operators import network, runlog, sketches
from flightstats.sources.files import read_table


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nxt = (1 - d) / n + d * (r @ p) + d * r[out == 0].sum() / n
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_on_small_graph(spark):
    # Made-up graph with a dangling node (4) and a self-loop.
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 3, 1), (3, 4, 1), (2, 2, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, w bigint")
    got = {r["airport_id"]: r["pagerank"] for r in network.pagerank(df).collect()}
    want = _brute_pagerank(edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_airport_rank_matches_brute_force(spark, small_tables):
    flights = read_table(spark, small_tables, "flights")
    got = {r["airport_id"]: r["pagerank"] for r in network.airport_rank(flights).collect()}
    rows = (
        flights.filter(is_completed() & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("DEST_AIRPORT_ID").isNotNull())
        .groupBy("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID")
        .count()
        .collect()
    )
    want = _brute_pagerank([(r[0], r[1], r[2]) for r in rows])
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def _flights_with_routes(spark, routes):
    rows = [(a, b, c) for a, b, c in routes]
    return spark.createDataFrame(rows, "ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, CANCELLED double")


def test_components_and_hops_on_small_graph(spark):
    # Made-up routes: a chain 1-2-3-4-5-6 (long enough to need label jumps), a pair 10-11, a NULL end.
    routes = [(1, 2, 0.0), (3, 2, 0.0), (3, 4, 0.0), (5, 4, 1.0), (5, 6, 0.0), (10, 11, 0.0), (1, None, 0.0),
              (1, 3, 0.0), (1, 3, 0.0)]
    df = _flights_with_routes(spark, routes)
    comp = {r["airport_id"]: (r["component_id"], r["component_size"]) for r in network.route_components(df).collect()}
    assert comp == {1: (1, 6), 2: (1, 6), 3: (1, 6), 4: (1, 6), 5: (1, 6), 6: (1, 6), 10: (10, 2), 11: (10, 2)}
    hops = {r["airport_id"]: r["hops"] for r in network.hops_from_hub(df).collect()}
    # Busiest origin is 1; 5 -> 4 is cancelled, so 5 and 6 are unreachable from it.
    graph = {}
    for a, b, c in routes:
        if a is not None and b is not None and c == 0.0:
            graph.setdefault(a, set()).add(b)
    dist, todo = {1: 0}, deque([1])
    while todo:
        u = todo.popleft()
        for v in graph.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    assert hops == dist


def test_approx_quantiles_within_rank_error(spark, small_tables):
    flights = read_table(spark, small_tables, "flights")
    got = {r["carrier"]: r for r in sketches.approx_delay_quantiles(flights).collect()}
    values = {}
    for r in flights.filter(is_completed() & F.col("ARR_DELAY").isNotNull()).select(
        "OP_UNIQUE_CARRIER", "ARR_DELAY"
    ).collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[carrier]["flights"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[carrier][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (carrier, name, v)
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks), (carrier, name)


def test_approx_distinct_routes_within_five_percent(spark, small_tables):
    flights = read_table(spark, small_tables, "flights")
    got = {r["carrier"]: r["routes"] for r in sketches.approx_distinct_routes(flights).collect()}
    exact = {
        r[0]: r[1]
        for r in flights.filter(
            F.col("OP_UNIQUE_CARRIER").isNotNull()
            & F.col("ORIGIN_AIRPORT_ID").isNotNull()
            & F.col("DEST_AIRPORT_ID").isNotNull()
        )
        .groupBy("OP_UNIQUE_CARRIER")
        .agg(F.countDistinct("ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _log(spark, rows):
    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    data = [
        (run_id, "local", query, attempt, stage, seconds, t0 + dt.timedelta(minutes=i))
        for i, (run_id, query, attempt, stage, seconds) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "run_id bigint, config string, query string, attempt int, stage string, seconds double, logged_at timestamp",
    )


def test_stage_summary_small_cases(spark):
    # Made-up timings: job 1 has a warm-up of 100 s then 2, 4, 6; job 2 has 100 then 5; job 3 only a warm-up.
    rows = [(1, "Q1", a, "loading", s) for a, s in [(0, 100.0), (1, 2.0), (2, 4.0), (3, 6.0)]]
    rows += [(2, "Q1", a, "loading", s) for a, s in [(1, 100.0), (2, 5.0)]]
    rows += [(3, "Q2", 0, "loading", 9.0)]
    log = _log(spark, rows)
    log = log.unionByName(log.filter("run_id = 1 AND attempt = 1"))  # a row logged twice
    summary = {(r["run_id"], r["stage"]): r for r in runlog.stage_summary(log).collect()}
    one = summary[(1, "loading")]
    assert (one["runs"], one["mean_s"], one["std_s"], one["min_s"], one["max_s"]) == (3, 4.0, 2.0, 2.0, 6.0)
    assert summary[(2, "loading")]["std_s"] == 0.0
    assert summary[(1, "end_to_end")]["mean_s"] == 4.0
    assert not any(k[0] == 3 for k in summary)


def test_run_table_and_overhead(spark):
    rows = []
    for run_id, cfg_seconds in ((1, 1.0), (2, 3.0)):
        for attempt in range(3):
            for stage in ("loading", "preprocessing", "computation", "output"):
                rows.append((run_id, "Q1", attempt, stage, cfg_seconds))
    log = _log(spark, rows).withColumn("config", F.when(F.col("run_id") == 1, "local").otherwise("cluster"))
    table = runlog.run_table(log).orderBy("run_id", "iteration").collect()
    assert [(r["run_id"], r["iteration"], r["end_to_end"]) for r in table] == [(1, 1, 4.0), (1, 2, 4.0), (2, 1, 12.0), (2, 2, 12.0)]
    over = runlog.config_overhead(log).collect()[0]
    assert (over["attempts"], over["local_mean_s"], over["cluster_mean_s"], over["overhead"]) == (4, 4.0, 12.0, 3.0)
    shares = {r["stage"]: r["share_pct"] for r in runlog.stage_share(log).filter("config = 'local'").collect()}
    assert shares == {"loading": 25.0, "preprocessing": 25.0, "computation": 25.0, "output": 25.0}
