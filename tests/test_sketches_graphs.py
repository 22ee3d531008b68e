"""Estimates checked against exact answers; graph jobs against brute-force Python."""

import collections
import math
import unicodedata

import numpy as np
import pytest

from starlens.model import load_star
from starlens.operators import graphs, sketches


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_store_distinct_estimate_within_bounds(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    rentals = load_star(spark, root).rentals.filter("store_id is not null")
    exact = {r[0]: r[1] for r in rentals.selectExpr("store_id", "customer_id").distinct().filter("customer_id is not null").groupBy("store_id").count().collect()}
    rows = {r.store_id: r for r in sketches.approx_store_unique_customers(spark, root).collect()}
    sizes = {r.store_id: r["count"] for r in rentals.groupBy("store_id").count().collect()}
    assert set(rows) == set(sizes)
    for store, row in rows.items():
        truth = exact.get(store, 0)
        assert row.exact_rentals == sizes[store]
        if truth < 100:
            assert row.approx_customers == truth
        else:
            assert abs(row.approx_customers - truth) <= 0.05 * truth


def test_quantiles_within_rank_error(spark, sf001):
    star = load_star(spark, sf001)
    pairs = star.rentals.selectExpr("movie_id", "rental_fee + late_fee as amount").filter("amount is not null").join(
        star.movies.select("movie_id", "genre"), "movie_id").collect()
    groups = collections.defaultdict(list)
    for r in pairs:
        groups[r.genre].append(r.amount)
    for row in sketches.approx_amount_quantiles_by_genre(spark, sf001).collect():
        values = sorted(groups[row.genre])
        n = len(values)
        assert row.amount_count == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in ok), (row.genre, q)


def test_heavy_hitters(spark, sf001):
    rentals = load_star(spark, sf001).rentals.filter("movie_id is not null")
    counts = {r.movie_id: r["count"] for r in rentals.groupBy("movie_id").count().collect()}
    n = sum(counts.values())
    got = {r.movie_id: r for r in sketches.approx_heavy_hitter_movies(spark, sf001).collect()}
    for movie, c in counts.items():
        if c >= 0.01 * n:
            assert movie in got
        if c < 0.009 * n:
            assert movie not in got
    for movie, row in got.items():
        assert abs(row.est_count - counts[movie]) <= 0.001 * n


def test_sample_is_stratified_and_reproducible(spark, sf001):
    rentals = load_star(spark, sf001).rentals
    a = sketches.stratified_rental_sample(spark, sf001, fraction=0.05, seed=3)
    b = sketches.stratified_rental_sample(spark, sf001, fraction=0.05, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    population = collections.Counter(map(tuple, rentals.collect()))
    sample = collections.Counter(rows_a)
    assert all(population[k] >= v for k, v in sample.items())
    per_store = collections.Counter(r[4] for r in population.elements())
    kept = collections.Counter(r[4] for r in sample.elements())
    for store, n in per_store.items():
        assert abs(kept[store] - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1


def _key(text):
    return None if text is None else unicodedata.normalize("NFC", text).strip().lower()


def test_identity_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    people = {r.customer_id: r for r in load_star(spark, root).customers.collect()}
    parent = {c: c for c in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = collections.defaultdict(list)
    for c, r in people.items():
        email = _key(r.email)
        if email:
            owners[("e", email)].append(c)
        parts = [r.first_name, r.last_name, r.city, r.state]
        if all(p is not None for p in parts):
            owners[("n",) + tuple(_key(p) for p in parts)].append(c)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for c in people:
        comps[find(c)].append(c)
    expected = {c: (min(m), len(m)) for m in comps.values() for c in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graphs.customer_identity_clusters(spark, root).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_corental_rank_matches_dense_power_iteration(spark, sf001):
    pairs = set(
        (r.customer_id, r.movie_id)
        for r in load_star(spark, sf001).rentals.filter("customer_id is not null and movie_id is not null").collect()
    )
    movies = sorted({m for _, m in pairs})
    index = {m: i for i, m in enumerate(movies)}
    baskets = collections.defaultdict(list)
    for c, m in pairs:
        baskets[c].append(index[m])
    n = len(movies)
    w = np.zeros((n, n))
    for items in baskets.values():
        for a in items:
            for b in items:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        push = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0)
        new = 0.15 / n + 0.85 * (push @ w + s[out == 0].sum() / n)
        if np.max(np.abs(new - s) / s) < 1e-13:
            s = new
            break
        s = new
    got = {r.movie_id: r for r in graphs.movie_corental_rank(spark, sf001).collect()}
    assert len(got) == n
    for m, i in index.items():
        assert abs(got[m].score - s[i]) <= 1e-3 * s[i]
    assert abs(sum(r.score for r in got.values()) - 1.0) < 1e-6
    top = max(got.values(), key=lambda r: r.score)
    assert top.score_rank == 1


def test_identity_chain_collapses_quickly(spark):
    from starlens.model import CUSTOMERS_SCHEMA, Star

    # A made-up chain of 300 customers: emails link 0-1, 2-3, ...; name and place link 1-2, 3-4, ...
    rows = [(i, "Fay", f"N{(i + 1) // 2}", f"e{i // 2}@x", "Town", "ST", None, None) for i in range(300)]
    customers = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    empty = customers.limit(0)
    star = Star(rentals=empty, dates=empty, movies=empty, customers=customers, stores=empty)
    got = {(r.cluster_id, r.cluster_size) for r in graphs.customer_identity_clusters(star).collect()}
    assert got == {(0, 300)}


def test_identity_clusters_keep_customers_off_the_driver(spark):
    from starlens.model import CUSTOMERS_SCHEMA, Star

    # Made-up customers in a chain, as above, which takes several rounds.
    rows = [(i, "Fay", f"N{(i + 1) // 2}", f"e{i // 2}@x", "Town", "ST", None, None) for i in range(300)]
    star = Star(customers=spark.createDataFrame(rows, CUSTOMERS_SCHEMA), spark=spark, root="unused")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "1b")
        labels = graphs.connected_labels(star.unique_customers().select("customer_id"), graphs.identity_keys(star.customers))
        assert {r.label for r in labels.collect()} == {0}
        assert graphs.customer_identity_clusters(star).count() == 300
    finally:
        spark.conf.set(limit, before)
    # The planner's size of the last round's labels is that of their files, not a product over all rounds.
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1e9


def test_sample_does_not_depend_on_how_files_are_split(spark, sf0001):
    size = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(size), []
    try:
        for split in ("128m", "8k"):
            spark.conf.set(size, split)
            samples.append(sorted(map(tuple, sketches.stratified_rental_sample(spark, sf0001, fraction=0.1).collect()), key=repr))
    finally:
        spark.conf.set(size, before)
    assert samples[0] == samples[1] and samples[0]


def test_rank_counts_greater_values_across_buckets(spark):
    from pyspark.sql import functions as F

    from starlens.operators.ordering import rank_desc

    values = [0.5, 0.5, 0.49, 0.001, 0.3, 0.3, 0.3, 2e-9]
    ranked = rank_desc(spark.createDataFrame([(v,) for v in values], "v double"), "v", "place", F.floor(F.log2("v") * 16))
    assert sorted(map(tuple, ranked.collect())) == sorted((v, 1 + sum(o > v for o in values)) for v in values)
