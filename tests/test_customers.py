"""Cross-selling against a plain count, and customer segments against reassignment."""

import itertools
import random
from collections import Counter

import numpy as np

from dimforge.plans.analytics import cluster_customers, cluster_customers_by_spending, customer_segment_summary
from dimforge.plans.cross_selling import also_bought

FEATURES = "customer_key int, sales_count bigint, total_spent double, avg_check double"


def plain_partners(baskets, partners):
    shared = Counter()
    for names in baskets.values():
        shared.update(itertools.permutations(names, 2))
    found = {}
    for (name, other), n in shared.items():
        found.setdefault(name, []).append((-n, other))
    return {(name, k): (other, -n) for name, rows in found.items() for k, (n, other) in enumerate(sorted(rows)[:partners], 1)}


def test_partners_equal_a_plain_count(spark):
    rng = random.Random(8)
    products = [f"p{k:02d}" for k in range(40)]
    baskets = {c: set(rng.sample(products[:30], rng.randint(1, 5))) for c in range(60)}
    baskets |= {100: set(products), 101: set(products[5:25]), 102: set(products[10:]), 103: {"alone"}}
    rows = [(c, name) for c, names in baskets.items() for name in names]
    rows += rows[:50] + [(None, "p01"), (5, None)]
    bought = spark.createDataFrame(rows, "customer_key int, product_name string")
    want = plain_partners(baskets, 4)
    for large in (5, 1000):  # with and without large customers
        got = also_bought(spark, bought, partners=4, large=large).collect()
        assert {(r.product_name, r.partner_rank): (r.also_bought_name, r.shared_customers) for r in got} == want
        assert len(got) == len(want)


def test_segments_have_converged(spark, sf0001):
    rows = cluster_customers_by_spending(spark, sf0001).collect()
    points = np.array([(r.sales_count, r.total_spent or 0, r.avg_check or 0) for r in rows], float)
    own = np.array([r.segment for r in rows])
    summary = {r.segment: r for r in customer_segment_summary(spark, sf0001).collect()}
    means = np.array([[summary[k].mean_frequency, summary[k].mean_spend, summary[k].mean_average_check] for k in range(len(summary))])
    spread = points.std(0)
    nearest = (np.square((points[:, None] - means) / spread).sum(2)).argmin(1)
    for k, row in summary.items():
        assert row.customers == (own == k).sum() > 0
        assert abs((nearest == k).sum() - row.customers) <= 0.01 * row.customers
        assert np.allclose(points[nearest == k].mean(0), means[k], rtol=0.01)


def test_segments_of_equal_or_no_customers(spark):
    same = spark.createDataFrame([(1, 2, 5.0, 2.5), (2, 2, 5.0, 2.5)], FEATURES)
    assert [r.segment for r in cluster_customers(spark, same).collect()] == [0, 0]
    assert cluster_customers(spark, same.limit(0)).count() == 0
    two = spark.createDataFrame([(1, 2, 5.0, 2.5), (2, 9, None, None)], FEATURES)
    assert sorted(r.segment for r in cluster_customers(spark, two).collect()) == [0, 1]
