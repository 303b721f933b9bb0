import itertools
import math
import random

import numpy as np

from creditflow.operators.dedupe import clean_events
from creditflow.plans.shapley import hashed, sampled_values, shapley_values
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA


def _logs(spark):
    imps = [
        (10, 1, 100, "u1"), (20, 1, 200, "u1"),  # u1 sees 100 then 200, then buys
        (10, 1, 100, "u2"),  # u2 sees 100, buys
        (10, 1, 200, "u3"),  # u3 sees 200, does not buy
    ]
    events = [(30, "p1", 1, "u1", "purchase"), (40, "p2", 1, "u2", "purchase")]
    return clean_events(spark.createDataFrame(events, EVENT_SCHEMA)), spark.createDataFrame(imps, IMPRESSION_SCHEMA)


def test_shapley_values_equal_all_orders(spark):
    draw = random.Random(8)
    rows = [(adv, sorted(draw.sample(range(n), draw.randint(1, n))), draw.random() < 0.3) for adv, n in ((1, 6), (2, 3), (3, 1)) for _ in range(60)]
    users = spark.createDataFrame(rows, "advertiser_id INT, creatives ARRAY<INT>, converted BOOLEAN")

    def rate(adv, allowed):
        bought = [c for a, own, c in rows if a == adv and set(own) <= allowed]
        return sum(bought) / len(bought) if bought else 0.0

    exact = {(r.advertiser_id, r.creative_id): r.value for r in shapley_values(users).collect()}
    sampled = {(r.advertiser_id, r.creative_id): r.value for r in shapley_values(users, exact_creatives=0).collect()}
    for adv, n in ((1, 6), (2, 3), (3, 1)):
        orders = list(itertools.permutations(range(n)))
        for c in range(n):
            value = sum(rate(adv, {*o[: o.index(c) + 1]}) - rate(adv, {*o[: o.index(c)]}) for o in orders) / len(orders)
            assert math.isclose(exact[adv, c], value, abs_tol=1e-9) and abs(sampled[adv, c] - value) < 0.06
    assert shapley_values(users.limit(0)).collect() == []


def test_sampled_orders_are_shared_by_tasks(spark):
    ids = [0, 1, -1, 7, 2**31 - 1, -(2**31)]
    want = [r.h for r in spark.createDataFrame([(i,) for i in ids], "c INT").selectExpr("xxhash64(3, c) AS h").collect()]
    assert hashed(np.array(ids), hashed(np.array([3]), 42)).tolist() == want
    # Few sets make one small partition, whose orders must not be one task's work.
    sets = spark.createDataFrame([(1, [c, c + 1], 2, 1) for c in range(-20, 20)], "advertiser_id INT, creatives ARRAY<INT>, users BIGINT, buyers BIGINT")
    values = sampled_values(sets.coalesce(1), orders=20)
    assert "REPARTITION_BY_NUM" in values._jdf.queryExecution().toString()
    assert math.isclose(sum(r.value for r in values.collect()), 0.5) and values.count() == 41
    pair = spark.createDataFrame([(-2, [-5], 2, 1), (-2, [3], 2, 0)], sets.schema)
    got = {r.creative_id: r.value for r in sampled_values(pair).collect()}
    assert 0.25 < got[-5] < 0.5 and math.isclose(got[3], 0.25 - got[-5])
