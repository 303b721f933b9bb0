import random
from collections import defaultdict
from itertools import permutations

from creditflow.plans.sequences import creative_paths, creative_sequences
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA


def _brute(events, shown, least_buyers, least_share):
    paths, purchases = defaultdict(dict), defaultdict(set)
    for t, a, c, u in shown:
        if None not in (t, a, c, u):
            paths[a, u][c] = min(t, paths[a, u].get(c, t))
    for t, _, a, u, kind in events:
        if kind == "purchase" and t is not None:
            purchases[a, u].add(t)
    users, buyers, all_buyers = defaultdict(int), defaultdict(int), defaultdict(int)
    for (a, u), path in paths.items():
        later = [t for t in purchases[a, u] if t > min(path.values())]
        all_buyers[a] += bool(later)
        path = {c: t for c, t in path.items() if not later or t < min(later)}
        for length in range(1, len(path) + 1):
            for order in permutations(path, length):
                if all(path[x] < path[y] for x, y in zip(order, order[1:])):
                    users[a, order] += 1
                    buyers[a, order] += bool(later)
    return {(a, order, n, users[a, order]) for (a, order), n in buyers.items() if n >= max(least_buyers, all_buyers[a] * least_share)}


def test_sequences_equal_counting_every_order(spark):
    rng = random.Random(4)
    shown = [(rng.choice([None, *range(40)]), rng.choice([1, 2]), rng.choice([None, 7, 8, 9, 10]), f"u{rng.randrange(25)}") for _ in range(260)]
    events = [(rng.choice([None, *range(60)]), "e", rng.choice([1, 2, None]), f"u{rng.randrange(25)}", rng.choice(["purchase", "visit"])) for _ in range(60)]
    paths = creative_paths(spark.createDataFrame(events, EVENT_SCHEMA), spark.createDataFrame(shown + shown[:9], IMPRESSION_SCHEMA))
    got = {(r.advertiser_id, tuple(r.creatives), r.buyers, r.users) for r in creative_sequences(paths, 2, 0.2).collect()}
    want = _brute(events, shown, 2, 0.2)
    assert got == want and max(len(order) for _, order, _, _ in want) > 2


def test_no_rows_give_no_sequences(spark):
    assert creative_sequences(creative_paths(spark.createDataFrame([], EVENT_SCHEMA), spark.createDataFrame([], IMPRESSION_SCHEMA))).collect() == []
