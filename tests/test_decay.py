import random
from collections import Counter, defaultdict

import pytest

from creditflow.operators.decay import time_decay_credit
from creditflow.operators.dedupe import clean_events
from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA

WEEK = 604_800


def brute_force(events, impressions):
    touches = defaultdict(set)
    for t, adv, creative, user in impressions:
        if None not in (t, adv, user):
            touches[adv, user].add((t, creative))
    credit = Counter()
    for adv, user, kind, t in {(e[2], e[3], e[4], e[0]) for e in events if None not in e}:
        earlier = [x for x in touches[adv, user] if x[0] < t]
        latest = max((x[0] for x in earlier), default=0)
        weights = [2.0 ** max((x[0] - latest) / WEEK, -1000) for x in earlier]
        for (_, creative), weight in zip(earlier, weights):
            credit[adv, creative, kind] += weight / sum(weights)
    return credit


@pytest.mark.parametrize("shift", [0, 12_345_678])
def test_credit_equals_brute_force(spark, shift):
    draw = random.Random(4)

    def time():
        # Seconds over some months, years apart, zero and milliseconds.
        return draw.choice([draw.randrange(40), draw.randrange(20 * WEEK), WEEK * 52 * draw.randrange(60), 1_772_000_000_000 + draw.randrange(9)]) + shift

    impressions = [(time(), draw.randrange(2), draw.choice([None, 1, 2, 3]), draw.choice("abc")) for _ in range(300)]
    impressions += [impressions[0]] * 3 + [(None, 1, 1, "a"), (5, None, 1, "a"), (5, 1, 1, None)]
    events = [(time(), str(i), draw.randrange(2), draw.choice("abcd"), draw.choice(["visit", "purchase"])) for i in range(200)]
    clean = clean_events(spark.createDataFrame(events, EVENT_SCHEMA))
    rows = time_decay_credit(clean, spark.createDataFrame(impressions, IMPRESSION_SCHEMA)).collect()
    expected = brute_force(events, impressions)
    assert {(r.advertiser_id, r.creative_id, r.event_type): pytest.approx(r.credit, rel=1e-7, abs=1e-9) for r in rows} == dict(expected)


def test_no_rows(spark):
    none = spark.createDataFrame([], EVENT_SCHEMA)
    assert time_decay_credit(clean_events(none), spark.createDataFrame([], IMPRESSION_SCHEMA)).collect() == []
