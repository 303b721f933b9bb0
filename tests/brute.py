"""Plain-Python statements of the rules, used to check the Spark operators."""

from collections import defaultdict


def anchored(times, window):
    """Kept times of one key under the anchored inclusive window."""
    kept = []
    for t in sorted(set(x for x in times if x is not None)):
        if not kept or t - kept[-1] > window:
            kept.append(t)
    return kept


def dedupe_rows(rows, key_idx, time_idx, window):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[i] for i in key_idx)].append(r[time_idx])
    out = []
    for k, ts in groups.items():
        for t in anchored(ts, window):
            out.append(k + (t,))
    return sorted(out, key=repr)


def clean_events(events, window=60):
    """events: (timestamp, event_id, advertiser_id, user_id, event_type)."""
    others = [r for r in events if r[4] is not None and r[4] != "click"]
    clicks = [r for r in events if r[4] == "click"]
    kept = dedupe_rows(clicks, [1, 2, 3, 4], 0, window)
    return others + [(k[4], k[0], k[1], k[2], k[3]) for k in kept]


def attribute(clean, impressions, lookback=None):
    """clean rows (t, id, adv, user, type); impressions (t, adv, creative, user)."""
    imps = defaultdict(set)
    for t, adv, _c, user in impressions:
        if t is not None and adv is not None and user is not None:
            imps[(adv, user)].add(t)
    last = {}
    for t, _id, adv, user, typ in clean:
        if None in (t, adv, user, typ):
            continue
        prior = [i for i in imps[(adv, user)] if i < t and (lookback is None or t - i <= lookback)]
        if prior:
            last[(adv, user, typ, t)] = max(prior)
    first = {}
    for (adv, user, typ, t), i in last.items():
        k = (adv, user, typ, i)
        first[k] = min(first.get(k, t), t)
    return sorted((k + (v,) for k, v in first.items()), key=repr)
