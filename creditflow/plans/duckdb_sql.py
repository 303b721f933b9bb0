"""Independent DuckDB statements of what each job returns.

They read the logs as views named ``ad_events``, ``ad_impressions``,
``event_feed`` and ``impression_feed`` and are written the obvious, slow way
(recursive anchored dedup, inequality joins, ``max`` then ``min``), so they
share no logic with the Spark plans they check. Tests run both and compare.
"""

from __future__ import annotations

# Anchored 60-second click dedup: number each click key's distinct times and
# carry the anchor row to row, replacing it when the gap to it exceeds 60 s.
_CLICK_CTES = """
c_rows AS (
  SELECT DISTINCT "timestamp" AS t, event_id, advertiser_id, user_id, event_type
  FROM ad_events WHERE event_type = 'click' AND "timestamp" IS NOT NULL
),
c_ord AS (
  SELECT *,
    dense_rank() OVER (ORDER BY event_id, advertiser_id, user_id, event_type) AS gid,
    row_number() OVER (PARTITION BY event_id, advertiser_id, user_id, event_type ORDER BY t) AS rn
  FROM c_rows
),
c_rec AS (
  SELECT gid, rn, t, t AS anchor FROM c_ord WHERE rn = 1
  UNION ALL
  SELECT o.gid, o.rn, o.t, CASE WHEN o.t - r.anchor > 60 THEN o.t ELSE r.anchor END
  FROM c_rec r JOIN c_ord o ON o.gid = r.gid AND o.rn = r.rn + 1
),
kept_clicks AS (
  SELECT o.t AS "timestamp", o.event_id, o.advertiser_id, o.user_id, o.event_type
  FROM c_rec r JOIN c_ord o ON o.gid = r.gid AND o.rn = r.rn
  WHERE r.t = r.anchor
),
clean AS (
  SELECT "timestamp" AS event_timestamp, event_id, advertiser_id, user_id, event_type
  FROM ad_events WHERE event_type <> 'click'
  UNION ALL
  SELECT "timestamp", event_id, advertiser_id, user_id, event_type FROM kept_clicks
)"""

_ATTRIBUTION_CTES = (
    _CLICK_CTES
    + """,
imps AS (
  SELECT DISTINCT advertiser_id, user_id, "timestamp" AS it FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
inst AS (
  SELECT DISTINCT advertiser_id, user_id, event_type, event_timestamp FROM clean
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
last_touch AS (
  SELECT i.advertiser_id, i.user_id, i.event_type, i.event_timestamp, max(m.it) AS impression_timestamp
  FROM inst i JOIN imps m
    ON i.advertiser_id = m.advertiser_id AND i.user_id = m.user_id AND m.it < i.event_timestamp
  GROUP BY ALL
),
attributed AS (
  SELECT advertiser_id, user_id, event_type, impression_timestamp, min(event_timestamp) AS event_timestamp
  FROM last_touch GROUP BY ALL
)"""
)

DEDUPE_CLICKS_SQL = f"""WITH RECURSIVE {_CLICK_CTES}
SELECT * FROM kept_clicks"""

CLEAN_EVENTS_SQL = f"""WITH RECURSIVE {_CLICK_CTES}
SELECT * FROM clean"""

CLICK_HISTORY_SQL = """
SELECT event_id, advertiser_id, user_id, event_type,
  coalesce(list_sort(list("timestamp") FILTER (WHERE "timestamp" IS NOT NULL)), []::BIGINT[]) AS click_times
FROM ad_events WHERE event_type = 'click'
GROUP BY ALL"""

DEDUPE_WINDOW_SQL = """WITH RECURSIVE
w_rows AS (
  SELECT DISTINCT user_id, event_type, "timestamp" AS t FROM ad_events WHERE "timestamp" IS NOT NULL
),
w_ord AS (
  SELECT *, dense_rank() OVER (ORDER BY user_id, event_type) AS gid,
    row_number() OVER (PARTITION BY user_id, event_type ORDER BY t) AS rn
  FROM w_rows
),
w_rec AS (
  SELECT gid, rn, t, t AS anchor FROM w_ord WHERE rn = 1
  UNION ALL
  SELECT o.gid, o.rn, o.t, CASE WHEN o.t - r.anchor > 86400 THEN o.t ELSE r.anchor END
  FROM w_rec r JOIN w_ord o ON o.gid = r.gid AND o.rn = r.rn + 1
)
SELECT o.user_id, o.event_type, o.t AS "timestamp"
FROM w_rec r JOIN w_ord o ON o.gid = r.gid AND o.rn = r.rn
WHERE r.t = r.anchor"""

ATTRIBUTED_EVENTS_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, user_id, event_type, impression_timestamp, event_timestamp FROM attributed"""

COUNT_OF_EVENTS_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, event_type, count(*) AS count FROM attributed GROUP BY ALL"""

COUNT_OF_USERS_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, event_type, count(DISTINCT user_id) AS count FROM attributed GROUP BY ALL"""

EVENTS_PER_USER_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, event_type, user_id, count(*) AS count FROM attributed GROUP BY ALL"""

ATTRIBUTION_REPORT_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM attributed GROUP BY ALL"""

LATEST_IMPRESSION_PER_EVENT_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT advertiser_id, user_id, event_type, event_timestamp, impression_timestamp FROM last_touch"""

IMPRESSION_HISTORY_SQL = """
SELECT advertiser_id, user_id,
  coalesce(list_sort(list("timestamp") FILTER (WHERE "timestamp" IS NOT NULL)), []::BIGINT[])
    AS impression_timestamp_list
FROM ad_impressions GROUP BY ALL"""

CANDIDATE_PAIRS_SQL = f"""WITH RECURSIVE {_CLICK_CTES}
SELECT c.event_timestamp, c.event_id, c.advertiser_id, c.user_id, c.event_type, m."timestamp" AS impression_timestamp
FROM clean c JOIN ad_impressions m
  ON c.advertiser_id = m.advertiser_id AND c.user_id = m.user_id AND m."timestamp" < c.event_timestamp"""

FIRST_EVENT_PER_IMPRESSION_SQL = f"""WITH RECURSIVE {_CLICK_CTES}
SELECT c.advertiser_id, c.user_id, c.event_type, m."timestamp" AS impression_timestamp,
  min(c.event_timestamp) AS event_timestamp
FROM clean c JOIN ad_impressions m
  ON c.advertiser_id = m.advertiser_id AND c.user_id = m.user_id AND m."timestamp" < c.event_timestamp
GROUP BY ALL"""

ASOF_LAST_TOUCH_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
numbered AS (
  SELECT *, row_number() OVER () AS rid FROM clean
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT any_value(c.event_timestamp) AS event_timestamp, any_value(c.event_id) AS event_id,
  any_value(c.advertiser_id) AS advertiser_id, any_value(c.user_id) AS user_id,
  any_value(c.event_type) AS event_type, max(m."timestamp") AS impression_timestamp
FROM numbered c JOIN ad_impressions m
  ON c.advertiser_id = m.advertiser_id AND c.user_id = m.user_id AND m."timestamp" < c.event_timestamp
GROUP BY c.rid"""

JOIN_EVENT_HISTORY_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
hist AS ({IMPRESSION_HISTORY_SQL})
SELECT h.impression_timestamp_list, c.event_timestamp, c.event_id, c.advertiser_id, c.user_id, c.event_type
FROM clean c JOIN hist h ON c.advertiser_id = h.advertiser_id AND c.user_id = h.user_id"""

PRIOR_IMPRESSIONS_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
hist AS ({IMPRESSION_HISTORY_SQL})
SELECT c.event_timestamp, c.event_id, c.advertiser_id, c.user_id, c.event_type,
  coalesce(list_filter(h.impression_timestamp_list, lambda x: x < c.event_timestamp), []::BIGINT[])
    AS prior_impression_list
FROM clean c JOIN hist h ON c.advertiser_id = h.advertiser_id AND c.user_id = h.user_id"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
first_touch AS (
  SELECT i.advertiser_id, i.user_id, i.event_type, i.event_timestamp, min(m.it) AS impression_timestamp
  FROM inst i JOIN imps m
    ON i.advertiser_id = m.advertiser_id AND i.user_id = m.user_id AND m.it < i.event_timestamp
  GROUP BY ALL
)
SELECT advertiser_id, user_id, event_type, impression_timestamp, min(event_timestamp) AS event_timestamp
FROM first_touch GROUP BY ALL"""

ATTRIBUTION_LOOKBACK_WINDOW_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
lb_touch AS (
  SELECT i.advertiser_id, i.user_id, i.event_type, i.event_timestamp, max(m.it) AS impression_timestamp
  FROM inst i JOIN imps m
    ON i.advertiser_id = m.advertiser_id AND i.user_id = m.user_id AND m.it < i.event_timestamp
   AND i.event_timestamp - m.it <= 2592000
  GROUP BY ALL
),
lb_attr AS (
  SELECT advertiser_id, user_id, event_type, impression_timestamp, min(event_timestamp) AS event_timestamp
  FROM lb_touch GROUP BY ALL
)
SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM lb_attr GROUP BY ALL"""

UNATTRIBUTED_EVENTS_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT c.advertiser_id, c.event_type, count(*) AS events
FROM clean c
WHERE NOT EXISTS (
  SELECT 1 FROM imps m
  WHERE m.advertiser_id = c.advertiser_id AND m.user_id = c.user_id AND m.it < c.event_timestamp
)
GROUP BY ALL"""

ATTRIBUTION_RATE_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
coe AS (SELECT advertiser_id, event_type, count(*) AS n FROM attributed GROUP BY ALL),
cl AS (
  SELECT advertiser_id, event_type,
    count(DISTINCT (user_id, event_timestamp)) FILTER (WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL) AS clean
  FROM clean WHERE advertiser_id IS NOT NULL GROUP BY ALL
)
SELECT cl.advertiser_id, cl.event_type, cl.clean, coalesce(coe.n, 0) AS attributed,
  CASE WHEN cl.clean = 0 THEN NULL ELSE coalesce(coe.n, 0)::DOUBLE / cl.clean END AS rate
FROM cl LEFT JOIN coe ON cl.advertiser_id = coe.advertiser_id AND cl.event_type = coe.event_type"""

_CREATIVE_CTES = (
    _ATTRIBUTION_CTES
    + """,
creative_of AS (
  SELECT advertiser_id, user_id, "timestamp" AS it, min(creative_id) AS creative_id
  FROM ad_impressions WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL
),
attr_creative AS (
  SELECT a.*, c.creative_id FROM attributed a JOIN creative_of c
    ON a.advertiser_id = c.advertiser_id AND a.user_id = c.user_id AND a.impression_timestamp = c.it
)"""
)

ATTRIBUTION_BY_CREATIVE_SQL = f"""WITH RECURSIVE {_CREATIVE_CTES}
SELECT advertiser_id, creative_id, event_type, count(*) AS events FROM attr_creative GROUP BY ALL"""

CLICK_THROUGH_BY_CREATIVE_SQL = f"""WITH RECURSIVE {_CREATIVE_CTES},
shown AS (
  SELECT advertiser_id, creative_id, count(*) AS impressions FROM ad_impressions
  WHERE advertiser_id IS NOT NULL GROUP BY ALL
),
clicked AS (
  SELECT advertiser_id, creative_id, count(*) AS clicks FROM attr_creative WHERE event_type = 'click' GROUP BY ALL
)
SELECT s.advertiser_id, s.creative_id, s.impressions, coalesce(k.clicks, 0) AS clicks,
  coalesce(k.clicks, 0)::DOUBLE / s.impressions AS ctr
FROM shown s LEFT JOIN clicked k
  ON s.advertiser_id = k.advertiser_id AND s.creative_id IS NOT DISTINCT FROM k.creative_id"""

CONVERSION_LATENCY_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
lat AS (
  SELECT advertiser_id, event_type, event_timestamp - impression_timestamp AS latency,
    row_number() OVER (PARTITION BY advertiser_id, event_type ORDER BY event_timestamp - impression_timestamp) AS r,
    count(*) OVER (PARTITION BY advertiser_id, event_type) AS n
  FROM attributed
)
SELECT advertiser_id, event_type, count(*) AS events, min(latency) AS min_latency,
  min(latency) FILTER (WHERE r * 2 >= n) AS median_latency,
  min(latency) FILTER (WHERE r * 10 >= n * 9) AS p90_latency,
  max(latency) AS max_latency, avg(latency::DOUBLE) AS mean_latency
FROM lat GROUP BY ALL"""

DAILY_REACH_SQL = """
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day, advertiser_id,
  count(*) AS impressions, count(DISTINCT user_id) AS reach
FROM ad_impressions
WHERE advertiser_id IS NOT NULL AND "timestamp" IS NOT NULL AND "timestamp" < 253402300800
GROUP BY ALL"""

DAILY_ATTRIBUTION_REPORT_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
SELECT CASE WHEN event_timestamp < 253402300800
    THEN DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) END AS day,
  advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM attributed GROUP BY ALL"""

CLICK_DEDUP_SUMMARY_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
raw AS (SELECT advertiser_id, count(*) AS raw_clicks FROM ad_events WHERE event_type = 'click' GROUP BY ALL),
kept AS (SELECT advertiser_id, count(*) AS kept_clicks FROM kept_clicks GROUP BY ALL)
SELECT r.advertiser_id, r.raw_clicks, coalesce(k.kept_clicks, 0) AS kept_clicks,
  r.raw_clicks - coalesce(k.kept_clicks, 0) AS removed_clicks
FROM raw r LEFT JOIN kept k ON r.advertiser_id IS NOT DISTINCT FROM k.advertiser_id"""

IMPRESSION_FREQUENCY_REPORT_SQL = """
WITH per_user AS (
  SELECT advertiser_id, user_id, count(*) AS n FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT advertiser_id, n AS impressions, count(*) AS users FROM per_user GROUP BY ALL"""

TOP_USERS_PER_ADVERTISER_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
per_user AS (SELECT advertiser_id, user_id, count(*) AS events FROM attributed GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY events DESC, user_id ASC) AS rank
  FROM per_user
)
SELECT advertiser_id, CAST(rank AS INTEGER) AS rank, user_id, events FROM ranked WHERE rank <= 10"""

USER_TOUCH_PATHS_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
touch AS (
  SELECT advertiser_id, user_id,
    list(creative_id ORDER BY "timestamp", creative_id NULLS LAST) AS touches,
    min("timestamp") AS first_touch, max("timestamp") AS last_touch
  FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL
)
SELECT t.advertiser_id, t.user_id, t.touches, t.first_touch, t.last_touch,
  (SELECT count(*) FROM clean c WHERE c.advertiser_id = t.advertiser_id AND c.user_id = t.user_id
     AND c.event_type = 'purchase' AND c.event_timestamp > t.first_touch) AS purchases
FROM touch t"""

ATTRIBUTED_EVENT_AUDIT_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
ids AS (
  SELECT advertiser_id, user_id, event_type, event_timestamp,
    coalesce(list_sort(list(DISTINCT event_id) FILTER (WHERE event_id IS NOT NULL)), []::VARCHAR[]) AS event_ids
  FROM clean GROUP BY ALL
)
SELECT a.advertiser_id, a.user_id, a.event_type, a.impression_timestamp, a.event_timestamp, i.event_ids
FROM attributed a JOIN ids i
  ON a.advertiser_id = i.advertiser_id AND a.user_id = i.user_id
 AND a.event_type = i.event_type AND a.event_timestamp = i.event_timestamp"""

EVENT_QUALITY_REPORT_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM ad_events))
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM ad_events)),
  ('null_timestamp', (SELECT count(*) FROM ad_events WHERE "timestamp" IS NULL)),
  ('zero_timestamp', (SELECT count(*) FROM ad_events WHERE "timestamp" = 0)),
  ('millisecond_timestamp', (SELECT count(*) FROM ad_events WHERE "timestamp" >= 100000000000)),
  ('null_event_id', (SELECT count(*) FROM ad_events WHERE event_id IS NULL)),
  ('long_event_id', (SELECT count(*) FROM ad_events WHERE length(event_id) > 64)),
  ('null_advertiser', (SELECT count(*) FROM ad_events WHERE advertiser_id IS NULL)),
  ('null_user', (SELECT count(*) FROM ad_events WHERE user_id IS NULL)),
  ('empty_user', (SELECT count(*) FROM ad_events WHERE user_id = '')),
  ('null_type', (SELECT count(*) FROM ad_events WHERE event_type IS NULL)),
  ('noncanonical_type', (SELECT count(*) FROM ad_events
      WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'visit', 'purchase'))),
  ('duplicate_rows', (SELECT count(*) FROM ad_events) - (SELECT n FROM d))
) AS t("check", "rows")"""

IMPRESSION_QUALITY_REPORT_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM ad_impressions))
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM ad_impressions)),
  ('null_timestamp', (SELECT count(*) FROM ad_impressions WHERE "timestamp" IS NULL)),
  ('zero_timestamp', (SELECT count(*) FROM ad_impressions WHERE "timestamp" = 0)),
  ('millisecond_timestamp', (SELECT count(*) FROM ad_impressions WHERE "timestamp" >= 100000000000)),
  ('null_advertiser', (SELECT count(*) FROM ad_impressions WHERE advertiser_id IS NULL)),
  ('null_creative', (SELECT count(*) FROM ad_impressions WHERE creative_id IS NULL)),
  ('null_user', (SELECT count(*) FROM ad_impressions WHERE user_id IS NULL)),
  ('empty_user', (SELECT count(*) FROM ad_impressions WHERE user_id = '')),
  ('uppercase_user', (SELECT count(*) FROM ad_impressions WHERE user_id <> lower(user_id))),
  ('long_user', (SELECT count(*) FROM ad_impressions WHERE length(user_id) > 64)),
  ('duplicate_rows', (SELECT count(*) FROM ad_impressions) - (SELECT n FROM d))
) AS t("check", "rows")"""

STREAM_LAST_IMPRESSION_STATE_SQL = """
SELECT advertiser_id, user_id, min("timestamp") AS first_impression, max("timestamp") AS last_impression,
  count(*) AS impressions
FROM ad_impressions
WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL"""

LINEAR_ATTRIBUTION_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
touches AS (
  SELECT DISTINCT advertiser_id, user_id, "timestamp" AS it, creative_id FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
pairs AS (
  SELECT i.advertiser_id, i.user_id, i.event_type, i.event_timestamp, t.it, t.creative_id
  FROM inst i JOIN touches t
    ON i.advertiser_id = t.advertiser_id AND i.user_id = t.user_id AND t.it < i.event_timestamp
),
shares AS (
  SELECT *, 1.0 / count(*) OVER (PARTITION BY advertiser_id, user_id, event_type, event_timestamp) AS share
  FROM pairs
)
SELECT advertiser_id, creative_id, event_type, sum(share)::DOUBLE AS credit FROM shares GROUP BY ALL"""

_INVENTORY = """
SELECT '{feed}' AS feed, file_path,
  count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
  count(*) FILTER (WHERE first_delivery) AS lines,
  count(*) FILTER (WHERE first_delivery AND regexp_replace(line, '\\r$', '') = '') AS blank_lines,
  coalesce(bool_or(first_delivery AND line_no = 1 AND regexp_replace(line, '\\r$', '') = '{header}'), false)
    AS has_header,
  greatest(0, floor((epoch_us(min(received_at)) - (
      epoch(CAST(regexp_extract(file_path, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE))::BIGINT
      + (CAST(regexp_extract(file_path, 'hr=(\\d{{2}})', 1) AS BIGINT) + 1) * 3600) * 1000000) / 3600000000))::BIGINT
    AS hours_late
FROM (
  SELECT *, received_at = min(received_at) OVER (PARTITION BY file_path) AS first_delivery FROM {table}
)
GROUP BY file_path"""

FEED_FILE_INVENTORY_SQL = (
    _INVENTORY.format(feed="event", table="event_feed", header="timestamp,event_id,advertiser_id,user_id,event_type")
    + "\nUNION ALL\n"
    + _INVENTORY.format(feed="impression", table="impression_feed", header="timestamp,advertiser_id,creative_id,user_id")
)

FILTER_CLICKS_SQL = """
SELECT "timestamp", event_id, advertiser_id, user_id, event_type FROM ad_events WHERE event_type = 'click'"""

FILTER_NON_CLICKS_SQL = """
SELECT "timestamp", event_id, advertiser_id, user_id, event_type FROM ad_events WHERE event_type <> 'click'"""

CONFORM_EVENTS_SQL = """
SELECT CAST("timestamp" AS BIGINT) AS "timestamp", CAST(event_id AS VARCHAR) AS event_id,
  CAST(advertiser_id AS INTEGER) AS advertiser_id, CAST(user_id AS VARCHAR) AS user_id,
  CAST(event_type AS VARCHAR) AS event_type
FROM ad_events"""


def _lookback_block(days: int) -> str:
    return f"""
SELECT {days} AS lookback_days, advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM (
  SELECT advertiser_id, user_id, event_type, impression_timestamp, min(event_timestamp) AS event_timestamp
  FROM last_touch WHERE event_timestamp - impression_timestamp <= {days * 86400}
  GROUP BY ALL
)
GROUP BY ALL"""


# Lookbacks of 1, 7, 14 and 30 days.
ATTRIBUTION_WINDOW_SENSITIVITY_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES}
""" + "\nUNION ALL\n".join(_lookback_block(d) for d in (1, 7, 14, 30))

CLICK_REPEAT_DELAY_PROFILE_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
per_second AS (
  SELECT "timestamp" AS t, event_id, advertiser_id, user_id, event_type, count(*) AS n
  FROM ad_events WHERE event_type = 'click' AND "timestamp" IS NOT NULL GROUP BY ALL
),
behind AS (
  SELECT p.advertiser_id, p.t, p.n, max(k."timestamp") AS anchor
  FROM per_second p JOIN kept_clicks k
    ON p.event_id IS NOT DISTINCT FROM k.event_id AND p.advertiser_id IS NOT DISTINCT FROM k.advertiser_id
   AND p.user_id IS NOT DISTINCT FROM k.user_id AND p.event_type IS NOT DISTINCT FROM k.event_type
   AND k."timestamp" <= p.t
  GROUP BY p.advertiser_id, p.t, p.n, p.event_id, p.user_id, p.event_type
),
banded AS (
  SELECT advertiser_id,
    CASE WHEN t - anchor = 0 THEN '0s' WHEN t - anchor <= 10 THEN '1-10s' WHEN t - anchor <= 30 THEN '11-30s'
         WHEN t - anchor <= 60 THEN '31-60s' ELSE 'over 60s' END AS delay_band,
    CASE WHEN t = anchor THEN n - 1 ELSE n END AS repeats
  FROM behind
)
SELECT advertiser_id, delay_band, sum(repeats)::BIGINT AS repeats FROM banded WHERE repeats > 0 GROUP BY ALL"""

POSITION_BASED_ATTRIBUTION_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
touches AS (
  SELECT DISTINCT advertiser_id, user_id, "timestamp" AS it, creative_id FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
pairs AS (
  SELECT i.advertiser_id, i.user_id, i.event_type, i.event_timestamp, t.creative_id,
    row_number() OVER (PARTITION BY i.advertiser_id, i.user_id, i.event_type, i.event_timestamp
                       ORDER BY t.it, t.creative_id NULLS LAST) AS pos,
    count(*) OVER (PARTITION BY i.advertiser_id, i.user_id, i.event_type, i.event_timestamp) AS n
  FROM inst i JOIN touches t
    ON i.advertiser_id = t.advertiser_id AND i.user_id = t.user_id AND t.it < i.event_timestamp
),
shares AS (
  SELECT advertiser_id, creative_id, event_type,
    CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
         WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / (n - 2) END AS share
  FROM pairs
)
SELECT advertiser_id, creative_id, event_type, sum(share)::DOUBLE AS credit FROM shares GROUP BY ALL"""

FREQUENCY_RESPONSE_SQL = f"""WITH RECURSIVE {_CLICK_CTES},
bought AS (
  SELECT advertiser_id, user_id, min(event_timestamp) AS first_purchase FROM clean
  WHERE event_type = 'purchase' AND advertiser_id IS NOT NULL AND user_id IS NOT NULL
    AND event_timestamp IS NOT NULL
  GROUP BY ALL
),
per_user AS (
  SELECT m.advertiser_id, m.user_id, count(*) AS impressions, bool_or(b.first_purchase IS NOT NULL) AS converted
  FROM ad_impressions m LEFT JOIN bought b ON m.advertiser_id = b.advertiser_id AND m.user_id = b.user_id
  WHERE m.advertiser_id IS NOT NULL AND m.user_id IS NOT NULL AND m."timestamp" IS NOT NULL
    AND (b.first_purchase IS NULL OR m."timestamp" < b.first_purchase)
  GROUP BY ALL
)
SELECT advertiser_id, impressions, count(*) AS users, count(*) FILTER (WHERE converted) AS converted_users,
  (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_rate
FROM per_user GROUP BY ALL"""

CONVERSION_FUNNEL_SQL = f"""WITH RECURSIVE {_ATTRIBUTION_CTES},
reached AS (SELECT advertiser_id, user_id, min(it) AS t FROM imps GROUP BY ALL),
clicked AS (SELECT i.advertiser_id, i.user_id, min(event_timestamp) AS t FROM inst i JOIN reached r USING (advertiser_id, user_id)
  WHERE event_type = 'click' AND event_timestamp > r.t GROUP BY ALL),
visited AS (SELECT i.advertiser_id, i.user_id, min(event_timestamp) AS t FROM inst i JOIN clicked r USING (advertiser_id, user_id)
  WHERE event_type = 'visit' AND event_timestamp > r.t GROUP BY ALL),
purchased AS (SELECT i.advertiser_id, i.user_id, min(event_timestamp) AS t FROM inst i JOIN visited r USING (advertiser_id, user_id)
  WHERE event_type = 'purchase' AND event_timestamp > r.t GROUP BY ALL)
SELECT r.advertiser_id, count(*), count(c.t), count(v.t), count(p.t)
FROM reached r LEFT JOIN clicked c USING (advertiser_id, user_id) LEFT JOIN visited v USING (advertiser_id, user_id)
  LEFT JOIN purchased p USING (advertiser_id, user_id)
GROUP BY r.advertiser_id"""

# Times of March 2026, UTC.
CONVERSION_CURVE_SQL = """WITH
e AS (SELECT * FROM ad_events WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600),
i AS (SELECT * FROM ad_impressions WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600),
reached AS (SELECT advertiser_id, user_id, min("timestamp") AS t FROM i
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
times AS (
  SELECT r.advertiser_id, min(e."timestamp") IS NOT NULL AS bought,
    coalesce(min(e."timestamp"), (SELECT max("timestamp") FROM (SELECT "timestamp" FROM e UNION ALL SELECT "timestamp" FROM i))) - r.t AS s
  FROM reached r LEFT JOIN e ON e.advertiser_id = r.advertiser_id AND e.user_id = r.user_id
    AND e.event_type = 'purchase' AND e."timestamp" > r.t
  GROUP BY r.advertiser_id, r.user_id, r.t
),
delays AS (
  SELECT b.advertiser_id, b.s, b.b, count(*) AS n
  FROM (SELECT advertiser_id, s, count(*) AS b FROM times WHERE bought GROUP BY ALL) b
  JOIN times t ON t.advertiser_id = b.advertiser_id AND t.s >= b.s GROUP BY ALL
),
totals AS (SELECT advertiser_id, count(*) AS users FROM times GROUP BY ALL)
SELECT a.advertiser_id, d.day::INTEGER AS day, a.users, coalesce(sum(x.b), 0)::BIGINT AS purchasers,
  1 - coalesce(product(1 - x.b / x.n), 1) AS converted_share
FROM totals a CROSS JOIN range(1, 31) d(day) LEFT JOIN delays x ON x.advertiser_id = a.advertiser_id AND x.s <= d.day * 86400
GROUP BY ALL"""

EXPOSURE_LIFT_SQL = """WITH
exposed AS (SELECT advertiser_id, user_id, min("timestamp") AS t FROM ad_impressions
  WHERE advertiser_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
users AS (SELECT user_id FROM ad_events WHERE user_id IS NOT NULL UNION SELECT user_id FROM ad_impressions WHERE user_id IS NOT NULL),
bought AS (SELECT advertiser_id, user_id, max("timestamp") AS t FROM ad_events
  WHERE event_type = 'purchase' AND "timestamp" IS NOT NULL GROUP BY ALL),
seen AS (SELECT user_id, count(*) AS n FROM exposed GROUP BY ALL),
grid AS (
  SELECT a.advertiser_id, x.t IS NOT NULL AS is_exposed, coalesce(s.n, 0) - (x.t IS NOT NULL)::INTEGER AS others,
    b.t IS NOT NULL AND (x.t IS NULL OR b.t > x.t) AS buyer
  FROM (SELECT DISTINCT advertiser_id FROM exposed) a CROSS JOIN users u
    LEFT JOIN exposed x ON x.advertiser_id = a.advertiser_id AND x.user_id = u.user_id
    LEFT JOIN bought b ON b.advertiser_id = a.advertiser_id AND b.user_id = u.user_id
    LEFT JOIN seen s ON s.user_id = u.user_id
),
cells AS (
  SELECT advertiser_id, others, count(*) FILTER (WHERE is_exposed) AS n, count(*) FILTER (WHERE is_exposed AND buyer) AS b,
    count(*) FILTER (WHERE NOT is_exposed) AS un, count(*) FILTER (WHERE NOT is_exposed AND buyer) AS ub
  FROM grid GROUP BY ALL
),
sums AS (
  SELECT advertiser_id, coalesce(sum(n) FILTER (WHERE un > 0), 0)::BIGINT AS exposed_users,
    coalesce(sum(b) FILTER (WHERE un > 0), 0)::BIGINT AS exposed_buyers,
    coalesce(sum(n * ub / un) FILTER (WHERE un > 0), 0)::DOUBLE AS expected_buyers
  FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN expected_buyers > 0 THEN exposed_buyers / expected_buyers END AS lift FROM sums"""

_REPAIRED_TIME_AND_USER = """
  CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 WHEN "timestamp" <> 0 THEN "timestamp" END AS "timestamp",
  CASE WHEN regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN lower(user_id)
       ELSE nullif(user_id, '') END AS user_id"""

# Fullwidth characters U+FF01 to U+FF5E stand for the ASCII ones.
_FULLWIDTH, _ASCII = "".join(map(chr, range(0xFF01, 0xFF5F))), "".join(map(chr, range(0x21, 0x7F))).replace("'", "''")

ATTRIBUTION_ON_REPAIRED_LOGS_SQL = f"""WITH RECURSIVE
fixed_events AS (
  SELECT event_id, advertiser_id, {_REPAIRED_TIME_AND_USER},
    nullif(translate(trim(split_part(translate(event_type, '{_FULLWIDTH}', '{_ASCII}'), '?', 1), ' '),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS event_type
  FROM ad_events
),
fixed_impressions AS (SELECT advertiser_id, creative_id, {_REPAIRED_TIME_AND_USER} FROM ad_impressions),
{_ATTRIBUTION_CTES.replace("ad_events", "fixed_events").replace("ad_impressions", "fixed_impressions")},
logged AS ({ATTRIBUTION_REPORT_SQL}),
repaired AS (SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM attributed GROUP BY ALL)
SELECT advertiser_id, event_type, coalesce(r.events, 0), coalesce(r.users, 0), coalesce(l.events, 0), coalesce(l.users, 0)
FROM repaired r FULL JOIN logged l USING (advertiser_id, event_type)"""

ATTRIBUTION_BY_PERSON_SQL = f"""WITH RECURSIVE
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM ad_events a JOIN ad_events b USING (event_id)
  WHERE a.user_id <> '' AND b.user_id <> '' AND a.user_id <> b.user_id
),
reached AS (
  SELECT a AS user_id, a AS other FROM links
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
people AS (SELECT user_id, min(other) AS person_id FROM reached GROUP BY user_id),
person_events AS (
  SELECT "timestamp", event_id, advertiser_id, coalesce(p.person_id, e.user_id) AS user_id, event_type
  FROM ad_events e LEFT JOIN people p ON p.user_id = e.user_id
),
person_impressions AS (
  SELECT "timestamp", advertiser_id, creative_id, coalesce(p.person_id, i.user_id) AS user_id
  FROM ad_impressions i LEFT JOIN people p ON p.user_id = i.user_id
),
{_ATTRIBUTION_CTES.replace("ad_events", "person_events").replace("ad_impressions", "person_impressions")}
SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS persons FROM attributed GROUP BY ALL"""
