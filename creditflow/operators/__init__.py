"""DataFrame operators: dedup, as-of joins and attribution."""

from creditflow.operators.asof import asof_backward, asof_forward_earliest
from creditflow.operators.attribution import (
    asof_last_touch,
    attribute,
    attribute_first_touch,
    candidate_pairs,
    event_instants,
    first_event_after_impressions,
    first_from_pairs,
    first_response,
    impression_history,
    impression_times,
    join_event_history,
    latest_from_pairs,
    latest_impression_per_event,
    matched_instants,
    prior_impressions,
)
from creditflow.operators.heavy_hitters import heavy_hitters
from creditflow.operators.linear import linear_credit, position_based_credit
from creditflow.operators.running import running_sum
from creditflow.operators.dedupe import (
    clean_events,
    click_history,
    dedupe_clicks,
    dedupe_within,
    filter_clicks,
    filter_non_clicks,
)

__all__ = [
    "heavy_hitters",
    "linear_credit",
    "position_based_credit",
    "running_sum",
    "asof_backward",
    "asof_forward_earliest",
    "asof_last_touch",
    "attribute",
    "attribute_first_touch",
    "candidate_pairs",
    "event_instants",
    "first_event_after_impressions",
    "first_from_pairs",
    "first_response",
    "impression_history",
    "impression_times",
    "join_event_history",
    "latest_from_pairs",
    "latest_impression_per_event",
    "matched_instants",
    "prior_impressions",
    "clean_events",
    "click_history",
    "dedupe_clicks",
    "dedupe_within",
    "filter_clicks",
    "filter_non_clicks",
]
