"""creditflow: last-touch advertising attribution as Spark DataFrame jobs.

Impressions (ads shown) and events (user actions logged by advertisers'
trackers) go in; repeated clicks are removed, each event is credited to the
latest strictly earlier impression of the same advertiser and user, only the
first event of each type per credited impression counts, and reports are
produced per advertiser and event type.

Every step is a plain function from DataFrames to a DataFrame, built from
Spark's own operators so Catalyst can prune, push down and plan the job.
"""

from creditflow.schemas import EVENT_SCHEMA, IMPRESSION_SCHEMA, schema_for

__all__ = ["EVENT_SCHEMA", "IMPRESSION_SCHEMA", "schema_for"]
