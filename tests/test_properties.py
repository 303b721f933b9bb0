"""Property checks of the anchored dedup over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditflow.operators.dedupe import dedupe_within
from tests import brute

rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, "a", "b"]), st.one_of(st.none(), st.integers(min_value=-200, max_value=400))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, window=st.integers(min_value=0, max_value=90), bucket=st.integers(min_value=1, max_value=120))
def test_dedup_properties(spark, rows, window, bucket):
    df = spark.createDataFrame(rows, "k STRING, t BIGINT")
    kept = dedupe_within(df, ["k"], "t", window, bucket_seconds=bucket)
    got = sorted((tuple(r) for r in kept.collect()), key=repr)
    assert got == brute.dedupe_rows(rows, [0], 1, window)
    by_key = {}
    for k, t in got:
        by_key.setdefault(k, []).append(t)
    for times in by_key.values():
        times.sort()
        assert all(b - a > window for a, b in zip(times, times[1:]))
    again = sorted((tuple(r) for r in dedupe_within(kept, ["k"], "t", window, bucket_seconds=bucket).collect()), key=repr)
    assert again == got
