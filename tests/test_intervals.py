"""The interval lookup equals a brute-force scan of the boundary list."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemetrics.operators.intervals import locate_between

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)
minutes = st.integers(min_value=0, max_value=60 * 24 * 20)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(bounds=st.lists(minutes, min_size=0, max_size=12, unique=True),
       points=st.lists(st.one_of(st.none(), minutes), min_size=1, max_size=30),
       broadcast=st.booleans())
def test_locate_between_matches_brute_force(spark, bounds, points, broadcast):
    b = [BASE + dt.timedelta(minutes=m) for m in bounds]
    ts = [None if p is None else BASE + dt.timedelta(minutes=p) for p in points]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id int, ts timestamp")
    boundaries = spark.createDataFrame([(x,) for x in b], "w timestamp")
    out = locate_between(rows, "ts", boundaries, "w", "before", "after",
                         broadcast_rows=10**6 if broadcast else 0).collect()
    got = {r["id"]: (r["before"], r["after"]) for r in out}
    assert len(out) == len(ts)
    for i, t in enumerate(ts):
        if t is None:
            want = (None, None)
        else:
            before = max((x for x in b if x < t), default=None)
            after = min((x for x in b if x >= t), default=None)
            want = (before, after)
        g = tuple(v.astimezone(UTC) if v is not None else None for v in got[i])
        assert g == want, (i, t, g, want)
