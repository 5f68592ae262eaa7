"""Property checks of the alert period choice and the informed-entity explode."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import feed_message, payload_rows
from transitlake.operators import realtime as rt

AS_OF = 1000

bound = st.one_of(st.none(), st.integers(min_value=0, max_value=2000))
period = st.tuples(bound, bound)
alert = st.tuples(st.lists(period, max_size=4), st.integers(min_value=0, max_value=3))


def expected(periods):
    """The rule stated directly: active periods, greatest start, first on ties."""
    active = [
        (s, e) for s, e in periods
        if (s or 0) <= AS_OF and (e is None or e == 0 or AS_OF <= e)
    ]
    best = None
    for s, e in active:
        if best is None or (s or 0) > (best[0] or 0):
            best = (s, e)
    return (None, None) if best is None else (best[0] or 0, best[1] or 0)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(alert, min_size=1, max_size=60))
def test_period_choice_and_row_counts(spark, alerts):
    msg = feed_message()
    for i, (periods, selectors) in enumerate(alerts):
        al = msg.entity.add(id=f"a{i}").alert
        al.SetInParent()
        for s, e in periods:
            p = al.active_period.add()
            if s is not None:
                p.start = s
            if e is not None:
                p.end = e
        for j in range(selectors):
            al.informed_entity.add(route_id=f"r{j}")
    snaps = payload_rows(spark, [{"feed": "alerts", "content": msg.SerializeToString()}])
    decoded = rt.decoded_payloads(snaps, "alerts", kinds=("alert",))
    rows = rt.alert_rows(rt.feed_entities(decoded), as_of=F.lit(AS_OF).cast("bigint")).collect()
    by_alert = {}
    for r in rows:
        by_alert.setdefault(r["entity_index"], []).append(r)
    for i, (periods, selectors) in enumerate(alerts):
        got = by_alert[i]
        assert len(got) == max(1, selectors)
        assert {(r["start"], r["end"]) for r in got} == {expected(periods)}
