"""The delay model beats a constant prediction on a held-out day."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from transitlake.operators.model import delay_features, train_and_score


def test_model_beats_mean_on_live_day(spark):
    # made-up runs whose delay grows along the trip, slower on route A
    rnd = random.Random(2)
    rows = []
    for day in range(4):
        date = dt.date(2025, 3, 3 + day)
        for trip in range(30):
            route = "A" if trip % 2 else "B"
            delay = rnd.randint(-60, 240)
            for seq in range(1, 9):
                delay += rnd.randint(0, 40) + (25 if route == "A" else 0)
                sched = dt.datetime(2025, 3, 3 + day, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=3 * seq)
                rows.append(("OP", route, f"T{trip}", date, seq, f"S{seq}", sched, sched + dt.timedelta(seconds=delay), delay))
    delays = spark.createDataFrame(
        rows, "source string, route_id string, trip_id string, service_date date, stop_sequence bigint, stop_id string, "
              "scheduled_time timestamp, predicted_time timestamp, delay_secs bigint")
    days = spark.createDataFrame([(dt.date(2025, 3, 3 + d), 0.1 * d, 0.0) for d in range(4)],
                                 "service_date date, region_prcp double, region_snow double")
    scored = train_and_score(delay_features(delays, days)).cache()
    assert scored.count() == len(rows)
    live = scored.where(F.col("split") == "live")
    assert live.select("service_date").distinct().count() == 1
    mean = scored.where(F.col("split") == "train").agg(F.avg("delay_secs")).first()[0]
    mae = live.agg(F.avg(F.abs(F.col("delay_secs") - F.col("predicted_delay_secs")))).first()[0]
    baseline = live.agg(F.avg(F.abs(F.col("delay_secs") - F.lit(mean)))).first()[0]
    assert mae < 0.5 * baseline
