"""Heat waves from streamed station readings."""

import datetime as dt
import random

from urbanheat.sources.tables import STATIONS_SCHEMA
from urbanheat.streaming.heatwaves import heat_waves, keep_hot_days

START = dt.date(2023, 6, 1)


def day(n):
    return START + dt.timedelta(days=n)


def plain(readings):
    """Runs of three or more hot days, found day by day."""
    found = set()
    for station in {r[0] for r in readings}:
        hot = {r[2]: r[3] for r in readings if r[0] == station and r[3] is not None and 30 <= r[3] < float("inf")}
        for first in hot:
            if first - dt.timedelta(days=1) not in hot:
                run = [first]
                while run[-1] + dt.timedelta(days=1) in hot:
                    run.append(run[-1] + dt.timedelta(days=1))
                if len(run) >= 3:
                    found.add((station, first, run[-1], len(run), max(hot[d] for d in run)))
    return found


def test_any_arrival_order_and_a_restart_give_the_same_heat_waves(spark, scratch):
    rng = random.Random(6)
    odd = [None, float("nan"), float("inf"), -99.9, 29.9]
    rows = [(s, "a", day(n), rng.choice(odd) if rng.random() < 0.2 else 30 + round(rng.random() * 9, 1), 15.0) for s in ("s1", "s2") for n in range(90)]
    sent = rows + rows[:30]
    rng.shuffle(sent)
    for part in range(2):
        for i in range(part * 3, part * 3 + 3):
            spark.createDataFrame(sent[i::6], STATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/readings")
        hot = keep_hot_days(spark, f"{scratch}/readings", f"{scratch}/state", max_files=1)
    got = {(r.station_id, r.first_day, r.last_day, r.days, r.peak_C) for r in heat_waves(hot).collect()}
    assert got == plain([r for r in rows if r[3] == r[3]])
    again = keep_hot_days(spark, f"{scratch}/readings", f"{scratch}/state")
    assert again.count() == hot.count()


def test_no_hot_days(spark, scratch):
    spark.createDataFrame([("s", "a", START, 12.0, 3.0)], STATIONS_SCHEMA).write.parquet(f"{scratch}/readings")
    assert heat_waves(keep_hot_days(spark, f"{scratch}/readings", f"{scratch}/state")).count() == 0
