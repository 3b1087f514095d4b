"""Alerts that arrive over many batches equal those worked out over all incidents at once."""

import datetime as dt
import os
import random

from faultline.sources.tables import RAW_SCHEMA
from faultline.streaming import alerts
from faultline.streaming.continuous import landed_stream

START = dt.datetime(2026, 6, 1)


def made_up_loads(seed, count=900):
    """Loads in order: bursts on few servers, some loaded late or again, some not critical."""
    rng = random.Random(seed)
    loads = []
    for i in range(count):
        at = START + dt.timedelta(minutes=rng.choice([0, 90, 400]) + rng.randrange(100), seconds=rng.choice([0, 0, 30]))
        for again in range(rng.choice([1, 1, 1, 2])):
            loaded = at + dt.timedelta(minutes=rng.choice([0, 1, 5, 10, 11]) + 200 * again)
            severity = rng.choice(["CRITICAL", "critical", "INFO", "WARNING"])
            loads.append((f"i{i}", at + dt.timedelta(minutes=again), rng.choice(["APP-1", "DB-2", None, "APP-1"]), None, None, severity, None, None, None, None, loaded))
    return sorted(loads, key=lambda load: load[-1])


def expected(loads, rule):
    seen, times = set(), {}
    for load in loads:
        if load[0] not in seen:
            seen.add(load[0])
            if load[5].upper() == "CRITICAL" and load[2] and load[1] <= load[-1] <= load[1] + rule.allowance:
                times.setdefault(load[2], []).append(load[1])
    found = []
    for server, ats in times.items():
        last = None
        for at in sorted(set(ats)):
            n = sum(at - rule.window < other <= at for other in ats)
            if n >= rule.enough and (last is None or at - last >= rule.quiet):
                last = at
                found.append((server, at, n))
    return sorted(found)


def test_batches_raise_each_alert_once(spark, tmp_path):
    rule = alerts.AlertRule(enough=4)
    loads = made_up_loads(seed=5)
    source, root = f"{tmp_path}/landed", f"{tmp_path}/alerts"
    # An incident's loads at one instant are copies, so files may be cut anywhere.
    size = len(loads) // 5 + 1
    for i in range(0, len(loads), size):
        spark.createDataFrame(loads[i:i + size], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        alerts.start_alerts(landed_stream(spark, source), root, rule).awaitTermination()
    assert len([f for f in os.listdir(f"{root}/alerts") if f != "batch_id=-1"]) >= 5
    wanted = expected(loads, rule)
    assert len(wanted) > 5
    assert sorted(map(tuple, alerts.read_alerts(spark, root, rule, with_open=True).collect())) == wanted
    # What is stored is final: only the latest incidents may still be open.
    stored = sorted(map(tuple, alerts.read_alerts(spark, root, rule).collect()))
    assert set(stored) <= set(wanted) and len(stored) >= len(wanted) - 2
