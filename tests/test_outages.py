"""Outages, on incidents made up for the test."""

import datetime as dt

from faultline.operators import outages

NOW = dt.datetime(2026, 6, 3, 10, 59)


def test_only_chains_are_searched_for_connections(spark, monkeypatch):
    """A burst over two hours on two units, which a shared database connects."""
    rows = [(f"i{u}-{n:03d}", NOW + dt.timedelta(seconds=n), f"APP-{u}", "CRITICAL", '{"database": "orders"}' if n == 100 else None) for u in (1, 2) for n in range(200)]
    rows.append(("alone", NOW - dt.timedelta(hours=1), None, "critical", None))
    incidents = spark.createDataFrame(rows, "incident_id string, incident_timestamp timestamp_ntz, server_id string, severity string, metadata string")
    searched = []
    search = outages.connected_components
    monkeypatch.setattr(outages, "connected_components", lambda edges: searched.append(edges.count()) or search(edges))
    found = {r.incident_id: r.outage_id for r in outages.assign_outages(incidents).collect()}
    assert found == {i: "alone" if i == "alone" else "i1-000" for i, *_ in rows}
    assert searched[0] < 10
