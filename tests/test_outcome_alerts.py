"""Alerts on visits without an outcome, on rows made up for the tests and against a plain loop."""

import datetime as dt
import random

from carelake.streaming.outcome_alerts import alert_batch_writer, outcome_alerts, start_outcome_alerts
from tests.helpers import raw_frame

RUNS = [dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=7 * i) for i in range(8)]


def visit(i, day, status, at):
    return {"appointment_id": i, "appointment_date": day, "status": status, "_at": RUNS[at]}


def plain_alerts(rows):
    """What a loop over runs and visits finds; ids and dates must be readable or None."""
    known, alerts = {}, {}
    for at in RUNS:
        for r in (r for r in rows if r["_at"] == at):
            day, status = known.get(int(r["appointment_id"]), (None, None))
            new_day = r["appointment_date"] and dt.date.fromisoformat(r["appointment_date"])
            known[int(r["appointment_id"])] = (new_day or day, r["status"] or status)
        for i, (day, status) in known.items():
            if i not in alerts and status == "Scheduled" and day and (at.date() - day).days >= 14:
                alerts[i] = (day, at)
    return alerts


def found(spark, wh):
    rows = outcome_alerts(spark, wh).collect()
    alerts = {r.appointment_id: (r.appointment_date, r.alerted_at) for r in rows}
    assert len(alerts) == len(rows)
    return alerts


def test_visits_are_judged_after_every_run(spark, warehouse):
    rng = random.Random(3)
    pick = lambda at: visit(str(rng.randrange(40)), rng.choice([None, f"2024-01-{rng.randrange(1, 32):02d}"]), rng.choice(["Scheduled", "Scheduled", "Completed", None]), at)
    rows = sorted((pick(rng.choice([0, 1, 2, 4, 7])) for _ in range(120)), key=lambda r: r["_at"])
    # Runs without a row of any visit that can be read count too.
    rows += [{"appointment_id": "junk", "_at": at} for at in RUNS]
    expected = plain_alerts([r for r in rows if r["appointment_id"] != "junk"])
    write = alert_batch_writer(warehouse)
    for epoch, (first, last) in enumerate([(0, 0), (1, 3), (4, 4), (5, 7)]):
        batch = raw_frame(spark, "appointments", [{**r, "_line": i} for i, r in enumerate(rows) if RUNS[first] <= r["_at"] <= RUNS[last]])
        write(batch, epoch)
        if epoch % 2:  # delivered again, as after a stop
            write(batch, epoch)
    assert len(expected) > 10 and found(spark, warehouse) == expected


def test_stream_goes_on_after_a_stop(spark, warehouse, tmp_path):
    drop, saved = str(tmp_path / "drop"), warehouse.path("saved")
    for i, rows in enumerate(([visit(" 07 ", "2024-01-02", " scheduled", 0)], [visit("8", "2024-01-20", "Scheduled", 2)], [visit("7", None, "Completed", 3), visit("8", "2024-01-02", "", 3)])):
        raw_frame(spark, "appointments", rows).write.parquet(f"{drop}/{i}")
        start_outcome_alerts(spark, drop, warehouse, saved).awaitTermination()
    assert found(spark, warehouse) == {8: (dt.date(2024, 1, 2), RUNS[3])}
    start_outcome_alerts(spark, drop, warehouse, saved).awaitTermination()
    assert len(found(spark, warehouse)) == 1
