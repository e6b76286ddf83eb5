import datetime as dt
import random
from decimal import Decimal

from carelake.plans.linkage import patient_record_linkage
from carelake.plans.models import appointment_outcome_model, billing_anomaly_scores
from carelake.schemas import SILVER_SCHEMAS, TABLES


def silver_of(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), SILVER_SCHEMAS[t]) for t in TABLES}


def union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key_name(r):
        name = " ".join(r[1].split()).casefold() if r[1] is not None else None
        return (name, r[3]) if name is not None and r[3] is not None else None

    def key_phone(r):
        d = "".join(ch for ch in (r[5] or "") if ch in "0123456789")
        return d[-10:] if len(d) >= 10 else None

    for fn in (key_name, key_phone):
        first = {}
        for r in rows:
            k = fn(r)
            if k is None:
                continue
            if k in first:
                a, b = find(first[k]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r[0]
    clusters = {}
    for r in rows:
        clusters.setdefault(find(r[0]), []).append(r[0])
    return {pid: (min(m), len(m)) for m in clusters.values() for pid in m}


def test_linkage_matches_union_find(spark):
    # Made-up patient records; names, dates and phone numbers are invented.
    d1, d2 = dt.date(1990, 5, 1), dt.date(1985, 2, 2)
    rows = [
        (1, "Anna  Berg", "F", d1, None, "+1 (555) 010-0001"),
        (2, " anna berg ", "F", d1, None, None),
        (3, "ANNA BERG", "F", d2, None, "5550100001"),
        (4, "Straße Ö", "M", d2, None, "12345"),
        (5, "STRASSE ö", "M", d2, None, None),
        (6, "Solo", "M", d1, None, None),
        (7, None, "M", d1, None, "999-555-0100-01"),
        (8, "Chain", "M", d1, None, "9995550100 01"),
    ]
    rng = random.Random(2)
    for i in range(9, 60):
        rows.append((i, f"N{rng.randint(0, 8)}", "F", d1 if i % 2 else d2, None, f"55500000{rng.randint(10, 14)}"))
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in patient_record_linkage(silver_of(spark, patients=rows)["patients"]).collect()}
    assert got == union_find(rows)
    assert got[5] == (4, 2)
    assert got[6] == (6, 1)


def test_outcome_model_learns_planted_signal(spark):
    # Made-up visits: doctor 1 almost always completes, doctor 2 almost never.
    rng = random.Random(4)
    docs = [(1, "A", "Cardio", 1, None, None), (2, "B", "Derm", 1, None, None)]
    pats = [(i, "p", "M", dt.date(1990, 1, 1), None, None) for i in range(200)]
    appts = []
    for i in range(3000):
        doc = 1 + i % 2
        good = rng.random() < (0.9 if doc == 1 else 0.1)
        status = "Scheduled" if i % 7 == 0 else ("Completed" if good else "Cancelled")
        appts.append((i, i % 200, doc, dt.date(2024, 1, 1) + dt.timedelta(days=i % 300), status))
    scores, metrics = appointment_outcome_model(silver_of(spark, doctors=docs, patients=pats, appointments=appts))
    assert metrics["auc"] > 0.8 and metrics["rows"] > 100
    by_doc = {}
    for r in scores.collect():
        by_doc.setdefault(r["doctor_id"], []).append(r["completion_probability"])
    assert min(by_doc[1]) > max(by_doc[2])
    assert scores.count() == len([i for i in range(3000) if i % 7 == 0])


def test_anomaly_scores_flag_planted_bill(spark):
    docs = [(1, "A", "Cardio", 1, None, None)]
    appts = [(i, i % 20, 1, dt.date(2024, 1, 1), "Completed") for i in range(400)]
    rng = random.Random(8)
    bills = [(i, i % 20, i, Decimal(str(round(rng.uniform(90, 110), 2))), "Paid", "Cash") for i in range(399)]
    bills.append((399, 19, 399, Decimal("25000.00"), "Paid", "Cash"))
    scored = billing_anomaly_scores(silver_of(spark, doctors=docs, appointments=appts, billing=bills))
    top = scored.orderBy(scored["anomaly_score"].desc()).first()
    assert top["bill_id"] == 399 and top["is_anomaly"]
    assert scored.where("is_anomaly").count() <= 5


def test_own_outcome_does_not_leak_into_rates(spark):
    # Made-up visits, one per patient: doctor 1 completes a tenth of them, doctor 2 nine tenths.
    day = dt.date(2024, 1, 9)
    done = [(i, i, 1 + i % 2, day, "Completed" if (i // 2 % 10 == 0) == (i % 2 == 0) else "Cancelled") for i in range(4000)]
    due = [(5000 + d, 5000 + d, d, day, "Scheduled") for d in (1, 2)]
    schema = "appointment_id long, patient_id long, doctor_id long, appointment_date date, status string"
    doctors = spark.createDataFrame([(1, "ENT"), (2, "ENT")], "doctor_id long, specialization string")
    scores, _ = appointment_outcome_model({"appointments": spark.createDataFrame(done + due, schema), "doctors": doctors})
    chance = {r.doctor_id: r.completion_probability for r in scores.collect()}
    assert abs(chance[1] - 0.1) < 0.05 and abs(chance[2] - 0.9) < 0.05


def test_reminder_answers_before_the_visit_tell_outcomes(spark):
    # Made-up visits that differ only in how the last reminder was answered; a later answer says the opposite.
    day, answers = dt.date(2024, 1, 9), ("confirmed", "asked to move")
    noon = dt.datetime(2024, 1, 9, 12)
    done = [(i, i, 1, day, "Completed" if (i // 2 % 10 == 0) == (i % 2 == 1) else "Cancelled") for i in range(2000)]
    due = [(5000 + i, 5000 + i, 1, day, "Scheduled") for i in range(3)]
    log = [
        (i, noon - dt.timedelta(days=9), "web", [(noon - dt.timedelta(days=1), answers[i % 2]), (noon + dt.timedelta(days=1), answers[1 - i % 2])])
        for i in [*range(2000), 5000, 5001]
    ]
    schema = "appointment_id long, booked_at timestamp, channel string, reminders array<struct<sent_at timestamp, answer string>>"
    silver = silver_of(spark, doctors=[(1, "A", "ENT", 1, None, None)], appointments=done + due)
    scores, metrics = appointment_outcome_model(silver, spark.createDataFrame(log, schema))
    chance = {r.appointment_id: r.completion_probability for r in scores.collect()}
    assert chance[5000] > 0.8 and chance[5001] < 0.2 and 0 < chance[5002] < 1
    assert metrics["auc"] > 0.8


def test_features_are_joined_once(spark):
    # Made-up visits.
    day = dt.date(2024, 1, 9)
    visits = [(i, i % 9, 1 + i % 2, day, ("Completed", "Cancelled", "Scheduled")[i % 3]) for i in range(90)]
    scores, _ = appointment_outcome_model(silver_of(spark, doctors=[(1, "A", "ENT", 1, None, None)], appointments=visits))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert scores.count() == 30
