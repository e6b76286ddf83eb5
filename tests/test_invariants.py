import datetime as dt

from pyspark.sql import functions as F

from carelake.plans.quality import silver_constraint_report
from carelake.plans.silver import build_silver, clean_all, read_silver, silver_rows
from carelake.schemas import KEYS, TABLES
from carelake.sources.raw import read_raw

AS_OF = dt.date(2025, 1, 1)


def test_partition_count_changes_nothing(spark, small_dir):
    raw = read_raw(spark, small_dir)
    results = []
    for n in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            ann = clean_all({t: df.repartition(int(n)) for t, df in raw.items()}, AS_OF)
            results.append({t: sorted(silver_rows(ann[t], t).collect()) for t in TABLES})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_counts_add_up_and_constraints_hold(spark, small_dir, warehouse):
    counts = build_silver(spark, read_raw(spark, small_dir), warehouse, AS_OF, "inv").collect()
    for r in counts:
        assert r["checked"] == r["valid"] + r["rejected"]
        assert r["stored"] <= r["valid"]
    silver = {t: read_silver(spark, warehouse, t) for t in TABLES}
    for t in TABLES:
        assert silver[t].count() == silver[t].select(KEYS[t]).distinct().count()
    report = {r["rule"]: r["violations"] for r in silver_constraint_report(silver, AS_OF).collect()}
    assert report and all(v == 0 for v in report.values())

    tampered = dict(silver)
    tampered["patients"] = silver["patients"].unionByName(silver["patients"].limit(2))
    tampered["appointments"] = silver["appointments"].withColumn(
        "doctor_id", F.when(F.col("appointment_id") == silver["appointments"].first()["appointment_id"], F.lit(-99)).otherwise(F.col("doctor_id"))
    )
    tampered["billing"] = silver["billing"].withColumn("payment_method", F.lit("cash"))
    bad = {r["rule"]: r["violations"] for r in silver_constraint_report(tampered, AS_OF).collect()}
    assert bad["patients.patient_id_unique"] == 4
    assert bad["appointments.doctor_id_parent"] == 1
    assert bad["billing.payment_method_allowed"] == silver["billing"].count()
