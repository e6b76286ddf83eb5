"""Runnable jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the raw tables as Parquet (``patients.parquet``,
``doctors.parquet``, ...). Silver and the marts are built once for each state of
these tables into stored layers (see ``carelake.workspace``) and read from there.
``as_of`` (the date birth dates and ages are judged against) defaults to today.
Jobs that load into layers take ``store``, the folder of a warehouse that earlier
runs may have filled; without it they use one of this application.
"""

from __future__ import annotations

import datetime as dt
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans import (
    approx,
    changes,
    corrections,
    eda,
    erasure,
    export,
    forecast,
    gold,
    histories,
    incremental,
    ingest,
    linkage,
    marts_extra,
    models,
    persons,
    quality,
    reconcile,
    refresh,
    research,
    withdrawal,
)
from carelake.plans.publish import build_gold, read_gold
from carelake.plans.silver import AUDIT_COLUMNS, build_silver, build_silver_strictly, read_audit, read_silver
from carelake.schemas import TABLES
from carelake.sources import landed as landed_src
from carelake.sources.raw import read_raw, read_table
from carelake.sources.storage import Warehouse, write_counted, literal_frame
from carelake.workspace import (
    DEFAULT_RUN_ID,
    corrected_warehouse,
    gold_tables,
    gold_warehouse,
    load_silver,
    named_warehouse,
    silver_load_counts,
    silver_tables,
    silver_warehouse,
)

AsOf = dt.date | str | None


# Silver -------------------------------------------------------------------


def silver_patients(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Typed silver patients, one row per patient id."""
    return silver_tables(spark, data_dir, as_of)["patients"]


def silver_doctors(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Typed silver doctors, one row per doctor id."""
    return silver_tables(spark, data_dir, as_of)["doctors"]


def silver_appointments(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Silver appointments whose patient and doctor exist in silver."""
    return silver_tables(spark, data_dir, as_of)["appointments"]


def silver_prescriptions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Silver prescriptions tied to a silver appointment."""
    return silver_tables(spark, data_dir, as_of)["prescriptions"]


def silver_billing(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Silver bills with exact amounts, tied to silver patients and appointments."""
    return silver_tables(spark, data_dir, as_of)["billing"]


def silver_build(spark: SparkSession, data_dir: str, as_of: AsOf = None, rerun: bool = False) -> DataFrame:
    """Clean all raw tables into silver, parents first; counts per table.

    Each call loads into new layers, which later jobs read. ``rerun=True`` runs
    the load over the stored silver instead, which inserts nothing and reports
    the same counts.
    """
    if not rerun:
        return silver_load_counts(spark, load_silver(spark, data_dir, as_of))
    wh = silver_warehouse(spark, data_dir, as_of)
    return build_silver(spark, read_raw(spark, data_dir), wh, as_of, DEFAULT_RUN_ID)


def reject_audit(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every raw row rejected by the cleaners, with raw values, table and reason."""
    wh = silver_warehouse(spark, data_dir, as_of)
    return read_audit(spark, wh).select(*AUDIT_COLUMNS)


# Marts ----------------------------------------------------------------------


def _mart(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        return gold.ordered_mart(name, silver_tables(spark, data_dir, as_of), as_of)

    job.__name__ = name
    job.__doc__ = gold.MARTS[name].__doc__
    return job


revenue_by_department = _mart("revenue_by_department")
revenue_by_payment_method = _mart("revenue_by_payment_method")
total_revenue = _mart("total_revenue")
revenue_monthly = _mart("revenue_monthly")
appointment_utilization_doctor = _mart("appointment_utilization_doctor")
appointment_utilization_patient = _mart("appointment_utilization_patient")
doctor_performance = _mart("doctor_performance")
patient_insights = _mart("patient_insights")
medicine_utilization = _mart("medicine_utilization")
outstanding_revenue = _mart("outstanding_revenue")
appointments_summary = _mart("appointments_summary")
total_patients = _mart("total_patients")
dashboard_summary = _mart("dashboard_summary")


def gold_build(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rebuild and publish all thirteen marts; one row per mart with its row count."""
    wh = silver_warehouse(spark, data_dir, as_of)
    return build_gold(spark, silver_tables(spark, data_dir, as_of), wh, "gold", as_of)


# Profiles -------------------------------------------------------------------


def _analysis(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        return eda.ANALYSES[name](silver_tables(spark, data_dir, as_of))

    job.__name__ = name
    job.__doc__ = eda.ANALYSES[name].__doc__
    return job


eda_appointments_per_doctor = _analysis("eda_appointments_per_doctor")
eda_billing_iqr = _analysis("eda_billing_iqr")
eda_billing_histogram = _analysis("eda_billing_histogram")
eda_daily_appointments = _analysis("eda_daily_appointments")
eda_status_distribution = _analysis("eda_status_distribution")
eda_medicines_per_prescription = _analysis("eda_medicines_per_prescription")
eda_billing_boxplot = _analysis("eda_billing_boxplot")
eda_gender_distribution = _analysis("eda_gender_distribution")
eda_appointments_by_weekday = _analysis("eda_appointments_by_weekday")
eda_billing_by_method = _analysis("eda_billing_by_method")

REPORT_SCHEMA = T.StructType([T.StructField("analysis", T.StringType()), T.StructField("rows", T.LongType())])


def eda_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Compute and store all profiles whose columns are there; one row per analysis with its row count."""
    wh = silver_warehouse(spark, data_dir, as_of)
    silver = silver_tables(spark, data_dir, as_of)

    def store(item) -> tuple[str, int]:
        name, fn = item
        return name, write_counted(fn(silver), wh.path("eda", name))

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(store, eda.possible_analyses(silver).items()))
    return literal_frame(spark, rows, REPORT_SCHEMA)


# Reconciliation -------------------------------------------------------------


def _check(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        return reconcile.CHECKS[name](silver_tables(spark, data_dir, as_of), gold_tables(spark, data_dir, as_of))

    job.__name__ = name
    job.__doc__ = reconcile.CHECKS[name].__doc__
    return job


reconcile_patients = _check("reconcile_patients")
reconcile_appointments = _check("reconcile_appointments")
reconcile_completed = _check("reconcile_completed")
reconcile_billed = _check("reconcile_billed")
reconcile_paid = _check("reconcile_paid")
reconcile_department = _check("reconcile_department")


def reconcile_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """All reconciliation checks of the stored marts against silver."""
    return reconcile.reconcile_report(silver_tables(spark, data_dir, as_of), gold_tables(spark, data_dir, as_of))




# Further marts -------------------------------------------------------------


def patient_account_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row per silver patient with visits, completions, last visit, paid and pending amounts."""
    return marts_extra.patient_account_summary(silver_tables(spark, data_dir, as_of))


def doctor_monthly_appointments(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Appointments per doctor and month, split by status."""
    return marts_extra.doctor_monthly_appointments(silver_tables(spark, data_dir, as_of))


def specialization_revenue_monthly(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Paid revenue per specialization and appointment month."""
    return marts_extra.specialization_revenue_monthly(silver_tables(spark, data_dir, as_of))


def prescription_duration_by_medicine(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per medicine: prescriptions, how many state a duration, mean and longest duration."""
    return marts_extra.prescription_duration_by_medicine(silver_tables(spark, data_dir, as_of))


def top_medicines_by_specialization(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The three most prescribed medicines within each doctor specialization."""
    return marts_extra.top_medicines_by_specialization(silver_tables(spark, data_dir, as_of))


# Approximate statistics ----------------------------------------------------


def approx_billing_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Approximate quartiles and upper percentiles of bill amounts."""
    return approx.approx_billing_quantiles(silver_tables(spark, data_dir, as_of))


def approx_distinct_patients_per_doctor(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct patients per doctor."""
    return approx.approx_distinct_patients_per_doctor(silver_tables(spark, data_dir, as_of))


def approx_top_medicines(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Medicines above one percent of prescriptions, with counts."""
    return approx.approx_top_medicines(silver_tables(spark, data_dir, as_of))


# Data quality -----------------------------------------------------------------


def reject_reason_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rejected raw rows per table and rule, with their share of the table."""
    return quality.reject_reason_summary(reject_audit(spark, data_dir, as_of), read_raw(spark, data_dir))


def orphan_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per parent-child link: raw child rows whose parent is not a stored silver key."""
    return quality.orphan_report(read_raw(spark, data_dir), silver_tables(spark, data_dir, as_of))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that arrive more than once in the raw extracts."""
    return quality.duplicate_key_report(read_raw(spark, data_dir))


def cascade_rejections(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Children rejected for a missing parent: parent rejected versus never arrived."""
    return quality.cascade_rejections(reject_audit(spark, data_dir, as_of), read_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, length and padding profile of every raw source column."""
    return quality.column_profile(read_raw(spark, data_dir))


def silver_constraint_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Violations of every declared constraint in the stored silver tables."""
    return quality.silver_constraint_report(silver_tables(spark, data_dir, as_of), as_of)


# Landed files -----------------------------------------------------------------


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed CSV as text cells: path, record_no, column_no, column_name, value."""
    return landed_src.cells(landed_src.parse_landed(_landed(spark, data_dir))).select(
        "path", "record_no", "column_no", "column_name", "value"
    )


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: data records, entirely missing records and records kept."""
    landed = _landed(spark, data_dir)
    return landed_src.empty_record_counts(landed, landed_src.parse_landed(landed))


def tidy_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each landed file keeps after dropping empty columns, with normalised names."""
    kept = landed_src.tidy_columns(landed_src.parse_landed(_landed(spark, data_dir)))
    return kept.select("path", (F.col("tidy_no") - 1).alias("position"), F.col("tidy_name").alias("name")).orderBy("path", "position")


def file_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 and byte size of every landed file."""
    return landed_src.checksums(_landed(spark, data_dir))


def extract_tabs(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Land each source tab as a tidy CSV in the warehouse; rows, columns, path and MD5 per file."""
    wh = silver_warehouse(spark, data_dir, as_of)
    return ingest.extract_tabs(spark, _landed(spark, data_dir), wh.path("extract"))


def bronze_load(spark: SparkSession, data_dir: str, refresh: bool = False, store: str | None = None) -> DataFrame:
    """Append landed files that bronze does not have yet, by header name; the load manifest."""
    wh = named_warehouse(spark, data_dir, "bronze", store)
    return ingest.bronze_load(spark, _landed(spark, data_dir), wh, refresh)


def mart_changes(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: str | None = None) -> DataFrame:
    """Load newly landed files onto stored layers, refresh silver and marts, and report what changed in each mart.

    With ``store``, the layers there are extended and must exist. Without it, a
    first run builds them from the raw tables alone.
    """
    raw = read_raw(spark, data_dir)
    if store is None:
        first = Warehouse.fresh(spark, "marts")
        build_silver(spark, raw, first, as_of, "first")
        build_gold(spark, {t: read_silver(spark, first, t) for t in TABLES}, first, "first", as_of)
        store = first.root
    return changes.load_and_compare(spark, raw, _landed(spark, data_dir), Warehouse(store), as_of)


# Corrections ----------------------------------------------------------------------


def apply_corrections(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bring silver and the marts up to the last valid version of every row; the dashboard's measures before and after."""
    before = gold.dashboard_summary(silver_tables(spark, data_dir, as_of))
    after = read_gold(spark, corrected_warehouse(spark, data_dir, as_of))["dashboard_summary"]
    return corrections.compare_summaries(before, after)


def visit_billing_audit(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Visits and bills that don't fit together, by the last valid version of each."""
    wh = corrected_warehouse(spark, data_dir, as_of)
    return corrections.visit_billing_audit({t: read_silver(spark, wh, t) for t in TABLES}, reject_audit(spark, data_dir, as_of))


def reminder_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visits end, by how far ahead they were booked and how patients answered the reminders."""
    return corrections.reminder_outcomes(read_raw(spark, data_dir)["appointments"], read_table(spark, data_dir, "bookings"))


def merge_duplicate_patients(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: str | None = None) -> DataFrame:
    """Merge patients registered more than once, in a new copy of silver and its marts; the removed ids and what moved.

    ``store`` names the folder for that copy, to load into later.
    """
    target = Warehouse(store) if store else Warehouse.fresh(spark, "persons")
    return persons.merge_duplicates(spark, silver_warehouse(spark, data_dir, as_of), target, as_of)


def withdraw_extract(
    spark: SparkSession, data_dir: str, run: dt.datetime | None = None, as_of: AsOf = None, store: str | None = None
) -> DataFrame:
    """Take an extract run (default: the latest) back out of a new copy of all layers; what each table lost.

    ``store`` names the folder for that copy.
    """
    target = Warehouse(store) if store else Warehouse.fresh(spark, "withdrawn")
    return withdrawal.withdraw_run(spark, read_raw(spark, data_dir), silver_tables(spark, data_dir, as_of), target, run, as_of)


def erase_inactive_patients(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, as_of: AsOf = None, store: str | None = None
) -> DataFrame:
    """Erase patients not seen since ``cutoff``, and their visits, from a new copy of all layers; rows removed and kept per table.

    ``store`` names the folder for that copy.
    """
    target = Warehouse(store) if store else Warehouse.fresh(spark, "erased")
    return erasure.erase_inactive(spark, read_raw(spark, data_dir), read_table(spark, data_dir, "bookings"), target, cutoff, as_of)


# Incremental load ---------------------------------------------------------------


def silver_incremental_load(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, runs_per_step: int | None = None, store: str | None = None
) -> DataFrame:
    """Load raw extracts into silver one extract run at a time; per-run counts.

    Calling it again resumes at the first unfinished run (and inserts nothing
    once every run is finished).
    """
    wh = named_warehouse(spark, data_dir, "incremental", store)
    return incremental.incremental_load(spark, read_raw(spark, data_dir), wh, as_of, runs_per_step=runs_per_step)


def retry_rejected_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: str | None = None) -> DataFrame:
    """Clean rejected rows again after an incremental load; rows recovered per table and extract run.

    Without ``store``, the raw extracts are first loaded into a new one.
    """
    wh = Warehouse(store) if store else Warehouse.fresh(spark, "retry")
    incremental.incremental_load(spark, read_raw(spark, data_dir), wh, as_of)
    return incremental.retry_rejected(spark, wh, as_of)


def silver_strict_load(spark: SparkSession, data_dir: str, as_of: AsOf = None, store: str | None = None) -> DataFrame:
    """Load silver until a table has rows that break a declared constraint; those rows, none if all is loaded."""
    wh = Warehouse(store) if store else Warehouse.fresh(spark, "strict")
    return build_silver_strictly(spark, read_raw(spark, data_dir), wh, as_of)


# Export and the whole chain ----------------------------------------------------


def gold_export(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Export every published mart as header-first CSV; rows and fingerprint per mart."""
    wh = gold_warehouse(spark, data_dir, as_of)
    return export.gold_export(spark, gold_tables(spark, data_dir, as_of), wh.path("export"))


def table_fingerprint(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Order-independent fingerprint and row count of each mart as exported."""
    return export.table_fingerprints(gold_tables(spark, data_dir, as_of))


def full_refresh(
    spark: SparkSession, data_dir: str, stage: str = "all", as_of: AsOf = None, run_id: str = "refresh", store: str | None = None
) -> DataFrame:
    """Run extract, bronze, silver, gold and export (or one stage over the stored ones before it); stored table counts."""
    wh = named_warehouse(spark, data_dir, "refresh", store)
    return refresh.run_refresh(spark, data_dir, wh, stage, as_of, run_id)


# Linkage and learned scores ------------------------------------------------------


def patient_record_linkage(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clusters of silver patient records sharing name and birth date or phone number."""
    return linkage.patient_record_linkage(silver_tables(spark, data_dir, as_of)["patients"])


def appointment_outcome_model(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Completion probability of every still-scheduled silver appointment."""
    scores, _ = models.appointment_outcome_model(silver_tables(spark, data_dir, as_of), read_table(spark, data_dir, "bookings"))
    return scores


def billing_anomaly_scores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Robust anomaly scores of silver bills in their specialization, method and patient context."""
    return models.billing_anomaly_scores(silver_tables(spark, data_dir, as_of))


def weekly_visit_forecast(spark: SparkSession, data_dir: str, origin: dt.date | None = None, as_of: AsOf = None) -> DataFrame:
    """Visits expected per specialization in the four weeks from ``origin``, from what was known then."""
    return forecast.weekly_visit_forecast(read_raw(spark, data_dir), origin, as_of)


def superseded_versions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Silver appointments and bills whose latest valid raw version says something else."""
    wh = silver_warehouse(spark, data_dir, as_of)
    staged = {t: spark.read.parquet(wh.staging(DEFAULT_RUN_ID, t)) for t in quality.TRACKED_FIELDS}
    return quality.superseded_versions(staged, silver_tables(spark, data_dir, as_of))


# Histories and research ----------------------------------------------------


def appointment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statuses each appointment took across extract runs, and the days each was held."""
    return histories.appointment_status_history(read_raw(spark, data_dir)["appointments"])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids first brought weeks after their appointment date, per table and extract run."""
    return histories.late_arrivals(read_raw(spark, data_dir))


def patient_history(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every version of a patient's cleaned details with the time it held."""
    return histories.patient_history(read_raw(spark, data_dir)["patients"], as_of)


def pending_bill_collection(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weeks that pending bills take to be paid, by the month in which they were first sent."""
    wh = silver_warehouse(spark, data_dir, as_of)
    return histories.pending_bill_collection(spark.read.parquet(wh.staging(DEFAULT_RUN_ID, "billing")))


def treatment_periods(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Continuous treatment of each patient with one medicine, with days covered twice."""
    return histories.treatment_periods(silver_tables(spark, data_dir, as_of))


def co_prescribed_medicines(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Medicines prescribed together at a visit, and how much more often than by chance."""
    return histories.co_prescribed_medicines(silver_tables(spark, data_dir, as_of))


def deidentified_visits(spark: SparkSession, data_dir: str, as_of: AsOf = None, secret: str | None = None, k: int = 10) -> DataFrame:
    """Silver visits without identities; without a ``secret``, each call makes its own and its keys match no other's."""
    return research.deidentified_visits(silver_tables(spark, data_dir, as_of), secret or secrets.token_hex(32), as_of, k)
