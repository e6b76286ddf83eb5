"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant is one SELECT over the raw tables registered as views under
their own names (patients, doctors, appointments, prescriptions, billing,
landed_files). It restates the cleaning rules and marts independently of the
Spark code (regex guards, explicit date formats, window-ranked first rows),
and the test suite compares the Spark jobs with it. Birth dates are judged
against ``current_date`` (UTC), as the jobs are by default.
"""

from __future__ import annotations

from carelake.functions.parsing import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
# White space as Unicode defines it: ASCII controls, NEL and every separator.
_WS = r"[\s\x{0b}\x{85}\p{Z}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date formats tried in order, in strptime notation.
_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%m-%d-%Y",
    "%d-%m-%Y",
    "%Y%m%d",
    "%d %b %Y",
    "%b %d, %Y",
)


def _nz(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _strict(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"


def _lenient(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END"


def _date(c: str) -> str:
    t = _trim(c)
    shapes = {"/": r"^[0-9]+/[0-9]+/[0-9]+$", "-": r"^[0-9]+-[0-9]+-[0-9]+"}
    tries = []
    for f in _DATE_FORMATS:
        if "%b" in f:
            guard = f"regexp_matches({t}, '[A-Za-z]')"
        elif "/" in f:
            guard = f"regexp_matches({t}, '{shapes['/']}')"
        elif "-" in f:
            guard = f"regexp_matches({t}, '{shapes['-']}')"
        else:
            guard = f"regexp_matches({t}, '^[0-9]{{8}}$')"
        tries.append(f"CASE WHEN {guard} THEN try_strptime({t}, '{f}') END")
    return f"CAST(coalesce({', '.join(tries)}) AS DATE)"


def _cap(c: str) -> str:
    return f"(upper(substr({c}, 1, 1)) || lower(substr({c}, 2)))"


def _len(c: str) -> str:
    return f"length({c})"


_RAW = {
    "patients": ("patient_id", "name", "gender", "dob", "city", "contact_no"),
    "doctors": ("doctor_id", "name", "specialization", "years_experience", "department", "availability_status"),
    "appointments": ("appointment_id", "patient_id", "doctor_id", "appointment_date", "status"),
    "prescriptions": ("prescription_id", "appointment_id", "medicine", "dosage", "duration_days"),
    "billing": ("bill_id", "patient_id", "appointment_id", "amount", "payment_status", "payment_method"),
}


def _src(t: str) -> str:
    cols = ", ".join(f"{_nz(c)} AS {c}" for c in _RAW[t])
    return f"SELECT {cols}, src_file, src_line, extracted_at FROM {t}"


_AMT_T = _trim("amount")
_AMT_CUT = f"regexp_extract({_AMT_T}, '^([+-]?[0-9]*(\\.[0-9]{{0,3}})?)', 1)"
_AMT_VALUE = (
    f"round(CASE WHEN regexp_matches({_AMT_T}, '[eE]') THEN TRY_CAST(TRY_CAST({_AMT_T} AS DOUBLE) AS DECIMAL(38,3)) "
    f"ELSE TRY_CAST({_AMT_CUT} AS DECIMAL(38,3)) END, 2)"
)
_AMT_NEG = (
    f"(regexp_matches({_AMT_T}, '^-') AND regexp_matches(regexp_extract({_AMT_T}, '^[+-]?([0-9]*\\.?[0-9]*)', 1), '[1-9]'))"
)

# Every raw row with its typed values and the first failing rule (NULL when valid),
# tables cleaned parents first against the silver parents.
_CHECKED = f"""
p_src AS ({_src("patients")}),
p_chk AS (
  SELECT *, CASE
      WHEN pid IS NULL THEN 'Invalid patient_id'
      WHEN pdob IS NULL OR pdob > current_date THEN 'Invalid DOB'
      WHEN name IS NULL OR {_len("name")} > 100 THEN 'Constraint violated: name'
      WHEN {_len("city")} > 100 THEN 'Constraint violated: city'
      WHEN {_len("contact_no")} > 15 THEN 'Constraint violated: contact_no'
    END AS reason
  FROM (SELECT *, {_strict("patient_id")} AS pid, {_date("dob")} AS pdob FROM p_src)
),
s_patients AS (
  SELECT pid AS patient_id, name,
    CASE WHEN lower({_trim("gender")}) IN ('m', 'male') THEN 'M'
         WHEN lower({_trim("gender")}) IN ('f', 'female') THEN 'F' ELSE 'Other' END AS gender,
    pdob AS dob, city, contact_no
  FROM p_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY extracted_at, src_file, src_line) = 1
),
d_src AS ({_src("doctors")}),
d_chk AS (
  SELECT *, CASE
      WHEN did IS NULL THEN 'Invalid doctor_id'
      WHEN dexp IS NULL THEN 'Invalid years_experience'
      WHEN dexp < 0 THEN 'Negative experience not allowed'
      WHEN name IS NULL OR {_len("name")} > 100 THEN 'Constraint violated: name'
      WHEN specialization IS NULL OR {_len("specialization")} > 100 THEN 'Constraint violated: specialization'
    END AS reason
  FROM (SELECT *, {_strict("doctor_id")} AS did, {_strict("years_experience")} AS dexp FROM d_src)
),
s_doctors AS (
  SELECT did AS doctor_id, name, specialization, dexp AS years_experience,
    CASE WHEN {_len("department")} > 100 THEN NULL ELSE department END AS department,
    CASE WHEN availability_status IN ('Available', 'Unavailable') THEN availability_status END AS availability_status
  FROM d_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY did ORDER BY extracted_at, src_file, src_line) = 1
),
a_src AS ({_src("appointments")}),
a_typed AS (
  SELECT *, {_strict("appointment_id")} AS aid, {_strict("patient_id")} AS apid, {_strict("doctor_id")} AS adid,
    {_date("appointment_date")} AS adate, {_cap("status")} AS astatus
  FROM a_src
),
a_chk AS (
  SELECT a.*, CASE
      WHEN aid IS NULL THEN 'Invalid appointment_id'
      WHEN apid IS NULL THEN 'Invalid patient_id'
      WHEN adid IS NULL THEN 'Invalid doctor_id'
      WHEN adate IS NULL THEN 'Invalid appointment_date'
      WHEN p.patient_id IS NULL THEN 'Patient ' || apid || ' not found in silver.patients'
      WHEN d.doctor_id IS NULL THEN 'Doctor ' || adid || ' not found in silver.doctors'
      WHEN astatus IS NULL OR astatus NOT IN ('Scheduled', 'Completed', 'Cancelled') THEN 'Invalid status'
    END AS reason
  FROM a_typed a
  LEFT JOIN (SELECT patient_id FROM s_patients) p ON a.apid = p.patient_id
  LEFT JOIN (SELECT doctor_id FROM s_doctors) d ON a.adid = d.doctor_id
),
s_appointments AS (
  SELECT aid AS appointment_id, apid AS patient_id, adid AS doctor_id, adate AS appointment_date, astatus AS status
  FROM a_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY aid ORDER BY extracted_at, src_file, src_line) = 1
),
r_src AS ({_src("prescriptions")}),
r_typed AS (
  SELECT *, {_lenient("prescription_id")} AS rid, {_lenient("appointment_id")} AS raid,
    nullif({_trim("medicine")}, '') AS rmed, {_lenient("duration_days")} AS rdur
  FROM r_src
),
r_chk AS (
  SELECT r.*, CASE
      WHEN rid IS NULL THEN 'Invalid prescription_id: ' || coalesce(r.prescription_id, 'None')
      WHEN raid IS NULL OR a.appointment_id IS NULL THEN 'Invalid or missing appointment_id: ' || coalesce(r.appointment_id, 'None')
      WHEN rmed IS NULL THEN 'Medicine cannot be NULL or empty'
      WHEN length(rmed) > 100 THEN 'Constraint violated: medicine'
      WHEN {_len("dosage")} > 50 THEN 'Constraint violated: dosage'
      WHEN rdur < 0 THEN 'Constraint violated: duration_days'
    END AS reason
  FROM r_typed r LEFT JOIN (SELECT appointment_id FROM s_appointments) a ON r.raid = a.appointment_id
),
s_prescriptions AS (
  SELECT rid AS prescription_id, raid AS appointment_id, rmed AS medicine, dosage, rdur AS duration_days
  FROM r_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY extracted_at, src_file, src_line) = 1
),
b_src AS ({_src("billing")}),
b_typed AS (
  SELECT *, {_strict("bill_id")} AS bid, {_strict("patient_id")} AS bpid, {_strict("appointment_id")} AS baid,
    coalesce(regexp_matches({_AMT_T}, '{_NUM}'), false) AS bnum, {_AMT_NEG} AS bneg, {_AMT_VALUE} AS bamt,
    {_cap("payment_status")} AS bstatus
  FROM b_src
),
b_chk AS (
  SELECT b.*, CASE
      WHEN bid IS NULL THEN 'Invalid bill_id'
      WHEN bpid IS NULL THEN 'Invalid patient_id'
      WHEN baid IS NULL THEN 'Invalid appointment_id'
      WHEN NOT bnum THEN 'Invalid amount'
      WHEN bneg THEN 'Negative billing amount'
      WHEN p.patient_id IS NULL THEN 'Patient ' || bpid || ' not found in silver.patients'
      WHEN a.appointment_id IS NULL THEN 'Appointment ' || baid || ' not found in silver.appointments'
      WHEN bstatus IS NULL OR bstatus NOT IN ('Paid', 'Pending') THEN 'Invalid payment_status'
      WHEN bamt IS NULL OR bamt > 99999999.99 THEN 'Constraint violated: amount'
      WHEN payment_method IS NOT NULL AND payment_method NOT IN ('Cash', 'Card', 'UPI', 'Insurance')
        THEN 'Constraint violated: payment_method'
    END AS reason
  FROM b_typed b
  LEFT JOIN (SELECT patient_id FROM s_patients) p ON b.bpid = p.patient_id
  LEFT JOIN (SELECT appointment_id FROM s_appointments) a ON b.baid = a.appointment_id
),
s_billing AS (
  SELECT bid AS bill_id, bpid AS patient_id, baid AS appointment_id, CAST(bamt AS DECIMAL(10,2)) AS amount,
    bstatus AS payment_status, payment_method
  FROM b_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY extracted_at, src_file, src_line) = 1
)"""


def _with(select: str) -> str:
    return f"WITH {_CHECKED}\n{select}"


SILVER_PATIENTS_SQL = _with("SELECT * FROM s_patients")
SILVER_DOCTORS_SQL = _with("SELECT * FROM s_doctors")
SILVER_APPOINTMENTS_SQL = _with("SELECT * FROM s_appointments")
SILVER_PRESCRIPTIONS_SQL = _with("SELECT * FROM s_prescriptions")
SILVER_BILLING_SQL = _with("SELECT * FROM s_billing")

SILVER_LOAD_COUNTS_SQL = _with(
    """
SELECT table_name, checked, valid, checked - valid AS rejected, stored FROM (
  SELECT 'patients' AS table_name, (SELECT count(*) FROM p_chk) AS checked,
         (SELECT count(*) FROM p_chk WHERE reason IS NULL) AS valid, (SELECT count(*) FROM s_patients) AS stored
  UNION ALL SELECT 'doctors', (SELECT count(*) FROM d_chk), (SELECT count(*) FROM d_chk WHERE reason IS NULL),
         (SELECT count(*) FROM s_doctors)
  UNION ALL SELECT 'appointments', (SELECT count(*) FROM a_chk), (SELECT count(*) FROM a_chk WHERE reason IS NULL),
         (SELECT count(*) FROM s_appointments)
  UNION ALL SELECT 'prescriptions', (SELECT count(*) FROM r_chk), (SELECT count(*) FROM r_chk WHERE reason IS NULL),
         (SELECT count(*) FROM s_prescriptions)
  UNION ALL SELECT 'billing', (SELECT count(*) FROM b_chk), (SELECT count(*) FROM b_chk WHERE reason IS NULL),
         (SELECT count(*) FROM s_billing)
)"""
)

REJECT_REASONS_SQL = _with(
    """
SELECT table_name, error_reason, count(*) AS n FROM (
  SELECT 'patients' AS table_name, reason AS error_reason FROM p_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'doctors', reason FROM d_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'appointments', reason FROM a_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'prescriptions', reason FROM r_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'billing', reason FROM b_chk WHERE reason IS NOT NULL
) GROUP BY ALL"""
)

# Completion rate: 100 * c / t rounded half-up to 2 places, in integer arithmetic.
_RATE = "CASE WHEN {t} > 0 THEN CAST(((20000 * CAST({c} AS HUGEINT) + {t}) // (2 * {t})) AS DECIMAL(38,0)) / 100 END"


def _rate(c: str, t: str) -> str:
    return "CAST(" + _RATE.format(c=c, t=t) + " AS DECIMAL(5,2))"


REVENUE_BY_DEPARTMENT_SQL = _with(
    """
SELECT d.specialization AS department, CAST(sum(b.amount) AS DECIMAL(18,2)) AS total_revenue
FROM s_billing b JOIN s_appointments a USING (appointment_id) JOIN s_doctors d USING (doctor_id)
WHERE b.payment_status = 'Paid' GROUP BY 1"""
)
REVENUE_BY_PAYMENT_METHOD_SQL = _with(
    """
SELECT payment_method, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM s_billing WHERE payment_status = 'Paid' GROUP BY 1"""
)
TOTAL_REVENUE_SQL = _with(
    "SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue FROM s_billing WHERE payment_status = 'Paid'"
)
REVENUE_MONTHLY_SQL = _with(
    """
SELECT CAST(date_trunc('month', a.appointment_date) AS DATE) AS month_year, CAST(sum(b.amount) AS DECIMAL(18,2)) AS total_revenue
FROM s_billing b JOIN s_appointments a USING (appointment_id) WHERE b.payment_status = 'Paid' GROUP BY 1"""
)
APPOINTMENT_UTILIZATION_DOCTOR_SQL = _with(
    f"""
SELECT doctor_id, d.name AS doctor_name, t AS total_appointments, c AS completed_appointments, {_rate("c", "t")} AS completion_rate
FROM (SELECT doctor_id, count(*) AS t, count(*) FILTER (WHERE status = 'Completed') AS c FROM s_appointments GROUP BY 1)
JOIN s_doctors d USING (doctor_id)"""
)
APPOINTMENT_UTILIZATION_PATIENT_SQL = _with(
    f"""
SELECT patient_id, p.name AS patient_name, t AS total_appointments, c AS completed_appointments, {_rate("c", "t")} AS completion_rate
FROM (SELECT patient_id, count(*) AS t, count(*) FILTER (WHERE status = 'Completed') AS c FROM s_appointments GROUP BY 1)
JOIN s_patients p USING (patient_id)"""
)
DOCTOR_PERFORMANCE_SQL = _with(
    """
SELECT doctor_id, department, doctor_name, patient_count FROM (
  SELECT d.doctor_id, d.specialization AS department, d.name AS doctor_name, count(DISTINCT a.patient_id) AS patient_count
  FROM s_doctors d LEFT JOIN s_appointments a USING (doctor_id) GROUP BY 1, 2, 3
) QUALIFY row_number() OVER (PARTITION BY department ORDER BY patient_count DESC, doctor_id) <= 2"""
)
PATIENT_INSIGHTS_SQL = _with(
    """
SELECT CASE WHEN age <= 17 THEN '0-17' WHEN age BETWEEN 18 AND 35 THEN '18-35' WHEN age BETWEEN 36 AND 50 THEN '36-50'
            WHEN age BETWEEN 51 AND 65 THEN '51-65' ELSE '65+' END AS age_group,
       gender, count(*) AS patient_count
FROM (SELECT gender, date_part('year', age(current_date, dob)) AS age FROM s_patients) GROUP BY 1, 2"""
)
MEDICINE_UTILIZATION_SQL = _with(
    "SELECT medicine AS medicine_name, count(*) AS prescription_count FROM s_prescriptions GROUP BY 1"
)
OUTSTANDING_REVENUE_SQL = _with(
    """
SELECT b.patient_id, p.name AS patient_name, CAST(sum(b.amount) AS DECIMAL(18,2)) AS pending_amount
FROM s_billing b JOIN s_patients p USING (patient_id) WHERE b.payment_status = 'Pending' GROUP BY 1, 2"""
)
APPOINTMENTS_SUMMARY_SQL = _with(
    f"""
SELECT t AS total_appointments, c AS completed_appointments, {_rate("c", "t")} AS completion_rate
FROM (SELECT count(*) AS t, sum(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS c FROM s_appointments)"""
)
TOTAL_PATIENTS_SQL = _with("SELECT count(*) AS total_patients FROM s_patients")
DASHBOARD_SUMMARY_SQL = _with(
    f"""
SELECT (SELECT count(*) FROM s_patients) AS total_patients, (SELECT count(*) FROM s_doctors) AS total_doctors,
  t AS total_appointments, c AS completed_appointments, {_rate("c", "t")} AS completion_rate,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM s_billing WHERE payment_status = 'Paid') AS total_revenue,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM s_billing WHERE payment_status = 'Pending') AS pending_revenue
FROM (SELECT count(*) AS t, count(*) FILTER (WHERE status = 'Completed') AS c FROM s_appointments)"""
)
EDA_STATUS_DISTRIBUTION_SQL = _with("SELECT status, count(*) AS n FROM s_appointments WHERE status IS NOT NULL GROUP BY 1")
EDA_GENDER_DISTRIBUTION_SQL = _with("SELECT gender, count(*) AS n FROM s_patients WHERE gender IS NOT NULL GROUP BY 1")
EDA_BILLING_BY_METHOD_SQL = _with(
    """
SELECT payment_method, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM s_billing
WHERE payment_status IN ('Paid', 'Pending') AND payment_method IS NOT NULL GROUP BY 1"""
)
EDA_APPOINTMENTS_BY_WEEKDAY_SQL = _with(
    """
SELECT w.position, w.weekday, c.n FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
  (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS w(position, weekday)
LEFT JOIN (SELECT dayname(appointment_date) AS weekday, count(*) AS n FROM s_appointments
           WHERE appointment_date IS NOT NULL GROUP BY 1) c USING (weekday)"""
)
EDA_DAILY_APPOINTMENTS_SQL = _with(
    """
SELECT appointment_date AS day, count(*) AS appointments FROM s_appointments,
  (SELECT max(appointment_date) AS latest FROM s_appointments) m
WHERE appointment_date BETWEEN CAST(date_trunc('month', m.latest - INTERVAL 1 DAY) - INTERVAL 5 MONTH AS DATE) AND m.latest
GROUP BY 1"""
)
PATIENT_ACCOUNT_SUMMARY_SQL = _with(
    """
SELECT p.patient_id, p.name, coalesce(v.n, 0) AS appointments, coalesce(v.c, 0) AS completed, v.last AS last_appointment_date,
  CAST(coalesce(b.paid, 0) AS DECIMAL(18,2)) AS paid_amount, CAST(coalesce(b.pending, 0) AS DECIMAL(18,2)) AS pending_amount
FROM s_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE status = 'Completed') AS c, max(appointment_date) AS last
           FROM s_appointments GROUP BY 1) v USING (patient_id)
LEFT JOIN (SELECT patient_id, sum(amount) FILTER (WHERE payment_status = 'Paid') AS paid,
                  sum(amount) FILTER (WHERE payment_status = 'Pending') AS pending FROM s_billing GROUP BY 1) b USING (patient_id)"""
)
DOCTOR_MONTHLY_APPOINTMENTS_SQL = _with(
    """
SELECT doctor_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(*) AS total,
  count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'Scheduled') AS scheduled
FROM s_appointments GROUP BY 1, 2"""
)
SPECIALIZATION_REVENUE_MONTHLY_SQL = _with(
    """
SELECT d.specialization AS department, CAST(date_trunc('month', a.appointment_date) AS DATE) AS month_year,
  CAST(sum(b.amount) AS DECIMAL(18,2)) AS total_revenue
FROM s_billing b JOIN s_appointments a USING (appointment_id) JOIN s_doctors d USING (doctor_id)
WHERE b.payment_status = 'Paid' GROUP BY 1, 2"""
)
PRESCRIPTION_DURATION_BY_MEDICINE_SQL = _with(
    """
SELECT medicine AS medicine_name, count(*) AS prescriptions, count(duration_days) AS with_duration,
  avg(duration_days) AS avg_duration, max(duration_days) AS max_duration
FROM s_prescriptions GROUP BY 1"""
)
FILE_CHECKSUM_SQL = "SELECT path, octet_length(encode(content)) AS bytes, md5(content) AS md5 FROM landed_files"

_KEYS = {
    "patients": "patient_id",
    "doctors": "doctor_id",
    "appointments": "appointment_id",
    "prescriptions": "prescription_id",
    "billing": "bill_id",
}


def _key_sql(t: str, c: str) -> str:
    return _lenient(c) if t == "prescriptions" else _strict(c)


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, k AS key_value, count(*) AS raw_rows,
  count(DISTINCT ({", ".join(_RAW[t])})) AS versions, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM (SELECT *, {_key_sql(t, _KEYS[t])} AS k FROM {t}) WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""
    for t in _RAW
)

_MISSING = "({c} IS NULL OR {c} IN " + _TOKENS + ")"
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {_MISSING.format(c=c)}) AS missing,
  count(DISTINCT CASE WHEN NOT {_MISSING.format(c=c)} THEN {c} END) AS distinct_values,
  CAST(min(CASE WHEN NOT {_MISSING.format(c=c)} THEN length({c}) END) AS INTEGER) AS min_length,
  CAST(max(CASE WHEN NOT {_MISSING.format(c=c)} THEN length({c}) END) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE NOT {_MISSING.format(c=c)} AND regexp_matches({c}, '^{_WS}|{_WS}$')) AS padded
FROM {t}"""
    for t in _RAW
    for c in _RAW[t]
)

_LINKS = (
    ("appointments", "patient_id", "s_patients", "patient_id"),
    ("appointments", "doctor_id", "s_doctors", "doctor_id"),
    ("prescriptions", "appointment_id", "s_appointments", "appointment_id"),
    ("billing", "patient_id", "s_patients", "patient_id"),
    ("billing", "appointment_id", "s_appointments", "appointment_id"),
)
ORPHAN_REPORT_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{child}.{col}' AS link, count(*) AS child_rows, count(*) FILTER (WHERE p.{key} IS NULL) AS orphan_rows,
  count(DISTINCT CASE WHEN p.{key} IS NULL THEN r.ref END) AS orphan_ids
FROM (SELECT {_lenient(col) if child == "prescriptions" else _strict(col)} AS ref FROM {child}) r
LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON r.ref = p.{key} WHERE r.ref IS NOT NULL"""
        for child, col, parent, key in _LINKS
    )
)

_REJECTED = """
  SELECT 'patients' AS table_name, reason FROM p_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'doctors', reason FROM d_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'appointments', reason FROM a_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'prescriptions', reason FROM r_chk WHERE reason IS NOT NULL
  UNION ALL SELECT 'billing', reason FROM b_chk WHERE reason IS NOT NULL"""
REJECT_REASON_SUMMARY_SQL = _with(
    f"""
SELECT r.table_name, r.rule, r.rows, r.rows / t.total AS share FROM (
  SELECT table_name, CASE
      WHEN regexp_matches(reason, '^Patient -?[0-9]+ not found') THEN regexp_replace(reason, '^Patient -?[0-9]+ ', 'Patient {{id}} ')
      WHEN regexp_matches(reason, '^Doctor -?[0-9]+ not found') THEN regexp_replace(reason, '^Doctor -?[0-9]+ ', 'Doctor {{id}} ')
      WHEN regexp_matches(reason, '^Appointment -?[0-9]+ not found') THEN regexp_replace(reason, '^Appointment -?[0-9]+ ', 'Appointment {{id}} ')
      WHEN starts_with(reason, 'Invalid prescription_id: ') THEN 'Invalid prescription_id: {{raw}}'
      WHEN starts_with(reason, 'Invalid or missing appointment_id: ') THEN 'Invalid or missing appointment_id: {{raw}}'
      ELSE reason END AS rule, count(*) AS rows
  FROM ({_REJECTED}) GROUP BY ALL
) r JOIN (
  SELECT 'patients' AS table_name, count(*) AS total FROM patients
  UNION ALL SELECT 'doctors', count(*) FROM doctors UNION ALL SELECT 'appointments', count(*) FROM appointments
  UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions UNION ALL SELECT 'billing', count(*) FROM billing
) t USING (table_name)"""
)

CASCADE_REJECTIONS_SQL = _with(
    f"""
SELECT c.table_name, c.parent_table, CASE WHEN a.parent_id IS NULL THEN 'absent' ELSE 'rejected' END AS cause, count(*) AS rows
FROM (
  SELECT table_name,
    CASE WHEN regexp_matches(reason, '^Patient -?[0-9]+ not found') THEN 'patients'
         WHEN regexp_matches(reason, '^Doctor -?[0-9]+ not found') THEN 'doctors'
         WHEN regexp_matches(reason, '^Appointment -?[0-9]+ not found') THEN 'appointments'
         WHEN starts_with(reason, 'Invalid or missing appointment_id: ') THEN 'appointments' END AS parent_table,
    CASE WHEN starts_with(reason, 'Invalid or missing appointment_id: ')
         THEN {_lenient("substr(reason, 36)")}
         ELSE TRY_CAST(regexp_extract(reason, '^[A-Za-z]+ (-?[0-9]+) not found', 1) AS BIGINT) END AS parent_id
  FROM ({_REJECTED})
) c
LEFT JOIN (
  SELECT DISTINCT * FROM (
    SELECT 'patients' AS parent_table, {_strict("patient_id")} AS parent_id FROM patients
    UNION ALL SELECT 'doctors', {_strict("doctor_id")} FROM doctors
    UNION ALL SELECT 'appointments', {_strict("appointment_id")} FROM appointments
  ) WHERE parent_id IS NOT NULL
) a USING (parent_table, parent_id)
WHERE c.parent_table IS NOT NULL AND c.parent_id IS NOT NULL
GROUP BY ALL"""
)


SUPERSEDED_VERSIONS_SQL = _with(
    """
SELECT 'appointments' AS table_name, 'status' AS field, s.status AS stored_value, l.astatus AS latest_value, count(*) AS rows
FROM s_appointments s JOIN (
  SELECT aid, astatus FROM a_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY aid ORDER BY extracted_at DESC, src_file DESC, src_line DESC) = 1
) l ON s.appointment_id = l.aid
WHERE s.status IS DISTINCT FROM l.astatus GROUP BY ALL
UNION ALL
SELECT 'billing', 'payment_status', s.payment_status, l.bstatus, count(*)
FROM s_billing s JOIN (
  SELECT bid, bstatus FROM b_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY extracted_at DESC, src_file DESC, src_line DESC) = 1
) l ON s.bill_id = l.bid
WHERE s.payment_status IS DISTINCT FROM l.bstatus GROUP BY ALL"""
)


APPOINTMENT_STATUS_HISTORY_SQL = f"""
WITH typed AS (
  SELECT {_strict("appointment_id")} AS appointment_id, {_cap(_trim("status"))} AS status, extracted_at, src_file, src_line
  FROM ({_src("appointments")}) WHERE {_trim("status")} <> ''
), entries AS (
  SELECT * FROM typed WHERE appointment_id IS NOT NULL
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY appointment_id ORDER BY extracted_at, src_file, src_line)
), held AS (
  SELECT appointment_id, CAST(row_number() OVER w AS INT) AS seq, status, extracted_at, lead(extracted_at) OVER w AS next_at
  FROM entries WINDOW w AS (PARTITION BY appointment_id ORDER BY extracted_at, src_file, src_line)
)
SELECT *, date_diff('day', CAST(extracted_at AS DATE), CAST(next_at AS DATE)) AS days_held FROM held"""

LATE_ARRIVALS_SQL = f"""
WITH visits AS (
  SELECT {_strict("appointment_id")} AS visit, {_date("appointment_date")} AS day FROM appointments
  WHERE visit IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visit ORDER BY extracted_at, src_file, src_line) = 1
), arrived AS (
  SELECT 'appointments' AS table_name, {_strict("appointment_id")} AS id, id AS visit, extracted_at, src_file, src_line FROM appointments
  UNION ALL SELECT 'prescriptions', {_lenient("prescription_id")}, {_lenient("appointment_id")}, extracted_at, src_file, src_line FROM prescriptions
  UNION ALL SELECT 'billing', {_strict("bill_id")}, {_strict("appointment_id")}, extracted_at, src_file, src_line FROM billing
), firsts AS (
  SELECT * FROM arrived WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY extracted_at, src_file, src_line) = 1
)
SELECT table_name, extracted_at, date_diff('day', day, CAST(extracted_at AS DATE)) // 7 AS weeks_late, count(*) AS rows
FROM firsts JOIN visits USING (visit)
WHERE date_diff('day', day, CAST(extracted_at AS DATE)) >= 7 GROUP BY ALL"""

PATIENT_HISTORY_SQL = _with(
    f"""
, runs AS (
  SELECT pid AS patient_id, name,
    CASE WHEN lower({_trim("gender")}) IN ('m', 'male') THEN 'M'
         WHEN lower({_trim("gender")}) IN ('f', 'female') THEN 'F' ELSE 'Other' END AS gender,
    pdob AS dob, city, contact_no, extracted_at
  FROM p_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY pid, extracted_at ORDER BY src_file DESC, src_line DESC) = 1
), versions AS (
  SELECT * FROM runs WINDOW w AS (PARTITION BY patient_id ORDER BY extracted_at) QUALIFY row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w OR contact_no IS DISTINCT FROM lag(contact_no) OVER w
)
SELECT patient_id, name, gender, dob, city, contact_no, extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY patient_id ORDER BY extracted_at) AS valid_to
FROM versions"""
)

PENDING_BILL_COLLECTION_SQL = _with(
    """
, stored AS (
  SELECT * FROM b_chk WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY extracted_at, src_file, src_line) = 1
), paid AS (
  SELECT bid, min(extracted_at) AS paid_at FROM b_chk WHERE reason IS NULL AND bstatus = 'Paid' GROUP BY bid
)
SELECT CAST(date_trunc('month', s.extracted_at) AS DATE) AS sent_month,
  date_diff('day', CAST(s.extracted_at AS DATE), CAST(p.paid_at AS DATE)) // 7 AS weeks_to_pay,
  count(*) AS bills, CAST(sum(CAST(s.bamt AS DECIMAL(10,2))) AS DECIMAL(18,2)) AS amount
FROM stored s LEFT JOIN paid p USING (bid) WHERE s.bstatus = 'Pending' GROUP BY ALL"""
)

TREATMENT_PERIODS_SQL = _with(
    """
, courses AS (
  SELECT patient_id, medicine, prescription_id, appointment_date AS first, duration_days AS days,
    appointment_date + CAST(duration_days - 1 AS INT) AS last
  FROM s_prescriptions JOIN s_appointments USING (appointment_id)
  WHERE duration_days >= 1 AND duration_days <= date_diff('day', appointment_date, DATE '9999-12-31') + 1
), marked AS (
  SELECT *, coalesce(first > max(last) OVER (PARTITION BY patient_id, medicine ORDER BY first, prescription_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS opens FROM courses
), numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY patient_id, medicine ORDER BY first, prescription_id) AS period FROM marked
)
SELECT patient_id, medicine, min(first) AS period_start, max(last) AS period_end, count(*) AS courses,
  CAST(sum(days) - date_diff('day', min(first), max(last)) - 1 AS BIGINT) AS overlap_days
FROM numbered GROUP BY patient_id, medicine, period"""
)

CO_PRESCRIBED_MEDICINES_SQL = _with(
    """
, given AS (SELECT DISTINCT appointment_id, medicine FROM s_prescriptions),
each AS (SELECT medicine, count(*) AS n FROM given GROUP BY medicine)
SELECT a.medicine AS medicine_a, b.medicine AS medicine_b, count(*) AS visits,
  count(*)::DOUBLE * (SELECT count(DISTINCT appointment_id) FROM given) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM given a JOIN given b ON a.appointment_id = b.appointment_id AND a.medicine < b.medicine
JOIN each x ON x.medicine = a.medicine JOIN each y ON y.medicine = b.medicine GROUP BY ALL"""
)


# Query name -> reference SQL.
REFERENCE_SQL = {
    "silver_patients": SILVER_PATIENTS_SQL,
    "silver_doctors": SILVER_DOCTORS_SQL,
    "silver_appointments": SILVER_APPOINTMENTS_SQL,
    "silver_prescriptions": SILVER_PRESCRIPTIONS_SQL,
    "silver_billing": SILVER_BILLING_SQL,
    "silver_build": SILVER_LOAD_COUNTS_SQL,
    "revenue_by_department": REVENUE_BY_DEPARTMENT_SQL,
    "revenue_by_payment_method": REVENUE_BY_PAYMENT_METHOD_SQL,
    "total_revenue": TOTAL_REVENUE_SQL,
    "revenue_monthly": REVENUE_MONTHLY_SQL,
    "appointment_utilization_doctor": APPOINTMENT_UTILIZATION_DOCTOR_SQL,
    "appointment_utilization_patient": APPOINTMENT_UTILIZATION_PATIENT_SQL,
    "doctor_performance": DOCTOR_PERFORMANCE_SQL,
    "patient_insights": PATIENT_INSIGHTS_SQL,
    "medicine_utilization": MEDICINE_UTILIZATION_SQL,
    "outstanding_revenue": OUTSTANDING_REVENUE_SQL,
    "appointments_summary": APPOINTMENTS_SUMMARY_SQL,
    "total_patients": TOTAL_PATIENTS_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "eda_status_distribution": EDA_STATUS_DISTRIBUTION_SQL,
    "eda_gender_distribution": EDA_GENDER_DISTRIBUTION_SQL,
    "eda_billing_by_method": EDA_BILLING_BY_METHOD_SQL,
    "eda_appointments_by_weekday": EDA_APPOINTMENTS_BY_WEEKDAY_SQL,
    "eda_daily_appointments": EDA_DAILY_APPOINTMENTS_SQL,
    "patient_account_summary": PATIENT_ACCOUNT_SUMMARY_SQL,
    "doctor_monthly_appointments": DOCTOR_MONTHLY_APPOINTMENTS_SQL,
    "specialization_revenue_monthly": SPECIALIZATION_REVENUE_MONTHLY_SQL,
    "prescription_duration_by_medicine": PRESCRIPTION_DURATION_BY_MEDICINE_SQL,
    "file_checksum": FILE_CHECKSUM_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "orphan_report": ORPHAN_REPORT_SQL,
    "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
    "cascade_rejections": CASCADE_REJECTIONS_SQL,
    "superseded_versions": SUPERSEDED_VERSIONS_SQL,
    "appointment_status_history": APPOINTMENT_STATUS_HISTORY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "patient_history": PATIENT_HISTORY_SQL,
    "pending_bill_collection": PENDING_BILL_COLLECTION_SQL,
    "treatment_periods": TREATMENT_PERIODS_SQL,
    "co_prescribed_medicines": CO_PRESCRIBED_MEDICINES_SQL,
}
