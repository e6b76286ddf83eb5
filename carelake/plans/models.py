"""Learned scores: appointment completion and unusual bills.

Both are built from grouped statistics (target rates, robust spreads) that
Spark computes with partially aggregated ``groupBy``; the completion model is
a distributed logistic regression from ``pyspark.ml``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from carelake.sources.storage import COMPRESSION, Warehouse

Silver = Mapping[str, DataFrame]

# Prior weight (in appointments) pulling a small group's rate toward the overall rate.
PRIOR_WEIGHT = 20.0


# Parts of the training rows; rates of a row come from the other parts.
FOLDS = 5


def _holdout(c: F.Column, fraction: float) -> F.Column:
    """Deterministic split by key hash: True for about ``fraction`` of keys."""
    return (F.abs(F.xxhash64(c)) % 10_000) < int(fraction * 10_000)


def with_booking(appts: DataFrame, bookings: DataFrame) -> tuple[DataFrame, list[str]]:
    """``appts`` with ``channel`` and numeric features of how each visit was booked and its reminders answered.

    Only what the log held before the visit counts: a booking made after the
    visit's day, or a reminder sent on it or later, is as if it weren't there.
    """
    log = bookings.select("appointment_id", "booked_at", F.col("channel").alias("booked_by"), "reminders")
    feats = appts.join(log, "appointment_id", "left")
    in_time = F.coalesce(F.to_date("booked_at") <= F.col("appointment_date"), F.lit(False))
    sent = F.filter("reminders", lambda r: r["sent_at"] < F.col("appointment_date"))
    answers = F.transform(F.array_sort(sent), lambda r: F.coalesce(r["answer"], F.lit("none")))
    feats = feats.withColumn("answers", F.coalesce(F.when(in_time, answers), F.array().cast("array<string>")))
    feats = feats.withColumn("channel", F.coalesce(F.when(in_time, F.col("booked_by")), F.lit("?")))
    feats = feats.withColumn("booked", in_time.cast("double"))
    feats = feats.withColumn("lead_days", F.when(in_time, F.datediff("appointment_date", "booked_at")).otherwise(0).cast("double"))
    feats = feats.withColumn("lead_log", F.log1p("lead_days"))
    cols = ["booked", "lead_days", "lead_log"]
    for answer in ("confirmed", "asked to move", "none"):
        name = answer.replace(" ", "_")
        feats = feats.withColumn(f"{name}_count", F.size(F.filter("answers", lambda a: a == answer)).cast("double"))
        feats = feats.withColumn(f"{name}_last", F.coalesce(F.try_element_at("answers", F.lit(-1)) == answer, F.lit(False)).cast("double"))
        cols += [f"{name}_count", f"{name}_last"]
    return feats.drop("booked_at", "booked_by", "reminders", "answers"), cols


def completion_features(silver: Silver, trained: F.Column) -> tuple[DataFrame, list[str]]:
    """Appointments with ``label`` and numeric features; rates are smoothed means over the ``trained`` ones.

    An appointment's own fold is left out of its rates, so that they don't give
    its outcome away; also where it isn't trained on, so that both are alike.
    """
    known = F.col("status").isin("Completed", "Cancelled")
    appts = silver["appointments"].withColumn("label", F.when(known, (F.col("status") == "Completed").cast("double")))
    appts = appts.withColumn("trained", known & trained).withColumn("fold", F.pmod(F.xxhash64("appointment_id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    train = appts.where("trained")
    overall = train.select(F.avg("label")).scalar()
    feats = appts.join(
        silver["doctors"].select("doctor_id", F.coalesce("specialization", F.lit("?")).alias("specialization")),
        "doctor_id",
        "left",
    )
    for key in ("doctor_id", "patient_id"):
        in_fold = [(F.col("fold") == k).cast("double") for k in range(FOLDS)]
        rate = train.groupBy(key).agg(
            F.array(*[F.sum(f * F.col("label")) for f in in_fold]).alias(f"{key}_pos"), F.array(*[F.sum(f) for f in in_fold]).alias(f"{key}_n")
        )
        feats = feats.join(rate, key, "left")
    feats = feats.withColumn("p0", overall)
    cols = []
    for key in ("doctor_id", "patient_id"):
        pos, n = (
            F.coalesce(F.aggregate(c, F.lit(0.0), lambda a, b: a + b) - F.get(c, "fold"), F.lit(0.0))
            for c in (f"{key}_pos", f"{key}_n")
        )
        feats = feats.withColumn(f"{key}_rate", (pos + PRIOR_WEIGHT * F.col("p0")) / (n + PRIOR_WEIGHT))
        feats = feats.withColumn(f"{key}_history", F.log1p(n))
        cols += [f"{key}_rate", f"{key}_history"]
    feats = feats.withColumn("weekday", F.dayofweek("appointment_date").cast("double"))
    feats = feats.withColumn("month", F.month("appointment_date").cast("double"))
    return feats, cols


def appointment_outcome_model(silver: Silver, bookings: DataFrame | None = None, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Score still-scheduled appointments by their chance of being completed.

    Trains on appointments whose outcome is known (Completed = 1, Cancelled =
    0), holding out a hash-selected share of them to measure accuracy, then
    scores every Scheduled appointment. ``bookings`` (appointment_id, booked_at,
    channel, reminders), the booking system's log, tells how visits were booked
    and their reminders answered; visits may lack a row there. Returns the scores (appointment_id,
    patient_id, doctor_id, appointment_date, completion_probability,
    predicted_completed) and held-out metrics (auc, rows).
    """
    is_test = _holdout(F.col("appointment_id"), holdout)
    feats, cols = completion_features(silver, ~is_test)
    kinds = ["specialization"]
    if bookings is not None:
        feats, booking_cols = with_booking(feats, bookings)
        cols, kinds = cols + booking_cols, [*kinds, "channel"]
    # Training and scoring go over the features several times; stored, they are joined once.
    path = Warehouse.fresh(feats.sparkSession, "outcomes").path("features")
    visit = ("appointment_id", "patient_id", "doctor_id", "appointment_date", "status", "label")
    feats.select(*visit, *kinds, *cols, "weekday", "month").write.parquet(path, compression=COMPRESSION)
    feats = feats.sparkSession.read.parquet(path)
    encode = Pipeline(
        stages=[
            StringIndexer(inputCols=kinds, outputCols=[f"{k}_idx" for k in kinds], handleInvalid="keep"),
            OneHotEncoder(inputCols=[*(f"{k}_idx" for k in kinds), "weekday"], outputCols=[*(f"{k}_vec" for k in kinds), "weekday_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*cols, *(f"{k}_vec" for k in kinds), "weekday_vec", "month"], outputCol="features"),
        ]
    ).fit(feats.where(F.col("label").isNotNull() & ~is_test))
    encoded = encode.transform(feats)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = lr.fit(encoded.where(F.col("label").isNotNull() & ~is_test))
    # Score with native expressions from the learned weights (a handful of
    # numbers), so scoring does not ship the fitted model to the executors.
    weights = F.array(*[F.lit(float(w)) for w in fitted.coefficients.toArray()])
    logit = F.aggregate(
        F.zip_with(vector_to_array("features"), weights, lambda a, b: a * b), F.lit(float(fitted.intercept)), lambda acc, v: acc + v
    )
    scored = encoded.withColumn("p", 1.0 / (1.0 + F.exp(-logit)))
    test = scored.where(F.col("label").isNotNull() & is_test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(test)
    metrics = {"auc": auc, "rows": test.count()}
    out = scored.where(F.col("status") == "Scheduled").select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        F.col("p").alias("completion_probability"),
        (F.col("p") >= 0.5).alias("predicted_completed"),
    )
    return out, metrics


def billing_anomaly_scores(silver: Silver, threshold: float = 3.5) -> DataFrame:
    """Robust scores of how unusual each bill's amount is for its context.

    Three views, each a robust z-score of log(1 + amount): against bills of
    the same doctor specialization and payment method, against the same
    patient's other bills, and against all bills. Medians and median
    absolute deviations come from ``percentile_approx`` (fixed-size sketches,
    so a huge group costs bounded memory). anomaly_score is the largest of
    the contextual scores; is_anomaly marks scores above ``threshold``.
    """
    bills = silver["billing"].select("bill_id", "patient_id", "appointment_id", "amount", "payment_status", "payment_method")
    appts = silver["appointments"].select("appointment_id", "doctor_id")
    docs = silver["doctors"].select("doctor_id", "specialization")
    b = bills.join(appts, "appointment_id", "left").join(docs, "doctor_id", "left")
    b = b.withColumn("x", F.log1p(F.col("amount").cast("double")))
    b = b.withColumn("ctx_spec", F.coalesce("specialization", F.lit("?")))
    b = b.withColumn("ctx_method", F.coalesce("payment_method", F.lit("?")))

    def robust(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        med = df.groupBy(*keys).agg(F.percentile_approx("x", 0.5, 1000).alias(f"{name}_med"))
        dev = df.join(med, keys).withColumn("_d", F.abs(F.col("x") - F.col(f"{name}_med")))
        mad = dev.groupBy(*keys).agg(F.percentile_approx("_d", 0.5, 1000).alias(f"{name}_mad"), F.count(F.lit(1)).alias(f"{name}_n"))
        return med.join(mad, keys)

    ctx = robust(b, ["ctx_spec", "ctx_method"], "ctx")
    pat = robust(b, ["patient_id"], "pat")
    all_med = b.select(F.percentile_approx("x", 0.5, 1000)).scalar()
    all_mad = b.select(F.percentile_approx(F.abs(F.col("x") - all_med), 0.5, 1000)).scalar()
    s = b.join(ctx, ["ctx_spec", "ctx_method"], "left").join(pat, ["patient_id"], "left")
    s = s.withColumn("all_med", all_med).withColumn("all_mad", all_mad).withColumn("all_n", F.lit(1))

    def z(name: str, min_n: int) -> F.Column:
        # Where most bills are equal, a tenth of the overall spread keeps small differences small.
        scale = 1.4826 * F.greatest(F.col(f"{name}_mad"), F.col("all_mad") / 10, F.lit(0.01))
        return F.when(F.col(f"{name}_n") >= min_n, (F.col("x") - F.col(f"{name}_med")) / scale)

    s = s.withColumn("context_z", z("ctx", 10)).withColumn("patient_z", z("pat", 5)).withColumn("global_z", z("all", 1))
    score = F.greatest(F.abs(F.coalesce("context_z", F.lit(0.0))), F.abs(F.coalesce("patient_z", F.lit(0.0))))
    return s.select(
        "bill_id",
        "patient_id",
        "specialization",
        "payment_method",
        "amount",
        "context_z",
        "patient_z",
        "global_z",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
    )
