"""Enrolment propensity of open leads, learned from leads whose outcome is known.

Features are per-lead aggregates built with the same operators as the marts
(early milestones reached, call and task activity, tags, profile labels).
A lead's outcome is known when its audit reached a positive status (by
default DEPOSIT or any later step up to ENROLLED: enrolment itself is too
rare to learn from, the deposit is the paid commitment right before it) or
when it is now LOST. Known leads created before the training cut-off form
the training set; open leads are scored. The model is Spark ML's logistic
regression, trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import labels as L
from leadflow.functions.timeutil import date_lit
from leadflow.operators import calls as C
from leadflow.operators import history as H
from leadflow.plans.lead_labels import tag_flags_of
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-01-01"
TRAIN_CUTOFF_DAYS = 90
# Statuses whose first appearance counts as a positive outcome.
POSITIVE_STATUSES = ["DEPOSIT", "VISA APPLIED", "VISA APPLICATION IN PROCESS", "VISA RECEIVED", "ENROLLED"]
MILESTONE_FEATURES = ["contacted_at", "opportunity_at", "qualified_at", "counsellor_contacted_at",
                      "processing_at", "important_at", "aip_at", "offer_at"]
NUMERIC = ["qualification_score_f", "calls", "connected_calls", "talk_minutes", "tasks", "tasks_done",
           "notes", "otp_verified", "is_bd", "dis_ql", "has_passport_f", "repeated"] + \
          [f"reached_{m[:-3]}" for m in MILESTONE_FEATURES]
CATEGORICAL = ["dest_country", "level", "channel"]


def lead_features(t: Tables, positive_statuses=tuple(POSITIVE_STATUSES)) -> DataFrame:
    """One row per lead: outcome, creation date and model features."""
    hist = t.status_history
    sets = {k: H.STATUS_MILESTONES[k] for k in MILESTONE_FEATURES}
    ms = H.status_milestones(hist, {**sets, "positive_at": list(positive_statuses)})
    final = H.final_status_summary(hist).select("lead_id", "cur_status")
    calls = C.distinct_calls(t.call_log).groupBy("lead_id").agg(
        F.count("id").alias("calls"), F.count_if(F.coalesce(F.col("seconds") > 10, F.lit(False))).alias("connected_calls"),
        F.coalesce(F.expr("sum(seconds) div 60"), F.lit(0)).alias("talk_minutes"))
    tasks = t.tasks.where(F.col("is_deleted") == 0).groupBy("lead_id").agg(
        F.count("id").alias("tasks"), F.sum("is_complete").alias("tasks_done"))
    notes = t.notes.where(F.col("is_deleted") == 0).groupBy("lead_id").agg(F.count("id").alias("notes"))
    tags = tag_flags_of(t.lead_tags)
    leads = t.leads.select(
        F.col("id").alias("lead_id"), F.to_date("created_at").alias("created_date"),
        F.coalesce(F.col("qualification_score"), F.lit(-1.0)).alias("qualification_score_f"),
        F.coalesce(F.col("has_passport"), F.lit(-1)).cast("double").alias("has_passport_f"),
        F.col("is_repeated").cast("double").alias("repeated"),
        L.dest_country("country").alias("dest_country"), L.level_of_study_class("level_of_study").alias("level"),
        L.presales_channel("utm_source", "utm_campaign").alias("channel"))
    x = leads
    for df in (ms, final, calls, tasks, notes, tags):
        x = x.join(df, "lead_id", "left")
    reached = [F.when(F.col(m).isNotNull(), 1.0).otherwise(0.0).alias(f"reached_{m[:-3]}")
               for m in MILESTONE_FEATURES]
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
              for c in ("calls", "connected_calls", "talk_minutes", "tasks", "tasks_done", "notes",
                        "otp_verified", "is_bd", "dis_ql")]
    label = F.when(F.col("positive_at").isNotNull(), 1.0).when(F.col("cur_status") == "LOST", 0.0)
    return x.select("lead_id", "created_date", "cur_status", label.alias("label"),
                    "qualification_score_f", "has_passport_f", "repeated", *CATEGORICAL, *reached, *counts)


def propensity_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def training_set(features: DataFrame, as_of=DEFAULT_AS_OF, cutoff_days: int = TRAIN_CUTOFF_DAYS) -> DataFrame:
    cutoff = F.date_sub(date_lit(as_of), cutoff_days)
    return features.where(F.col("label").isNotNull() & (F.col("created_date") < cutoff))


def lead_enrolment_propensity_of(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    ensure_checkpoint_dir(t.spark)
    feats = lead_features(t).checkpoint()  # every fitting step reads them
    model = propensity_pipeline().fit(training_set(feats, as_of))
    open_leads = feats.where(F.col("label").isNull())
    scored = model.transform(open_leads)
    return scored.select("lead_id", "cur_status", "created_date",
                         vector_to_array("probability")[1].alias("enrol_probability"))


def lead_enrolment_propensity(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per open lead, the model's probability of a positive outcome (deposit or later)."""
    return lead_enrolment_propensity_of(Tables(spark, base_dir), as_of)
