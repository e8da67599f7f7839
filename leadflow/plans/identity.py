"""Student identity: leads that belong to one person, linked through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import email_key, phone_key
from leadflow.operators.graph import connected_components
from leadflow.sources.tables import Tables


def identity_keys(leads: DataFrame) -> DataFrame:
    """(lead_id, key) for the student id and the non-empty phone and email keys of each lead."""
    keyed = leads.select(
        F.col("id").alias("lead_id"),
        F.array(F.concat(F.lit("s:"), F.col("student_id").cast("string")),
                F.when(phone_key("phone") != "", F.concat(F.lit("p:"), phone_key("phone"))),
                F.when(email_key("email") != "", F.concat(F.lit("e:"), email_key("email")))).alias("keys"))
    own = F.concat(F.lit("id:"), F.col("lead_id").cast("string"))
    return keyed.select("lead_id", F.explode(F.array_append("keys", own)).alias("key")) \
        .where(F.col("key").isNotNull())


def student_identity_clusters_of(leads: DataFrame) -> DataFrame:
    comp = connected_components(identity_keys(leads), node="lead_id", key="key")
    # no side is small enough to broadcast, whatever the size of the file suggests
    x = comp.join(leads.select(F.col("id").alias("lead_id"), "student_id").hint("merge"), "lead_id")
    sizes = x.groupBy("component").agg(F.count("*").alias("cluster_size"),
                                       F.count_distinct("student_id").alias("students"))
    return x.join(sizes.hint("merge"), "component").select("lead_id", F.col("component").alias("cluster_id"),
                                             "cluster_size", "students")


def student_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, the cluster of leads of one person (shared student, phone or email), transitively."""
    return student_identity_clusters_of(Tables(spark, base_dir).leads)
