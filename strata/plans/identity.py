"""Identity clusters of staged retail customers.

Customers are linked when staged contacts give them the same normalised email
(trimmed, lower-cased, non-empty) or phone number (digits only, at least seven).
Each shared value links its customers to the value's smallest customer (a
star, never all pairs), and clusters are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, star_edges
from strata.plans import retail


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id with its cluster id (smallest member) and cluster size."""
    customers = retail.retail_stage(spark, source_dir, "customers")
    contacts = retail.retail_stage(spark, source_dir, "contact")
    nodes = (
        customers.select(F.col("customer_id").alias("node"))
        .unionByName(contacts.select(F.col("customer_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    keys = contacts.select(
        "customer_id",
        F.when(email != "", F.concat(F.lit("e:"), email)).alias("email_key"),
        F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)).alias("phone_key"),
    )
    members = keys.select("customer_id", F.col("email_key").alias("link")).unionByName(
        keys.select("customer_id", F.col("phone_key").alias("link"))
    )
    edges = star_edges(members, "customer_id", "link")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )
