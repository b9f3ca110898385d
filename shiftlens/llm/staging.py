"""Intermediate tables in the shared job folder, and connected groups of links.

Steps that several later steps read are written once as Parquet under the
folder named by ``spark.checkpoint.dir``.  That cuts the lineage, survives lost
executors, and gives the optimiser real sizes to choose joins by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import job_folder


def stage(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the stored table."""
    folder = job_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_groups(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, label).  Each round every node takes the smallest label
    among its neighbours and then its label's label, so long chains halve; the
    rounds end when no label changes.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stage(both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
                 .where("node <> other").distinct(), "links")
    labels = stage(both.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "label"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = stage(lower.join(jump, "via").select("node", "old", F.least("via", "next").alias("label")),
                     "labels")
        labels = step.select("node", "label")
        if step.where("old <> label").isEmpty():
            return labels
