"""Identity clusters: accounts connected through shared mailboxes, names or admin ownership.

The graph is never expanded into account pairs. Each account is linked to one node per mailbox and one per
person name it carries (a star per key), so a mailbox shared by millions of kiosk logins adds one edge per
login, not one per pair. Admin accounts are linked to their owner's login by an equi-join on the login with
the admin marker removed.

Components are found by min-label propagation with pointer jumping: every round each node takes the smallest
label among itself and its neighbours, then the label of its label. Labels are aggregated with map-side
combining and joins are plain equi-joins, so a hub node never lands whole in one task. Each round's labels
are checkpointed to the shared checkpoint folder, which keeps the lineage short and survives lost executors.
The loop runs until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.sources.snapshots import work_root

# Account nodes sort before key nodes, so the smallest node of a component is its smallest login.
ACCOUNT, MAILBOX, NAME = "0", "1e", "1n"


def identity_edges(directory: DataFrame, marker: str = "a-") -> DataFrame:
    """Undirected edges (a, b) of the identity graph over distinct logins, as node ids."""
    accounts = directory.select("sam", "email", "name").where(F.col("sam").isNotNull()).distinct()
    node = F.concat(F.lit(ACCOUNT), F.col("sam"))
    by_mailbox = accounts.where(F.col("email").isNotNull()).select(
        node.alias("a"), F.concat(F.lit(MAILBOX), F.col("email")).alias("b"))
    by_name = accounts.where(F.col("name").isNotNull()).select(
        node.alias("a"), F.concat(F.lit(NAME), F.col("name")).alias("b"))
    logins = accounts.select("sam").distinct()
    admins = logins.where(F.col("sam").contains(marker)).select(
        F.col("sam").alias("admin"), F.replace(F.col("sam"), F.lit(marker), F.lit("")).alias("owner"))
    owned = admins.join(logins.withColumnRenamed("sam", "owner"), "owner", "inner").where(
        F.col("admin") != F.col("owner")).select(
        F.concat(F.lit(ACCOUNT), F.col("admin")).alias("a"), F.concat(F.lit(ACCOUNT), F.col("owner")).alias("b"))
    itself = logins.select(node.alias("a"), node.alias("b"))
    return by_mailbox.unionByName(by_name).unionByName(owned).unionByName(itself)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``edges`` has columns ``a`` and ``b`` of one sortable type; every node must appear in some edge (a self-edge
    for an isolated node). Labels only ever get smaller, so the rounds come to an end.
    """
    work_root(edges.sparkSession)  # checkpoints go to the shared checkpoint folder
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("label")).select(
        F.col("a").alias("node"), F.least("a", "label").alias("label")).checkpoint()
    while True:
        # Smallest label among the node and its neighbours.
        offered = both.join(labels.withColumnRenamed("node", "a"), "a", "inner").select(
            F.col("b").alias("node"), "label")
        step = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the label.
        jumped = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left"
        ).select("node", F.least("label", F.coalesce("next", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels, ["node", "label"], "left_anti").count()
        labels = jumped
        if changed == 0:
            return labels


def identity_clusters(directory: DataFrame, marker: str = "a-") -> DataFrame:
    """One row per distinct login: its cluster id (the smallest login of its component) and size."""
    labels = connected_components(identity_edges(directory, marker))
    accounts = labels.where(F.col("node").startswith(ACCOUNT)).select(
        F.expr("substring(node, 2)").alias("sam"), F.expr("substring(label, 2)").alias("cluster_id"))
    sizes = accounts.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return accounts.join(sizes, "cluster_id", "inner").select("sam", "cluster_id", "cluster_size")
