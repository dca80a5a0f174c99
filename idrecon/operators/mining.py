"""Role mining and role prediction.

Role mining finds bundles of groups that many current accounts hold together: candidates for roles that
could be granted as one. It uses Spark's parallel FP-Growth, which counts item sets per partition of the
transactions and merges the counts, so no account list is gathered in one place.

Role prediction suggests a review role for current people who have none (hired since the last review). A
multinomial logistic regression is trained on the previous role sheet, whose rows carry a role, from hashed
tokens of the normalised title, department and groups; it is applied to the accounts of people without a
role. Hashing keeps the feature space fixed whatever the number of distinct groups.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import norm
from idrecon.operators.joins import lacking_key

# Share of accounts that must hold a bundle for it to count as a candidate role.
MIN_BUNDLE_SHARE = 0.05
# Hashed feature space for role prediction.
FEATURE_BUCKETS = 1 << 16


def role_bundles(directory: DataFrame, min_share: float = MIN_BUNDLE_SHARE, min_groups: int = 2) -> DataFrame:
    """Group bundles held together by at least ``min_share`` of enabled accounts.

    Returns bundle_id (the groups joined by ' + '), groups (sorted), group_count, accounts (holders) and
    share (holders / enabled accounts with groups).
    """
    baskets = (
        directory.where(F.col("enabled") & (F.size("groups") > 0) & F.col("sam").isNotNull())
        .select("sam", "groups").dropDuplicates(["sam"])
    )
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame(
            [], "bundle_id string, groups array<string>, group_count int, accounts bigint, share double")
    model = FPGrowth(itemsCol="groups", minSupport=min_share, minConfidence=1.0).fit(baskets)
    bundles = model.freqItemsets.where(F.size("items") >= min_groups)
    return bundles.select(
        F.concat_ws(" + ", F.array_sort("items")).alias("bundle_id"),
        F.array_sort("items").alias("groups"),
        F.size("items").cast("int").alias("group_count"),
        F.col("freq").cast("bigint").alias("accounts"),
        (F.col("freq") / F.lit(total)).alias("share"),
    )


def _tokens(title: str, department: str, groups: str) -> F.Column:
    return F.concat(
        F.array(F.concat(F.lit("t:"), F.coalesce(norm(title), F.lit(""))),
                F.concat(F.lit("d:"), F.coalesce(norm(department), F.lit("")))),
        F.transform(F.coalesce(F.col(groups), F.array().cast("array<string>")), lambda g: F.concat(F.lit("g:"), g)),
    )


def train_role_model(role_sheet: DataFrame, buckets: int = FEATURE_BUCKETS):
    """Fit the role model on role-sheet rows that have a role. Returns (indexer, hashing, model)."""
    rows = role_sheet.where(F.col("role").isNotNull()).select(
        "role", _tokens("title", "department", "groups").alias("tokens"))
    indexer = StringIndexer(inputCol="role", outputCol="label", handleInvalid="skip").fit(rows)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets, binary=True)
    features = hashing.transform(indexer.transform(rows))
    model = LogisticRegression(maxIter=50, regParam=0.001, family="multinomial").fit(features)
    return indexer, hashing, model


def predict_roles(model_parts, people: DataFrame) -> DataFrame:
    """``people`` with columns name, sam, title, department, groups, plus predicted_role and confidence."""
    indexer, hashing, model = model_parts
    features = hashing.transform(people.withColumn("tokens", _tokens("title", "department", "groups")))
    scored = model.transform(features)
    labels = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=indexer.labels)
    return labels.transform(scored).select(
        "name", "sam", "title", "department", "predicted_role",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def people_without_role(population: DataFrame, role_sheet: DataFrame, directory: DataFrame) -> DataFrame:
    """Review-population accounts of people whose name has no role-sheet row, with the account's title,
    department and groups."""
    accounts = (
        directory.select("sam", "department", "groups").where(F.col("sam").isNotNull()).dropDuplicates(["sam"])
    )
    named = population.where(F.col("sam").isNotNull()).select("name", "sam", "title")
    return lacking_key(named, role_sheet.where(F.col("role").isNotNull()), "name").join(accounts, "sam", "inner")


def predict_role(population: DataFrame, role_sheet: DataFrame, directory: DataFrame) -> DataFrame:
    """Suggested roles for current people who have none, from a model trained on the role sheet."""
    return predict_roles(train_role_model(role_sheet), people_without_role(population, role_sheet, directory))
