"""Identity resolution: group person ids that belong to the same household or customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstrata.dataset import Dataset
from cartstrata.operators.components import connected_components
from cartstrata.operators.joins import skew_join
from cartstrata.schema import ACCOUNT_ID, CUSTOMERS, PERSON_ID


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group person ids that are linked, directly or transitively, through shared accounts.

    The group id is the smallest person id in the group. Unlinked ids form singleton groups.
    """
    account_holders = (
        Dataset(spark, location)
        .raw(CUSTOMERS)
        .select(ACCOUNT_ID, PERSON_ID)
        .dropna(subset=[PERSON_ID])
    )

    # Link each holder to the account's smallest person id, so only one edge per row is needed.
    shared_accounts = (
        account_holders.groupBy(ACCOUNT_ID)
        .agg(
            F.min(PERSON_ID).alias("first_holder"),
            F.max(PERSON_ID).alias("last_holder"),
        )
        .where("first_holder <> last_holder")
    )
    edges = skew_join(account_holders, shared_accounts, ACCOUNT_ID)
    components = connected_components(
        edges, PERSON_ID, "first_holder"
    ).withColumnRenamed("node", PERSON_ID)
    customers = (
        account_holders.select(PERSON_ID).distinct().join(components, PERSON_ID, "left")
    )
    return customers.selectExpr(
        PERSON_ID,
        f"coalesce(root, {PERSON_ID}) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
