"""Identity resolution for accounts that share an email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    regexp_replace,
    when,
)

from shopmart.functions.money import revenue_per_order, total
from shopmart.operators.components import connected_components
from shopmart.operators.joins import join_dimensions
from shopmart.sources.scratch import materialize


def assign_clusters(customers: DataFrame) -> DataFrame:
    """Assign each staged account a `cluster_id`: the lowest ID in its connected component."""
    email = col("email")
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    # Emails contain '@' and normalized phone numbers only digits, so the keys cannot collide.
    contacts = array(when(email.contains("@"), email), nullif(phone_digits, lit("")))
    accounts = materialize(customers.select("customer_id", contacts.alias("contacts")))
    account_contacts = accounts.select(
        "customer_id", explode("contacts").alias("contact")
    ).dropna()
    # Link each account to the lowest ID sharing its contact, which keeps the edge count linear.
    shared_contacts = (
        account_contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("lowest"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_dimensions(
        account_contacts, "customer_id", {"contact": shared_contacts}, "inner"
    )
    roots = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "root"
    )
    return accounts.join(roots, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("cluster_id")
    )


def with_cluster_sizes(members: DataFrame) -> DataFrame:
    """Add the number of accounts in each cluster to the output of `assign_clusters`."""
    non_root_counts = (
        members.filter("customer_id != cluster_id").groupBy("cluster_id").count()
    )
    return join_dimensions(
        members, "customer_id", {"cluster_id": non_root_counts}
    ).select(*members.columns, (coalesce("count", lit(0)) + 1).alias("cluster_size"))


def cluster_ltv(members: DataFrame, customer_ltv: DataFrame) -> DataFrame:
    """The lifetime value mart summed up per cluster, for those that have bought something."""
    return (
        members.join(customer_ltv, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("accounts"),
            count("total_orders").alias("buying_accounts"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("total_orders").alias("total_orders"),
            total("lifetime_value").alias("lifetime_value"),
        )
        .filter("buying_accounts > 0")
        .withColumn(
            "average_order_value", revenue_per_order("lifetime_value", "total_orders")
        )
    )
