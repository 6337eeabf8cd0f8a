"""Credit exposure across customer hierarchies and groups of related customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from duebook.functions.invoices import is_outstanding
from duebook.functions.money import coalesce_zero, total
from duebook.ledger.views import filter_known_customers
from duebook.operators.components import connected_components
from duebook.operators.hierarchy import roll_up
from duebook.operators.skew import salted_join
from duebook.sources import materialize


def _outstanding_by_customer(invoices: DataFrame) -> DataFrame:
    return (
        invoices.filter(is_outstanding())
        .groupBy("customer_id")
        .agg(total("balance").alias("own_balance"))
    )


def customer_family_balances(
    customers: DataFrame, parents: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each customer's own outstanding balance and the rolled-up balance including all descendants.

    Parent links may pass through ids missing from ``customers``. Only linked ids enter the iterative
    rollup; every other customer is its own root, with a ``family_size`` of 1.
    """
    balances = materialize(_outstanding_by_customer(invoices))
    linked = parents.join(
        parents.select(col("parent_id").alias("customer_id")).distinct(),
        "customer_id",
        "full",
    )
    nodes = linked.join(balances, "customer_id", "left").select(
        "customer_id", "parent_id", coalesce_zero("own_balance")
    )
    rolled_up = roll_up(nodes.toDF("node", "parent", "amount")).withColumnRenamed(
        "node", "customer_id"
    )

    is_standalone = col("family_size").isNull()
    return (
        customers.join(balances, "customer_id", "left")
        .join(rolled_up, "customer_id", "left")
        .select(
            "customer_id",
            when(is_standalone, col("customer_id"))
            .otherwise(col("root"))
            .alias("root_id"),
            when(is_standalone, 0).otherwise(col("depth")).alias("depth"),
            coalesce_zero("own_balance").alias("own_balance"),
            coalesce("family_size", lit(1)).alias("family_size"),
            coalesce("family_amount", coalesce_zero("own_balance")).alias(
                "family_balance"
            ),
        )
    )


def customer_links(customers: DataFrame, parents: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between customers who share a name or are parent and child.

    Customers with the same name each link to the smallest id with that name, so n - 1 edges connect n customers.
    """
    named = customers.filter(col("display_name") != "").select(
        "customer_id", "display_name"
    )
    shared_names = (
        named.groupBy("display_name")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("namesakes"))
        .filter(col("namesakes") > 1)
    )
    name_edges = salted_join(
        named, shared_names, "display_name", row_id="customer_id"
    ).select("customer_id", "first_id")
    known_parents = customers.select(col("customer_id").alias("parent_id"))
    parent_edges = filter_known_customers(parents, customers).join(
        known_parents, "parent_id", "left_semi"
    )
    return name_edges.union(parent_edges.select("customer_id", "parent_id")).toDF(
        "a", "b"
    )


def debtor_groups(
    customers: DataFrame, parents: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the size and total balance of each customer's connected component in :func:`customer_links`."""
    components = connected_components(customer_links(customers, parents)).toDF(
        "customer_id", "component"
    )
    members = materialize(
        customers.join(components, "customer_id", "left")
        .join(_outstanding_by_customer(invoices), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("component"),
            "own_balance",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        coalesce_zero(total("own_balance")).alias("group_balance"),
    )
    return salted_join(members, groups, "component", row_id="customer_id").drop(
        "component", "own_balance"
    )
