"""Management hierarchy and team sales rollups, with handling for cycles and unknown managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from shelfgate.functions.measures import zero_if_null, sum_columns
from shelfgate.operators.frames import cast_decimals_to_double
from shelfgate.operators.graphs import find_roots, compute_subtree_totals
from shelfgate.operators.joins import join_dimension
from shelfgate.schema import ORDER_ITEMS, ORDERS, STAFFS
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import materialize


def staff_reporting_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each staff member's reporting chain to its root.

    The status is `ok` if the root has no manager, `broken` if the root's manager is unknown, and
    `loop` if the chain runs into a cycle and has no root.
    """
    hierarchy = materialize(_build_staff_hierarchy(RetailData(spark, source)))
    chains = hierarchy.join(find_roots(hierarchy), "node")
    root_lookup = hierarchy.select(
        col("node").alias("top"), isnull("manager_id").alias("is_head")
    )
    status = when(isnull("top"), "loop").when(col("is_head"), "ok").otherwise("broken")
    return join_dimension(chains, root_lookup, "top", "left").select(
        col("node").alias("staff_id"),
        "manager_id",
        status.alias("chain_status"),
        col("top").alias("top_staff_id"),
        col("depth").cast("int"),
    )


def manager_team_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staff member's own sales and their team's size, order count and sales.

    A team is the member plus all direct and indirect reports, each counted once even in a cycle.
    """
    data = RetailData(spark, source, reads=[STAFFS, ORDERS, ORDER_ITEMS])
    staff_sales = (
        data.with_sales(data.accepted(ORDERS))
        .groupBy(col("staff_id").alias("node"))
        .agg(count("*").alias("orders"), *sum_columns("total_sales"))
    )
    node_metrics = {
        "team_size": lit(1).cast("bigint"),
        "team_orders": zero_if_null("orders"),
        "team_sales": zero_if_null("total_sales"),
    }
    hierarchy = materialize(
        _build_staff_hierarchy(data)
        .join(staff_sales, "node", "left")
        .withColumns(node_metrics)
    )
    own_sales = hierarchy.select("node", col("team_sales").alias("own_sales"))
    teams = cast_decimals_to_double(
        compute_subtree_totals(hierarchy, list(node_metrics)).join(own_sales, "node")
    )
    return teams.select(
        col("node").alias("staff_id"),
        "team_size",
        "own_sales",
        "team_orders",
        "team_sales",
    )


def _build_staff_hierarchy(data: RetailData) -> DataFrame:
    """Return one `node` per staff id, with its lowest manager_id as `parent` if that id exists."""
    staff = data.raw(STAFFS, ("staff_id", "manager_id")).dropna(subset=["staff_id"])
    nodes = staff.groupBy(col("staff_id").alias("node")).agg(
        F.min("manager_id").alias("manager_id")
    )
    parent_lookup = nodes.select(
        col("node").alias("manager_id"), col("node").alias("parent")
    )
    return join_dimension(nodes, parent_lookup, "manager_id", "left")
