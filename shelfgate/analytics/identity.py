"""Customer identity resolution: link duplicate IDs and build one master record per person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from shelfgate.functions.text import clean_email
from shelfgate.operators.frames import union_all
from shelfgate.operators.graphs import find_connected_components
from shelfgate.operators.joins import join_dimension
from shelfgate.quality.cleaners import CLEANERS
from shelfgate.schema import CUSTOMERS, ORDERS
from shelfgate.session import run_concurrently
from shelfgate.sources.retail import RetailData, Source
from shelfgate.workspace import (
    materialize,
    materialize_for_size_stats,
    resolve_output_folder,
    publish_table,
)

_CONTACT_COLUMNS = ("email", "phone")
_ADDRESS_COLUMNS = ("street", "city", "state", "zip_code")


def customer_identity_groups(
    spark: SparkSession, source: Source, placeholder_above: int = 20
) -> DataFrame:
    """Group customer IDs that are transitively linked by a shared email or phone number.

    A contact shared by more than `placeholder_above` IDs is treated as a placeholder and excluded
    from matching. Each group is identified by its smallest customer ID.
    """
    customers = RetailData(spark, source).raw(
        CUSTOMERS, ("customer_id", *_CONTACT_COLUMNS)
    )
    groups, _ = _resolve_identities(
        customers.dropna(subset=["customer_id"]), placeholder_above
    )
    return groups


def merge_duplicate_customers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    placeholder_above: int = 20,
) -> DataFrame:
    """Merge each identity group into one master record and count its orders.

    Each name and contact field comes from the newest (highest) ID with a valid, non-placeholder
    value. All address fields come from the row with the most complete address. The master records,
    the ID mapping and the accepted orders with master_id are written to `master/` in the output folder.
    """
    data = RetailData(spark, source, reads=[CUSTOMERS, ORDERS])
    folder = f"{resolve_output_folder(spark, output_dir)}/master"
    customers = data.raw(CUSTOMERS).dropna(subset=["customer_id"])
    groups, placeholders = _resolve_identities(customers, placeholder_above)
    id_mapping = groups.select("customer_id", col("group_id").alias("master_id"))
    master_ids = publish_table(id_mapping, f"{folder}/master_ids.parquet")

    mapped_orders = join_dimension(
        data.accepted(ORDERS), master_ids, "customer_id", "left", data.unjudged(ORDERS)
    )
    details = join_dimension(
        _clean_customers(customers, placeholders),
        master_ids,
        "customer_id",
        keys_like=customers,
    )
    publish_orders = partial(publish_table, mapped_orders, f"{folder}/orders.parquet")
    orders, details = run_concurrently(
        spark, [publish_orders, partial(materialize, details)]
    )

    # Bitwise NOT sorts IDs in descending order and, unlike negation, cannot overflow.
    newest_first = bitwise_not("customer_id")

    def latest_non_null(name: str) -> Column:
        return F.min(when(isnotnull(name), struct(newest_first, name)))[name].alias(
            name
        )

    null_count = sum(isnull(name).cast("int") for name in _ADDRESS_COLUMNS)
    nulls_last = (
        sort_key for name in _ADDRESS_COLUMNS for sort_key in (isnull(name), col(name))
    )
    address = F.min(struct(null_count, newest_first, *nulls_last))
    master_records = details.groupBy("master_id").agg(
        *map(latest_non_null, ("first_name", "last_name", *_CONTACT_COLUMNS)),
        *(address[name].alias(name) for name in _ADDRESS_COLUMNS),
    )
    by_master_id = union_all(
        [master_ids, orders.select("master_id", "order_id")]
    ).groupBy("master_id")
    counts = by_master_id.agg(
        count("customer_id").alias("id_count"), count("order_id").alias("order_count")
    )
    merged = master_records.join(counts, "master_id")
    columns = "master_id", "id_count", *master_records.columns[1:], "order_count"
    return publish_table(merged.select(*columns), f"{folder}/customers.parquet")


def _normalized_contact_keys() -> dict[str, Column]:
    """Return normalized email and phone match keys, which are null for invalid values."""
    digits = regexp_replace("phone", "[^0-9]", "")
    return {
        "email": when(col("email").contains("@"), clean_email(col("email"))),
        "phone": when(length(digits) >= 7, digits),
    }


def _resolve_identities(
    customers: DataFrame, placeholder_above: int
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's group_id and group_size, along with the placeholder contacts."""
    contact = explode(array(*_normalized_contact_keys().values())).alias("contact")
    exploded_contacts = customers.select(col("customer_id").alias("node"), contact)
    contacts = materialize_for_size_stats(exploded_contacts.dropna().distinct())
    contact_stats = contacts.groupBy("contact").agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    shared_contacts = materialize_for_size_stats(contact_stats.where(col("n") > 1))
    is_placeholder = col("n") > placeholder_above
    # Link each ID to the smallest ID with the same contact to avoid generating all pairs.
    components = materialize_for_size_stats(
        find_connected_components(
            join_dimension(contacts, shared_contacts.where(~is_placeholder), "contact")
        )
    )

    components_with_size = join_dimension(
        components, components.groupBy("group").count(), "group"
    )
    customer_ids = customers.select("customer_id").distinct()
    groups = customer_ids.join(
        components_with_size, col("customer_id") == col("node"), "left"
    ).select(
        "customer_id",
        coalesce("group", "customer_id").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )
    return groups, shared_contacts.where(is_placeholder).select("contact", "n")


def _clean_customers(customers: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Clean customer rows, setting empty names and invalid or placeholder contacts to null."""
    cleaned = CLEANERS[CUSTOMERS].clean(customers)
    for name, key in _normalized_contact_keys().items():
        keyed = cleaned.withColumn("contact", key)
        source_keys = customers.select(key.alias("contact"))
        flagged = join_dimension(
            keyed, placeholders, "contact", "left", keys_like=source_keys
        )
        valid_contact = when(isnotnull("contact") & isnull("n"), col(name))
        cleaned = flagged.withColumn(name, valid_contact).drop("contact", "n")
    return cleaned.withColumns(
        {c: nullif(col(c), lit("")) for c in ("first_name", "last_name")}
    )
