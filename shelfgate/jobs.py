"""Re-exports all jobs. Each takes a Spark session and a source, and returns a DataFrame."""

from shelfgate.analytics.allocation import open_order_allocation
from shelfgate.analytics.baskets import frequent_product_sets, products_bought_together
from shelfgate.analytics.bridge import category_sales_bridge
from shelfgate.analytics.cube import brand_category_sales_cube
from shelfgate.analytics.customers import customer_cohort_retention, customer_rfm
from shelfgate.analytics.estimates import (
    approx_best_sellers,
    approx_category_reach,
    approx_category_stocks,
    approx_order_value_quantiles,
)
from shelfgate.analytics.fact_table import sales_fact_table
from shelfgate.analytics.identity import (
    customer_identity_groups,
    merge_duplicate_customers,
)
from shelfgate.analytics.inventory import (
    product_stock_cover,
    stock_valuation,
    store_analysis,
    store_stock_gaps,
)
from shelfgate.analytics.sales import (
    discount_response,
    monthly_category_sales,
    product_abc_classes,
    product_rolling_sales,
    top_products_by_category,
)
from shelfgate.analytics.shipping import open_order_backlog, shipping_performance
from shelfgate.analytics.staff import manager_team_sales, staff_reporting_chains
from shelfgate.feeds.catalogue import (
    line_price_audit,
    product_price_history,
    product_upsert,
)
from shelfgate.feeds.health import feed_health
from shelfgate.feeds.sales import merge_sales_delivery
from shelfgate.feeds.stock import (
    daily_category_stocks,
    stock_report_changes,
    stock_upsert,
    stockout_periods,
)
from shelfgate.models.categories import product_category_suggestions
from shelfgate.models.demand import category_demand_forecast
from shelfgate.models.late_shipment import late_shipment_risk, score_late_shipments
from shelfgate.models.recommendations import product_recommendations
from shelfgate.models.segments import customer_segments
from shelfgate.plans.gated import (
    daily_product_analysis,
    resume_run,
    validate_all_tables,
    weekly_category_analysis,
)
from shelfgate.plans.lenient import clean_and_publish_reports
from shelfgate.quality.audits import (
    foreign_key_orphans,
    line_price_outliers,
    monthly_line_quality,
    repeated_key_audit,
    sales_reconciliation,
)
from shelfgate.quality.cleaning import (
    clean_all_tables,
    clean_brands,
    clean_categories,
    clean_customer_orders,
    clean_customers,
    clean_order_items,
    clean_products,
    clean_staffs,
    clean_stocks,
    clean_stores,
)
from shelfgate.quality.diagnosis import (
    name_collisions,
    order_date_audit,
    unreadable_value_shapes,
)
from shelfgate.quality.drift import order_line_drift
from shelfgate.quality.export import customers_csv_round_trip
from shelfgate.quality.profiling import cleaning_impact, column_profile
from shelfgate.quality.quarantine import order_item_rejects, quarantine_bad_rows
from shelfgate.quality.validation import (
    validate_brands,
    validate_categories,
    validate_customer_orders,
    validate_customers,
    validate_order_items,
    validate_products,
    validate_staffs,
    validate_stocks,
    validate_stores,
)
from shelfgate.reports.publishing import (
    category_sales_analysis,
    category_stocks_analysis,
    product_sales_analysis,
    product_stocks_analysis,
)
from shelfgate.streaming.orders import (
    stream_category_sales,
    stream_order_item_checks,
    stream_order_totals,
)
from shelfgate.streaming.stock import stream_product_stocks, stream_stock_activity
from shelfgate.streaming.uploads import stream_upload_arrivals
from shelfgate.uploads.cleaning import clean_upload_files, upload_cleaning_checks
from shelfgate.uploads.gating import upload_category_sales, upload_gate_status
from shelfgate.uploads.ingestion import ingest_order_item_files, ingest_product_files
from shelfgate.uploads.inspection import upload_header_check, upload_schema_drift

__all__ = [
    "approx_best_sellers",
    "approx_category_reach",
    "approx_category_stocks",
    "approx_order_value_quantiles",
    "brand_category_sales_cube",
    "category_demand_forecast",
    "category_sales_analysis",
    "category_sales_bridge",
    "category_stocks_analysis",
    "clean_all_tables",
    "clean_and_publish_reports",
    "clean_brands",
    "clean_categories",
    "clean_customer_orders",
    "clean_customers",
    "clean_order_items",
    "clean_products",
    "clean_staffs",
    "clean_stocks",
    "clean_stores",
    "clean_upload_files",
    "cleaning_impact",
    "column_profile",
    "customer_cohort_retention",
    "customer_identity_groups",
    "customer_rfm",
    "customer_segments",
    "customers_csv_round_trip",
    "daily_category_stocks",
    "daily_product_analysis",
    "discount_response",
    "feed_health",
    "foreign_key_orphans",
    "frequent_product_sets",
    "ingest_order_item_files",
    "ingest_product_files",
    "late_shipment_risk",
    "line_price_audit",
    "line_price_outliers",
    "manager_team_sales",
    "merge_duplicate_customers",
    "merge_sales_delivery",
    "monthly_category_sales",
    "monthly_line_quality",
    "name_collisions",
    "open_order_allocation",
    "open_order_backlog",
    "order_date_audit",
    "order_item_rejects",
    "order_line_drift",
    "product_abc_classes",
    "product_category_suggestions",
    "product_price_history",
    "product_recommendations",
    "product_rolling_sales",
    "product_sales_analysis",
    "product_stock_cover",
    "product_stocks_analysis",
    "product_upsert",
    "products_bought_together",
    "quarantine_bad_rows",
    "repeated_key_audit",
    "resume_run",
    "sales_fact_table",
    "sales_reconciliation",
    "score_late_shipments",
    "shipping_performance",
    "staff_reporting_chains",
    "stock_report_changes",
    "stock_upsert",
    "stock_valuation",
    "stockout_periods",
    "store_analysis",
    "store_stock_gaps",
    "stream_category_sales",
    "stream_order_item_checks",
    "stream_order_totals",
    "stream_product_stocks",
    "stream_stock_activity",
    "stream_upload_arrivals",
    "top_products_by_category",
    "unreadable_value_shapes",
    "upload_category_sales",
    "upload_cleaning_checks",
    "upload_gate_status",
    "upload_header_check",
    "upload_schema_drift",
    "validate_all_tables",
    "validate_brands",
    "validate_categories",
    "validate_customer_orders",
    "validate_customers",
    "validate_order_items",
    "validate_products",
    "validate_staffs",
    "validate_stocks",
    "validate_stores",
    "weekly_category_analysis",
]
