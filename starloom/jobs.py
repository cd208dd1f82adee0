"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

The folder holds one Parquet table per source (``ventas_raw.parquet``,
``stg_ventas.parquet``, ``stg_clientes.parquet``, ``stg_regiones.parquet``).
Every job reads whole tables and returns a lazy DataFrame; jobs that store
something write inside the cluster's shared folder (``spark.checkpoint.dir``).
Warehouses and stage copies have one folder per ``data_dir``. They follow its
files: a job that was stopped goes on where it was, also in a new session, and
only files that are new or have changed are read again. Only one session at a
time may load the same input.
"""

from __future__ import annotations

import threading
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import clean as clean_ops
from starloom.plans import lenient, reports
from starloom.plans.synced import SyncedWarehouse
from starloom.sources import warehouse as wh

_LOAD_LOCK = threading.Lock()


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "ventas_raw")


def source_state(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A fingerprint of the files of these source tables."""
    return wh.source_state(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables])


def lenient_store(spark: SparkSession, data_dir: str) -> SyncedWarehouse:
    """The warehouse of every raw file of ``data_dir``, brought up to date.

    The first call loads every file. Later calls, also of other sessions, load
    what is new, replace what has changed and take out what is gone; where the
    table is as it was, they read nothing of it. So all reports share one load.
    """
    with _LOAD_LOCK:
        store = SyncedWarehouse(spark, wh.warehouse_dir(spark, "lenient", data_dir))
        store.sync(raw_sales(spark, data_dir), source_state(spark, data_dir, "ventas_raw"))
        return store


def lenient_star(spark: SparkSession, data_dir: str):
    """The lenient star of every raw file of ``data_dir``, as stored in its warehouse."""
    return lenient_store(spark, data_dir).star()


# -- cleaning ---------------------------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated sales rows from the raw files (first line per grain), stored as a table."""
    return wh.stored(clean_ops.clean_sales(raw_sales(spark, data_dir)), "clean-sales")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first raw line per order line in file order."""
    return clean_ops.dedup_keep_first(raw_sales(spark, data_dir))


# -- star reports (lenient) ---------------------------------------------------


def productline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and total sales per product line of the lenient star."""
    return reports.productline_report(lenient_star(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(lenient_star(spark, data_dir))


def filtered_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of Shipped and Resolved lines ordered in 2023."""
    return reports.filtered_sales_kpis(lenient_star(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales(lenient_star(spark, data_dir))


def monthly_sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_yoy(lenient_star(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_country(lenient_star(spark, data_dir))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_month_rollup(lenient_star(spark, data_dir))


def top_productlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling product lines (ties may add rows)."""
    return reports.rank_lines_by_sales(lenient_star(spark, data_dir), n=5)


def dealsize_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dealsize_distribution(lenient_star(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_share(lenient_star(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_history(lenient_star(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_retention(lenient_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_bought_together(lenient_star(spark, data_dir))


def customer_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten customers by sales within each country."""
    return reports.customer_sales_ranking(lenient_star(spark, data_dir), k=10)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_summary(lenient_star(spark, data_dir))


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_monthly_sales(lenient_star(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(lenient_star(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_sales_quantiles(lenient_star(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes holding more than 1% of all facts."""
    return reports.top_products(lenient_star(spark, data_dir), share=0.01)


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How price, volume, new and dropped products changed each product line's yearly sales."""
    return reports.sales_change_drivers(lenient_star(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored customers whose keys are one or two edits apart."""
    from starloom.plans import customers

    return customers.similar_customers(lenient_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers of the last 7, 30 and 365 days for every order date, from stored daily sketches."""
    from starloom.plans import customers

    days = wh.stored(customers.daily_customers(lenient_star(spark, data_dir)), "daily-customers")
    return customers.rolling_active_customers(days)


# -- lenient load ---------------------------------------------------------------


def lenient_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw file into the stored star and return its facts with natural keys.

    The load creates the five tables, applies files in ascending ``batch_id``
    (rejected files write nothing and are quarantined), writes dimensions
    before facts and records each file in a ledger.
    """
    return lenient.stored_fact_rows(lenient_star(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension of the lenient star (observed order dates)."""
    return lenient_star(spark, data_dir).dim_fecha.drop("batch_id")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product code, line and list price as first stored."""
    return lenient_star(spark, data_dir).dim_producto.select("productcode", "productline", "msrp")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer key and its first stored spelling."""
    return lenient_star(spark, data_dir).dim_cliente.select("cliente_id", "nombre", "ciudad", "pais")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact country text with placeholder attributes."""
    return lenient_star(spark, data_dir).dim_pais_region.drop("pais_key", "batch_id")


def batch_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file and failing check, how many cleaned rows break it; stores the lines of such files as quarantine."""
    raw = raw_sales(spark, data_dir)
    violations = wh.stored(lenient.batch_validation_report(raw), "validation")
    wh.stored(lenient.quarantine_rows(raw, violations), "quarantine")
    return violations


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: accepted, cleaned rows and what it added to each table (from the ledger)."""
    return lenient_store(spark, data_dir).ledger()


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of rejected files with the checks their file fails (the warehouse quarantine)."""
    lines = lenient_store(spark, data_dir).quarantine()
    return lines.select("batch_id", "line_no", "source_file", "reasons")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files and then those sent again after a rejection; return the stored facts with their attempt.

    Corrected files load after all first attempts and change nothing that
    other files stored meanwhile. Files that fail again stay in quarantine.
    """
    store = lenient.LenientWarehouse(spark, wh.new_work_dir(spark, "lenient-replay"))
    store.load(read_source(spark, data_dir, "ventas_reenvios"))
    return lenient.facts_with_attempt(store)


def file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw file, withdraw the one that stored the most facts, and return the facts that remain."""
    return lenient.stored_fact_rows(_without_largest_file(spark, data_dir).star())


def _without_largest_file(spark: SparkSession, data_dir: str) -> SyncedWarehouse:
    store = SyncedWarehouse(spark, wh.new_work_dir(spark, "withdrawal"))
    store.sync(raw_sales(spark, data_dir))
    batch_id = lenient.largest_file(store.ledger())
    if batch_id is not None:
        store.withdraw(batch_id)
    return store


def productline_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw file changed which figure of the product-line report, the last step withdrawing the largest file."""
    return _without_largest_file(spark, data_dir).productline_report_changes()


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the stored lenient star, per table and check."""
    from starloom.operators.checks import star_integrity_report as report

    return report(lenient_star(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys of stored products, countries and facts, with their natural keys.

    The load runs in two steps (the first half of the files, then the rest) to
    exercise the incremental path; keys equal those of a one-step load.
    """
    from pyspark.sql import functions as F

    raw = raw_sales(spark, data_dir)
    store = lenient.LenientWarehouse(spark, wh.new_work_dir(spark, "lenient-keys"))
    bounds = raw.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if bounds.lo is not None:
        mid = (bounds.lo + bounds.hi) // 2
        store.load(raw.where(F.col("batch_id") <= mid))
    store.load(raw)
    return lenient.surrogate_key_rows(store.star())


# -- strict (staged) load -------------------------------------------------------


def staged_inputs(spark: SparkSession, data_dir: str):
    return (
        read_source(spark, data_dir, "stg_ventas"),
        read_source(spark, data_dir, "stg_clientes"),
        read_source(spark, data_dir, "stg_regiones"),
    )


def staged_star(spark: SparkSession, data_dir: str):
    """The strict star of every delivery of ``data_dir``, as stored in its warehouse.

    The first call loads every delivery; later calls only apply new ones, so all
    strict reports share one load. Where old deliveries were changed, a new
    version of the star is built.
    """
    from starloom.plans import staged

    with _LOAD_LOCK:
        state = source_state(spark, data_dir, "stg_ventas", "stg_clientes", "stg_regiones")
        folder = wh.warehouse_dir(spark, "strict", data_dir)
        for version in count(1):
            store = staged.StrictWarehouse(spark, f"{folder}/{version}")
            if store.follow(*staged_inputs(spark, data_dir), state):
                return store.staged()


def staged_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load revisions and deliveries into the stored strict star; return the row counts of its five tables."""
    return staged_star(spark, data_dir).star.row_counts()


def staged_star_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily deliveries in two runs; return each fact with its run and its dimensions' current values.

    The second run builds on the star that the first one stored, so a sale may
    name a customer that only the first run's files listed.
    """
    from pyspark.sql import functions as F

    from starloom.plans import staged

    ventas, clientes = (read_source(spark, data_dir, name) for name in ("stg_ventas_diarias", "stg_clientes_diarios"))
    regiones = read_source(spark, data_dir, "stg_regiones")
    path = wh.new_work_dir(spark, "strict-incremental")
    middle = F.lit(staged.middle_delivery(ventas, clientes))
    first = F.col("delivery_id") <= middle
    staged.StrictWarehouse(spark, path).load(ventas.where(first), clientes.where(first), regiones)
    store = staged.StrictWarehouse(spark, path)
    store.load(ventas.where(~first), clientes.where(~first), regiones)
    return staged.described_facts(store.staged().star).select(
        F.when(first, 1).otherwise(2).alias("run"), "delivery_id", "ordernumber", "orderlinenumber", "fecha_key",
        "productcode", "productline", "msrp", "cliente_id", "nombre", "ciudad", "country_normalized", "region",
        "quantityordered", "priceeach", "sales", "status", "dealsize",
    )


def sales_as_of_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the daily deliveries with the product and customer values valid on their order date."""
    from starloom.plans import staged

    store = staged.StrictWarehouse(spark, wh.new_work_dir(spark, "strict-history"))
    names = ("stg_ventas_diarias", "stg_clientes_diarios", "stg_regiones")
    store.load(*[read_source(spark, data_dir, name) for name in names])
    return staged.facts_as_of_order_date(store.staged(), *store.history())


def staged_delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, every check it fails (accepted deliveries have no rows)."""
    return staged_star(spark, data_dir).outcome.checks


def staged_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.delivery_summary(staged_star(spark, data_dir))


def staged_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_star(spark, data_dir).star.dim_cliente


def staged_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    regiones = read_source(spark, data_dir, "stg_regiones")
    return staged.country_dimension(staged.country_log(regiones)).drop("pais_key")


def staged_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_star(spark, data_dir).star.dim_producto.drop("producto_key")


def staged_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_star(spark, data_dir).star.dim_fecha.drop("delivery_id")


def staged_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.staged_fact_rows(staged_star(spark, data_dir).star)


def region_revision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.region_revision_outcomes(read_source(spark, data_dir, "stg_regiones"))


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.customer_attribute_changes(staged_star(spark, data_dir))


def staged_productline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.productline_totals(staged_star(spark, data_dir).star)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.sales_by_region(staged_star(spark, data_dir).star)


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    ventas, _, regiones = staged_inputs(spark, data_dir)
    return staged.unmatched_countries(ventas, regiones)


def customer_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    from starloom.plans import staged

    return staged.customer_id_collisions(read_source(spark, data_dir, "stg_clientes"))


def loader_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sales per product line from the lenient star and from the strict star."""
    from pyspark.sql import functions as F

    lenient_rows = productline_report(spark, data_dir).select(
        F.lit("lenient").alias("loader"), "productline", "order_lines", "total_sales"
    )
    strict_rows = staged_productline_report(spark, data_dir).select(
        F.lit("strict").alias("loader"), "productline", "order_lines", "total_sales"
    )
    return lenient_rows.unionByName(strict_rows)


def file_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each raw file's values differ from those of all files before it."""
    from starloom.plans import profiles

    return profiles.file_drift_report(raw_sales(spark, data_dir))


def column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the clean sales that determine others."""
    from starloom.plans import profiles

    return profiles.column_rules(clean_sales(spark, data_dir))


# -- diagnostics and raw profiles -------------------------------------------------


def _diag():
    from starloom.plans import diagnostics

    return diagnostics


def order_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().order_date_parsing(raw_sales(spark, data_dir), read_source(spark, data_dir, "stg_ventas"))


def measure_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().measure_coercion(raw_sales(spark, data_dir))


def text_trim_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().text_trim_forms(raw_sales(spark, data_dir))


def grains_lost_to_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().grains_lost_to_bad_dates(raw_sales(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().product_attribute_conflicts(raw_sales(spark, data_dir))


def resent_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().resent_line_changes(raw_sales(spark, data_dir))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().order_line_history(raw_sales(spark, data_dir))


def country_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().country_case_variants(raw_sales(spark, data_dir))


def raw_eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw fields, also written as a CSV report with header."""
    from starloom.sources.files import write_report

    report = _diag().raw_eda_summary(raw_sales(spark, data_dir)).checkpoint(eager=True)
    write_report(report.coalesce(1), wh.warehouse_dir(spark, "eda-report", data_dir))
    return report


def raw_sales_by_productline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales per product line as written, also written as the latest version of a CSV report."""
    from starloom.sources.files import write_report

    report = _diag().raw_sales_by_productline(raw_sales(spark, data_dir)).checkpoint(eager=True)
    write_report(report.coalesce(1), wh.warehouse_dir(spark, "productline-report", data_dir))
    return report


def raw_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().raw_sales_totals(raw_sales(spark, data_dir))


def raw_rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().raw_rows_by_country(raw_sales(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().raw_null_profile(raw_sales(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().sales_reconciliation(raw_sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().late_arrival_report(raw_sales(spark, data_dir))


def customer_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diag().customer_variant_groups(raw_sales(spark, data_dir))


# -- exports, stage copies, database round trip, whole job -------------------------


def clean_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table as UTF-8 CSV with header; return its location and row count."""
    from starloom.plans import etl

    return etl.export_clean(spark, clean_sales(spark, data_dir), wh.warehouse_dir(spark, "clean-export", data_dir))


def run_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file (run): row counts of the stored raw and transformed stage copies."""
    from starloom.plans import etl

    return etl.run_stages(spark, raw_sales(spark, data_dir), wh.warehouse_dir(spark, "runs", data_dir))


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean, load batch by batch and export; return post-load table row counts."""
    from starloom.plans import etl

    return etl.end_to_end(spark, raw_sales(spark, data_dir), wh.warehouse_dir(spark, "etl", data_dir))


def jdbc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lenient star to an in-process database and read facts back by a query there."""
    import uuid

    from starloom.sources import jdbc

    url = f"jdbc:derby:memory:starloom_{uuid.uuid4().hex[:8]};create=true"
    star = lenient_star(spark, data_dir)
    jdbc.append_star(star, url, driver=jdbc.DERBY_DRIVER)
    jdbc.append_star(star, url, driver=jdbc.DERBY_DRIVER)
    return jdbc.facts_with_products(spark, url, driver=jdbc.DERBY_DRIVER)


def stuck_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that kept an open status for 30 days, from a stream over the raw files."""
    from starloom.streaming.stuck_lines import report_stuck_lines

    raw = raw_sales(spark, data_dir)
    # A stream reads a folder or a pattern; this one matches the table whether it is a file or a folder.
    landed = spark.readStream.schema(raw.schema).parquet(f"{data_dir.rstrip('/')}/ventas_raw.parquet*")
    work = wh.new_work_dir(spark, "stuck-lines")
    return report_stuck_lines(landed, f"{work}/reports", f"{work}/checkpoint")


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared sales file of every raw line, with region and customer match flags."""
    from starloom.plans import enrich

    return enrich.enrich_sales(
        raw_sales(spark, data_dir), read_source(spark, data_dir, "stg_regiones"), read_source(spark, data_dir, "stg_clientes")
    )


def raw_to_strict_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the strict star that is loaded from raw files by way of prepared deliveries.

    Later calls prepare only new files. Where old files or the country reference
    were changed, a new version of the star is built; customers keep their ids.
    """
    from starloom.plans.prepared import PreparedWarehouse

    with _LOAD_LOCK:
        folder = wh.warehouse_dir(spark, "prepared", data_dir)
        for version in count(1):
            store = PreparedWarehouse(spark, f"{folder}/{version}", f"{folder}/customer-ids")
            if store.load(raw_sales(spark, data_dir), read_source(spark, data_dir, "stg_regiones")):
                return store.facts()


# -- analytics --------------------------------------------------------------------


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of customers by recency, frequency and monetary value."""
    from starloom.plans import analytics

    return analytics.customer_segments(lenient_star(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales forecast per product line for the next three months."""
    from starloom.plans import analytics

    return analytics.monthly_sales_forecast(lenient_star(spark, data_dir))


def dealsize_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a deal-size classifier trained on the stored facts."""
    from starloom.plans import analytics

    return analytics.dealsize_classifier(lenient_star(spark, data_dir))
