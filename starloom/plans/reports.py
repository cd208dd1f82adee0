"""Sales reports over a star: product lines, KPIs, months, countries, customers, orders.

Every report takes a :class:`~starloom.operators.star.Star` and returns a lazy
DataFrame. Facts are aggregated before any join where the report allows it
(``fecha_key`` is a ``yyyyMMdd`` smart key, so year and month need no join to
the date dimension), and money is summed as ``decimal(24,2)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.star import Star
from starloom.schemas import SUM_TYPE, UNKNOWN


def total_sales(c: str = "sales") -> Column:
    """Sum of stored sales as decimal(24,2); 0 when every value is null or there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def _anio(c: str = "fecha_key") -> Column:
    return (F.col(c) / 10000).cast("int")


def _mes(c: str = "fecha_key") -> Column:
    return (F.col(c) / 100 % 100).cast("int")


def facts_with_product(star: Star) -> DataFrame:
    return star.fact_ventas.join(
        star.dim_producto.select("producto_key", "productcode", "productline"), "producto_key", "left"
    )


def productline_report(star: Star) -> DataFrame:
    """Order lines and total sales per product line, largest total first (ties by line)."""
    per_product = star.fact_ventas.groupBy("producto_key").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales").alias("sales")
    )
    joined = per_product.join(star.dim_producto.select("producto_key", "productline"), "producto_key", "left")
    out = joined.groupBy("productline").agg(
        F.sum("order_lines").cast("bigint").alias("order_lines"), total_sales("sales").alias("total_sales")
    )
    return out.orderBy(F.desc("total_sales"), F.asc_nulls_first("productline"))


def _kpis(facts: DataFrame) -> DataFrame:
    out = facts.agg(
        total_sales().alias("total_sales"),
        F.count_distinct("ordernumber").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
    )
    return out.select(
        "total_sales",
        "orders",
        "order_lines",
        F.when(F.col("orders") > 0, F.col("total_sales").cast("double") / F.col("orders")).alias("avg_ticket"),
    )


def sales_kpis(star: Star) -> DataFrame:
    """Total sales, distinct orders, order lines and average ticket (sales per order)."""
    return _kpis(star.fact_ventas)


def filter_sales(star: Star, statuses: list[str], start: str, end: str) -> Star:
    """Restrict the facts to the given statuses and order dates ``start``..``end`` (inclusive)."""
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    facts = star.fact_ventas.where(F.col("status").isin(*statuses) & F.col("fecha_key").between(lo, hi))
    return Star(star.dim_fecha, star.dim_producto, star.dim_cliente, star.dim_pais_region, facts)


def filtered_sales_kpis(
    star: Star,
    statuses: tuple[str, ...] = ("Shipped", "Resolved"),
    start: str = "2023-01-01",
    end: str = "2023-12-31",
) -> DataFrame:
    """:func:`sales_kpis` over facts of the given statuses and order-date period."""
    return _kpis(filter_sales(star, list(statuses), start, end).fact_ventas).select(
        "total_sales", "orders", "order_lines", "avg_ticket"
    )


def monthly_sales(star: Star) -> DataFrame:
    """Sales, lines and distinct orders per calendar year and month of the order date."""
    return (
        star.fact_ventas.groupBy(_anio().alias("anio"), _mes().alias("mes"))
        .agg(
            total_sales().alias("total_sales"),
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("ordernumber").alias("orders"),
        )
        .orderBy("anio", "mes")
    )


def monthly_sales_yoy(star: Star) -> DataFrame:
    """Monthly sales next to the same month a year earlier, and the growth between them."""
    m = star.fact_ventas.groupBy(_anio().alias("anio"), _mes().alias("mes")).agg(total_sales().alias("total_sales"))
    prior = m.select((F.col("anio") + 1).alias("anio"), "mes", F.col("total_sales").alias("prior_year_sales"))
    out = m.join(prior, ["anio", "mes"], "left")
    growth = F.when(
        F.col("prior_year_sales").isNotNull() & (F.col("prior_year_sales") != 0),
        F.col("total_sales").cast("double") / F.col("prior_year_sales").cast("double") - 1,
    )
    return out.select("anio", "mes", "total_sales", "prior_year_sales", growth.alias("growth")).orderBy("anio", "mes")


def sales_by_country(star: Star) -> DataFrame:
    """Sales, order lines and distinct orders per exact country text."""
    f = star.fact_ventas.join(star.dim_pais_region.select("pais_key", "country_normalized"), "pais_key", "left")
    return f.groupBy("country_normalized").agg(
        total_sales().alias("total_sales"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("ordernumber").alias("orders"),
    )


def country_month_rollup(star: Star) -> DataFrame:
    """Sales by country and month, with a subtotal per country and a grand total.

    The facts are aggregated once to (country, year, month); the subtotals
    and the total are rolled up from that small table.
    """
    f = star.fact_ventas.join(star.dim_pais_region.select("pais_key", "country_normalized"), "pais_key", "left")
    month = f.groupBy("country_normalized", _anio().alias("anio"), _mes().alias("mes")).agg(
        F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n")
    )
    level_month = month.select(
        F.lit("month").alias("level"), "country_normalized", "anio", "mes", "s", "n"
    )
    level_country = month.groupBy("country_normalized").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).select(
        F.lit("country").alias("level"),
        "country_normalized",
        F.lit(None).cast("int").alias("anio"),
        F.lit(None).cast("int").alias("mes"),
        "s",
        "n",
    )
    level_total = month.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("country_normalized"),
        F.lit(None).cast("int").alias("anio"),
        F.lit(None).cast("int").alias("mes"),
        "s",
        "n",
    )
    out = reduce(lambda a, b: a.unionByName(b), [level_month, level_country, level_total])
    return out.select(
        "level",
        "country_normalized",
        "anio",
        "mes",
        F.coalesce(F.col("s"), F.lit(0)).cast(SUM_TYPE).alias("total_sales"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("order_lines"),
    )


def rank_lines_by_sales(star: Star, n: int = 5) -> DataFrame:
    """Product lines ranked by total sales (ties share a rank); ranks up to ``n``.

    The ranking window runs over one row per product line, not over facts.
    """
    lines = productline_report(star).select("productline", "total_sales")
    ranked = lines.withColumn("rank", F.rank().over(Window.orderBy(F.desc("total_sales"))))
    return ranked.where(F.col("rank") <= n).select("productline", "total_sales", F.col("rank").cast("int"))


def dealsize_distribution(star: Star) -> DataFrame:
    """Order lines and sales per stored deal size text."""
    return star.fact_ventas.groupBy("dealsize").agg(
        F.count(F.lit(1)).alias("order_lines"), total_sales().alias("total_sales")
    )


def status_share(star: Star) -> DataFrame:
    """Each status's lines and sales, and its share of all lines and of all sales."""
    per = star.fact_ventas.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_lines"), total_sales().alias("total_sales")
    )
    everything = Window.partitionBy()
    all_lines = F.sum("order_lines").over(everything)
    all_sales = F.sum("total_sales").over(everything)
    return per.select(
        "status",
        "order_lines",
        "total_sales",
        (F.col("order_lines") / all_lines).alias("line_share"),
        F.when(all_sales != 0, F.col("total_sales").cast("double") / all_sales.cast("double")).alias("sales_share"),
    )


def customer_order_history(star: Star) -> DataFrame:
    """Per customer: first and last order date, distinct orders, lines and sales."""
    return star.fact_ventas.groupBy("cliente_id").agg(
        _fecha_min().alias("first_order"),
        _fecha_max().alias("last_order"),
        F.count_distinct("ordernumber").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        total_sales().alias("total_sales"),
    )


def _fecha_min() -> Column:
    k = F.min("fecha_key")
    return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))


def _fecha_max() -> Column:
    k = F.max("fecha_key")
    return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))


def customer_sales_ranking(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` customers by sales within each country (ties share a rank).

    Facts are first summed per (country, customer); the ranking window then
    runs over those sums, one row per customer of the country.
    """
    f = star.fact_ventas.join(star.dim_pais_region.select("pais_key", "country_normalized"), "pais_key", "left")
    per = f.groupBy("country_normalized", "cliente_id").agg(total_sales().alias("total_sales"))
    w = Window.partitionBy("country_normalized").orderBy(F.desc("total_sales"))
    ranked = per.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "country_normalized", "cliente_id", "total_sales", F.col("rank").cast("int")
    )


def order_summary(star: Star) -> DataFrame:
    """One row per order: earliest line date, lines, quantity, sales, customers and statuses."""
    return star.fact_ventas.groupBy("ordernumber").agg(
        _fecha_min().alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantityordered"), F.lit(0)).cast("bigint").alias("quantity"),
        total_sales().alias("total_sales"),
        F.count_distinct("cliente_id").alias("customers"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )


def product_monthly_sales(star: Star) -> DataFrame:
    """Quantity, sales and lines per product code and month, with the code's stored line."""
    per = star.fact_ventas.groupBy("producto_key", _anio().alias("anio"), _mes().alias("mes")).agg(
        F.coalesce(F.sum("quantityordered"), F.lit(0)).cast("bigint").alias("quantity"),
        total_sales().alias("total_sales"),
        F.count(F.lit(1)).alias("order_lines"),
    )
    return per.join(
        star.dim_producto.select("producto_key", "productcode", "productline"), "producto_key", "left"
    ).select("productcode", "anio", "mes", "productline", "quantity", "total_sales", "order_lines")


def approx_distinct_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative std. error ``rsd``)."""
    return star.fact_ventas.groupBy(_anio().alias("anio"), _mes().alias("mes")).agg(
        F.approx_count_distinct("cliente_id", rsd=rsd).cast("bigint").alias("customers_est")
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_sales_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per product line, quartiles and the 90th and 99th percentile of line sales.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank
    error is at most ``1/accuracy``.
    """
    f = facts_with_product(star)
    q = F.percentile_approx(F.col("sales").cast("double"), list(QUANTILES), accuracy)
    out = f.groupBy("productline").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    names = ["q25", "q50", "q75", "q90", "q99"]
    return out.select("productline", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_products(star: Star, share: float = 0.01) -> DataFrame:
    """Product codes whose fact count exceeds ``share`` of all facts, with their counts.

    Counts are exact: a hash aggregate with map-side combine ships one row per
    code and task, so this stays cheap however many facts there are.
    """
    counts = star.fact_ventas.groupBy("producto_key").agg(F.count(F.lit(1)).alias("lines_est"))
    n = star.fact_ventas.count()
    heavy = counts.where(F.col("lines_est") > F.lit(n * share))
    return heavy.join(star.dim_producto.select("producto_key", "productcode"), "producto_key").select(
        "productcode", F.col("lines_est").cast("bigint")
    )


def customer_retention(star: Star) -> DataFrame:
    """Customers and sales per month of first order and months since, with the share that still buys.

    Facts are first summed per customer and month, so the window that finds a
    customer's first month runs over at most one row per month.
    """
    per = star.fact_ventas.groupBy("cliente_id", (_anio() * 12 + _mes() - 1).alias("month")).agg(
        total_sales().alias("total_sales")
    )
    first = F.min("month").over(Window.partitionBy("cliente_id"))
    out = per.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), total_sales("total_sales").alias("total_sales")
    )
    # Every customer buys in the first month, so that month's customers are the whole cohort.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return out.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_anio"),
        (F.col("first") % 12 + 1).cast("int").alias("cohort_mes"),
        "months_after",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of product codes that share an order, and how much more often than by chance (``lift``).

    A basket is the set of known codes of one order. Pairs are formed within
    baskets and counted on each task before the shuffle.
    """
    orders = star.fact_ventas.select("ordernumber").distinct().count()
    known = star.dim_producto.where(~F.col("productcode").isin(UNKNOWN, "")).select("producto_key", "productcode")
    baskets = star.fact_ventas.select("ordernumber", "producto_key").distinct().join(known, "producto_key")
    a = baskets.select("ordernumber", F.col("productcode").alias("product_a"))
    b = baskets.select("ordernumber", F.col("productcode").alias("product_b"))
    pairs = (
        a.join(b, "ordernumber")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    single = baskets.groupBy("productcode").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(single.select(F.col("productcode").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("productcode").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def sales_change_drivers(star: Star) -> DataFrame:
    """Per product line and year, the sales change from the year before, split into its drivers.

    Products sold in one of the years only are new or dropped. For the others,
    quantity at the old price gives the volume effect, and the new quantity at
    the change of price the price effect. Where a quantity is not positive there
    is no price, so the whole change counts as other.
    """
    yearly = star.fact_ventas.groupBy("producto_key", F.expr("fecha_key div 10000").cast("int").alias("anio")).agg(
        F.sum("sales").alias("s"), F.sum("quantityordered").alias("q")
    )
    prior = yearly.select("producto_key", (F.col("anio") + 1).alias("anio"), F.col("s").alias("ps"), F.col("q").alias("pq"))
    both = yearly.join(prior, ["producto_key", "anio"], "full").join(star.dim_producto.select("producto_key", "productline"), "producto_key")
    is_new, is_dropped = F.col("pq").isNull(), F.col("q").isNull()
    priced = (F.col("q") > 0) & (F.col("pq") > 0)
    price, prior_price = (F.col(s).cast("double") / F.when(F.col(q) > 0, F.col(q)) for s, q in (("s", "q"), ("ps", "pq")))

    def total(value: Column, kind: str = SUM_TYPE.simpleString()) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    figures = both.groupBy("productline", "anio").agg(
        total(F.col("s")).alias("total_sales"),
        total(F.col("ps")).alias("prior_sales"),
        total(F.when(is_new, F.col("s"))).alias("new_products"),
        total(F.when(is_dropped, -F.col("ps"))).alias("dropped_products"),
        total(F.when(priced, (F.col("q") - F.col("pq")) * prior_price), "double").alias("volume_effect"),
        total(F.when(priced, F.col("q") * (price - prior_price)), "double").alias("price_effect"),
        total(F.when(~is_new & ~is_dropped & ~priced, F.col("s") - F.col("ps"))).alias("other_effect"),
        F.count("q").alias("_now"), F.count("pq").alias("_before"),
    )
    return figures.where("_now > 0 AND _before > 0").drop("_now", "_before")
