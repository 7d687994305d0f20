"""Reports on late orders. "Late" is a status that the source sets, not a comparison of dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.dates import date_range, month_start, is_in_report_window
from vendaval.functions.status import DELIVERED, IN_TRANSIT, LATE, coalesce_unknown
from vendaval.operators.frames import union_by_name
from vendaval.operators.ranking import top
from vendaval.plans.history import SALES_HISTORY

LATE_WINDOW_DAYS = 30
TOP_N = 10
LATE_ORDER_COLUMNS = (
    "id_cliente",
    "nome",
    "id_venda",
    "data_venda",
    "email",
    "estado",
    "status_pedido",
)

# Sketches with 2**14 buckets have a standard error of 0.8 percent and are nearly exact at low cardinality.
_SKETCH_BITS = 14


def is_late() -> Column:
    """Check whether a sale's status exactly matches the canonical late status. Returns null for a null status."""
    return F.col("status_pedido") == LATE


def contact_sort_order() -> list[Column]:
    """Return the sort order for support's list of late orders: by customer, newest sale first."""
    return [F.asc("id_cliente"), F.desc_nulls_last("data_venda"), F.asc("id_venda")]


def late_orders(
    customers: DataFrame,
    sales: DataFrame,
    report_date: date,
    days: int = LATE_WINDOW_DAYS,
) -> DataFrame:
    """Return late orders since ``days`` before the report date, inner-joined to customer contact details.

    The ``sale_key`` column is preserved if present.
    """
    recent = sales.where(
        is_late() & is_in_report_window("data_venda", report_date, days)
    )
    return recent.join(customers, "id_cliente").select(
        *LATE_ORDER_COLUMNS, *{"sale_key"}.intersection(sales.columns)
    )


def count_late_orders(orders: DataFrame, group_col: str) -> DataFrame:
    """Count `late_orders` for each non-null value of ``group_col``."""
    return (
        orders.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count("*").alias("qtd_atrasos"))
    )


def top_late_customers(
    orders: DataFrame, limit: int = TOP_N, group_col: str = "nome"
) -> DataFrame:
    """Return the customers with the most `late_orders`.

    Customers with the same name are grouped together by default. Set ``group_col`` to the customer id to separate them.
    """
    return top(
        count_late_orders(orders, group_col),
        [F.desc("qtd_atrasos"), F.asc(group_col)],
        limit,
    )


def late_by_state(orders: DataFrame) -> DataFrame:
    """Rank states by their count of `late_orders`. The unpartitioned window processes only one row per state."""
    rank_window = Window.orderBy(F.desc("qtd_atrasos"), "estado")
    return count_late_orders(orders, "estado").withColumn(
        "place", F.row_number().over(rank_window)
    )


def late_by_day(orders: DataFrame) -> DataFrame:
    """Count `late_orders` per sale date. Dates with no late orders are omitted."""
    return count_late_orders(orders, "data_venda")


def get_aging_orders(
    customers: DataFrame,
    history: DataFrame,
    report_date: date,
    days: int = LATE_WINDOW_DAYS,
) -> DataFrame:
    """Return current versions that are still in transit or late but predate the `late_orders` window."""
    is_open = F.col("status_pedido").isin(IN_TRANSIT, LATE)
    overdue = history.where(
        is_open & ~is_in_report_window("data_venda", report_date, days)
    )
    return (
        SALES_HISTORY.current_among(history, overdue)
        .join(customers, "id_cliente", "left")
        .select(
            "id_venda",
            "sale_key",
            "id_cliente",
            "nome",
            "email",
            "status_pedido",
            "valor_venda",
            F.datediff(F.lit(report_date), "data_venda").alias("age_days"),
            F.datediff(F.lit(report_date), "valid_from").alias("days_in_status"),
        )
    )


def compute_late_rate_rollup(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the late order rate per city, per state and overall.

    Each customer has one location, so pre-aggregating by customer replaces a distinct count with a plain count.
    """
    per_customer = sales.groupBy("id_cliente").agg(
        F.count("*").alias("orders"), F.count_if(is_late()).alias("late")
    )
    locations = customers.select(
        "id_cliente",
        coalesce_unknown("estado").alias("estado"),
        coalesce_unknown("cidade").alias("cidade"),
    )
    grain = (
        F.when(F.grouping("cidade") == 0, "city")
        .when(F.grouping("estado") == 0, "state")
        .otherwise("all")
    )
    totals = (
        per_customer.join(locations, "id_cliente")
        .rollup("estado", "cidade")
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_count"),
            F.count_if(F.col("late") > 0).alias("late_customers"),
        )
    )
    return (
        totals.where(F.col("order_count") > 0)
        .fillna("*", ["estado", "cidade"])
        .select(
            "grain",
            "estado",
            "cidade",
            "order_count",
            "late_count",
            "late_customers",
            (F.col("late_count") / F.col("order_count")).alias("late_rate"),
        )
    )


def count_late_orders_by_customer_day(
    customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count late ``orders`` per stored customer and sale date, and add the customer's state."""
    late_sales = sales.where(is_late() & F.col("data_venda").isNotNull())
    daily_counts = late_sales.groupBy("id_cliente", "data_venda").agg(
        F.count("*").alias("orders")
    )
    return daily_counts.join(
        customers.select("id_cliente", coalesce_unknown("estado").alias("estado")),
        "id_cliente",
    )


def compute_rolling_late_orders(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Count late orders per calendar day, with rolling 7-day and 30-day totals and 30-day distinct customers.

    Each of a customer's late sale dates is active only until their next one, so the customer counts once per window.
    This turns the distinct count into a sum, and only daily aggregates need to be exploded across the window.
    """
    next_sale_date = F.lead("data_venda").over(
        Window.partitionBy("id_cliente").orderBy("data_venda")
    )
    active_days = F.least(
        F.datediff(next_sale_date, "data_venda"), F.lit(LATE_WINDOW_DAYS + 1)
    )
    daily = (
        count_late_orders_by_customer_day(customers, sales)
        .withColumn("vouches", active_days)
        .groupBy("data_venda", "vouches")
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("customers"))
    )
    age = F.col("age")
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(LATE_WINDOW_DAYS)))
    ).select(
        F.date_add("data_venda", age).alias("sale_date"),
        F.when(age == 0, F.col("orders")).alias("late_count"),
        F.when(age <= 7, F.col("orders")).alias("late_7d"),
        F.col("orders").alias("late_30d"),
        F.when(age < F.col("vouches"), F.col("customers")).alias("customers_30d"),
    )
    calendar = daily.agg(
        F.min("data_venda").alias("first"), F.max("data_venda").alias("last")
    ).select(
        F.explode(date_range("first", "last")).alias("sale_date"),
        F.lit(True).alias("listed"),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in exploded.columns[1:]
    )
    series = (
        union_by_name(exploded, calendar)
        .groupBy("sale_date")
        .agg(*sums, F.bool_or("listed").alias("listed"))
    )
    return series.where("listed").drop("listed")


def compute_repurchase_rates(
    sales: DataFrame, report_date: date, days: int = 30
) -> DataFrame:
    """Compute the monthly rates at which late and delivered orders are followed by another order within ``days``.

    Only orders at least ``days`` old on the report date are included. The window runs over a customer's distinct
    sale dates, so partition size is bounded by the number of calendar days.
    """
    statuses = (LATE, DELIVERED)
    counts = (
        F.count_if(F.col("status_pedido") == status).alias(status)
        for status in statuses
    )
    customer_days = (
        sales.dropna(subset=["id_cliente", "data_venda"])
        .groupBy("id_cliente", "data_venda")
        .agg(*counts)
    )
    next_sale_date = F.lead("data_venda").over(
        Window.partitionBy("id_cliente").orderBy("data_venda")
    )
    orders = (
        customer_days.withColumn(
            "followed", F.datediff(next_sale_date, "data_venda") <= days
        )
        .where(F.col("data_venda") <= report_date - timedelta(days))
        .unpivot(["data_venda", "followed"], statuses, "status_pedido", "orders")
        .where(F.col("orders") > 0)
    )
    monthly = orders.groupBy(
        month_start("data_venda").alias("sale_month"), "status_pedido"
    ).agg(
        F.sum("orders").alias("order_count"),
        F.sum(F.when(F.col("followed"), F.col("orders")).otherwise(0)).alias(
            "followed_count"
        ),
    )
    return monthly.withColumn(
        "followed_rate", F.col("followed_count") / F.col("order_count")
    )


def estimate_late_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimate distinct customers with a late order, per state and month and across ``all`` months.

    The total merges the monthly HyperLogLog sketches to avoid rescanning the sales.
    """
    monthly = (
        count_late_orders_by_customer_day(customers, sales)
        .groupBy("estado", F.date_format("data_venda", "yyyy-MM").alias("month"))
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_agg("id_cliente", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("estado", "period")
        .agg(
            F.sum("orders").alias("late_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )
