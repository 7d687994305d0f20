"""SCD2 histories of sale statuses, sale amounts and customer addresses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.text import state_code, strip
from vendaval.operators.keyed import first_per_key, last_per_key, enable_skew_join
from vendaval.operators.numbering import rebase_ids
from vendaval.operators.timeline import Timeline, find_hot_keys
from vendaval.operators.versions import Scd2Spec, build_versions, join_as_of
from vendaval.plans.feed import status_updates
from vendaval.plans.staging import number_lines
from vendaval.schemas import SALE_COLUMNS, VERSION_COLUMNS

# Only a status change creates a new version of a sale.
SALES_HISTORY = Scd2Spec(
    key="sale_key", version_id="id_venda", tracked=("status_pedido",)
)

_ADDRESS_COLUMNS = ("cidade", "estado")
_DELIVERY_ORDER = ("valid_from", "seq")


def classify_sales(history: DataFrame, valid_sales: DataFrame) -> DataFrame:
    """Classify each validated sale against the history as ``new``, ``changed``, ``unchanged`` or ``replayed``."""
    existing_versions = SALES_HISTORY.about(history, valid_sales)
    classified = SALES_HISTORY.classify(
        existing_versions, _build_staging_timeline(valid_sales), "raw_sale_id"
    ).rows()
    return classified.select(
        F.col("raw_sale_id").alias("id_venda_raw"),
        "sale_key",
        "status_pedido",
        F.col("previous.status_pedido").alias("previous_status"),
        "outcome",
    )


def build_versions_from_staging(
    history: DataFrame, valid_sales: DataFrame, effective_date: date, last_id: Column
) -> DataFrame:
    """Build new sale versions valid from ``effective_date``, with ids above ``last_id`` and the customer's ``email``.

    ``history`` must include all stored versions of these sales. Extracts overlap between runs, so each version records
    the id of the staged sale that created it. Previously loaded sales are detected by that id and skipped.
    """
    changes = _build_staging_timeline(
        valid_sales.withColumn("valid_from", F.lit(effective_date))
    )
    new_versions = SALES_HISTORY.open_versions(history, changes, "raw_sale_id")
    staged_ids = valid_sales.select(F.col("id_venda_raw").alias("raw_sale_id"))
    return new_versions.withColumn(
        "id_venda", last_id + rebase_ids(staged_ids, "raw_sale_id")
    )


def build_versions_from_feed(
    history: DataFrame, feed: DataFrame, last_id: Column
) -> DataFrame:
    """Build new versions from any number of deliveries, each valid from its run date and with its source ``seq``."""
    numbered_feed = number_lines(feed.select("seq", "run_date", *SALE_COLUMNS))
    changes = status_updates(numbered_feed).withColumnsRenamed(
        {"id_venda": "sale_key", "run_date": "valid_from"}
    )
    changes = changes.withColumn("sale_key", F.col("sale_key").cast("string"))
    hot_keys = [str(sale_id) for sale_id in find_hot_keys(feed, "id_venda")]
    new_versions = SALES_HISTORY.open_versions(
        history, Timeline.of(changes, "sale_key", _DELIVERY_ORDER, hot_keys)
    )
    return new_versions.withColumn("id_venda", last_id + F.col("line_no")).select(
        *VERSION_COLUMNS, "seq"
    )


def get_status_changes_between(
    history: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Return the sales that were added, were removed or changed status between two dates."""
    return SALES_HISTORY.changes_between(history, from_date, to_date).select(
        "sale_key",
        "change_kind",
        F.col("before.status_pedido").alias("status_before"),
        F.col("after.status_pedido").alias("status_after"),
    )


def amount_history(feed: DataFrame) -> DataFrame:
    """Build a sales history from the feed alone, tracking both status and amount changes."""
    tracked_columns = ("status_pedido", "valor_venda")
    updates = status_updates(feed).select(
        "id_venda", "seq", *tracked_columns, F.col("run_date").alias("valid_from")
    )
    timeline = Timeline.of(
        updates, "id_venda", _DELIVERY_ORDER, find_hot_keys(feed, "id_venda")
    )
    versions = (
        build_versions(timeline, tracked_columns)
        .with_running_count("version_no", F.lit(True))
        .rows()
    )
    return versions.select(
        "id_venda",
        F.col("version_no").cast("int"),
        "seq",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "is_current"
    )


def address_history(feed: DataFrame) -> DataFrame:
    """Build each source customer's city and state history from the last complete address in each delivery."""
    addresses = feed.dropna(subset=["id_cliente", *_ADDRESS_COLUMNS]).select(
        "id_cliente", F.col("run_date").alias("valid_from"), "seq", *_ADDRESS_COLUMNS
    )
    daily_addresses = last_per_key(addresses, ["id_cliente", "valid_from"], "seq")
    daily_addresses = daily_addresses.withColumns(
        {"cidade": strip("cidade"), "estado": state_code("estado")}
    )
    # Deduplication leaves one row per customer and delivery, so there are no hot keys.
    versions = build_versions(
        Timeline.of(daily_addresses, "id_cliente", "valid_from", hot_keys=()),
        _ADDRESS_COLUMNS,
    ).rows()
    return versions.select(
        "id_cliente", "valid_from", "valid_to", *_ADDRESS_COLUMNS, "is_current"
    )


def join_address_as_of(
    feed: DataFrame, addresses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each feed sale to the address valid on its sale date, falling back to the customer's stored address.

    Each sale is matched against its customer's `address_history`, which has at most one version per delivery.
    """
    sales = first_per_key(
        feed.select("id_venda", "id_cliente", "data_venda", "seq").dropna(),
        "id_venda",
        "seq",
    )
    address = F.struct(*_ADDRESS_COLUMNS)
    versions = addresses.select(
        "id_cliente", "valid_from", "valid_to", address.alias("on_record")
    )
    joined = enable_skew_join(
        join_as_of(sales, versions, "id_cliente", F.col("data_venda")), "id_cliente"
    )
    joined = joined.join(
        customers.select("id_cliente", address.alias("stored")), "id_cliente", "left"
    )
    source = F.when(F.col("on_record").isNotNull(), "history").when(
        F.col("stored").isNotNull(), "stored"
    )
    return joined.withColumn("address", F.coalesce("on_record", "stored")).select(
        "id_venda",
        "id_cliente",
        "data_venda",
        "address.*",
        source.otherwise("none").alias("address_source"),
    )


def _build_staging_timeline(valid_sales: DataFrame) -> Timeline:
    return Timeline.of(
        valid_sales.withColumnRenamed("id_venda_raw", "raw_sale_id"),
        "sale_key",
        "raw_sale_id",
    )
