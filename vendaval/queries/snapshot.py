"""A snapshot of the shop's tables, with helpers for running jobs against it in isolation."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendaval import schemas
from vendaval.plans.feed import parse_feed
from vendaval.plans.staging import extract
from vendaval.session import new_scratch_path
from vendaval.sources.feed import NUMBERED_COLUMNS, Inbox
from vendaval.sources.files import Folder
from vendaval.sources.warehouse import Warehouse

# Default dates for the queries: the last load of the curated tables, the following run (present only in staging),
# and the first and last scheduled feed deliveries.
REPORT_DATE = date(2025, 8, 31)
STAGED_RUN_DATE = date(2025, 9, 7)
FIRST_DELIVERY_DATE = date(2025, 9, 14)
LAST_DELIVERY_DATE = date(2025, 10, 26)

_SCHEMAS = {
    **schemas.STORED_TABLES,
    "novas_vendas": schemas.FEED_SCHEMA,
    "feed_files": schemas.UPLOADS_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time snapshot of the stored tables, plus the archived feed (``novas_vendas``) received after it."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(self._path(table))

    def feed(self) -> DataFrame:
        """Return the archived feed parsed into typed columns."""
        return parse_feed(self["novas_vendas"])

    def staged(self) -> DataFrame:
        """Return all staged sales joined with their customer details."""
        return extract(self["vendas_raw"], self["clientes_raw"])

    def warehouse(self, tables: Iterable[str] = schemas.STORED_TABLES) -> Warehouse:
        """Create a scratch warehouse with ``tables`` initialized from the snapshot, without copying data."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        existing_names = Folder(self.spark, str(self.folder)).names()
        warehouse.attach(
            {
                table: self._path(table)
                for table in tables
                if f"{table}.parquet" in existing_names
            }
        )
        return warehouse

    def inbox(self) -> Inbox:
        """Create a scratch inbox containing the archived feed, split into its original CSV deliveries."""
        inbox = Inbox(
            self.spark, new_scratch_path(self.spark, "inbox"), columns=NUMBERED_COLUMNS
        )
        inbox.fill(self["novas_vendas"])
        return inbox

    def replay(
        self, start_stream: Callable[[Warehouse, Inbox], StreamingQuery]
    ) -> Warehouse:
        """Replay the feed through a stream: process the first half of the deliveries, then restart for the rest."""
        archive = self.inbox()
        inbox = replace(archive, path=new_scratch_path(self.spark, "inbox"))
        warehouse_path = self.warehouse().root.path
        delivery_dates = archive.days()
        midpoint = len(delivery_dates) // 2
        for batch_dates in filter(
            None, (delivery_dates[:midpoint], delivery_dates[midpoint:])
        ):
            inbox.receive(archive, batch_dates)
            start_stream(
                Warehouse(self.spark, warehouse_path), inbox
            ).awaitTermination()
        return Warehouse(self.spark, warehouse_path)

    def origin(self, table: str, id_column: str, source_id_column: str) -> list[Column]:
        """Build the ``origin`` and ``origin_id`` lineage columns, assuming new ids are greater than existing ones.

        Rows from the snapshot get ``stored`` and their own id. New rows get ``loaded`` and ``source_id_column``.
        """
        is_stored = F.col(id_column) <= self[table].agg(F.max(id_column)).scalar()
        return [
            F.when(is_stored, "stored").otherwise("loaded").alias("origin"),
            F.when(is_stored, F.col(id_column))
            .otherwise(F.col(source_id_column))
            .alias("origin_id"),
        ]

    def versions_afterwards(
        self, history: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Enrich a post-load sales history with each version's `origin` and its customer's name and email."""
        return history.join(customers, "id_cliente", "left").select(
            *self.origin("vendas_hist", "id_venda", "raw_sale_id"),
            *("id_venda", "id_cliente", "nome", "email", *schemas.SALE_FIELDS),
            *("sale_key", "valid_from", "valid_to", "is_current"),
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
