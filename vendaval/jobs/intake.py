"""Ingestion jobs that validate incoming files and deliveries, accepting or rejecting them before loading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.parsing import parse_date_strict
from vendaval.jobs.deliveries import process_delivery
from vendaval.operators.frames import union_by_name
from vendaval.operators.keyed import lookup_join
from vendaval.operators.numbering import number_rows
from vendaval.plans.feed_audits import date_verdicts
from vendaval.schemas import FEED_COLUMNS
from vendaval.session import materialize, scratch_scope
from vendaval.sources.uploads import (
    LargeUploads,
    malformed_records,
    read_large_uploads,
    read_upload_folder,
    refused_files,
    split_records,
    parse_records,
)
from vendaval.sources.warehouse import Changes, Warehouse


def ingest_uploads(
    warehouse: Warehouse, uploads: DataFrame, large_uploads: LargeUploads | None = None
) -> DataFrame:
    """Parse branch uploads into the typed table ``uploaded_feed`` and return it.

    Records with the wrong number of fields go to ``malformed_records``, and files whose header is missing a required
    column are listed in ``refused_files``. To ingest a folder, pass the result of `read_upload_folder`.
    """
    records = split_records(uploads)
    if large_uploads:
        records = union_by_name(records, large_uploads.records)
        uploads = union_by_name(uploads, large_uploads.headers)
    records = materialize(records, "records")
    tables = {
        "uploaded_feed": parse_records(records),
        "malformed_records": malformed_records(records),
        "refused_files": refused_files(uploads),
    }
    warehouse.commit("ingest_uploads", Changes(replace=tables))
    return warehouse.read("uploaded_feed")


def load_uploads(
    warehouse: Warehouse, uploads: DataFrame, large_uploads: LargeUploads | None = None
) -> None:
    """Run `ingest_uploads`, then stage, validate and version the records in one run per ``run_date``, oldest first.

    Records within a day are ordered by file id. Files already received for the same day are skipped.
    """
    with scratch_scope(warehouse.spark):
        files = (
            union_by_name(uploads, large_uploads.headers) if large_uploads else uploads
        )
        run_dates = files.groupBy("file_id").agg(F.min("run_date").alias("run_date"))
        records = lookup_join(
            ingest_uploads(warehouse, uploads, large_uploads), run_dates, "file_id"
        )
        feed = number_rows(records, ["run_date", "file_id", "record_no"], "seq").select(
            "seq",
            "run_date",
            *FEED_COLUMNS,
            F.col("file_id").cast("string").alias("source_file"),
            F.xxhash64("file_id", *FEED_COLUMNS).alias("line_hash"),
        )
        deliveries = warehouse.write_by("feed", feed, "run_date")
    for day, part in deliveries.items():
        process_delivery(warehouse, date.fromisoformat(day), part, kind="uploads")


def load_upload_folder(
    warehouse: Warehouse,
    path: str,
    day: date,
    encoding: str | None = None,
    large_bytes: int = 64 << 20,
) -> None:
    """Load the CSV files under ``path`` as the uploads for ``day``.

    Files larger than ``large_bytes`` are read record by record instead of as a single value, then processed as usual.
    """
    spark = warehouse.spark
    run_date = {"run_date": F.lit(day)}
    small_files = read_upload_folder(spark, path, encoding).where(
        F.col("file_size") <= large_bytes
    )
    with scratch_scope(spark):
        headers, records = read_large_uploads(spark, path, large_bytes, encoding)
        load_uploads(
            warehouse,
            small_files.withColumns(run_date),
            LargeUploads(headers.withColumns(run_date), records),
        )


def gate_on_dates(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Save deliveries with no unparseable sale dates to ``accepted_deliveries``; return each delivery's result."""
    part = warehouse.write("date_verdicts", date_verdicts(deliveries))
    validation_results = warehouse.read_part(part)
    # Collects only one value per delivery. Filtering on literals lets the scan prune rejected deliveries.
    accepted_days = [
        row.run_date
        for row in validation_results.where("accepted").select("run_date").collect()
    ]
    accepted = deliveries.where(F.col("run_date").isin(accepted_days))
    parsed = accepted.withColumn("data_venda", parse_date_strict("data_venda"))
    warehouse.commit(
        "gate_on_dates",
        Changes(replace={"date_verdicts": part, "accepted_deliveries": parsed}),
    )
    return validation_results
