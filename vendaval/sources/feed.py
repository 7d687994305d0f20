"""Readers for the CSV order feed, which has one row per sale and status with denormalized customer details.

The readers return the raw feed: ``seq`` and the two ids as integers and all other fields as strings. ``seq`` is the
arrival order and determines which row is "first" or "last". It is read from the files if they have that column, and
otherwise derived from file name order and row order within each file.

A row whose field count differs from the header's fails the read, because its fields cannot be reliably mapped.
"""

import csv
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vendaval import schemas
from vendaval.functions.parsing import parse_integer
from vendaval.operators.frames import empty_table, union_by_name
from vendaval.operators.guards import require_columns
from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize, setting, get_shuffle_partitions
from vendaval.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, to_spark_charset
from vendaval.sources.files import Folder

NUMBERED_COLUMNS = ("seq", *schemas.FEED_COLUMNS)

# Session config: set to "false" if the source never writes quoted line breaks, so streaming reads can split its files.
QUOTED_LINE_BREAKS = "spark.vendaval.quotedLineBreaks"

_ARCHIVE_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
# Each task keeps one writer open per date partition, and falls back to sorting by date only beyond this limit.
_MAX_CONCURRENT_WRITERS = "64"
# Size of the derived seq range reserved for each day, so that later deliveries sort after earlier ones.
_POSITIONS_PER_DAY = 10**12
# Used to detect headers: this column name appears in every valid header and rarely in data rows.
_HEADER_MARKER = "status_pedido"


def feed_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    return bool(Folder(spark, path).names())


def read_feed(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    required: Sequence[str] = schemas.TEXT_FIELDS,
    traced: bool = False,
) -> DataFrame:
    """Read the feed from a file or directory; see `select_feed_columns`.

    A missing feed returns an empty DataFrame; any other error is raised. Columns are resolved by name from each file's
    own header, so they may appear in any order, and extra columns are ignored.
    """
    if not feed_exists(spark, path):
        return empty_table(spark, schemas.FEED_SCHEMA).select(*NUMBERED_COLUMNS)
    return select_feed_columns(
        union_by_name(*_scan_by_header(spark, path, encoding, required)), traced=traced
    )


def select_feed_columns(
    df: DataFrame, dated: bool = False, traced: bool = False
) -> DataFrame:
    """Select the feed columns from CSV rows read as strings. With ``dated``, also keep the inbox's ``run_date``.

    With ``traced``, add ``source_file`` and ``line_hash``, which `compute_file_digests` uses to fingerprint a file.
    """
    raw_values = (
        F.coalesce(name, F.lit("")) for name in NUMBERED_COLUMNS if name in df.columns
    )
    lineage = (
        {"source_file": F.col("_split.file_path"), "line_hash": F.xxhash64(*raw_values)}
        if traced
        else {}
    )
    if "seq" in df.columns:
        seq = F.coalesce(
            F.col("seq").try_cast("bigint"),
            F.raise_error("A feed line has no readable seq"),
        )
    else:
        df, seq = _with_seq_components(df, dated), F.col("_place") + F.col("_offset")
    ids = {
        name: parse_integer(name) if name in df.columns else F.lit(None).cast("bigint")
        for name in schemas.SOURCE_ID_COLUMNS
    }
    columns = ("seq", *(["run_date"] if dated else []), *schemas.FEED_COLUMNS, *lineage)
    return df.withColumns({"seq": seq, **ids, **lineage}).select(*columns)


def compute_file_digests(traced: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``digest`` of the rows in each ``source_file``, ignoring file name and layout."""
    line_hash = F.col("line_hash").cast("decimal(19,0)")
    seq = F.col("seq").cast("decimal(19,0)")
    weight = F.shiftright("line_hash", 44).cast("decimal(6,0)")
    order_hash = F.sum(weight * seq) - F.sum(weight) * F.min(seq)
    return traced.groupBy("source_file").agg(
        F.concat_ws("/", F.count("*"), F.sum(line_hash), order_hash).alias("digest")
    )


@dataclass(frozen=True)
class Inbox:
    """A landing directory where each delivery arrives as a ``run_date=yyyy-MM-dd`` partition of CSV files.

    Files must arrive atomically: write them elsewhere and move them in. ``columns`` declares the CSV header for
    `stream`, which needs the schema up front.
    """

    spark: SparkSession
    path: str
    encoding: str = "UTF-8"
    columns: Sequence[str] = schemas.FEED_COLUMNS

    def days(self) -> list[date]:
        """List the dates that have a delivery, oldest first."""
        names = Folder(self.spark, self.path).names()
        return [
            date.fromisoformat(name.removeprefix("run_date="))
            for name in names
            if name.startswith("run_date=")
        ]

    def folder(self, run_date: date) -> str:
        """Return the partition path for ``run_date``, whether or not it exists."""
        return Folder(self.spark, self.path).child(f"run_date={run_date}")

    def read(self, run_date: date) -> DataFrame:
        """Read the delivery for ``run_date``, or return an empty DataFrame if there is none."""
        delivery_df = read_feed(self.spark, self.folder(run_date), self.encoding)
        return delivery_df.select(
            "seq", F.lit(run_date).alias("run_date"), *schemas.FEED_COLUMNS
        )

    def stream(self) -> DataFrame:
        """Stream the rows of existing and new deliveries. Pass each micro-batch through `select_feed_columns`."""
        reader = self.spark.readStream.options(
            **_build_read_options(self.spark, self.encoding, open_quotes=True)
        )
        return _with_file_split(
            reader.schema(
                _build_string_schema(self.columns).add("run_date", "date")
            ).csv(self.path)
        )

    def fill(self, feed_df: DataFrame) -> None:
        """Create the inbox from an archived feed, as gzipped CSV files partitioned by ``run_date``."""
        options = {
            **WRITE_OPTIONS,
            **_ARCHIVE_WRITE_OPTIONS,
            "encoding": to_spark_charset(self.encoding),
        }
        with setting(
            self.spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            _MAX_CONCURRENT_WRITERS,
        ):
            feed_df.select("run_date", *self.columns).write.options(
                **options
            ).partitionBy("run_date").csv(self.path)

    def receive(self, source: "Inbox", run_dates: Iterable[date]) -> None:
        """Move the deliveries for ``run_dates`` from another inbox into this one, with a single rename each."""
        for run_date in run_dates:
            Folder(self.spark, self.path).move_in(
                source.folder(run_date), f"run_date={run_date}"
            )


def _scan_by_header(
    spark: SparkSession, path: str, encoding: str, required: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one scan per distinct header. File paths are collected for all but the most common header."""
    files_df = _inspect_files(spark, path)
    layouts = (
        files_df.groupBy("header")
        .agg(F.bool_or("open_quotes"), F.count("*").alias("files"))
        .collect()
    )
    layouts.sort(key=lambda layout: layout.files)
    seen_paths: list[str] = []
    for layout_number, (header, open_quotes, _) in enumerate(layouts, 1):
        header_text = (
            bytes(header or b"")
            .decode(encoding, "ignore")
            .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        names = next(csv.reader([header_text]))
        require_columns(
            names, required if header else [_HEADER_MARKER], f"the feed at {path}"
        )
        positions = {
            name: names.index(name) for name in NUMBERED_COLUMNS if name in names
        }
        fields = [
            name if positions.get(name) == index else f"_extra_{index}"
            for index, name in enumerate(names)
        ]
        options = _build_read_options(spark, encoding, open_quotes) | {
            "enforceSchema": True,
            "recursiveFileLookup": True,
        }
        df = (
            spark.read.options(**options).schema(_build_string_schema(fields)).csv(path)
        )
        file_path = F.col("_metadata.file_path")
        if layout_number < len(layouts):
            layout_paths = [
                row.file for row in files_df.where(F.col("header") == header).collect()
            ]
            df = df.where(file_path.isin(layout_paths))
            seen_paths = seen_paths + layout_paths
        elif seen_paths:
            df = df.where(~file_path.isin(seen_paths))
        yield _with_file_split(df).select(*positions, "_split")


def _inspect_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its ``header`` and an ``open_quotes`` flag, set if any line has unbalanced quotes.

    The files are read as plain text, which is splittable across tasks. If all quotes are balanced, the CSV read can be
    split as well.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = spark.read.text(path, recursiveFileLookup=True).where(line != "")
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.when(line.contains(_HEADER_MARKER), line.cast("binary")).alias("header"),
        F.monotonically_increasing_id().alias("place"),
        (quote_count % 2 == 1).alias("open_quotes"),
    )
    has_open_quotes = F.bool_or("open_quotes").alias("open_quotes")
    candidates_df = lines_df.groupBy("file", "header").agg(
        F.min("place").alias("place"), has_open_quotes
    )
    return candidates_df.groupBy("file").agg(
        F.min_by("header", "place").alias("header"), has_open_quotes
    )


def _build_read_options(spark: SparkSession, encoding: str, open_quotes: bool) -> dict:
    multi_line = (
        open_quotes and spark.conf.get(QUOTED_LINE_BREAKS, "true").lower() == "true"
    )
    return {
        **READ_OPTIONS,
        "encoding": to_spark_charset(encoding),
        "multiLine": multi_line,
    }


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in header])


def _with_file_split(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_split", F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def _with_seq_components(df: DataFrame, dated: bool) -> DataFrame:
    """Add ``_place`` and ``_offset``, whose sum is ``seq``.

    Each file split is read sequentially by one task, so the generated ids follow row order. Rows are repartitioned
    immediately, so that the single task handling a non-splittable file only has to read it.
    """
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    df = materialize(
        indexed_df.repartition(get_shuffle_partitions(df.sparkSession), "_place"),
        "feed-lines",
    )
    group_keys = ["run_date"] if dated else []
    splits_df = df.groupBy(*group_keys, "_split").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    # A single window partition is safe: one row per split is no larger than the task list the driver already holds.
    last_seq = F.sum("size").over(Window.partitionBy(*group_keys).orderBy("_split"))
    if dated:
        last_seq += F.unix_date("run_date") * _POSITIONS_PER_DAY
    offsets_df = materialize(
        splits_df.select("_split", (last_seq - F.col("last_place")).alias("_offset")),
        "feed-splits",
    )
    return lookup_join(df, offsets_df, "_split")
