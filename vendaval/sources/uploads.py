"""Readers for CSV uploads from branches, where every file has its own encoding and header.

Spark's CSV reader applies one encoding and one header to all files, so uploads are split into records and fields with
regular expressions instead. Splitting runs on the bytes decoded as Latin-1, which has one character per byte and the
same commas, quotes and line endings as UTF-8. Each record is then decoded with its own file's encoding.

An uploads table has ``file_id``, ``file_encoding`` and ``file_bytes``. A retried upload may appear as a duplicate row.
"""

from codecs import BOM_UTF8
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.functions.parsing import parse_id, parse_feed_fields
from vendaval.functions.status import map_status
from vendaval.operators.frames import with_columns_no_pushdown
from vendaval.schemas import (
    CUSTOMER_FIELDS,
    FEED_COLUMNS,
    SOURCE_ID_COLUMNS,
    TEXT_FIELDS,
)
from vendaval.session import materialize, get_shuffle_partitions
from vendaval.sources.csv_files import READ_OPTIONS

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


class LargeUploads(NamedTuple):
    """Files too large to load as a single binary value.

    ``headers`` is an uploads table containing only their headers; ``records`` is in the `split_records` format.
    """

    headers: DataFrame
    records: DataFrame


def read_upload_folder(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read the CSV files under a directory as an uploads table with ``file_size``, using each file's path as its id.

    If no ``encoding`` is given, it is detected per file: UTF-8 if the content is valid UTF-8, otherwise Latin-1.
    """
    files_df = (
        spark.read.format("binaryFile").options(**_CSV_LISTING_OPTIONS).load(path)
    )
    return files_df.select(
        F.col("path").alias("file_id"),
        _resolve_file_encoding(
            encoding, F.is_valid_utf8(F.col("content").cast("string"))
        ),
        F.col("content").alias("file_bytes"),
        F.col("length").alias("file_size"),
    )


def read_large_uploads(
    spark: SparkSession, path: str, above: int, encoding: str | None = None
) -> LargeUploads:
    """Read the files from `read_upload_folder` that exceed ``above`` bytes, record by record."""
    # Only a single boolean or empty field matches the schema, so all other records go to the corrupt record column as is.
    options = {
        "header": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "text",
        "enforceSchema": True,
    }
    reader = spark.read.options(
        **READ_OPTIONS | _CSV_LISTING_OPTIONS | options,
        encoding="ISO-8859-1",
        lineSep="\n",
    )
    raw_df = (
        reader.schema("field boolean, text string")
        .csv(path)
        .where(F.col("_metadata.file_size") > above)
    )
    file_id = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    ).alias("file_id")
    raw_text = F.coalesce("text", F.col("field").cast("string"), F.lit('""'))
    record = F.explode(F.regexp_extract_all(raw_text, F.lit(_RECORD_PATTERN), 1)).alias(
        "record"
    )
    # Each file is read sequentially by one task, so the generated ids follow record order.
    indexed_df = raw_df.select(file_id, record).withColumn(
        "place", F.monotonically_increasing_id()
    )
    indexed_df = materialize(
        indexed_df.repartition(get_shuffle_partitions(spark), "place"), "large-uploads"
    )

    content = F.encode("record", "ISO-8859-1")
    starts_df = indexed_df.groupBy("file_id").agg(
        F.min(
            F.when(content != BOM_UTF8, F.struct("place", content.alias("content")))
        ).alias("start"),
        _resolve_file_encoding(
            encoding, F.bool_and(F.is_valid_utf8(content.cast("string")))
        ),
    )
    starts_df = materialize(starts_df, "upload-starts")
    file_ids_df = (
        read_upload_folder(spark, path)
        .where(F.col("file_size") > above)
        .select("file_id")
    )
    header = F.coalesce("start.content", F.lit(b"")).alias("file_bytes")
    headers_df = file_ids_df.join(starts_df, "file_id", "left").select(
        "file_id", "file_encoding", header
    )
    files_df = (
        _with_layout(headers_df)
        .drop("text")
        .join(starts_df.select("file_id", "start"), "file_id")
    )
    records_df = indexed_df.join(F.broadcast(files_df), "file_id").withColumn(
        "record_no", F.col("place") - F.col("start.place")
    )
    return LargeUploads(
        headers_df, records_df.where(F.col("record_no") > 0).drop("place", "start")
    )


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """Check that each file has all nine feed columns and at least one record. Return one ``verdict`` per file."""
    missing = F.col("missing")
    record_count = F.col("records")
    files_df = _with_header(uploads_df).withColumns(
        {
            "missing": _missing_columns(FEED_COLUMNS),
            "records": (F.regexp_count("text", F.lit(_RECORD_PATTERN)) - 1).cast(
                "bigint"
            ),
        }
    )
    verdict = (
        F.when(record_count < 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .when(record_count == 0, "no_records")
    )
    return files_df.select(
        "file_id",
        verdict.otherwise("ok").alias("verdict"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.size(F.filter("header", lambda name: ~name.isin(*FEED_COLUMNS))).alias(
            "extra_columns"
        ),
        F.when(F.size(missing) == 0, record_count).alias("record_count"),
    ).distinct()


def refused_files(uploads_df: DataFrame) -> DataFrame:
    """Return the files that `split_records` skips, with their missing columns. Only the two ids are optional."""
    files_df = _with_header(uploads_df).select(
        "file_id",
        F.array_join(_missing_columns(TEXT_FIELDS), ",").alias("missing_columns"),
    )
    return files_df.where(F.col("missing_columns") != "").distinct()


def split_records(uploads_df: DataFrame) -> DataFrame:
    """Split files with a valid header into one row per data record, with the undecoded ``record`` and column layout.

    A single shuffle both deduplicates retried uploads and distributes a large file's records across tasks.
    """
    files_df = _with_layout(uploads_df)
    exploded = F.posexplode(
        F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1)
    ).alias("record_no", "record")
    records_df = (
        files_df.select("*", exploded)
        .drop("text")
        .where(F.col("record_no") > 0)
        .distinct()
    )
    return records_df.withColumn("record_no", F.col("record_no").cast("bigint"))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the records whose field count matches their header into typed feed rows."""
    valid_df = (
        _with_fields(records_df)
        .where(_has_expected_field_count())
        .select("file_id", "record_no", "positions", "fields")
    )
    extracted_df = with_columns_no_pushdown(
        valid_df, {name: _get_field("fields", name) for name in FEED_COLUMNS}
    )
    typed_df = extracted_df.withColumns(
        parse_feed_fields() | {name: parse_id(name) for name in SOURCE_ID_COLUMNS}
    )
    return typed_df.select("file_id", "record_no", *FEED_COLUMNS)


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records whose field count does not match their header, with their decoded fields."""
    malformed_df = _with_fields(records_df).where(~_has_expected_field_count())
    return malformed_df.select(
        "file_id", "record_no", F.col("width").alias("expected_fields"), "fields"
    )


def count_latin1_corruption(records_df: DataFrame) -> DataFrame:
    """Count, per file, the records that decoding as Latin-1 would corrupt and the statuses that would still map."""
    decoded_df = with_columns_no_pushdown(
        _with_fields(records_df).where(_has_expected_field_count()),
        {"latin1": _split(F.col("record"))},
    )
    mismatches = (
        _get_field("fields", name) != _get_field("latin1", name)
        for name in (*CUSTOMER_FIELDS, "status_pedido")
    )
    statuses = (
        _get_field(column, "status_pedido").alias(f"status_in_{column}")
        for column in ("fields", "latin1")
    )
    compared_df = decoded_df.select(
        "file_id", "file_encoding", F.greatest(*mismatches).alias("garbled"), *statuses
    )
    return compared_df.groupBy("file_id", "file_encoding").agg(
        F.count("*").alias("record_count"),
        F.count_if("garbled").alias("garbled_records"),
        F.count(map_status("status_in_fields")).alias("mapped_declared"),
        F.count(map_status("status_in_latin1")).alias("mapped_latin1"),
    )


def _resolve_file_encoding(encoding: str | None, is_utf8: Column) -> Column:
    return (
        F.lit(encoding)
        if encoding
        else F.when(is_utf8, "UTF-8").otherwise("ISO-8859-1")
    ).alias("file_encoding")


def _with_layout(uploads_df: DataFrame) -> DataFrame:
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in FEED_COLUMNS)
    )
    valid_df = _with_header(uploads_df).where(
        F.size(_missing_columns(TEXT_FIELDS)) == 0
    )
    layout = F.size("header").alias("width"), positions.alias("positions")
    return valid_df.select("file_id", "file_encoding", "text", *layout)


def _with_header(uploads_df: DataFrame) -> DataFrame:
    content = F.col("file_bytes")
    bom_length = len(BOM_UTF8)
    start = F.when(
        F.substring(content, 1, bom_length) == BOM_UTF8, bom_length + 1
    ).otherwise(1)
    text = F.decode(F.substr(content, start), "ISO-8859-1")
    files_df = with_columns_no_pushdown(uploads_df, {"text": text}).select(
        "file_id", "file_encoding", "text"
    )
    first_record = F.col("first_record")
    files_df = with_columns_no_pushdown(
        files_df, {"first_record": F.regexp_extract("text", _RECORD_PATTERN, 1)}
    )
    return files_df.withColumn(
        "header", F.when(first_record != "", _split(first_record)).otherwise(F.array())
    )


def _missing_columns(required: tuple[str, ...]) -> Column:
    return F.array_except(F.lit(list(required)), "header")


def _with_fields(records_df: DataFrame) -> DataFrame:
    as_utf8 = F.make_valid_utf8(F.encode("record", "ISO-8859-1").cast("string"))
    decoded = F.when(
        F.col("file_encoding").isin("UTF-8", "utf-8", "UTF8", "utf8"), as_utf8
    ).otherwise(F.col("record"))
    return with_columns_no_pushdown(
        records_df.withColumn("decoded", decoded), {"fields": _split(F.col("decoded"))}
    )


def _split(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), inner).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
        unquote,
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def _has_expected_field_count() -> Column:
    return F.size("fields") == F.col("width")


def _get_field(fields_column: str, name: str) -> Column:
    """Return a feed column's value by its position in the header, or null if the header lacks that column."""
    return F.get(fields_column, F.col("positions")[FEED_COLUMNS.index(name)] - 1)
