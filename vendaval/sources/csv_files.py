"""CSV dialect for feeds and exports: header row, comma delimiter, doubled quotes and multiline quoted fields."""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Set charToEscapeQuoteEscaping explicitly, because its default makes NUL an escape character.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Spark applies an explicit schema by position. Disabling enforceSchema validates each file's header against it.
# Column pruning is disabled so that Spark detects rows with too many or too few fields.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}
# Spark's writer trims whitespace by default. Empty strings and nulls are both written as empty fields.
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


def to_spark_charset(encoding: str) -> str:
    """Return the Spark charset name for an encoding. Spark rejects aliases such as ``latin1``."""
    return _CHARSETS.get(codecs.lookup(encoding).name, encoding)


def write_sorted_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV files to a new directory, globally sorted by ``order_by`` when read in filename order.

    Each task writes one range partition. An empty DataFrame still produces a header-only file.
    """
    df.orderBy(*order_by).select(*columns or df.columns).write.options(
        **WRITE_OPTIONS
    ).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by `write_sorted_csv`, failing if a header or value does not match the schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS, lineSep="\n").csv(path)
