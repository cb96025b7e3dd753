"""Read tables with their declared schemas and write job outputs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spudcast.session import run_concurrently
from spudcast.sources import files
from spudcast.sources.schemas import SCHEMAS

# RFC 4180 with a header row and no whitespace trimming.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Name prefixes of the entries that a completed or interrupted Spark write leaves in a folder.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def table_path(folder: str, table_name: str) -> str:
    """Return a table's path in a data folder, either a Parquet file or a folder of them."""
    return files.join_path(folder, f"{table_name}.parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data with the named table's schema. Missing columns are null."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named table from a data folder."""
    return read_with_schema(spark, table_path(folder, table_name), table_name)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a completed write."""
    return files.exists(spark, files.join_path(path, SUCCESS_MARKER))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or an optionally partitioned Parquet folder."""
    parquet_glob = files.join_path(path, "{*.parquet,*=*/*.parquet,*=*/*=*/*.parquet}")
    return path.rstrip("/").endswith(".parquet") or files.glob_exists(
        spark, parquet_glob
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous output, and return the written table."""
    _create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each under its name in ``folder``."""

    def write(name: str) -> DataFrame:
        return write_table(builders[name](), files.join_path(folder, name))

    written_dfs = run_concurrently(spark, [partial(write, name) for name in builders])
    return dict(zip(builders, written_dfs, strict=True))


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header, overwriting any previous output, and return the written table."""
    _create_overwrite_writer(rows, path).options(**_CSV_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV written by ``write_csv``. Without a schema, all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, enforceSchema=False
    )


def _create_overwrite_writer(rows: DataFrame, path: str):
    """Return an overwrite-mode writer, or raise if ``path`` holds anything but Spark output.

    The check prevents a mistyped path from deleting unrelated files.
    """
    spark = rows.sparkSession
    unexpected_names = [
        name
        for name in files.list_entry_names(spark, path)
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names or files.is_file(spark, path):
        raise FileExistsError(f"{path} holds something other than a job's output")
    return rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
