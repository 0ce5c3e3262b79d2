"""A versioned table of parsed uploads, where reloading a file replaces its previous rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabsmith.cluster import map_concurrently
from tabsmith.functions.sql import aggregate
from tabsmith.sources.versions import VersionStore
from tabsmith.stats.lookup import Lookup
from tabsmith.uploads.parsing import Uploads

_SCHEMAS = {
    "rows": (
        "file_id bigint, line_no bigint, delimiter string, column_names array<string>,"
        " cells array<string>, load int"
    ),
    "files": "file_id bigint, readable boolean, load int",
}


class ParsedUploads:
    """A merge-on-read table: each load writes only its own files, and reads use each file's latest load."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._loads = VersionStore(spark, root)

    def load(self, uploads: Uploads) -> None:
        """Write the parsed rows and a manifest recording which files were readable."""
        files_df = uploads.layouts.table.selectExpr(
            "file_id", "delimiter IS NOT NULL AS readable"
        )
        tables = {"rows": uploads.rows(), "files": files_df}
        load_id = self._loads.next_number()
        with self._loads.publish(load_id) as load_dir:

            def write_table(table_name: str) -> None:
                tables[table_name].withColumn("load", lit(load_id)).write.parquet(
                    f"{load_dir}/{table_name}"
                )

            map_concurrently(write_table, tables)

    def rows(self) -> DataFrame:
        """Return the current rows of every readable file."""
        return self._current("rows")

    def unreadable_files(self) -> DataFrame:
        """Return the IDs of files for which delimiter detection failed in their latest load."""
        return self._current("files").filter("NOT readable").select("file_id")

    def _current(self, table_name: str) -> DataFrame:
        df = self._all_loads(table_name)
        if len(self._loads.numbers()) > 1:
            latest_df = aggregate(
                self._all_loads("files"), ["file_id"], latest="max(load)"
            )
            df = (
                Lookup.of(latest_df, ["file_id"])
                .join(df)
                .filter("load = latest")
                .drop("latest")
            )
        return df.drop("load")

    def _all_loads(self, table_name: str) -> DataFrame:
        paths = (
            f"{self._loads.folder(load_id)}/{table_name}"
            for load_id in self._loads.numbers()
        )
        return self._spark.read.schema(_SCHEMAS[table_name]).parquet(*paths)
