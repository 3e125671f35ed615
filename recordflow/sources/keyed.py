"""Copy-on-write upserts for store tables, so the cost of a change scales with the files it affects."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.sources.store import Changes, Store, Written
from recordflow.sources.workspace import broadcast_if_small, is_large


def files_to_rewrite(
    spark: SparkSession, table: Written, filter_stale: Callable[[DataFrame], DataFrame]
) -> tuple[Written, list[str]]:
    """Return the files containing rows selected by ``filter_stale``, and the paths of all other files.

    Small tables are rewritten in full because pruning is not worth the scan. So are partitioned tables,
    whose files cannot be read individually.
    """
    existing_rows = table.read(spark)
    all_files = Written(
        [unquote(path) for path in existing_rows.inputFiles()], table.ddl
    )
    if not is_large(existing_rows) or any(
        "=" in path.split("/")[-2] for path in all_files.paths
    ):
        return table, []
    stale_rows = filter_stale(
        existing_rows.withColumn("_file", col("_metadata.file_name"))
    )
    file_names = {name for (name,) in stale_rows.select("_file").distinct().collect()}
    touched_files = Written(
        [path for path in all_files.paths if path.rpartition("/")[2] in file_names],
        table.ddl,
    )
    return touched_files, all_files.without(touched_files).paths


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. An upsert rewrites only the files containing rows it replaces.

    Frequently updated rows therefore cluster in recent files, while files of unchanged rows stay in place.
    """

    store: Store
    name: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def updated(
        self, updates: DataFrame, stale_keys: DataFrame | None = None
    ) -> Changes:
        """Return the changes that upsert ``updates``, replacing the rows with their keys, or ``stale_keys`` if given.

        Both DataFrames are evaluated several times, so pass materialized tables rather than expensive plans.
        """
        if self.name not in self.store:
            return Changes(replace={self.name: updates})
        spark = self.store.spark
        key_cols = list(self.key)
        current = self.store.locate(self.name)
        keys = (updates if stale_keys is None else stale_keys).select(key_cols)
        keys = broadcast_if_small(keys) if is_large(current.read(spark)) else keys
        touched_files, untouched_paths = files_to_rewrite(
            spark, current, lambda df: df.join(keys, key_cols, "left_semi")
        )
        new_files = self.store.write(
            self.name,
            updates.unionByName(
                touched_files.read(spark).join(keys, key_cols, "left_anti")
            ),
        )
        return Changes(
            replace={self.name: Written(untouched_paths + new_files.paths, current.ddl)}
        )
