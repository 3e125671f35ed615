"""Migrate a store written with legacy layouts to the current schema.

A legacy store keeps its history as Parquet datasets, one directory each, under ``history/``.
Layout 2 has a 32-bit price, layout 4 widens it to 64 bits, and layout 5 (current) adds area codes.
Each migration only updates the declared schema of older datasets, since Spark widens integers and
fills missing columns with nulls on read. The datasets are rewritten once, after the last migration.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow.schemas import AREA_CODES, DIMENSIONS, STORED_TABLES, Table
from recordflow.sources import files
from recordflow.sources.store import Changes, Store, Written

OLD_HISTORY_FOLDER = "history"

_CURRENT = STORED_TABLES["listing_version"]
_COLUMNS_WITHOUT_CODES = {
    name: dtype for name, dtype in _CURRENT.columns.items() if name not in AREA_CODES
}
HISTORY_LAYOUTS = {
    2: Table(_COLUMNS_WITHOUT_CODES | {"price": "int"}, _CURRENT.key),
    4: Table(_COLUMNS_WITHOUT_CODES, _CURRENT.key),
    5: _CURRENT,
}


@dataclass(frozen=True)
class Migration:
    version: int
    description: str
    creates: tuple[str, ...] = ()

    @property
    def step(self) -> str:
        return f"migration/{self.version}"


BASELINE = Migration(1, "take stock of the files that are there")
MIGRATIONS = (
    Migration(2, "start the listing history"),
    Migration(3, "add the image registry", ("listing_asset",)),
    Migration(
        4, "widen the price to 64 bits and add the run history", ("run_history",)
    ),
    Migration(5, "add area codes and the area dimensions", tuple(DIMENSIONS)),
)
_PUBLISH_STEP = "migration/publish"


def _detect_layout(df: DataFrame) -> int:
    if "region_code" in df.columns:
        return 5
    return 2 if dict(df.dtypes)["price"] == "int" else 4


def _legacy_table_name(layout: int) -> str:
    return f"history_from_layout_{layout}"


def info(spark: SparkSession, store_dir: str) -> DataFrame:
    """List every migration with its ``state``, either 'applied' or 'pending'."""
    committed_steps = Store(spark, store_dir).steps
    rows = [
        (
            m.version,
            m.description,
            "applied" if m.step in committed_steps else "pending",
        )
        for m in (BASELINE, *MIGRATIONS)
    ]
    return spark.createDataFrame(rows, "version int, description string, state string")


def _register_existing_files(store: Store) -> Changes:
    spark = store.spark
    folders = files.list_subfolders(spark, f"{store.root}/{OLD_HISTORY_FOLDER}")
    layouts = {folder: _detect_layout(spark.read.parquet(folder)) for folder in folders}
    existing_tables = {
        _legacy_table_name(layout): Written(
            [folder for folder in folders if layouts[folder] == layout], table.ddl
        )
        for layout, table in HISTORY_LAYOUTS.items()
    }
    for name, table in STORED_TABLES.items():
        if name not in store and files.exists(
            spark, path := f"{store.root}/{name}.parquet"
        ):
            existing_tables[name] = Written([path], table.ddl)
    return Changes(replace=existing_tables, facts={"description": BASELINE.description})


def _open_baselined_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    store.once(BASELINE.step, partial(_register_existing_files, store))
    return store


def baseline(spark: SparkSession, store_dir: str) -> DataFrame:
    """Initialize a store's migration history from its existing files, unless it is already baselined."""
    _open_baselined_store(spark, store_dir)
    return info(spark, store_dir)


def _build_migration_changes(store: Store, migration: Migration) -> Changes:
    tables = {
        name: Written([], STORED_TABLES[name].ddl).read(store.spark)
        for name in migration.creates
        if name not in store
    }
    if target_schema := HISTORY_LAYOUTS.get(migration.version):
        legacy_tables = [
            _legacy_table_name(layout)
            for layout in HISTORY_LAYOUTS
            if layout < migration.version
        ]
        tables |= {
            name: Written(store.locate(name).paths, target_schema.ddl)
            for name in legacy_tables
        }
    return Changes(replace=tables, facts={"description": migration.description})


def _merge_history(store: Store) -> Changes:
    """Append the legacy datasets to ``listing_version``. Its existing rows are already current and not rewritten."""
    datasets = [
        store.read(_legacy_table_name(layout)).withColumn("source_layout", lit(layout))
        for layout in HISTORY_LAYOUTS
    ]
    return Changes(append={"listing_version": reduce(DataFrame.unionByName, datasets)})


def migrate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply the pending migrations in order and publish the full history as ``listing_version``.

    Returns the history with each row's ``source_layout``. This operation is idempotent.
    """
    store = _open_baselined_store(spark, store_dir)
    for migration in MIGRATIONS:
        store.once(migration.step, partial(_build_migration_changes, store, migration))
    store.once(_PUBLISH_STEP, partial(_merge_history, store))
    return store.read("listing_version", origin="source_layout int").fillna(
        max(HISTORY_LAYOUTS), "source_layout"
    )
