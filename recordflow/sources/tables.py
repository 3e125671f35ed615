"""Read feeds and stored tables with their declared schemas.

A data directory holds each table as ``<name>.parquet``, either a file or a directory. It may also be
a store, in which case its committed tables take precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.schemas import FEEDS, STORED_TABLES, TABLES
from recordflow.sources import files
from recordflow.sources.store import Changes, Store, Written
from recordflow.sources.workspace import output_folder, spread, limit_arrow_batch_size


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Written:
    store = Store(spark, data_dir)
    return (
        store.locate(name)
        if name in store
        else Written([f"{store.root}/{name}.parquet"], TABLES[name].ddl)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as delivered. Feeds may contain duplicate rows."""
    return locate_table(spark, data_dir, name).read(spark)


def input_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a signature of the tables' current contents without reading their data."""
    return files.compute_signature(
        spark,
        [path for name in names for path in locate_table(spark, data_dir, name).paths],
    )


def read_deduplicated(
    spark: SparkSession, data_dir: str, feed: str, *columns: str
) -> DataFrame:
    """Read a feed's key and the given columns, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, feed).select(*FEEDS[feed].key, *columns).distinct()
    )


def read_documents(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed of HTML pages, partitioned for parallel parsing in small Arrow batches."""
    limit_arrow_batch_size(spark)
    return spread(read_table(spark, data_dir, feed))


def in_page_range(
    pages: DataFrame, first_page: int | None, end_page: int | None
) -> DataFrame:
    """Filter snapshots to ``first_page <= page_no < end_page``. A bound of ``None`` is not applied."""
    if first_page is not None:
        pages = pages.filter(col("page_no") >= first_page)
    if end_page is not None:
        pages = pages.filter(col("page_no") < end_page)
    return pages


def _locate_initial_table(spark: SparkSession, data_dir: str, name: str) -> Written:
    """Locate a table. A missing feed is empty; a missing stored table raises, as the directory is likely wrong."""
    table = locate_table(spark, data_dir, name)
    if not table.paths or files.exists(spark, table.paths[0]):
        return table
    if name not in STORED_TABLES:
        return Written([], table.ddl)
    raise FileNotFoundError(
        f"{data_dir} has no table {name}; the job migrate creates the tables of a new store"
    )


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed or externally supplied table, returning an empty DataFrame if it is missing."""
    return _locate_initial_table(spark, data_dir, name).read(spark)


def open_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: str
) -> Store:
    """Open the store in ``out_dir`` (or a new one if unset) with working copies of ``tables``.

    Tables missing from the store are shallow-cloned from ``data_dir``. Data files are immutable,
    so a clone references the source files and copies no data, regardless of table size.
    """
    store = Store(spark, output_folder(spark, out_dir))
    clones = {
        name: _locate_initial_table(spark, data_dir, name)
        for name in tables
        if name not in store
    }
    if clones:
        store.commit("working-copy", Changes(replace=clones))
    return store


def drop_known_rejects(store: Store, changes: Changes) -> Changes:
    """Drop rejects that are already stored, for jobs that may reprocess the same feed."""
    new_rejects = {
        table: data.subtract(store.read(table))
        for table, data in changes.append.items()
        if table.endswith("_rejects") and table in store and isinstance(data, DataFrame)
    }
    return changes | Changes(append=new_rejects)
