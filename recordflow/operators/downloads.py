"""Download pages and images inside Spark tasks. A failed request never fails the job."""

import hashlib
import posixpath
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache, partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, octet_length, when
from pyspark.sql.pandas.types import from_arrow_type

from recordflow.functions.images import OK, inspect_image
from recordflow.operators.skew import get_salt_columns
from recordflow.sources.web import FETCH_ERRORS, Fetch
from recordflow.sources.workspace import materialize_if_needed, limit_arrow_batch_size

MAX_FETCH_ATTEMPTS = 2

# Number of images a task caches, so that shared images such as logos are not refetched for every listing.
_IMAGE_CACHE_SIZE = 64
_DOWNLOAD_RESULT_TYPE = pa.struct(
    {"bytes": pa.int64(), "checksum": pa.string(), "reject_reason": pa.string()}
)
# Listing IDs are scraped from the site and used as directory names, so guard against path traversal.
_SAFE_PATH_PATTERN = r"(?s)^(?!(?:.*/)?\.\.?/)[^\\\p{Cntrl}]+\z"
_MAX_FOLDER_NAME_LENGTH = 255


def _fetch_text(url: str, fetch: Fetch) -> str | None:
    for _ in range(MAX_FETCH_ATTEMPTS):
        with suppress(*FETCH_ERRORS):
            return fetch(url).decode(errors="replace")
    return None


def fetch_texts(
    requests: DataFrame, output_col: str, fetch: Fetch, connections: int
) -> DataFrame:
    """Fetch each row's ``url`` as UTF-8 text into ``output_col``, which is null if every attempt fails."""

    @arrow_udf("string")
    def fetch_urls(urls: pa.Array) -> pa.Array:
        return pa.array(
            [_fetch_text(url, fetch) for url in urls.to_pylist()], pa.string()
        )

    sorted_df = requests.repartition(connections, "url").sortWithinPartitions("url")
    return sorted_df.withColumn(output_col, fetch_urls.asNondeterministic()("url"))


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _ImageStore:
    """Task-local client for the image store."""

    def __init__(self, root: str):
        self._system, self._root = _open_folder(root)
        self._make_folder = lru_cache(maxsize=1)(self._system.create_dir)

    def save(self, path: str | None, loader: Callable[[], bytes]) -> dict:
        if path is None:
            return {"reject_reason": "unsafe_path"}
        target_path = f"{self._root}/{path}"
        if self._system.get_file_info(target_path).is_file:
            with self._system.open_input_file(target_path) as existing_file:
                content = existing_file.read()
        else:
            try:
                content = loader()
            except FETCH_ERRORS:
                return {"reject_reason": "download_failed"}
            if (status := inspect_image(content).verdict) != OK:
                return {"reject_reason": status}
            self._write_whole(target_path, content)
        return {
            "bytes": len(content),
            "checksum": hashlib.md5(content, usedforsecurity=False).hexdigest(),
        }

    def _write_whole(self, target_path: str, content: bytes) -> None:
        self._make_folder(posixpath.dirname(target_path))
        temp_path = f"{target_path}.{uuid4().hex}.draft"
        with self._system.open_output_stream(temp_path, compression=None) as out:
            out.write(content)
        self._system.move(temp_path, target_path)


def _safe_path() -> Column:
    is_safe = col("asset_path").rlike(_SAFE_PATH_PATTERN) & (
        octet_length("listing_id") <= _MAX_FOLDER_NAME_LENGTH
    )
    return when(is_safe, col("asset_path"))


def save_images(images: DataFrame, image_root: str) -> DataFrame:
    """Save images like ``download_images``, for rows that already have a ``body`` or else a ``reject_reason``."""

    @arrow_udf(from_arrow_type(_DOWNLOAD_RESULT_TYPE))
    def save_bodies(paths: pa.Array, bodies: pa.Array) -> pa.Array:
        store = _ImageStore(image_root)
        loaders = [body.as_py for body in bodies]
        return pa.array(
            list(map(store.save, paths.to_pylist(), loaders)), _DOWNLOAD_RESULT_TYPE
        )

    limit_arrow_batch_size(images.sparkSession)
    outcome = save_bodies.asNondeterministic()(
        when(isnull("reject_reason"), _safe_path()), "body"
    )
    result_cols = {name: col("outcome")[name] for name in ("bytes", "checksum")}
    result_cols["reject_reason"] = coalesce("reject_reason", "outcome.reject_reason")
    return (
        images.withColumn("outcome", outcome)
        .withColumns(result_cols)
        .drop("outcome", "body")
    )


def download_images(
    queue: DataFrame, image_root: str, fetch: Fetch, connections: int
) -> DataFrame:
    """Download each row's ``asset_url`` to its ``asset_path``, adding ``bytes``, ``checksum`` and ``reject_reason``.

    Only complete, valid images are saved. Writes are atomic and existing files are not downloaded
    again, so task retries are idempotent. ``connections`` tasks run concurrently, each writing
    one listing directory at a time.
    """

    @arrow_udf(from_arrow_type(_DOWNLOAD_RESULT_TYPE))
    def fetch_and_save(urls: pa.Array, paths: pa.Array) -> pa.Array:
        store = _ImageStore(image_root)
        cached_fetch = lru_cache(maxsize=_IMAGE_CACHE_SIZE)(fetch)
        loaders = [partial(cached_fetch, url) for url in urls.to_pylist()]
        return pa.array(
            list(map(store.save, paths.to_pylist(), loaders)), _DOWNLOAD_RESULT_TYPE
        )

    queue = materialize_if_needed(queue)
    outcome = fetch_and_save.asNondeterministic()("asset_url", _safe_path())
    return (
        queue.repartition(
            connections,
            "listing_id",
            *get_salt_columns(queue, ["listing_id"], "asset_path"),
        )
        .sortWithinPartitions("asset_path")
        .withColumn("outcome", outcome)
        .select(*queue.columns, "outcome.*")
    )
