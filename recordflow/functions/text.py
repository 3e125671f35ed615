"""Text normalization and storage paths for images."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

# File extensions in an image URL that are preserved in the stored file name.
IMAGE_EXTENSIONS = (
    "jpg",
    "jpeg",
    "jpe",
    "png",
    "gif",
    "bmp",
    "tif",
    "tiff",
    "ico",
    "svg",
    "webp",
)
# Characters that a downloader leaves unchanged when percent-encoding a URL.
_UNESCAPED = r"!#-;=?-\[\]_a-z|~"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace, including non-breaking spaces, to a single space and trim."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


@arrow_udf(StringType())
def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def normal_title(title: Column) -> Column:
    """Normalize a title's case, whitespace and Unicode form (NFC)."""
    non_ascii_title = when(octet_length(title) > length(title), title)
    return normalize_whitespace(lower(coalesce(_normalize_nfc(non_ascii_title), title)))


def title_words(title: Column) -> Column:
    """Tokenize a title into distinct lowercase words; an empty array for null."""
    # Uppercasing first makes 'ß' and 'SS' fold to the same string.
    case_folded = lower(upper(coalesce(title, lit(""))))
    return array_distinct(
        regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def asset_path(listing_id: Column, url: Column) -> Column:
    """Return an image's path in the image store: ``<listing_id>/<SHA-1 of URL><extension>``."""
    extension = regexp_extract(url, rf"(?i)\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z", 0)
    return concat(listing_id, lit("/"), sha1(url), lower(extension))


def escaped_address(url: Column) -> Column:
    """Percent-encode spaces, accents and other unsafe characters in a URL, as a downloader would."""

    def percent_encode(part: Column) -> Column:
        return when(part.rlike(f"^[{_UNESCAPED}]"), part).otherwise(
            regexp_replace(F.hex(part), "..", "%$0")
        )

    parts = regexp_extract_all(url, lit(f"[{_UNESCAPED}]+|[^{_UNESCAPED}]+"), 0)
    return when(
        url.rlike(f"[^{_UNESCAPED}]"), array_join(transform(parts, percent_encode), "")
    ).otherwise(url)
