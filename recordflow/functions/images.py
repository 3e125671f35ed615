"""Validate that downloaded bytes are a complete image. Only headers and trailers are read, never pixel data."""

import struct
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import from_arrow_type

OK = "ok"

# Magic bytes and trailers for each file format.
_JPEG_START = b"\xff\xd8\xff"
_JPEG_END = b"\xff\xd9"
_PNG_START = b"\x89PNG\r\n\x1a\n"
_PNG_END = b"\x00\x00\x00\x00IEND\xae\x42\x60\x82"
_GIF_STARTS = (b"GIF87a", b"GIF89a")
_GIF_END = b";"
# JPEG markers: start-of-frame, standalone (no length field), and those after which no frame header can appear.
_JPEG_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_STANDALONE_MARKERS = frozenset([0x01, *range(0xD0, 0xD9)])
_JPEG_HEADER_END_MARKERS = frozenset([0xD9, 0xDA])

_INSPECTION_TYPE = pa.struct(
    {
        "verdict": pa.string(),
        "image_format": pa.string(),
        "width": pa.int32(),
        "height": pa.int32(),
    }
)


class ImageInspection(NamedTuple):
    verdict: str
    image_format: str | None = None
    width: int | None = None
    height: int | None = None


def _jpeg_size(body: bytes) -> tuple[int, int]:
    """Return (width, height), skipping segments by length so that embedded thumbnail headers are ignored."""
    offset = 2
    while (
        body[offset] == 0xFF
        and (marker := body[offset + 1]) not in _JPEG_HEADER_END_MARKERS
    ):
        if marker in _JPEG_SOF_MARKERS:
            return struct.unpack_from(">HH", body, offset + 5)[::-1]
        if marker == 0xFF:
            offset += 1
        else:
            offset += (
                2
                if marker in _JPEG_STANDALONE_MARKERS
                else 2 + struct.unpack_from(">H", body, offset + 2)[0]
            )
    return 0, 0


def _png_size(body: bytes) -> tuple[int, int]:
    return struct.unpack_from(">ii", body, 16) if body[12:16] == b"IHDR" else (0, 0)


def _gif_size(body: bytes) -> tuple[int, int]:
    return struct.unpack_from("<HH", body, 6)


def _webp_size(body: bytes) -> tuple[int, int]:
    if body[12:16] == b"VP8 " and body[23:26] == b"\x9d\x01\x2a":
        width, height = struct.unpack_from("<HH", body, 26)
        return width & 0x3FFF, height & 0x3FFF
    if body[12:16] == b"VP8L" and body[20] == 0x2F:
        (bits,) = struct.unpack_from("<I", body, 21)
        return (bits & 0x3FFF) + 1, (bits >> 14 & 0x3FFF) + 1
    if body[12:16] == b"VP8X":
        width, height = struct.unpack_from("3s3s", body, 24)
        return int.from_bytes(width, "little") + 1, int.from_bytes(height, "little") + 1
    return 0, 0


def inspect_image(body: bytes | None) -> ImageInspection:
    """Classify a body as 'empty', 'not_image', 'broken' (truncated or missing dimensions) or 'ok'.

    The result includes the format if it is recognized, and the dimensions if the image is valid.
    """
    if not body:
        return ImageInspection("empty")
    if body.startswith(_JPEG_START):
        fmt = "jpeg"
        read_size = _jpeg_size
        is_complete = body.endswith(_JPEG_END)
    elif body.startswith(_PNG_START):
        fmt = "png"
        read_size = _png_size
        is_complete = body.endswith(_PNG_END)
    elif body.startswith(_GIF_STARTS):
        fmt = "gif"
        read_size = _gif_size
        is_complete = body.endswith(_GIF_END)
    elif body.startswith(b"RIFF") and body[8:12] == b"WEBP":
        fmt = "webp"
        read_size = _webp_size
        is_complete = len(body) == int.from_bytes(body[4:8], "little") + 8
    else:
        return ImageInspection("not_image")
    try:
        size = read_size(body)
    except (IndexError, struct.error):
        size = 0, 0
    return (
        ImageInspection(OK, fmt, *size)
        if is_complete and min(size) > 0
        else ImageInspection("broken", fmt)
    )


@arrow_udf(from_arrow_type(_INSPECTION_TYPE))
def _inspect_images(bodies: pa.Array) -> pa.Array:
    return pa.array([inspect_image(body.as_py()) for body in bodies], _INSPECTION_TYPE)


def inspect_image_response(status: Column, body: Column) -> Column:
    """Inspect an HTTP response. The verdict is 'no_answer' for a null status and 'http_error' for a non-200 one."""
    inspection = _inspect_images(body)
    verdict = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .otherwise(inspection["verdict"])
    )
    size = (
        when(status == 200, inspection[name]).alias(name)
        for name in ("width", "height")
    )
    return F.struct(
        verdict.alias("verdict"),
        inspection["image_format"].alias("image_format"),
        *size,
    )
