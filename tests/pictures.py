"""Synthetic image files with valid headers and trailers, but no pixel data."""

import struct


def gif(payload: str = "", width: int = 3, height: int = 2) -> bytes:
    return b"GIF89a" + struct.pack("<HH", width, height) + payload.encode() + b";"


def png(width: int = 3, height: int = 2) -> bytes:
    header = b"\0\0\0\x0dIHDR" + struct.pack(">II", width, height) + bytes(9)
    return b"\x89PNG\r\n\x1a\n" + header + b"\0\0\0\0IEND\xaeB`\x82"


def jpeg(width: int = 3, height: int = 2, thumbnail: bytes = b"") -> bytes:
    metadata = b"\xff\xe1" + struct.pack(">H", 2 + len(thumbnail)) + thumbnail
    frame = b"\xff\xff\xc2" + struct.pack(">HBHH", 11, 8, height, width) + bytes(4)
    return b"\xff\xd8" + metadata + frame + b"\xff\xda\0\x02\xff\xd9"


def webp(chunk_type: bytes, header: bytes) -> bytes:
    return (
        b"RIFF"
        + struct.pack("<I", 12 + len(header))
        + b"WEBP"
        + chunk_type
        + struct.pack("<I", len(header))
        + header
    )
