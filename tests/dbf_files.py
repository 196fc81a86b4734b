"""Helpers for writing small dBase test files at the byte level."""

from __future__ import annotations

import struct
from pathlib import Path

SALES_FIELDS = [
    "COD_PRODUC C 6",
    "CANTIDAD N 14 3",
    "VALORBASE N 18 2",
    "FECHA D 8",
    "_NullFlags 0 1",
]
PRODUCT_FIELDS = [
    "COD_PRODUC C 6",
    "DESCRIPCIO C 12",
    "ESGRATUITO L 1",
    "VENTA1 N 14 2",
]


def write_dbf(
    path: Path,
    fields: list[str],
    records: list[tuple],
    deleted: tuple = (),
    mark: int = 0x03,
    encoding: str = "cp1252",
) -> Path:
    """Write a DBF file and return its path.

    Each field spec is "name type width [decimals]". Values are strings or raw bytes; missing values are left blank.
    """
    field_specs = (f"{field} 0".split() for field in fields)
    layout = [
        (name, field_type, int(width), int(decimals))
        for name, field_type, width, decimals, *_ in field_specs
    ]
    content = bytearray(32)
    for name, field_type, width, decimals in layout:
        size_bytes = (
            width.to_bytes(2, "little")
            if field_type == "C"
            else bytes([width, decimals])
        )
        content += (
            name.encode().ljust(11, b"\0")
            + field_type.encode()
            + bytes(4)
            + size_bytes
            + bytes(14)
        )
    content += b"\r" + bytes(263)
    content[0], content[29] = 0x30, mark
    struct.pack_into(
        "<IHH",
        content,
        4,
        len(records),
        len(content),
        1 + sum(field[2] for field in layout),
    )

    for index, record in enumerate(records):
        content += b"*" if index in deleted else b" "
        for (_, field_type, width, _), value in zip(
            layout, (*record, *[""] * len(layout))
        ):
            raw = value if isinstance(value, bytes) else value.encode(encoding)
            content += raw.rjust(width) if field_type in "NF" else raw.ljust(width)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content + b"\x1a")
    return path
