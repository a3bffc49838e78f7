"""Customer ids in half the bytes, for steps that move or count many of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LENGTH = 32


def packed(text: Column | str) -> Column:
    """``text`` as bytes from which :func:`unpacked` restores it; equal only for equal texts.

    64 lower-case hexadecimal digits become 32 bytes. No other text has that length
    packed: one of 32 bytes or more gets a byte at its end.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = F.unhex(text)
    plain = text.cast("binary")
    return (F.when((F.octet_length(text) == 2 * _LENGTH) & (F.lower(F.hex(digits)) == text), digits)
            .when(F.octet_length(text) < _LENGTH, plain)
            .otherwise(F.concat(plain, F.lit(b"\0"))))


def unpacked(data: Column | str) -> Column:
    """The text that was :func:`packed`."""
    data = F.col(data) if isinstance(data, str) else data
    size = F.octet_length(data)
    return (F.when(size == _LENGTH, F.lower(F.hex(data)))
            .when(size < _LENGTH, data.cast("string"))
            .otherwise(F.substring(data, F.lit(1), size - 1).cast("string")))
