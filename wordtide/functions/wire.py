"""Encode and decode numbers in the 8-byte big-endian wire format used by Kafka's standard serializers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName, as_column

NUMBER_BYTES = 8


def has_number_width(data: ColumnOrName) -> Column:
    """Check whether the value is exactly ``NUMBER_BYTES`` bytes long. Never returns null."""
    return F.octet_length(data).eqNullSafe(NUMBER_BYTES)


def long_to_bytes(number: ColumnOrName) -> Column:
    """Encode a long as big-endian two's complement bytes."""
    return F.unhex(F.lpad(F.hex(as_column(number).cast("long")), 2 * NUMBER_BYTES, "0"))


def bytes_to_long(data: ColumnOrName) -> Column:
    """Decode the output of :func:`long_to_bytes`. Returns null unless the input is 8 bytes long."""
    return F.when(has_number_width(data), F.conv(F.hex(data), 16, -10).cast("long"))


def double_to_bytes(number: ColumnOrName) -> Column:
    """Encode a double as IEEE 754 bytes. Uses Java reflection, so it is meant for result rows, not bulk data."""
    return long_to_bytes(
        _call_java_double("doubleToLongBits", as_column(number).cast("double"))
    )


def bytes_to_double(data: ColumnOrName) -> Column:
    """Decode the output of :func:`double_to_bytes`. Returns null unless the input is 8 bytes long."""
    return _call_java_double("longBitsToDouble", bytes_to_long(data)).cast("double")


def encode_number_headers(*names: str) -> Column:
    """Encode the named integer columns as message headers."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("key"), long_to_bytes(name).alias("value"))
            for name in names
        ]
    )


def decode_number_header(name: str) -> Column:
    """Decode the last header with the given name as a long. Returns null if it is missing or malformed."""
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return bytes_to_long(F.try_element_at(matching_headers, F.lit(-1))["value"]).alias(
        name
    )


def _call_java_double(method: str, argument: Column) -> Column:
    return F.when(
        argument.isNotNull(),
        F.reflect(F.lit("java.lang.Double"), F.lit(method), argument),
    )
