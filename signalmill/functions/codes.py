"""Parsing of composite values (hierarchical codes, paths, dimensions, IP addresses) and categorical recoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    split,
    to_json,
    try_element_at,
    when,
)

from signalmill.functions.columns import ColumnLike, as_column
from signalmill.functions.numeric import int_div, fill_null, total

_OCTET_PATTERN = r"0*(25[0-5]|2[0-4]\d|1?\d?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def parent_code(code: ColumnLike) -> Column:
    """Extract the parent from a ``parent * 100 + child`` code, such as the province from a city code."""
    return int_div(code, 100).cast("int")


def main_category(code: ColumnLike) -> Column:
    """Extract the main category from a code. Codes below 100 are already main categories."""
    return when(as_column(code) >= 100, parent_code(code)).otherwise(as_column(code))


def sub_category(code: ColumnLike) -> Column:
    """Extract the subcategory from a code, or return 0 if the code is a main category."""
    code = as_column(code)
    return when(code >= 100, code % 100).when(code.isNotNull(), 0)


def path_level(path: ColumnLike, level: int, separator: str = "/") -> Column:
    """Return the segment at zero-based ``level`` of a path such as ``top/middle/leaf``, or null if out of range."""
    return get(split(path, rf"\Q{separator}\E"), level)


def parse_dimensions(size: ColumnLike) -> tuple[Column, Column]:
    """Parse a size such as ``320x50`` into width and height. Both are null if the format does not match."""
    width, height = (
        regexp_extract(size, r"\A(\d+)x(\d+)\z", group).try_cast("int")
        for group in (1, 2)
    )
    return width, height


def ipv4_to_long(address: ColumnLike) -> Column:
    """Convert a dotted IPv4 address to a long, or null unless it has four octets from 0 to 255."""
    octets = split(address, r"\.")
    ip_number = total(
        get(octets, index).try_cast("long") * 256 ** (3 - index) for index in range(4)
    )
    return when(as_column(address).rlike(_IPV4_PATTERN), ip_number)


def recode(value: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null and unmapped values."""
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return fill_null(try_element_at(lookup_map, as_column(value)), default)


def collapse_other_levels(
    value: ColumnLike, allowed: Sequence, other: object
) -> Column:
    """Replace non-null values that are not in ``allowed`` with ``other``."""
    value = as_column(value)
    return when(value.isNull() | value.isin(*allowed), value).otherwise(other)


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule, for example to assign a segment, type or status."""
    return coalesce(
        *[when(condition, name) for name, condition in rules.items()], lit(default)
    )


def feature_cross(*values: ColumnLike) -> Column:
    """Cross the values into a single string feature. Distinct combinations never collide."""
    return to_json(array(*[as_column(value).cast("string") for value in values]))
