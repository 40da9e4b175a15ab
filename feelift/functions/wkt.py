"""Areas as well-known text, longitude first, in built-in functions only.

An area is an array of parts, each a shape as in ``geometry``: its outline and then its holes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    split_part,
    struct,
    transform,
    trim,
    upper,
    when,
)

# Every repetition is possessive, so that Java matches texts of any length without recursion.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:E[-+]?+\d++)?+"
_POINT = rf"{_NUMBER}(?: {_NUMBER}){{1,3}}+"
_RING = rf"(?:EMPTY|\({_POINT}(?:,{_POINT})*+\))"
_NON_EMPTY_POLYGON = rf"\({_RING}(?:,{_RING})*+\)"
_POLYGON = rf"(?:EMPTY|{_NON_EMPTY_POLYGON})"
_TAGGED_GEOMETRY = (
    rf"(?:POLYGON{_POLYGON}|MULTIPOLYGON(?:EMPTY|\({_POLYGON}(?:,{_POLYGON})*+\)))"
)
_POLYGONAL_WKT_PATTERN = rf"^(?:{_TAGGED_GEOMETRY}|GEOMETRYCOLLECTION(?:EMPTY|\({_TAGGED_GEOMETRY}(?:,{_TAGGED_GEOMETRY})*+\)))$"


def polygons_to_wkt(parts: Column) -> Column:
    """POLYGON for one part and MULTIPOLYGON otherwise, with as many digits as it takes to read back exactly."""

    def listed(items: Column, text: Callable[[Column], Column]) -> Column:
        enclosed = concat(lit("("), array_join(transform(items, text), ", "), lit(")"))
        return when(size(items) == 0, "EMPTY").otherwise(enclosed)

    def polygon(rings: Column) -> Column:
        return listed(
            rings,
            lambda ring: listed(
                ring, lambda point: concat_ws(" ", point["lon"], point["lat"])
            ),
        )

    several = concat(lit("MULTIPOLYGON "), listed(parts, polygon))
    return when(size(parts) == 1, concat(lit("POLYGON "), polygon(parts[0]))).otherwise(
        several
    )


def parse_wkt_polygons(text: Column, strict: bool = True) -> Column:
    """The parts of a POLYGON, a MULTIPOLYGON or a GEOMETRYCOLLECTION of those. Null stays null.

    Case and spacing are free. Heights, measures, empty parts and a leading ``SRID=4326;`` are passed over. Any
    other text is an error, since a lost zone would silently empty a test; without ``strict`` it gives null.
    """
    spaced = trim(regexp_replace(upper(text), r"\s+", " "))
    plain = regexp_replace(
        spaced,
        r"^SRID=4326 ?; ?| ?(?:ZM|Z|(?<=N| )M)(?= ?[(E])| (?=[(),E])|(?<=[(),]) ",
        "",
    )

    def point(numbers: Column) -> Column:
        lon, lat = (
            split_part(numbers, lit(" "), lit(place)).cast("double") for place in (1, 2)
        )
        return struct(lon.alias("lon"), lat.alias("lat"))

    def each(within: Column, pattern: str, read: Callable[[Column], Column]) -> Column:
        return transform(regexp_extract_all(within, lit(pattern), 0), read)

    def shape(part: Column) -> Column:
        return each(part, _RING, lambda ring: each(ring, _POINT, point))

    parts = when(
        plain.rlike(_POLYGONAL_WKT_PATTERN),
        each(plain, rf"(?<!MULTIPOLYGON){_NON_EMPTY_POLYGON}", shape),
    )
    complaint = raise_error(
        concat(lit("not an area in well-known text: "), left(text, lit(80)))
    )
    return parts.when(text.isNotNull(), complaint) if strict else parts
