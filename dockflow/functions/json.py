"""Permissive JSON decoding and null-preserving JSON encoding as Columns.

Decoding is one ``from_json`` pass per message with a fixed schema. Fields
match keys exactly; a field whose JSON token does not fit its type (text "7"
for an integer, 7.5, a value beyond 32 bits, an unreadable time) is NULL while
the other fields are kept. Text that is not a JSON object yields all-NULL
fields. All of it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.schemas import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# Key of an object that is put behind the text: found there, the text before it is complete.
_END = "_end_of_message"

#: Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _with_end(text: Column, schema: T.StructType | T.MapType) -> Column:
    """``text`` parsed as the first of two objects in an array, the second of which marks the end."""
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())])
    both = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))
    return F.from_json(both, T.ArrayType(schema), JSON_READ_OPTIONS)


def _before_end(both: Column) -> Column:
    """The first object of a result of :func:`_with_end`; NULL if the end doesn't come right behind it."""
    whole = (F.size(both) == 2) & F.get(both, F.lit(1))[_END].isNotNull()
    return F.when(whole, F.get(both, F.lit(0)))


def parse_json_text(text: Column, schema: T.StructType | T.MapType) -> Column:
    """``schema`` read from JSON text; NULL when the whole text is not one JSON object.

    Text that is incomplete, or that has anything but white space behind its
    end, breaks or lengthens the array it is parsed in and is rejected; a field
    of the wrong type leaves the others intact.
    """
    return _let(_with_end(text, schema), _before_end)


def is_json_object(parsed: Column) -> Column:
    """True when the text behind ``parsed``, a result of :func:`parse_json_text`, is a JSON object."""
    return parsed.isNotNull()


def event_time(read: Column, text: Column, path: str, name: str) -> Column:
    """``read``, the time that a JSON parse gave for field ``name`` of the object at ``path`` of ``text``, numbers exact.

    Spark's parse takes whole epoch seconds only and lets large ones overflow. So
    a fractional or large number is looked at again: within the years 1 to 9999
    it is that many epoch seconds, to the microsecond, and any other is NULL. The
    second parse is left out wherever the text shows that the first one is exact:
    a time given as text, NULL or up to ten digits, or not given at all.
    """
    value = F.try_variant_get(F.try_parse_json(text), f"{path}.{name}", "variant")
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    seconds = F.try_variant_get(value, "$", "decimal(38,6)")
    in_range = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), (seconds * 1_000_000).cast("bigint"))
    is_text = F.contains(text, F.lit(f'{name}":"')) | F.contains(text, F.lit(f'{name}": "'))
    is_short = F.rlike(text, F.lit(rf'{name}"\s*:\s*(null|-?[0-9]{{1,10}})\s*[,}}]')) & (F.regexp_count(text, F.lit(name)) == 1)
    is_absent = ~F.contains(text, F.lit(name)) & ~F.contains(text, F.lit("\\"))
    return F.when(is_text | is_short | is_absent, read).when(is_number, F.timestamp_micros(in_range)).otherwise(read)


def field_columns(parsed: Column, text: Column, schema: T.StructType, path: str = "$") -> list[Column]:
    """The fields of ``schema`` in ``parsed``, which was read from the object at ``path`` of ``text``."""
    return [
        (event_time(parsed[f.name], text, path, f.name) if isinstance(f.dataType, T.TimestampType) else parsed[f.name]).alias(f.name)
        for f in schema.fields
    ]


def encode_json(fields: list[str]) -> Column:
    """One JSON object per row with ``fields`` in order, NULL written as null.

    Timestamps are ISO-8601 text with milliseconds and an explicit offset.
    """
    return F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_WRITE_OPTIONS)


def decode_frame(
    df: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str] = (), with_flag: bool = False
) -> DataFrame:
    """``keep`` columns plus the typed fields of JSON ``text``, parsed exactly once per row.

    The parse sits in its own projection and the fields come out of a
    one-element ``inline`` generator. Filters on the fields therefore stay
    above the generator: Catalyst cannot push them below it, which would copy
    the parse into the filter and run it twice per row.
    """
    step = df.select(*[F.col(c) for c in keep], _with_end(text, schema).alias("_both"), text.alias("_text"))
    parsed = _before_end(F.col("_both"))
    flag = is_json_object(parsed)
    found = field_columns(parsed, F.col("_text"), schema)
    fields = [F.when(flag, field).alias(f.name) for field, f in zip(found, schema.fields, strict=True)]
    extra = [flag.alias("is_object")] if with_flag else []
    return step.select(*[F.col(c) for c in keep], F.inline(F.array(F.struct(*fields, *extra))))
