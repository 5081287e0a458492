"""Many columns of a row as one value: text packed for a shuffle, and digests that tell whole rows apart.

Spark's rows take eight bytes or more for every column, and text is padded to a multiple of eight. A row with many short
labels takes about half the memory, shuffle and spill when its labels travel as one text. Labels whose few values are known
(see :func:`with_common_values`) travel as a few bits each.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PACKED, _CODES, _UNKNOWN = "__packed", "__codes", "__unknown"
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
# What the escape character, the separator and null are written as.
_ESCAPE_CODE, _SEPARATOR_CODE, _NULL_CODE = (_ESCAPE + c for c in "012")
#: Where a column's metadata names its common values.
COMMON_VALUES = "common_values"
#: Columns with more values than this have no codes, unless a caller allows more.
MOST_VALUES = 63


def _joined(names: Sequence[str]) -> Column:
    """The text of several columns as one."""
    # One function for all columns keeps the generated code small enough for the JVM to compile.
    escaped = F.transform(F.array(*names), lambda v: F.replace(F.replace(v, F.lit(_ESCAPE), F.lit(_ESCAPE_CODE)), F.lit(_SEPARATOR), F.lit(_SEPARATOR_CODE)))
    return F.array_join(escaped, _SEPARATOR, _NULL_CODE)


def _parts(text: Column) -> Column:
    """The values that `_joined` made one."""
    def decoded(v: Column) -> Column:
        return F.when(v != _NULL_CODE, F.replace(F.replace(v, F.lit(_SEPARATOR_CODE), F.lit(_SEPARATOR)), F.lit(_ESCAPE_CODE), F.lit(_ESCAPE)))

    return F.transform(F.split(text, _SEPARATOR, -1), decoded)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row of numbers and text: the same for rows that are equal in every column, nulls equal to nulls.

    Grouping on it moves 32 bytes for each row in place of the row.
    """
    # With their lengths, values cannot run into each other.
    values = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in (F.col(n).cast("string") for n in df.columns)]
    return F.unhex(F.sha2(F.concat(*values), 256))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def with_common_values(df: DataFrame, names: Collection[str], most: int = MOST_VALUES) -> DataFrame:
    """``df`` with the values of its text columns ``names`` noted in their metadata, where they are at most ``most``.

    This reads the columns once. The note only makes rows smaller where they are packed: values it lacks stay as they are.
    Every value is looked up in the list of its column, so thousands of them cost more time than their bytes are worth.
    """
    names = [n for n in text_columns(df) if n in names]
    # A sketch of bounded size for each column, also for one with many values.
    found = df.agg(*[F.expr(f"approx_top_k(`{n}`, {most + 2}, {max(1000, 4 * most)})").alias(n) for n in names]).first()
    values = {n: sorted(v.item for v in found[n] or [] if v.item is not None) for n in names}
    few = {n: v for n, v in values.items() if 0 < len(v) <= most}
    return df.select(*[F.col(n).alias(n, metadata={COMMON_VALUES: few[n]}) if n in few else F.col(n) for n in df.columns])


def without_common_values(df: DataFrame) -> DataFrame:
    """``df`` without these notes, for readers that compare schemas."""
    noted = [f.name for f in df.schema.fields if COMMON_VALUES in f.metadata]
    return reduce(lambda rows, n: rows.withMetadata(n, {}), noted, df)


def _common_values(df: DataFrame, names: Sequence[str]) -> list[dict[str, list[str]]]:
    """The columns' noted values, in groups whose codes have room in one number."""
    noted = {n: df.schema[n].metadata.get(COMMON_VALUES) for n in names}
    groups, room = [], 0
    for n, values in sorted((item for item in noted.items() if item[1]), key=lambda item: len(item[1])):
        width = len(values).bit_length()
        if width > room:
            groups.append({})
            room = 63
        groups[-1][n] = values
        room -= width
    return groups


def _codes(values: Mapping[str, Sequence[str]]) -> Column:
    """One number for the columns' places among their values (null after the last); null if a value is not among them."""
    maps, nulls, shift = [], [], 0
    for known in values.values():
        # A map is searched from its start, so many values are dealt over small maps by their checksum.
        small = [{} for _ in range(1 + len(known) // 8)]
        for i, value in enumerate(known):
            small[crc32(value.encode()) % len(small)][value] = i << shift
        maps.append(small)
        nulls.append(len(known) << shift)
        shift += len(known).bit_length()
    # A constant: Spark reads the text once, not for each row.
    constant = F.from_json(F.lit(json.dumps(maps)), "array<array<map<string, bigint>>>")

    def code(v: Column, i: Column) -> Column:
        small = F.get(constant, i)
        found = F.element_at(F.get(small, F.pmod(F.crc32(v), F.size(small)).cast("int")), v)
        return F.coalesce(found, F.when(v.isNull(), F.get(F.lit(nulls).cast("array<bigint>"), i)))

    # As in `_joined`, one function for all columns keeps the generated code small.
    return F.aggregate(F.transform(F.array(*values), code), F.lit(0).cast("long"), lambda all, one: all + one)


def with_packed_text(df: DataFrame, names: Collection[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(df)``, for a step that keeps the text columns ``names`` but does not look at them.

    They come back exactly as they were; columns that the step adds follow those of ``df``. A reader of one packed column
    reads them all, so leave out those that are often wanted alone.
    """
    packed = [n for n in text_columns(df) if n in names]
    if len(packed) < 2:
        return step(df)
    rest = [n for n in df.columns if n not in packed]
    known = {_CODES + (str(i) if i else ""): group for i, group in enumerate(_common_values(df, packed))}
    coded = [n for group in known.values() for n in group]
    written = [n for n in packed if n not in coded]
    moved = [_joined(written).alias(_PACKED)] if written else []
    # A row with a value that has no code carries the text of all these columns.
    unknown = reduce(Column.__or__, (F.col(number).isNull() for number in known), F.lit(False))
    moved += [*known, F.when(unknown, F.array(*coded)).alias(_UNKNOWN)] if known else []
    done = step(df.select("*", *[_codes(group).alias(number) for number, group in known.items()]).select(*rest, *moved))
    parts = _parts(F.col(_PACKED))
    back = {n: F.get(parts, F.lit(i)).alias(n) for i, n in enumerate(written)}
    for number, group in known.items():
        shift = 0
        for n, common in group.items():
            width = len(common).bit_length()
            place = F.shiftright(number, shift).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
            value = F.when(F.col(_UNKNOWN).isNotNull(), F.get(_UNKNOWN, F.lit(coded.index(n)))).otherwise(F.get(F.lit(list(common)), place))
            back[n] = value.alias(n, metadata={COMMON_VALUES: list(common)})
            shift += width
    added = [n for n in done.columns if n not in rest and n not in (_PACKED, _UNKNOWN, *known)]
    return done.select(*[back.get(n, F.col(n)) for n in (*df.columns, *added)])
