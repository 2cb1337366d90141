"""Order-independent content digests of table rows.

Each field is written as text (null as ``N``, otherwise its UTF-8 byte length,
``:`` and the text), a row's fields are concatenated in schema order and hashed
with SHA-1.  Hex digits 1-15 and 16-30 of the row hash are read as two integers
("lanes") and summed over a partition.  The partition digest is the SHA-1 of
``count:sum(lane1):sum(lane2)``.  Sums, not XOR, so a repeated row changes the
digest; the sums are partial aggregates, so Spark combines them map-side and the
result does not depend on row order, file layout or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANE = "decimal(38,0)"


def field_text(c: Column, dtype: T.DataType) -> Column:
    """Lossless text of one value for hashing; nested values hold their encoded parts, maps sorted."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.BooleanType)):
        return c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(F.to_utc_timestamp(c.cast("timestamp"), "UTC")).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("string")
    if isinstance(dtype, T.ArrayType):
        return F.array_join(F.transform(c, lambda x: encoded_field(x, dtype.elementType)), "")
    if isinstance(dtype, T.StructType):
        return F.concat(F.lit(""), *[encoded_field(c[f.name], f.dataType) for f in dtype.fields])
    if isinstance(dtype, T.MapType):
        pairs = F.transform(F.map_entries(c), lambda e: F.concat(
            encoded_field(e["key"], dtype.keyType), encoded_field(e["value"], dtype.valueType)))
        return F.array_join(F.array_sort(pairs), "")
    return c.cast("string")


def encoded_field(c: Column, dtype: T.DataType) -> Column:
    text = field_text(c, dtype)
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    )


def row_text(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """All fields of a row, encoded and concatenated in schema order."""
    names = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    return F.concat(*[encoded_field(F.col(n), types[n]) for n in names])


def with_row_hash(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``_size`` (byte length of the encoded row), ``_lane1`` and ``_lane2``."""
    text = row_text(df.schema, columns)
    return (
        df.withColumn("_text", text)
        .withColumn("_h", F.sha1(F.col("_text").cast("binary")))
        .withColumn("_size", F.octet_length("_text").cast("long"))
        .withColumn("_lane1", F.conv(F.substring("_h", 1, 15), 16, 10).cast(LANE))
        .withColumn("_lane2", F.conv(F.substring("_h", 16, 15), 16, 10).cast(LANE))
        .drop("_text", "_h")
    )


def digest_aggregates() -> list[Column]:
    """Partial aggregates of a digest: rows, size and the two lane sums."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("_size").cast("long").alias("size"),
        F.sum("_lane1").cast(LANE).alias("lane1"),
        F.sum("_lane2").cast(LANE).alias("lane2"),
    ]


def digest_of(rows: Column, lane1: Column, lane2: Column) -> Column:
    """The hex digest from a row count and the two lane sums."""
    return F.sha1(
        F.concat(
            rows.cast("string"), F.lit(":"),
            F.coalesce(lane1, F.lit(0).cast(LANE)).cast("string"), F.lit(":"),
            F.coalesce(lane2, F.lit(0).cast(LANE)).cast("string"),
        ).cast("binary")
    )
