"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)

_FLOATING = (T.FloatType, T.DoubleType)


def q(name: str) -> str:
    """Quote a column name for use inside ``F.col`` or SQL text."""
    return "`" + name.replace("`", "``") + "`"


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def column_kinds(df: DataFrame) -> list[tuple[str, str]]:
    """(name, kind) per column: kind is 'numeric', 'string' or 'other'."""
    out = []
    for f in df.schema.fields:
        if is_numeric(f.dataType):
            out.append((f.name, "numeric"))
        elif is_string(f.dataType):
            out.append((f.name, "string"))
        else:
            out.append((f.name, "other"))
    return out


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = F.col(q(name))
    if isinstance(dtype, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def hash_bucket(key: Column | str, salt: str, modulus: int) -> Column:
    """Reproducible bucket of a key: the first eight hex digits of
    ``md5(salt + ':' + key)`` read as an unsigned integer, modulo ``modulus``.

    The bucket depends only on the key text, never on partitioning or row
    order, so splits and folds are stable across runs and cluster sizes.
    """
    k = F.col(q(key)) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, F.lit(modulus)).cast("int")


def rounded_share_hundredths(part: Column, whole: Column, decimals: int = 2) -> Column:
    """``part / whole`` rounded half up to ``decimals`` places, as an integer
    count of units (hundredths for two places), decided exactly on integers.

    ``floor((2 * 10^d * part + whole) / (2 * whole))`` avoids the binary
    floating-point error that makes 0.285 round down. Null when ``whole`` is 0.
    """
    scale = 10**decimals
    num = part.cast("long") * F.lit(2 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    return F.when(whole > 0, F.floor(num / den).cast("long"))


def rounded_share(part: Column, whole: Column, decimals: int = 2) -> Column:
    """The rounded share as a double (see :func:`rounded_share_hundredths`)."""
    units = rounded_share_hundredths(part, whole, decimals)
    return units.cast("double") / F.lit(float(10**decimals))


def cell_struct(name: str, dtype: T.DataType, position: int) -> Column:
    """One cell of a wide row: its 1-based position, the value as a double
    for numeric columns and the text for string columns."""
    c = F.col(q(name))
    num = c.cast("double") if is_numeric(dtype) else F.lit(None).cast("double")
    text = c if is_string(dtype) else F.lit(None).cast("string")
    return F.struct(
        F.lit(position).cast("int").alias("position"),
        num.alias("num_value"),
        text.alias("text_value"),
    )
