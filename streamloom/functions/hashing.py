"""The Java ``String.hashCode`` as a native column expression.

``h = 31 * h + c`` over the UTF-16 code units ``c`` of the text, with 32-bit
signed wrap-around.  The text is encoded as UTF-16BE; each code unit is four
hex digits of that encoding.  Spark's own ``hash`` is Murmur3 and differs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def java_string_hash(s: Column | str) -> Column:
    """Java ``String.hashCode`` of ``s`` as an int (null stays null).

    The UTF-16 code units are cut out of the hex text once per row, and every
    intermediate is used once, so the expression stays linear in the length.
    """
    c = F.col(s) if isinstance(s, str) else s
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    unsigned = F.aggregate(units, F.lit(0).cast("long"),
                           lambda acc, u: (acc * 31 + F.conv(u, 16, 10).cast("long")) % _MOD)
    return (((unsigned + (1 << 31)) % _MOD) - (1 << 31)).cast("int")


def hash_partition(s: Column | str, n: int, null_partition: int = 0) -> Column:
    """Non-negative ``hashCode mod n`` of ``s``; null goes to ``null_partition``."""
    c = F.col(s) if isinstance(s, str) else s
    return F.coalesce(F.pmod(java_string_hash(c), F.lit(n)), F.lit(null_partition)).cast("int")
