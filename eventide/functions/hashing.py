"""String hashes used by the jobs, as JVM-side Column expressions.

* ``java_string_hash``: the JVM's ``String.hashCode`` (h = 31 * h + c over
  UTF-16 code units, wrapping at 32 bits), optionally times a factor,
  wrapped again.  It is the registered parameterised function of the
  sensor jobs.
* ``bloom_position``: h = h * 61 + c over the characters of a decimal id,
  modulo 2^29: the bit a one-hash 2^29-bit filter sets for a visitor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32
TWO_31 = 1 << 31
BLOOM_BITS = 1 << 29
BLOOM_SEED = 61


def wrap_int32(x: Column) -> Column:
    """Wrap a BIGINT to a signed 32-bit value, as JVM int arithmetic does."""
    r = F.pmod(x, F.lit(TWO_32))
    return F.when(r >= TWO_31, r - TWO_32).otherwise(r).cast("int")


def java_string_hash(s: Column, factor: int = 1) -> Column:
    """``String.hashCode`` of ``s`` times ``factor``, wrapped to 32 bits; null for null."""
    h = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), s)
    h = h.cast("bigint")
    if factor != 1:
        h = wrap_int32(h * F.lit(factor).cast("bigint")).cast("bigint")
    return F.when(s.isNotNull(), h.cast("int"))


def java_string_hash_sql(arg: str, factor: int = 1) -> str:
    """SQL text of ``java_string_hash`` over the SQL expression ``arg``."""
    h = f"CAST(reflect('java.util.Objects', 'hashCode', {arg}) AS BIGINT)"
    if factor != 1:
        h = f"pmod({h} * {int(factor)}, {TWO_32})"
        h = f"CASE WHEN {h} >= {TWO_31} THEN {h} - {TWO_32} ELSE {h} END"
    return f"CASE WHEN {arg} IS NULL THEN NULL ELSE CAST({h} AS INT) END"


def bloom_position(user_id: Column, bits: int = BLOOM_BITS, seed: int = BLOOM_SEED) -> Column:
    """Filter bit of a visitor: fold of its decimal text, h = h * seed + code, modulo ``bits``.

    The fold is reduced modulo ``bits`` at every step, which keeps it exact in
    BIGINT and equals the low bits of the wrapping 32- or 64-bit fold when
    ``bits`` is a power of two.
    """
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c), F.lit(bits)))
