"""Column expressions shared by the operators: rounding, literal lookups and
seeded draws. All of them compile to built-in Spark expressions."""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round to `digits` decimals, halves to even on the binary product.

    Spark's `round` goes half up and `bround` works on the decimal value; this
    form (`rint(x * 10^d) / 10^d`) is the one that matches NumPy's rounding.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def lookup(col: Column | str, mapping: dict, default=None) -> Column:
    """Map a column through a literal dictionary, with a default for misses and nulls."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    hit = F.try_element_at(m, c)
    return hit if default is None else F.coalesce(hit, F.lit(default))


def seeded_uniform(seed: int, key: Column | str, field: str) -> Column:
    """A uniform draw in (0, 1) that depends only on (seed, key, field).

    The first 8 hex digits of md5('seed:key:field') give a 32-bit integer; adding
    0.5 and dividing by 2^32 keeps the draw strictly inside the unit interval.
    Being a pure function of the row key, it does not depend on partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), k.cast("string"), F.lit(field))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(4294967296.0)


def seeded_int(seed: int, key: Column | str, field: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], from `seeded_uniform`."""
    u = seeded_uniform(seed, key, field)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def seeded_choice(seed: int, key: Column | str, field: str, values: list) -> Column:
    """A uniform pick from a literal list."""
    idx = seeded_int(seed, key, field, 0, len(values) - 1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def seeded_normal(seed: int, key: Column | str, field: str) -> Column:
    """A standard normal draw by Box-Muller over two seeded uniforms."""
    u1 = seeded_uniform(seed, key, field + ":u1")
    u2 = seeded_uniform(seed, key, field + ":u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
