"""Standard geohash cells from native expressions.

Bits alternate starting with longitude; each bit halves [-180, 180] or
[-90, 90], 1 meaning the upper half with the midpoint included.  Halving n
times is the same as taking floor((v - lo) * 2^n / width), so each axis is
quantised once (exactly: see ``_quantise``), clamped so that the top edge
stays in the last cell, and the two bit strings are interleaved.

The work is staged over three projections (quantise, interleave, spell) so
that each stage reads the previous one's columns instead of inlining them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _exact_cell(v: Column, lo: int, width: int, cells: int) -> Column:
    # Narrow decimal types keep every product exact: Spark rounds a decimal
    # product to 6 places once its precision would pass 38 digits.
    exact = v.try_cast("decimal(20,17)")
    scaled = (exact - F.lit(lo).cast("decimal(3,0)")) * F.lit(cells).cast(f"decimal({len(str(cells))},0)")
    w = F.lit(width).cast("decimal(3,0)")
    return ((scaled - F.pmod(scaled, w)) / w).cast("long")


# How close (in cells) a double-precision position must be to a cell edge
# before the exact decimal computation decides the side.  Double rounding is
# below 1e-9 cells here, so this margin leaves a wide safety factor.
_EDGE_MARGIN = 1e-7


def _quantise(v: Column, lo: int, width: int, bits: int) -> Column:
    """The cell index of ``v`` along one axis.  Double arithmetic decides,
    except within a hair of a cell edge, where exact decimal arithmetic does;
    the decimal branch runs only for those rare values."""
    cells = 1 << bits
    position = (v - F.lit(float(lo))) * F.lit(cells / width)
    frac = position - F.floor(position)
    near_edge = (frac < F.lit(_EDGE_MARGIN)) | (frac > F.lit(1 - _EDGE_MARGIN))
    finite = v.between(-1e3, 1e3)
    cell = F.when(~finite, F.lit(None).cast("long")).when(near_edge, _exact_cell(v, lo, width, cells)).otherwise(
        F.floor(position).cast("long")
    )
    return F.least(F.greatest(cell, F.lit(0)), F.lit(cells - 1))


def with_geohash(
    df: DataFrame,
    longitude: str | Column,
    latitude: str | Column,
    out: str = "geohash",
    precision: int = 8,
) -> DataFrame:
    """Add column ``out`` holding the ``precision``-character geohash of each
    row's point; NULL when either axis is NULL or not a finite number."""
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    qx, qy, code = f"__{out}_x", f"__{out}_y", f"__{out}_code"
    staged = df.withColumns({qx: _quantise(lon, -180, 360, lon_bits), qy: _quantise(lat, -90, 180, lat_bits)})
    # Bit k of the code, counted from the most significant, is longitude when
    # k is even and latitude when k is odd.
    terms = []
    for k in range(total_bits):
        axis, axis_bits = (qx, lon_bits) if k % 2 == 0 else (qy, lat_bits)
        src_bit = axis_bits - 1 - k // 2
        dst_bit = total_bits - 1 - k
        terms.append(F.shiftleft(F.shiftright(F.col(axis), src_bit).bitwiseAND(F.lit(1)), dst_bit))
    interleaved = terms[0]
    for t in terms[1:]:
        interleaved = interleaved.bitwiseOR(t)
    staged = staged.withColumn(code, interleaved)
    chars = [
        F.substr(
            F.lit(GEOHASH_ALPHABET),
            F.shiftright(F.col(code), 5 * (precision - 1 - i)).bitwiseAND(F.lit(31)) + 1,
            F.lit(1),
        )
        for i in range(precision)
    ]
    spelled = F.when(F.col(qx).isNotNull() & F.col(qy).isNotNull(), F.concat(*chars))
    return staged.withColumn(out, spelled).drop(qx, qy, code)
