"""Geohash cells computed as column expressions (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    """Index of the value's cell when ``[low, low + span]`` is bisected ``bits``
    times, a value on a midpoint going to the upper half.  Computed in exact
    decimal arithmetic; the top edge belongs to the last cell.

    Midpoints have fewer than 22 decimals, so rounding down to 22 leaves a value on its side
    of each of them, however many decimals its text has."""
    text = value.cast("string")
    below = F.when(text.rlike(r"^\s*-.*\.[0-9]{22}0*[1-9]"), F.lit("1e-22").cast("decimal(28,22)")) \
        .otherwise(F.lit(0).cast("decimal(28,22)"))
    exact = F.regexp_replace(text, r"(\.[0-9]{22})[0-9]+", "$1").cast("decimal(28,22)") - below
    a = ((exact.cast("decimal(28,22)") - F.lit(str(low)).cast("decimal(28,22)"))
         * F.lit(1 << bits).cast("decimal(7,0)"))
    d = F.lit(str(int(span))).cast("decimal(3,0)")
    # (a - a mod d) / d is the exact integer quotient; no rounding of a fraction.
    idx = ((a - F.pmod(a, d)) / d).cast("bigint")
    return F.least(F.greatest(idx, F.lit(0)), F.lit((1 << bits) - 1))


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geohash",
                 precision: int = 8) -> DataFrame:
    """Add the standard geohash of ``(lon, lat)``: longitude bit first, then
    alternating with latitude bits, every 5 bits one character.

    The two cell indexes are computed once as helper columns, so the bit
    interleaving reads plain integers inside the same codegen stage."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    code = F.lit(0).cast("bigint")
    for k in range(total):
        src, width = ("_gh_x", lon_bits) if k % 2 == 0 else ("_gh_y", lat_bits)
        bit = F.shiftright(F.col(src), width - 1 - k // 2).bitwiseAND(1)
        code = code + F.shiftleft(bit, total - 1 - k)
    chars = [F.substr(F.lit(GEOHASH_ALPHABET),
                      (F.shiftright(F.col("_gh_code"), total - 5 * (j + 1)).bitwiseAND(31) + 1)
                      .cast("int"), F.lit(1))
             for j in range(precision)]
    return (df.withColumn("_gh_x", _cell_index(F.col(lon), -180.0, 360.0, lon_bits))
              .withColumn("_gh_y", _cell_index(F.col(lat), -90.0, 180.0, lat_bits))
              .withColumn("_gh_code", code)
              .withColumn(out, F.when(F.col("_gh_x").isNotNull() & F.col("_gh_y").isNotNull(),
                                      F.concat(*chars)))
              .drop("_gh_x", "_gh_y", "_gh_code"))
