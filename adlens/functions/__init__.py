"""Column expressions shared by the operators.  All are native Spark
expressions, so they stay inside whole-stage code generation."""

from adlens.functions.text import (
    is_blank,
    lenient_double,
    lenient_int,
    nonblank,
    split_keep_empties,
    split_drop_trailing,
    utf16_length,
)
from adlens.functions.geohash import with_geohash

__all__ = [
    "is_blank", "nonblank", "lenient_int", "lenient_double", "split_keep_empties",
    "split_drop_trailing", "utf16_length", "with_geohash",
]
