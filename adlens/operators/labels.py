"""Labels derived from coded log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating-system labels by client code, as the OS report writes them: two
# end in a space, and Windows Phone (3) falls under other.
OS_LABELS = {1: "android ", 2: "ios "}
OS_OTHER = "其他"

# Device classes by device-type code: phone, tablet, other.
DEVICE_LABELS = {1: "手机", 2: "平板"}
DEVICE_OTHER = "其他"


def code_label(c: Column, labels: dict, other: str) -> Column:
    """Map a code column through ``labels``; anything else (NULL too) is ``other``."""
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(other))


def os_label(labels: dict | None = None) -> Column:
    """The OS report's label of a row's ``client``."""
    return code_label(F.col("client"), OS_LABELS if labels is None else labels, OS_OTHER)


def device_label() -> Column:
    """The device report's class of a row's ``devicetype``."""
    return code_label(F.col("devicetype"), DEVICE_LABELS, DEVICE_OTHER)
