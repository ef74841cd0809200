"""Parsing and validation of manually entered text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a plain decimal, truncating toward zero; null if invalid or overflowing `data_type`."""
    trimmed = F.trim(text)
    integer_part = F.substring_index(trimmed, ".", 1)
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), integer_part.try_cast(data_type))


def any_exceeds_max_length(
    columns: Iterable[str], max_lengths: Mapping[str, int]
) -> Column:
    """Check whether any of `columns` exceeds its maximum length in code points. Never null."""
    conditions = (
        F.char_length(name) > max_lengths[name]
        for name in columns
        if name in max_lengths
    )
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))
