"""The clinic's age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels and the inclusive bounds of the middle band.
PEDIATRIC = "Pediátrico"
MIDDLE_AGED = "Mediana edad"
GERIATRIC = "Geriátrico"
MIDDLE_AGE_FROM, MIDDLE_AGE_TO = 18, 60


def age_band(age: Column, unknown: str = GERIATRIC) -> Column:
    """Map an age to its band label, or to `unknown` if the age is null."""
    return (
        F.when(age.isNull(), unknown)
        .when(age < MIDDLE_AGE_FROM, PEDIATRIC)
        .when(age <= MIDDLE_AGE_TO, MIDDLE_AGED)
        .otherwise(GERIATRIC)
    )
