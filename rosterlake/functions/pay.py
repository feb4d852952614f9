"""Column expressions for compa-ratio and pay band position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column

# Inclusive bounds for a compa-ratio to be within band.
BAND_FLOOR = 0.90
BAND_CEILING = 1.10

# A compa-ratio outside this range indicates a data error, such as an hourly rate entered as a salary.
VALID_COMPA_RATIO_RANGE = (0.5, 2.0)


def compa_ratio(salary: Expression, midpoint: Expression) -> Column:
    """Divide salary by the band midpoint, rounding half away from zero to two decimal places.

    Uses decimal division because a midpoint with cents has no exact floating-point representation, so a
    quotient such as 1.005 could round incorrectly. Midpoints that don't fit the decimal type divide as doubles.
    """
    salary = as_column(salary)
    midpoint = as_column(midpoint)
    decimal_midpoint = midpoint.try_cast("decimal(16, 4)")
    exact_ratio = F.round(F.try_divide(salary, decimal_midpoint), 2).cast("double")
    return F.when(decimal_midpoint == midpoint, exact_ratio).otherwise(
        F.round(F.try_divide(salary, midpoint), 2)
    )


def band_position_label(ratio: Expression) -> Column:
    """Label a compa-ratio as below, within or above band; null stays null."""
    ratio = as_column(ratio)
    return (
        F.when(ratio < BAND_FLOOR, "Below Band")
        .when(ratio > BAND_CEILING, "Above Band")
        .when(ratio.isNotNull(), "Within Band")
    )
