"""Column expressions: the reading rules for raw text and the derived flight fields."""

from flightline.functions.derived import (
    day_part,
    elapsed_hours,
    great_circle_miles,
    is_long_haul,
    percentage,
)
from flightline.functions.reading import read_as, read_date, read_double, read_int, read_string

__all__ = [
    "day_part", "elapsed_hours", "great_circle_miles", "is_long_haul", "percentage",
    "read_as", "read_date", "read_double", "read_int", "read_string",
]
