"""Reading the delivered inputs and moving the export to and from a database."""

from flightline.sources.files import (
    InputMissingError,
    load_airlines,
    load_airports,
    load_flights,
    read_raw,
    table_path,
)

__all__ = [
    "InputMissingError", "load_airlines", "load_airports", "load_flights", "read_raw", "table_path",
]
