"""Column expressions shared by the operators: units, dates and formats."""
from ledgerlens.functions.dates import hour_of, utc_date, utc_midnight
from ledgerlens.functions.formats import is_address, is_hash

__all__ = [
    "hour_of",
    "utc_date",
    "utc_midnight",
    "is_address",
    "is_hash",
]
