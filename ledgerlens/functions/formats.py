"""Shape checks for hex identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-byte hash: 0x and 64 hex digits, either case.
HASH_PATTERN = r"^0x[0-9a-fA-F]{64}\z"
# A 20-byte address: 0x and 40 hex digits, either case.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"


def is_hash(c: Column | str) -> Column:
    """True when the text is a 32-byte hex hash (no trimming)."""
    return (F.col(c) if isinstance(c, str) else c).rlike(HASH_PATTERN)


def is_address(c: Column | str) -> Column:
    """True when the text is a 20-byte hex address (no trimming)."""
    return (F.col(c) if isinstance(c, str) else c).rlike(ADDRESS_PATTERN)
