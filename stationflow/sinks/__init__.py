"""Writers for verified readings, raw archives and published messages."""

__all__ = [
]
