"""Starloom: turns wide, loosely typed sales records into a continuously updated star schema."""

__version__ = "0.2.0"
