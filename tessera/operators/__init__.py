"""Reusable DataFrame operators (each a ``DataFrame -> DataFrame`` function)."""
