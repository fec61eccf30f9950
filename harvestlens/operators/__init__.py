"""Reusable DataFrame transformations. None of them reads an input table directly."""
