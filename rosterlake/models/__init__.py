"""Warehouse models, from staged sources to reporting marts.

Each module contains plain DataFrame transformations; ``catalog.Models`` wires them together.
"""
