"""Org hierarchy analytics derived from reporting lines rather than manually maintained report counts."""
