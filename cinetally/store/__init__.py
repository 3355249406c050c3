"""Versioned Parquet tables with atomic commits.

Data is written once to a new folder and becomes visible when a small commit file references that
folder. Data files are immutable, so a DataFrame keeps reading the same snapshot until its version is
explicitly released, and a failed job leaves the table unchanged.
"""
