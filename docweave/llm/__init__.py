"""Preparation of training text: deduplication, filters, formatting, mixing and tokens.

Each module holds one operator over DataFrames; `jobs` applies them to a folder of tables.
"""
