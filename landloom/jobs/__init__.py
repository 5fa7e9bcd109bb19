"""Entry points that take inputs by path, run operators and write their results.

Each job writes to named subfolders of its ``output`` path and leaves other contents unchanged.
"""
