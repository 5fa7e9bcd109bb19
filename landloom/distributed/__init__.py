"""Utilities for handling data skew and keeping jobs fault-tolerant."""
