"""Distributed statistics used to fit the operators.

Each function processes all columns in one call. The data collected to the driver is bounded by the
number of columns, the number of partitions or a documented constant, regardless of the row count.
"""
