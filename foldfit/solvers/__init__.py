"""Linear algebra solvers for the p x p summary matrices that Spark aggregates from p columns.

The cost of a solver depends on the number of columns, never on the number of rows.
"""
