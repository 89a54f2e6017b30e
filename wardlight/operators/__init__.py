"""Domain-agnostic ``DataFrame -> DataFrame`` transformations.

To avoid data skew, no operator sends all rows for a key to a single task. Ordered computations are
partitioned into time slices, and state is carried across slice boundaries in a summary row.
"""
