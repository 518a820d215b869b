"""Reports implemented as DataFrame transformations.

`records` are rows in the format described in `adtally.operators.records`. `documents` are report
store rows with null sums replaced by 0.
"""
