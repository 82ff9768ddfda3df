"""DataFrame-to-DataFrame transformations.

Operators do not read or write tables. Reports over a date range expect DataFrames that are
already filtered to that range, as returned by ``Tables.read``.
"""
