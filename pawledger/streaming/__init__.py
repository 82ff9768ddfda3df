"""Restartable streaming queries that incrementally update warehouse tables.

Rows can arrive weeks late and corrections retract earlier amounts, so no watermark could safely finalize
a window. State is therefore kept in the tables themselves, where each micro-batch rewrites only the
affected partitions, instead of in a state store that would grow without bound.
"""
