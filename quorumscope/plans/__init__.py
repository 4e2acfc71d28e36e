"""Metrics implemented as DataFrame transformations, grouped by subject.

Each subject has a ``queries`` module that runs its metrics on a data directory, and a ``sql``
directory with equivalent plain SQL queries that the tests use as reference implementations.
"""
