"""Operators that turn a text corpus into training data: filters, deduplication, mixing, packing.

Each operator reads only its documented columns, so extra columns cannot collide with internal ones.
Null text is treated as an empty string, and empty input produces an empty result.
"""
