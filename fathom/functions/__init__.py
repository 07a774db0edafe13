"""Column expressions shared by the operators: repeatable hashing, argmax and rounding."""

from fathom.functions.arrays import argmax_index, channel_vector

__all__ = [
    "argmax_index",
    "channel_vector",
]
