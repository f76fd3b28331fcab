"""Stateless DataFrame-in, DataFrame-out operators that are independent of storage paths."""
