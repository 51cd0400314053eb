"""Intermediate tables in the shared checkpoint folder."""

from barforge.operators.sequence import materialize as keep

__all__ = ["keep"]
