"""Rank orders as sort expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropwise.schema import TYPED_TIE_BREAKERS


def desc_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def rank_order(descending: str, *ascending: str) -> list[Column]:
    """One column descending, the rest ascending, nulls last everywhere."""
    return [desc_last(descending), *(asc_last(c) for c in ascending)]


def typed_rank_order(*skip: str) -> list[Column]:
    """Value descending, then the typed tie-breakers minus any fixed by a group or filter."""
    return rank_order("value", *(c for c in TYPED_TIE_BREAKERS if c not in skip))
