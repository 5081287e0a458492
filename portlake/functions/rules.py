"""Conditionals that build the facts and the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


EMPTY_CONTAINER = "Vazio"


def is_containerized(state: Column | str) -> Column:
    """A container state that is present and not exactly ``Vazio``; never null."""
    state = _c(state)
    return state.isNotNull() & (state != F.lit(EMPTY_CONTAINER))


def net_weight(state: Column | str, item_weight: Column | str, gross: Column | str) -> Column:
    """The item's weight for containerised cargo (null without an item), else the gross weight."""
    return F.when(is_containerized(state), _c(item_weight)).otherwise(_c(gross))


def effective_commodity(state: Column | str, item_code: Column | str, cargo_code: Column | str) -> Column:
    """The item's commodity for containerised cargo (null without an item), else the cargo's."""
    return F.when(is_containerized(state), _c(item_code)).otherwise(_c(cargo_code))


def operation_period(start: Column | str) -> tuple[Column, Column]:
    """Year and month of the operation start; null with it."""
    start = _c(start)
    return F.year(start), F.month(start)


def locality_bucket(
    state_cols: Sequence[str] = ("uf", "sguf"),
    region_col: str = "regiao_geografica",
    state_code: str = "CE",
    state_label: str = "Ceará",
    region: str = "Nordeste",
    rest: str = "Brasil",
) -> Column:
    """First match wins: the state (by any of ``state_cols``), then the region, then the rest.

    Comparisons are exact: case, spaces and Unicode form matter, and null matches nothing.
    """
    is_state = F.lit(False)
    for name in state_cols:
        is_state = is_state | F.coalesce(F.col(name) == F.lit(state_code), F.lit(False))
    return (
        F.when(is_state, F.lit(state_label))
        .when(F.col(region_col) == F.lit(region), F.lit(region))
        .otherwise(F.lit(rest))
    )
