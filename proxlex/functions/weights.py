"""Weight functions of the token distance to the nearest target.

A weight maps a distance ``d`` (a long column, NULL when the document has no
target) to a double.  Every weight is 0 when ``d`` is NULL; the library adds
that guard, so a custom weight only has to handle real distances ``d >= 1``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WeightFn = Callable[[Column], Column]


def presence(d: Column) -> Column:
    """Weight 0: every occurrence in a document with the target counts 1."""
    return F.lit(1.0)


def inverse(d: Column) -> Column:
    """Weight 1: ``1 + 1/d``, favouring words close to the target."""
    return F.lit(1.0) + F.lit(1.0) / d.cast("double")


def square_root(d: Column) -> Column:
    """Weight 2: ``1 + sqrt(d)``, favouring words far from the target."""
    return F.lit(1.0) + F.sqrt(d.cast("double"))


def inverse_square(d: Column) -> Column:
    """``1 + 1/d^2``: a sharper closeness weight, an example of a custom weight."""
    dd = d.cast("double")
    return F.lit(1.0) + F.lit(1.0) / (dd * dd)


BUILT_IN = {0: presence, 1: inverse, 2: square_root}
NAMES = {"presence": 0, "inverse": 1, "sqrt": 2, "square_root": 2}


def resolve(weight: int | str | WeightFn) -> tuple[WeightFn, int | None]:
    """Turn a weight argument into ``(function, built-in number or None)``.

    Accepts 0, 1, 2, their names, or any ``Column -> Column`` callable.
    Raises ``ValueError`` for anything else.
    """
    if callable(weight):
        return weight, None
    if isinstance(weight, bool):
        raise ValueError(f"unknown weight {weight!r}")
    if isinstance(weight, str):
        key = weight.strip().lower()
        if key in NAMES:
            num = NAMES[key]
            return BUILT_IN[num], num
        if key.isascii() and key.isdigit():
            weight = int(key)
        else:
            raise ValueError(f"unknown weight {weight!r}")
    if isinstance(weight, int) and weight in BUILT_IN:
        return BUILT_IN[weight], weight
    raise ValueError(f"unknown weight {weight!r}; use 0, 1, 2, a name or a callable")


def guarded(fn: WeightFn, d: Column) -> Column:
    """``fn(d)`` as a double, or 0.0 where ``d`` is NULL (no target)."""
    return F.when(d.isNull(), F.lit(0.0)).otherwise(fn(d).cast("double"))
