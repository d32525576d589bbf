"""Recency decay curves: turn an age in days into a weight, as Spark column expressions.

Parameters are checked once on the driver; each curve then becomes a single ``CASE``
expression with literal slopes and intercepts that runs inside whole-stage code generation.
A NULL or NaN age gives a NULL weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log-odds at the two ends of the logistic curve: weight 0.99999 at age 0, 0.00001 at the far end.
LOGISTIC_START_Z = -11.5
LOGISTIC_END_Z = 11.5
LOGISTIC_END_AGE = 9999.0


def _missing(age: Column) -> Column:
    return age.isNull() | F.isnan(age.cast("double"))


def _guard(age: Column, weight: Column) -> Column:
    return F.when(~_missing(age), weight)


def fixed_rate(age: Column, rate: float = 0.001) -> Column:
    """``exp(-rate * age)``; not clamped, so a negative age weighs more than 1."""
    return _guard(age, F.exp(F.lit(-rate) * age))


@dataclass(frozen=True)
class Anchored:
    """Exponential decay through ``(anchor_age, anchor_weight)``, capped at 1, optionally floored."""

    anchor_age: int
    anchor_weight: float
    floor: float | None = None

    def __post_init__(self):
        if not (isinstance(self.anchor_age, int) and 0 < self.anchor_age <= 65535):
            raise ValueError("anchor_age must be a whole number of days in 1..65535")
        if not self.anchor_weight > 0:
            raise ValueError("anchor_weight must be positive")

    @property
    def factor(self) -> float:
        return math.log(self.anchor_weight) / self.anchor_age

    def column(self, age: Column) -> Column:
        weight = F.exp(F.lit(self.factor) * age)
        if self.floor is not None:
            weight = F.greatest(weight, F.lit(float(self.floor)))
        return _guard(age, F.least(F.lit(1.0), weight))


@dataclass(frozen=True)
class Logistic:
    """Logistic decay whose log-odds ``z`` are linear between knots; weight = 1 / (1 + exp(z)).

    Knots are ``(0, -11.5)``, each anchor ``(age, ln(1/weight - 1))`` (or its explicit ``z``)
    and ``(9999, 11.5)``. Ages beyond ``max_age`` are evaluated at ``max_age``; ages below 0
    extend the first segment.
    """

    anchors: tuple[tuple[float, float], ...]
    z_values: tuple[float | None, ...] | None = None
    max_age: float = LOGISTIC_END_AGE

    def __post_init__(self):
        ages = [a for a, _ in self.anchors]
        if any(not 0 < a < LOGISTIC_END_AGE for a in ages) or ages != sorted(set(ages)):
            raise ValueError("anchor ages must increase strictly inside 0..9999")
        if any(not 0 < w < 1 for _, w in self.anchors):
            raise ValueError("anchor weights must lie strictly between 0 and 1")
        if self.z_values is not None and len(self.z_values) != len(self.anchors):
            raise ValueError("give one z value (or None) per anchor")
        if not 0 <= self.max_age <= LOGISTIC_END_AGE:
            raise ValueError("max_age must lie in 0..9999")

    def knots(self) -> list[tuple[float, float]]:
        zs = self.z_values or (None,) * len(self.anchors)
        inner = [(float(a), z if z else math.log(1 / w - 1)) for (a, w), z in zip(self.anchors, zs)]
        return [(0.0, LOGISTIC_START_Z), *inner, (LOGISTIC_END_AGE, LOGISTIC_END_Z)]

    def column(self, age: Column) -> Column:
        capped = F.least(age.cast("double"), F.lit(float(self.max_age)))
        knots = self.knots()
        z = None
        for (a_lo, z_lo), (a_hi, z_hi) in zip(knots, knots[1:]):
            slope = (z_hi - z_lo) / (a_hi - a_lo)
            segment = F.lit(z_lo) + (capped - F.lit(a_lo)) * F.lit(slope)
            if a_hi == knots[-1][0]:
                z = segment if z is None else z.otherwise(segment)
            else:
                cond = capped <= F.lit(a_hi)
                z = F.when(cond, segment) if z is None else z.when(cond, segment)
        return _guard(age, F.lit(1.0) / (F.lit(1.0) + F.exp(z)))


@dataclass(frozen=True)
class Piecewise:
    """Piecewise-linear weight through ``(age, weight)`` anchors.

    ``(0, 1)`` is added unless the first anchor given is at age 0; anchors are then sorted.
    Segments include both ends and the first matching one wins; the weight is flat after the
    last anchor and 0 before the first.
    """

    anchors: tuple[tuple[float, float], ...]

    def __post_init__(self):
        if not self.anchors:
            raise ValueError("give at least one anchor")
        ages = [a for a, _ in self.points()]
        if len(set(ages)) != len(ages):
            raise ValueError("anchor ages must be distinct")

    def points(self) -> list[tuple[float, float]]:
        pts = [(float(a), float(w)) for a, w in self.anchors]
        if pts[0][0] != 0:
            pts = [(0.0, 1.0), *pts]
        return sorted(pts)

    def column(self, age: Column) -> Column:
        t = age.cast("double")
        pts = self.points()
        weight = None
        for (a_lo, w_lo), (a_hi, w_hi) in zip(pts, pts[1:]):
            slope = (w_hi - w_lo) / (a_hi - a_lo)
            intercept = w_lo - slope * a_lo
            cond = (t >= F.lit(a_lo)) & (t <= F.lit(a_hi))
            value = F.lit(slope) * t + F.lit(intercept)
            weight = F.when(cond, value) if weight is None else weight.when(cond, value)
        last_age, last_weight = pts[-1]
        cond = t >= F.lit(last_age)
        weight = F.when(cond, F.lit(last_weight)) if weight is None else weight.when(cond, F.lit(last_weight))
        return _guard(age, weight.otherwise(F.lit(0.0)))


# Named policies a ranking job can select.
CURRENT_RATE = 0.001
PLD_CURVE = Piecewise(((1, 0.95), (2, 0.9), (7, 0.3), (8, 0.01)))
POLICIES = ("current", "pld")


def policy_weight(policy: str, age: Column) -> Column:
    """Weight under a named policy: ``pld`` is the short piecewise curve; any other name,
    ``current`` included, is fixed-rate decay on the age truncated to whole days."""
    if policy == "pld":
        return PLD_CURVE.column(age)
    return fixed_rate(age.cast("double").cast("long"), CURRENT_RATE)
