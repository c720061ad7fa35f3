"""Threshold-based classification of scores into named tiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """A named tier with lower bound ``floor``, which is exclusive if ``inclusive`` is false."""

    label: str
    floor: float = -math.inf
    inclusive: bool = True

    def admits(self, score: Column) -> Column:
        return score >= self.floor if self.inclusive else score > self.floor


def assign_tier(score: Column, tiers: Sequence[Tier]) -> Column:
    """Return the label of the first tier matching the unrounded score, or null if none matches."""
    return F.coalesce(*(F.when(tier.admits(score), tier.label) for tier in tiers))
