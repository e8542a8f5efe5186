"""Random samples for manual review."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def repeatable_sample(df: DataFrame, place: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Take each row independently with probability ``fraction``.

    The draw is a hash of the seed and of the columns in ``place``, which must tell the rows apart. So
    the same seed gives the same rows however the input is split, every stratum gets about its share,
    and nothing is shuffled.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(_STEPS))
    return df.where(draw < int(fraction * _STEPS))
