"""The association score of a word from its weight sum and occurrence count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def association_score(weight_sum: Column | str, occurrences: Column | str) -> Column:
    """``S * ln(S)^3 / A`` when ``S > 0``, else ``0.0``.

    ``S`` is the sum of the weights of a word's occurrences and ``A`` their
    number.  ``S = 1`` gives 0; the ``S > 0`` guard avoids ``ln(0)``.
    Adding 0.0 turns a -0.0 result into 0.0.
    """
    s = F.col(weight_sum) if isinstance(weight_sum, str) else weight_sum
    a = F.col(occurrences) if isinstance(occurrences, str) else occurrences
    s = s.cast("double")
    raw = s * F.pow(F.log(s), F.lit(3.0)) / a.cast("double")
    return F.when(s > 0, raw + F.lit(0.0)).otherwise(F.lit(0.0))
