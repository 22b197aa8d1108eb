"""Deterministic pseudorandom values, computed by hashing a seed and a row's key.

Unlike ``rand``, they are reproducible across runs, partitionings and task retries. ``salt`` keeps the
values for splits, folds and samples independent of each other.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from metersift.functions.sql import double, format_column_list

SEED = 42

# P(X <= n) of a Poisson variable with mean 1; the remaining tail probability is below 1e-10.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(13)))


def draw(keys: Sequence[str], salt: str, seed: int = SEED) -> str:
    """Return SQL that hashes ``keys`` to a uniformly distributed 64-bit integer."""
    return f"xxhash64('{salt}:{seed}', {format_column_list(keys)})"


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> str:
    """Return SQL that hashes ``keys`` to a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({draw(keys, salt, seed)}, 11) / {double(2**53)})"


def bootstrap_count(keys: Sequence[str], salt: str, seed: int = SEED) -> str:
    """Return SQL for a row's count in a bootstrap sample: Poisson with mean 1 (Oza and Russell, 2001)."""
    uniform_expr = uniform(keys, salt, seed)
    when_clauses = " ".join(
        f"WHEN {uniform_expr} < {double(bound)} THEN {n}"
        for n, bound in enumerate(_POISSON_CDF)
    )
    return f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END"
