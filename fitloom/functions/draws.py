"""Deterministic pseudo-random numbers derived from a seed and a row key.

Unlike `rand`, they do not depend on partitioning, so they are reproducible across task retries and clusters.
"""

import itertools
import math

DEFAULT_SEED = 42
_DRAW_RANGE = 2**52


def portable_draw(*keys: str, seed: int = DEFAULT_SEED) -> str:
    """Draw uniformly from [0, 1) using the first 13 hex digits of MD5('seed:key:...'), reproducible in any database."""
    keys_sql = ", ".join(f"string({key})" for key in keys)
    return f"(bigint(conv(substr(md5(concat_ws(':', '{seed}', {keys_sql})), 1, 13), 16, 10)) / {_DRAW_RANGE}D)"


def fast_draw(*keys: str, seed: int = DEFAULT_SEED) -> str:
    """Draw uniformly from [0, 1) using xxHash. Much cheaper than `portable_draw`, but specific to Spark."""
    return f"(shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}), 12) / {_DRAW_RANGE}D)"


def poisson_inverse_cdf(draw: str, mean: float) -> str:
    """Return SQL for the smallest count whose cumulative Poisson probability exceeds the uniform `draw`."""
    if not 0 < mean <= 100:
        raise ValueError("the mean must be above 0 and at most 100")
    when_clauses, pmf, cdf = [], math.exp(-mean), 0.0
    for count in itertools.count():
        if count > mean and pmf < 1 / _DRAW_RANGE:
            return f"CASE {' '.join(when_clauses)} ELSE {count} END"
        cdf += pmf
        when_clauses.append(f"WHEN {draw} < {cdf!r}D THEN {count}")
        pmf *= mean / (count + 1)
