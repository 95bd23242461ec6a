"""Deterministic random sampling that depends on ``seed``, not on partitioning or row order.

``seed`` is a comma-separated list of SQL expressions identifying the sample, such as ``42, 'user', record_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The rejection probability is at most 2% per attempt, so the final attempt is almost never reached.
_ZIPF_ATTEMPTS = 8


def uniform_index(num_choices: int, seed: str) -> Column:
    """Sample an integer uniformly from [0, num_choices)."""
    return expr(f"int(pmod(xxhash64({seed}), {num_choices}))")


def zipf_rank(ranks: int, exponent: float, seed: str) -> Column:
    """Sample a rank from 1 to ``ranks`` with probability proportional to ``rank ** -exponent``.

    Uses rejection-inversion sampling (Hoermann and Derflinger, 1996) to avoid joining a table of weights.
    """
    if ranks < 1 or exponent < 0:
        raise ValueError("ranks must be positive and the exponent must not be negative")
    power = f"({1.0 - exponent}D)"

    def integral(x: str) -> str:
        return f"ln({x})" if exponent == 1 else f"(expm1(ln({x}) * {power}) / {power})"

    def inverse_integral(y: str) -> str:
        return f"exp({y})" if exponent == 1 else f"exp(log1p({y} * {power}) / {power})"

    low = f"({integral('1.5D')} - 1)"
    high = integral(f"{ranks}.5D")

    def sample_rank(attempt: int) -> str:
        uniform = f"shiftrightunsigned(xxhash64({seed}, {attempt}), 11) / {1 << 53}D"
        point = f"({low} + {uniform} * ({high} - {low}))"
        rank = f"least(greatest(floor({inverse_integral(point)} + 0.5D), 1), {ranks})"
        is_accepted = (
            f"{point} >= {integral(f'{rank} + 0.5D')} - pow({rank}, -{exponent}D)"
        )
        return rank if attempt == _ZIPF_ATTEMPTS else f"if({is_accepted}, {rank}, NULL)"

    return expr(
        f"coalesce({', '.join(sample_rank(attempt + 1) for attempt in range(_ZIPF_ATTEMPTS))})"
    )
