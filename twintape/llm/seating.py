"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

If a dish has new-table weight w, all seating arrangements of its c customers at t tables have total weight
S(c, t) * w**t, where S is the generalised Stirling number for the discount (Teh, "A Bayesian Interpretation of
Interpolated Kneser-Ney", 2006). Predictions depend only on t, so each dish is resampled in a single draw.
"""

import numpy as np

_TABULATED_CUSTOMERS = 256


def draw_tables(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its customer count.

    Sampling is exact up to 256 customers. Larger counts use a saddle-point approximation. Its mean is accurate to
    about 2%, but its spread can be off by 40% where a dish is close to concentrating at one large table.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    log_stirling = log_stirling_numbers(_TABULATED_CUSTOMERS, discount)
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= _TABULATED_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint16), kind="stable")
    ]
    unique_counts, group_starts = np.unique(
        customer_counts[exact_indices], return_index=True
    )
    for count, indices in zip(
        unique_counts, np.split(exact_indices, group_starts)[1:], strict=True
    ):
        log_weights = log_stirling[count, 1 : count + 1, None] + np.outer(
            np.arange(count), np.log(weights[indices])
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[indices] += (
            cumulative < rng.random(len(indices)) * cumulative[-1]
        ).sum(axis=0)
    approx_indices = np.flatnonzero(customer_counts > _TABULATED_CUSTOMERS)
    table_counts[approx_indices] += _draw_extra_tables(
        customer_counts[approx_indices] - 1, weights[approx_indices], discount, rng
    )
    return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for c and t up to `max_customers`.

    In the recurrence, each new customer either opens a table or joins an existing one.
    """
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = log_stirling[1, 1] = 0
    for num_customers in range(1, max_customers):
        table_counts = np.arange(1, num_customers + 1)
        log_stirling[num_customers + 1, table_counts + 1] = log_stirling[
            num_customers, table_counts
        ]
        existing_table_term = log_stirling[num_customers, table_counts] + np.log(
            num_customers - discount * table_counts
        )
        log_stirling[num_customers + 1, table_counts] = np.logaddexp(
            log_stirling[num_customers + 1, table_counts], existing_table_term
        )
    return log_stirling


def _draw_extra_tables(
    extra_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a binomial matched to the saddle-point mean and variance.

    With every customer weighted by x, the table count is Poisson with mean w * (1 - (1 - x)**d) / d, and the expected
    customer count is w * x * (1 - x)**(d - 1). Bisection finds the log(1 - x) at which this equals `extra_customers`.
    """
    low = np.full(len(extra_customers), -600.0)
    high = np.zeros(len(extra_customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            -weights * np.expm1(mid) * np.exp((discount - 1) * mid) > extra_customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = -weights * np.expm1(discount * low) / discount
    mean_minus_variance = extra_customers / (1 + (1 - discount) * np.expm1(-low))
    trials = np.ceil(np.clip(mean**2 / mean_minus_variance, 1, extra_customers))
    return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
