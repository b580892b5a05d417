"""Gibbs sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count, so arrangements are marginalized out: c
customers occupy t tables with probability proportional to S(c, t) * table_weight^t. S are the generalized Stirling
numbers (Teh, 2006), and `table_weight` is the weight of one additional table given the rest of the model.
"""

import numpy as np

# Stirling numbers are precomputed up to this customer count. Larger counts use a saddle-point approximation.
STIRLING_TABLE_SIZE = 256
BISECTION_STEPS = 40


class TableCountSampler:
    def __init__(self, discount: float, rng: np.random.Generator) -> None:
        self.discount, self.random = discount, rng
        self.ratios = _stirling_ratios(discount)

    def tables(self, customers: np.ndarray, table_weight: np.ndarray) -> np.ndarray:
        """Sample the table count for each dish."""
        tables = np.empty(len(customers), np.int64)
        is_small = customers <= STIRLING_TABLE_SIZE
        tables[is_small] = self._among_few(customers[is_small], table_weight[is_small])
        tables[~is_small] = self._among_many(
            customers[~is_small], table_weight[~is_small]
        )
        return tables

    def _among_few(self, customers: np.ndarray, table_weight: np.ndarray) -> np.ndarray:
        """Reservoir-sample the table count, accepting each of 2, 3, ... with its share of the cumulative weight."""
        tables = np.minimum(customers, 1)
        indices = np.arange(len(customers))
        accept_prob = np.ones(len(customers))
        for prev_count in range(1, customers.max(initial=0)):
            active = customers[indices] > prev_count
            indices = indices[active]
            odds = (
                accept_prob[active]
                * table_weight[indices]
                * self.ratios[customers[indices], prev_count]
            )
            accept_prob = odds / (1 + odds)
            tables[indices[self.random.random(len(indices)) < accept_prob]] = (
                prev_count + 1
            )
        return tables

    def _among_many(
        self, customers: np.ndarray, table_weight: np.ndarray
    ) -> np.ndarray:
        """Sample the table count as one plus a binomial matched to the saddle-point mean and variance."""
        discount = self.discount
        low = np.full(len(customers), -40.0)
        high = np.full(len(customers), 40.0)
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            odds = np.exp(middle)
            extra_table_customers = table_weight * odds * (1 + odds) ** -discount
            too_high = (1 - discount) * odds + extra_table_customers > customers - 1
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        mean = np.maximum(
            -table_weight * np.expm1(-discount * np.log1p(odds)) / discount, 1e-12
        )
        customer_variance = (1 - discount) * odds * (
            1 + odds
        ) + extra_table_customers * (1 + (1 - discount) * odds)
        variance_reduction = np.maximum(
            extra_table_customers**2 / customer_variance, 1e-300
        )
        trials = np.clip(
            np.ceil(mean**2 / variance_reduction), 1, customers - 1
        ).astype(np.int64)
        return 1 + self.random.binomial(trials, np.minimum(mean / trials, 1))


def _stirling_ratios(discount: float) -> np.ndarray:
    """Tabulate S(c, t + 1) / S(c, t) at [c, t], using S(c + 1, t) = S(c, t - 1) + (c - t * discount) * S(c, t)."""
    ratios = np.zeros((STIRLING_TABLE_SIZE + 1, STIRLING_TABLE_SIZE + 1))
    log_stirling = np.zeros(1)
    for customers in range(1, STIRLING_TABLE_SIZE):
        existing_table_term = log_stirling + np.log(
            customers - discount * np.arange(1, customers + 1)
        )
        log_stirling = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, log_stirling)
        )
        ratios[customers + 1, 1 : customers + 1] = np.exp(np.diff(log_stirling))
    return ratios
