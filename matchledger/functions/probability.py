"""Probabilities of match outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)


def poisson_outcomes(mean_x: Column, mean_y: Column) -> Column:
    """Return P(X > Y), P(X = Y) and P(X < Y) for independent Poisson variables X and Y.

    The result is a struct with fields ``more``, ``equal`` and ``fewer``. The sum over X is
    truncated once its remaining tail probability is below 1e-14.
    """
    rate_x = mean_x.cast("double")
    rate_y = mean_y.cast("double")
    n_terms = ceil(rate_x + 9 * sqrt(rate_x) + 8).cast("int")

    def build_state(
        pmf_x: Column, pmf_y: Column, p_y_below: Column, more: Column, equal: Column
    ) -> Column:
        fields = {
            "p": pmf_x,
            "q": pmf_y,
            "q_below": p_y_below,
            "more": more,
            "equal": equal,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_term(acc: Column, next_value: Column) -> Column:
        return build_state(
            acc.p * rate_x / next_value,
            acc.q * rate_y / next_value,
            acc.q_below + acc.q,
            acc.more + acc.p * acc.q_below,
            acc.equal + acc.p * acc.q,
        )

    def finish(acc: Column) -> Column:
        fewer = when(rate_y > 0, greatest(1 - acc.more - acc.equal, zero)).otherwise(
            zero
        )
        return struct(
            acc.more.alias("more"), acc.equal.alias("equal"), fewer.alias("fewer")
        )

    zero = lit(0.0)
    initial_state = build_state(exp(-rate_x), exp(-rate_y), zero, zero, zero)
    return aggregate(sequence(lit(1), n_terms), initial_state, add_term, finish)
