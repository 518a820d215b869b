"""Column expressions for calculating advertiser payments from costs."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from adtally.rules import ParsingRules


def gross_up_cost(cost: Column, margin: Column, rules: ParsingRules) -> Column:
    """Calculate the payment as `cost / (1 - margin)`, where `margin` is the platform's share.

    `rules` determines the fallback for a null margin. A cost of zero or less is not charged.
    A margin of 1 returns infinity, so the error is visible in every downstream sum without
    failing the job.
    """
    margin = coalesce(margin, cost if rules.cost_as_missing_margin else lit(0.0))
    return (
        when(cost <= 0, 0.0)
        .when(margin == 1, math.inf)
        .otherwise(try_divide(cost, 1 - margin))
    )
