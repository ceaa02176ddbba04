"""Reporting bands for interest rate, debt to income, income and loan size."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Banding(NamedTuple):
    """Ascending band boundaries for a fact column, with one more label than boundaries."""

    measure: str
    cuts: tuple[float, ...]
    labels: tuple[str, ...]

    def label(self) -> Column:
        """Return each loan's band label. Lower bounds are inclusive, and null maps to null."""
        value = F.col(self.measure)
        band = F.when(value >= self.cuts[-1], self.labels[-1])
        for upper_bound, label in zip(self.cuts, self.labels):
            band = band.when(value < upper_bound, label)
        return band


# Published boundaries and labels for each band column.
BANDS = {
    "interest_rate_band": Banding(
        "interest_rate", (10, 15, 20), ("<10%", "10-14.99%", "15-19.99%", "20%+")
    ),
    "dti_band": Banding("dti", (10, 20, 30), ("<10", "10-19.99", "20-29.99", "30+")),
    "income_band": Banding(
        "annual_income",
        (40_000, 75_000, 125_000),
        ("<$40k", "$40k-$74,999", "$75k-$124,999", "$125k+"),
    ),
    "loan_amount_band": Banding(
        "funded_amount",
        (5_000, 15_000, 25_000),
        ("<$5k", "$5k-$14,999", "$15k-$24,999", "$25k+"),
    ),
}
