"""Model features, restricted to data available at origination to prevent leakage."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import clamp, with_split_codegen, alias_columns
from loanbook.functions.dates import calendar_months
from loanbook.functions.parsing import parse_code, parse_month
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import matured_loans
from loanbook.policy import LAST_TRAINING_YEAR

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# Source columns that the models use if present.
OPTIONAL_COLUMNS = ("home_ownership",)
NUMERIC_FEATURES = (
    "rate",
    "debt_to_income",
    "log_income",
    "loan_to_income",
    "term_years",
    "history_years",
)
CATEGORICAL_FEATURES = ("grade", "purpose", "housing")

# Fitted parameters are rounded to this many decimals to remove floating-point noise from Spark's
# summation order, so the same training data produces the same model.
DECIMALS = 6
# Minimum share and count of training loans for a category to get a one-hot indicator, which caps
# indicators at 500 per column. Rarer and unseen categories are encoded as all zeros.
_MIN_LEVEL_SHARE = 0.002
_MIN_LEVEL_LOANS = 20


def with_features(loans: DataFrame) -> DataFrame:
    """Add the feature columns. Sentinel values, such as a DTI of -1 or 999, become null."""
    rate = F.col("interest_rate")
    dti = F.col("dti")
    income = F.col("annual_income")
    history_years = calendar_months("first_credit", "issue_date") / 12
    loan_to_income = safe_rate("funded_amount", income)
    has_housing = "home_ownership" in loans.columns
    features = {
        "rate": F.when(rate.between(0, 100), rate),
        "debt_to_income": F.when(dti.between(0, 100), dti),
        "log_income": F.when(income > 0, F.log(clamp(income, 5_000, 1_000_000))),
        "loan_to_income": F.when(loan_to_income >= 0, clamp(loan_to_income, 0, 2)),
        "term_years": F.col("term_months") / 12,
        "history_years": F.when(history_years >= 0, clamp(history_years, 0, 40)),
        "housing": (
            parse_code("home_ownership") if has_housing else F.lit(None).cast("string")
        ),
    }
    first_credit = with_split_codegen(
        {"first_credit": parse_month("earliest_credit_line")}
    )
    return loans.withColumns(first_credit).withColumns(with_split_codegen(features))


def period() -> Column:
    """Assign each loan to train, validation or test by issue year, never at random."""
    year = F.col("issue_year")
    is_validation = year == LAST_TRAINING_YEAR + 1
    return (
        F.when(year <= LAST_TRAINING_YEAR, TRAIN)
        .when(is_validation, VALIDATION)
        .otherwise(TEST)
    )


def labelled_examples(loans: DataFrame) -> DataFrame:
    """Return matured loans with their period, label and features."""
    return with_features(matured_loans(loans)).select(
        "source_pos",
        "issue_year",
        *alias_columns(period=period(), is_default="is_default_strict"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


def filter_by_period(examples: DataFrame, period_name: str) -> DataFrame:
    return examples.filter(F.col("period") == period_name)


@dataclass(frozen=True)
class Outcomes:
    """Loan and default counts for a set of examples."""

    loans: int
    defaults: int

    @classmethod
    def count(cls, examples: DataFrame) -> "Outcomes":
        return cls(*examples.agg(F.count("*"), F.count_if("is_default")).first())

    @property
    def are_mixed(self) -> bool:
        """Whether both classes are present, as required to fit a model."""
        return 0 < self.defaults < self.loans

    @property
    def cautious_rate(self) -> float:
        """The default rate with additive smoothing, so it is strictly between 0 and 1."""
        return (self.defaults + 0.5) / (self.loans + 1)


@dataclass(frozen=True)
class FeatureEncoder:
    """Mean imputation and one-hot encoding, fitted on the training loans."""

    means: dict[str, float]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, train: DataFrame) -> "FeatureEncoder":
        num_loans, *means = train.agg(
            F.count("*"), *map(F.avg, NUMERIC_FEATURES)
        ).first()
        frequent_levels = (
            train.unpivot([], list(CATEGORICAL_FEATURES), "feature", "level")
            .groupBy("feature", "level")
            .count()
            .filter(
                F.col("count") >= max(_MIN_LEVEL_LOANS, _MIN_LEVEL_SHARE * num_loans)
            )
            .dropna()
            .collect()
        )
        return cls(
            means={
                name: round(mean or 0.0, DECIMALS)
                for name, mean in zip(NUMERIC_FEATURES, means)
            },
            levels={
                name: sorted(
                    row.level for row in frequent_levels if row.feature == name
                )
                for name in CATEGORICAL_FEATURES
            },
        )

    def columns(self) -> dict[str, Column]:
        """Return the encoded feature columns by name. Their values are never null."""
        imputed = {
            name: F.coalesce(name, F.lit(mean)) for name, mean in self.means.items()
        }
        indicators = {
            f"{name}={level}": F.col(name).eqNullSafe(level).cast("double")
            for name, levels in self.levels.items()
            for level in levels
        }
        return {**imputed, **indicators}

    def array(self) -> Column:
        return F.array(*self.columns().values())

    def vector(self) -> Column:
        return array_to_vector(self.array())
