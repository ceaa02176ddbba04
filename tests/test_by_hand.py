"""Check queries against hand-calculated results, including ties, nulls and boundary values."""

import math
from datetime import date

import pytest
from pytest import approx

from loanbook.plans.catalog import run_query
from loanbook.policy import Scenario
from loanbook.settings import Settings
from tests.builders import (
    to_csv_bytes,
    make_delivery,
    make_loan,
    make_request,
    update,
    write_tables,
)
from tests.compare import index_by_key

LATE = "Late (16-30 days)"
SCENARIOS = (Scenario("baseline", "Base", 1.0), Scenario("crash", "Crash", 5.0))
# One of four loans defaults, losing 600 of 1,000 and recovering half of that loss. With no other
# history, every grade gets a PD of 0.25 and an LGD of 0.5.
HISTORY = [
    make_loan(),
    make_loan(),
    make_loan(),
    make_loan("Charged Off", recovered=300),
]


def owing(balance, status="Current", **fields):
    return make_loan(status, out_prncp=balance, **{"issue_d": "Jan-2019", **fields})


def make_cohort(loan_count, default_count, **fields):
    return [make_loan("Charged Off", **fields)] * default_count + [
        make_loan(**fields)
    ] * (loan_count - default_count)


@pytest.fixture
def figures(spark, tmp_path):
    """Return a query runner that maps each row's first ``num_key_columns`` values to the rest."""

    def run(query_name, num_key_columns, **tables):
        settings = Settings(scenarios=SCENARIOS, lists_scenarios=True)
        result_df = run_query(
            query_name, spark, write_tables(tmp_path, **tables), settings
        )
        return {
            key: row[num_key_columns:]
            for key, row in index_by_key(
                result_df, *result_df.columns[:num_key_columns]
            ).items()
        }

    return run


def approx_by_key(expected):
    return {key: approx(values) for key, values in expected.items()}


def make_book_with_updates():
    """Build a book where loans 1-7 open at 800 with a different transition each; loan 8 is new."""
    opening_loans = [
        owing(800, "Default" if n == 5 else "Current", id=n) for n in range(1, 8)
    ]
    closing_loans = [
        make_loan("Charged Off"),
        make_loan(),
        owing(0),
        owing(400, "Default", grade="C"),
        owing(400),
        owing(400, grade="C"),
        owing(400, LATE),
        owing(80),
    ]
    updates = [
        update(n, "2019-06-01", {**row, "id": str(n)})
        for n, row in enumerate(closing_loans, 1)
    ]
    return {
        "raw_loans": [*HISTORY, make_loan("Sold", grade="C"), *opening_loans],
        "loan_updates": updates,
    }


def test_expected_loss_bridge(figures):
    bridge = figures("expected_loss_bridge", 2, **make_book_with_updates())
    assert {
        movement: row for (key, movement), row in bridge.items() if key == "baseline"
    } == approx_by_key(
        {
            "entered": (1, 0, 80, 0, 10),
            "charged_off": (1, 800, 0, 100, 0),
            "repaid": (1, 800, 0, 100, 0),
            "other_exit": (1, 800, 0, 100, 0),
            "defaulted": (1, 800, 400, 100, 200),
            "cured": (1, 800, 400, 400, 50),
            "regraded": (1, 800, 400, 100, 50),
            "stayed": (1, 800, 400, 100, 50),
        }
    )
    assert bridge["crash", "stayed"] == approx((1, 800, 400, 400, 200))


def test_grade_migration(figures):
    assert figures("grade_migration", 3, **make_book_with_updates()) == approx_by_key(
        {
            ("B", "charged_off", None): (1, 800, 1 / 7, 1 / 7),
            ("B", "repaid", None): (1, 800, 1 / 7, 1 / 7),
            ("B", "other_exit", None): (1, 800, 1 / 7, 1 / 7),
            ("B", "open", "B"): (2, 1600, 2 / 7, 2 / 7),
            ("B", "open", "C"): (2, 1600, 2 / 7, 2 / 7),
        }
    )


def test_book_version_diff(figures):
    updates = [
        update(1, "2019-05-01", owing(" 5000.0", id=" 1", grade="b", dti="n/a")),
        update(3, "2019-04-01", owing(300, LATE, id=2)),
        update(2, "2019-04-01", owing(999, id=2)),
        update(4, "2019-03-31", owing(1, id=3)),
        update(5, "2019-05-01", owing(200, id=2, purpose=None)),
        update(6, "2019-04-02", owing(70, id=4)),
        update(7, "2019-05-01", owing(70, id=" ")),
    ]
    loans = [owing(5000, id=1, dti=None), owing(500, id=2), owing(500, id=3)]
    assert figures("book_version_diff", 1, raw_loans=loans, loan_updates=updates) == {
        "2": (
            "changed",
            ["loan_status", "out_prncp", "purpose"],
            LATE,
            "Current",
            300,
            200,
        ),
        "4": ("added", [], None, "Current", None, 70),
    }


def test_open_book_by_month(figures):
    loans = [owing(999, id=1), owing(300, id=1), owing(100, "Default", id=2), owing(5)]
    updates = [
        update(1, "2019-05-01", owing(100, LATE, id=1), delay_days=200),
        update(2, "2019-05-02", make_loan(id=1)),
        update(3, "2019-07-01", owing(0, id=2)),
        update(4, "2020-01-01", owing(40, id=3, grade=None)),
        update(5, "2020-01-02", owing(40, id=4)),
    ]
    assert figures("open_book_by_month", 2, raw_loans=loans, loan_updates=updates) == {
        (date(2019, 4, 1), "B"): (2, 400, 0, 100, 0),
        (date(2019, 5, 1), "B"): (2, 200, 100, 100, 0.5),
        (date(2019, 6, 1), "B"): (1, 100, 0, 100, 0),
        (date(2020, 1, 1), None): (1, 40, 0, 0, 0),
    }


def test_exposure_concentration(figures):
    balances_by_state = {"AA": [10, 10, 30, 50], "BB": [1] * 9 + [5, 6], None: [7, 0]}
    loans = [
        owing(balance, addr_state=state)
        for state in balances_by_state
        for balance in balances_by_state[state]
    ]
    assert figures("exposure_concentration", 1, raw_loans=loans) == approx_by_key(
        {
            "AA": (4, 100, 10, 50, 0.5, 0.36, 140 / 400),
            "BB": (11, 20, 1, 6, 11 / 20, 70 / 400, 82 / 220),
            None: (1, 7, 7, 7, 1, 1, 0),
        }
    )


def test_vintage_trend(figures):
    counts_by_year = {
        2008: (100, 10),
        2009: (99, 99),
        2010: (100, 20),
        2011: (200, 60),
        2012: (100, 5),
    }
    loans = [
        row
        for year, counts in counts_by_year.items()
        for row in make_cohort(*counts, issue_d=f"Jan-{year}")
    ]
    assert figures("vintage_trend", 1, raw_loans=loans) == approx_by_key(
        {
            2008: (100, 0.1, None, None, 0, False),
            2010: (100, 0.2, 2008, 10, 10, True),
            2011: (200, 0.3, 2010, 10, 20, False),
            2012: (100, 0.05, 2011, -25, -5, False),
        }
    )


def test_population_drift(figures):
    baseline_loans = [make_loan(issue_d="Dec-2013", grade=grade) for grade in "AB"]
    later_loans = [
        make_loan(None, issue_d="Jan-2014", grade=grade)
        for grade in ("A", "A", "A", None)
    ]
    drift = figures(
        "population_drift",
        2,
        raw_loans=[*baseline_loans, *later_loans, make_loan(issue_d=None)],
    )
    psi = 0.25 * math.log(1.5) + 0.4999 * math.log(5000) + 0.2499 * math.log(2500)
    assert drift.pop((2014, "grade")) == approx((4, 3, psi))
    assert list(drift.values()) == [(4, 1, 0)] * 8


def test_mix_adjusted_default_rates(figures):
    loans = [
        *make_cohort(3, 1, purpose="car", grade="A"),
        *make_cohort(1, 1, purpose="boat", grade="A"),
        *make_cohort(2, 0, purpose="boat", grade=None),
        *make_cohort(1, 1, purpose=None, grade=None),
        *make_cohort(3, 0, purpose="house", grade="A", issue_d="Jan-2010"),
    ]
    rates = figures("mix_adjusted_default_rates", 2, raw_loans=loans)
    assert {
        value: row
        for (segment_type, value), row in rates.items()
        if segment_type == "purpose"
    } == approx_by_key(
        {
            "car": (3, 1, 1.5, 2 / 3, 0.2),
            "boat": (3, 1, 7 / 6, 6 / 7, 0.3 * 6 / 7),
            "house": (3, 0, 0, None, None),
        }
    )
    assert rates["term", "36"] == approx((10, 3, 3, 1, 0.3))


def test_remaining_life_pd(figures):
    loans = [
        make_loan("Charged Off", last_pymnt_d=None),
        make_loan(last_pymnt_d="May-2012"),
        owing(100),
        make_loan("Default", last_pymnt_d="Jan-2018"),
        make_loan(last_pymnt_d="Mar-2015"),
        make_loan(grade=None),
    ]
    life_table = figures("remaining_life_pd", 3, raw_loans=loans)
    assert len(life_table) == 37
    assert {
        age: life_table["B", 36, age] for age in (0, 1, 2, 3, 4, 36)
    } == approx_by_key(
        {
            0: (5, 1, 0, 0.2, 0, 0.5),
            1: (4, 0, 0, 0, 0, 0.375),
            2: (4, 0, 1, 0, 0.25, 0.375),
            3: (3, 0, 0, 0, 0, 0.5),
            4: (2, 0, 0, 0, 0, 0.5),
            36: (2, 1, 1, 0.5, 0.5, 0.5),
        }
    )


def test_remaining_life_expected_loss(figures):
    # At 24 months, one of the five loans at risk defaults. The loan from 2016 is past that age.
    loans = [owing(100), owing(200, issue_d="Oct-2016"), owing(400, term=None)]
    assert figures(
        "remaining_life_expected_loss", 2, raw_loans=HISTORY + loans
    ) == approx_by_key(
        {
            ("baseline", "B"): (3, 700, 87.5, 10 + 0 + 50, 60 / 87.5),
            ("crash", "B"): (3, 700, 350, 50 + 0 + 200, 250 / 350),
        }
    )


def test_saved_scenario_losses(figures):
    loans = [
        *HISTORY,
        owing(800),
        owing(100, "Default", addr_state="BB"),
        owing(9, grade=None),
    ]
    requests = [
        make_request(1, 1, 9.0, hour=1),
        make_request(2, 1, 2.0, hour=1),
        make_request(3, 1, -1.0),
        make_request(4, 2, 8.0, addr_state=" aa", lgd=0.1),
        make_request(5, 3, 2.0, grade="Z"),
    ]
    assert figures(
        "saved_scenario_losses", 1, raw_loans=loans, scenario_requests=requests
    ) == approx_by_key(
        {1: (2, 900, 250, 150, 5 / 3), 2: (1, 800, 80, 100, 0.8), 3: (0, 0, 0, 0, None)}
    )


def test_policy_default_sensitivity(figures):
    columns = (
        "policy_key",
        "snapshot_date",
        "default_statuses",
        "non_default_statuses",
    )
    policies = [
        ("standard", date(2015, 3, 1), ["Charged Off"], ["Fully Paid"]),
        (
            "strict",
            date(2015, 4, 1),
            [LATE, LATE, None, "Charged Off"],
            ["Fully Paid", LATE],
        ),
        ("early", date(2015, 2, 28), None, ["Fully Paid"]),
    ]
    loans = [
        *HISTORY,
        make_loan(issue_d="Apr-2012"),
        make_loan(LATE),
        make_loan(LATE, term=None),
    ]
    policy_rows = [dict(zip(columns, policy)) for policy in policies]
    assert figures(
        "policy_default_sensitivity", 1, raw_loans=loans, risk_policies=policy_rows
    ) == approx_by_key(
        {
            "standard": (5, 1, 4, 1, 0.2, 0.25, 5, 0),
            "strict": (7, 3, 6, 2, 3 / 7, 1 / 3, -200 / 21, 100 / 12),
            "early": (4, 0, 0, 0, 0, None, None, None),
        }
    )


def test_open_book_runoff(figures):
    # At 1% a month, two level instalments of 102.01 repay 201.
    loans = [
        owing(201, issue_d="Jun-2016", int_rate=12),
        owing(50, issue_d="Jan-2012", int_rate=101, grade=None),
    ]
    assert figures("open_book_runoff", 2, raw_loans=loans) == approx_by_key(
        {
            ("B", date(2019, 5, 1)): (1, 201, 100, 2.01),
            ("B", date(2019, 6, 1)): (1, 101, 101, 1.01),
            (None, date(2019, 5, 1)): (1, 50, 50, 0),
        }
    )


def test_segment_confidence(figures):
    loans = (
        make_cohort(100, 10, grade="A")
        + make_cohort(100, 50, grade="B")
        + make_cohort(10, 3, grade="C")
    )
    intervals = figures("segment_confidence", 2, raw_loans=loans)
    # Expected values are 95% Wilson score intervals from published statistical tables.
    assert [intervals["grade", grade][:5] for grade in "ABC"] == [
        approx((100, 10, 0.1, 0.0552, 0.1744), abs=5e-5),
        approx((100, 50, 0.5, 0.4038, 0.5962), abs=5e-5),
        approx((10, 3, 0.3, 0.1078, 0.6032), abs=5e-5),
    ]
    assert [intervals["grade", grade][5] for grade in "ABC"] == [
        "safer",
        "riskier",
        "undecided",
    ]


def test_concentration_matrix(figures):
    counts_by_grade = {"A": (8, 0), "B": (6, 3), "C": (4, 1), "D": (2, 1)}
    loans = [
        row
        for grade, counts in counts_by_grade.items()
        for row in make_cohort(*counts, grade=grade)
    ]
    matrix = figures("concentration_matrix", 2, raw_loans=loans)
    assert [matrix["grade", grade] for grade in counts_by_grade] == [
        approx((8, 0.4, 0, "large_sound", -2)),
        approx((6, 0.3, 0.5, "large_risky", 1.5)),
        approx((4, 0.2, 0.25, "small_sound", 0)),
        approx((2, 0.1, 0.5, "small_risky", 0.5)),
    ]


def test_source_record_exceptions(figures):
    files = [
        make_delivery(
            "b.csv",
            to_csv_bytes(
                [
                    make_loan(id=" 1", total_pymnt=5),
                    make_loan(),
                    make_loan(total_pymnt=5),
                ]
            ),
        ),
        make_delivery(
            "a.csv",
            to_csv_bytes(
                [make_loan(id="01"), make_loan(id=1), make_loan(total_pymnt=None)]
            ),
            day=2,
        ),
        make_delivery("0.csv", b"id\n1\n"),
    ]
    assert figures("source_record_exceptions", 2, source_files=files) == {
        ("b.csv", 1): ("1", ["cash_break", "repeated_id"], "a.csv", 2),
        ("b.csv", 3): (None, ["cash_break"], None, None),
    }


def test_dashboard_headlines(figures):
    loans = [
        *make_cohort(1000, 100, recovered=300, issue_d="Jan-2011"),
        *make_cohort(1000, 400, recovered=300, grade="C", purpose="boat"),
        *make_cohort(500, 0, issue_d="Jan-2018"),
        owing(600, grade="H"),
        owing(200, LATE, grade="H"),
    ]
    portfolio_metrics = (2_000_000, 0.2, 0.25, 800, 200)
    assert figures("dashboard_headlines", 1, raw_loans=loans) == approx_by_key(
        {
            2000: (
                *portfolio_metrics,
                100,
                "crash",
                400,
                "grade",
                "C",
                0.4,
                2012,
                30,
                True,
            )
        }
    )
