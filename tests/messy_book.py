"""Synthetic input tables with skewed keys, duplicates and far more invalid values than real data.

All malformed text is intentional.
"""

import csv
import hashlib
import math
import random
from datetime import date, timedelta

from loanbook.policy import CHARGED_OFF, DELINQUENT, REPAID, STANDARD_POLICY
from loanbook.schema import LOAN_COLUMNS
from tests.builders import to_csv_bytes, make_delivery, make_loan, make_request, update

SCENARIOS = [
    {"scenario_key": key, "scenario_name": name, "pd_multiplier": multiplier}
    for key, name, multiplier in [
        ("shock", 'Shock, "long"', 9.0),
        ("baseline", "Base", 1.0),
        ("same", "Base again", 1.0),
        ("calm", "Calm", 0.5),
    ]
]

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_STATUSES = [
    *REPAID * 4,
    *CHARGED_OFF,
    *DELINQUENT,
    *["Current"] * 4,
    "Default",
    "Sold",
]
_EDGE_CASE_NUMBERS = [
    "NaN",
    "inf",
    "1e999",
    "12d",
    "1,250",
    "0x1p3",
    "-0",
    "+30",
    ".5",
    "1.2E3",
    "-7",
]
_EDGE_CASE_MONTHS = [
    "Jan-70",
    "FEB-11",
    " mar-2014 ",
    "Sept-2014",
    "2013-07",
    "Dec-2031",
    "Foo-2012",
]
_EDGE_CASE_VALUES = {
    "id": ["row-3", " L7 ", "l7"],
    "term": ["48 months", "360 months", "term: 60m", "6036"],
    "grade": [" b ", "h", "A+", "EF"],
    "sub_grade": ["b2 "],
    "loan_status": [" Current ", "current", "Fully Paid\t"],
    "purpose": ['boat, "used"', "CAFÉ", "two\nlines", "a|b"],
    "addr_state": [" aa", "ÅÅ"],
    **dict.fromkeys(["issue_d", "earliest_cr_line", "last_pymnt_d"], _EDGE_CASE_MONTHS),
    "last_credit_pull_d": ["Jan-70", "Sept-2014"],
}


def _make_record(rng: random.Random, loan_id: str) -> dict:
    funded_amount = rng.randrange(1, 70) * 500
    issue_year = rng.randint(2010, 2017)
    record = make_loan(
        rng.choice(_STATUSES),
        funded_amount,
        id=loan_id,
        interest=round(rng.uniform(0, 0.3) * funded_amount, 4),
        recovered=rng.choice([0, 0, 120.5, 90_000]),
        collection_recovery_fee=rng.choice([0, 15.25, 500]),
        term=rng.choice([" 36 months", " 36 months", " 60 months"]),
        int_rate=rng.choice([7.5, "10%", 14.999, 15, "22.1 %"]),
        grade=rng.choice("ABBCCDEFG"),
        annual_inc=rng.choice([0, 39_999.99, 40_000, 75_000, 2e7]),
        dti=rng.choice([-1, 9.99, 10, 25, 30, 999]),
        addr_state=rng.choice(["AA", "AA", "BB", "CC", "DD"]),
        purpose=rng.choice(["car", "car", "house", "school"]),
        issue_d=f"{rng.choice(_MONTHS)}-{issue_year}",
        last_pymnt_d=f"{rng.choice(_MONTHS)}-{min(issue_year + rng.randint(0, 5), 2018)}",
    )
    for column in LOAN_COLUMNS:
        if rng.random() < 0.06:
            record[column] = rng.choice(
                [None, "", "  ", *_EDGE_CASE_VALUES.get(column, _EDGE_CASE_NUMBERS)]
            )
    return record


def _draw_skewed_key(rng: random.Random, num_keys: int) -> int:
    """Return the hot key 7 with probability 1/3, otherwise a uniformly random key."""
    return 7 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _loans(rng: random.Random) -> list[dict]:
    records = [
        _make_record(rng, f"L{_draw_skewed_key(rng, 2_000)}") for _ in range(3_000)
    ] + [{}, {"id": "end"}]
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 9_000), len(records) - 2)]
    return [
        {"source_pos": position, **record}
        for position, record in zip(positions, records)
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    as_of_dates = [date(2019, 2, 1) + timedelta(offset) for offset in range(0, 370, 3)]
    as_of_dates += [date(2019, month, 1) for month in (4, 4, 4, 5, 12)] + [
        date(2020, 1, 1)
    ]
    rows = [
        update(
            update_id,
            rng.choice(as_of_dates).isoformat(),
            _make_record(rng, f"L{_draw_skewed_key(rng, 300)}"),
            delay_days=rng.choice([-1, 0, 0, 0, 7, 8, 30, 31]),
        )
        for update_id in range(1_200)
    ]
    return _add_duplicates(rng, rows)


def _make_requests(rng: random.Random) -> list[dict]:
    rows = [
        make_request(
            request_id,
            _draw_skewed_key(rng, 40),
            rng.choice(
                [0.5, 1.0, 2.5, 10.0, 10.01, 0.0, -1.0, None, math.nan, math.inf]
            ),
            lgd=rng.choice([None, None, None, 0.0, 0.45, 1.0, 1.5, -0.1, math.nan]),
            grade=rng.choice([None, "", " ", "b", " C ", "H", "nope"]),
            addr_state=rng.choice([None, "  ", "aa", "BB", "ZZ"]),
            scenario_name=rng.choice([None, "plan", "x" * 500]),
            hour=rng.randrange(20),
        )
        for request_id in range(240)
    ]
    return _add_duplicates(rng, rows)


def _make_deliveries(rng: random.Random) -> list[dict]:
    def make_records(count: int) -> list[dict]:
        return [
            _make_record(rng, f"F{_draw_skewed_key(rng, 5_000)}") for _ in range(count)
        ]

    plain_csv = to_csv_bytes(make_records(20))
    reordered_columns = [
        "note",
        *[f" {column} " for column in reversed(LOAN_COLUMNS)],
        "id",
    ]
    contents = {
        "plain.csv": plain_csv,
        "a copy (é).csv": plain_csv,
        "big.csv": to_csv_bytes(make_records(1_500)),
        "windows.csv": b"\xef\xbb\xbf"
        + to_csv_bytes(make_records(9), reordered_columns, lineterminator="\r\n"),
        "quoted.csv": to_csv_bytes(make_records(9), quoting=csv.QUOTE_ALL),
        "ragged.csv": to_csv_bytes(make_records(3))
        + b'\n,,,\n \n" ",""\nshort,5\n'
        + b"x," * 30
        + b"x",
        "clean.csv": to_csv_bytes([make_loan(id="only-here")]),
        "header.csv": to_csv_bytes([]),
        "empty.csv": b"",
        "empty too.csv": b"",
        "semicolons.csv": to_csv_bytes([make_loan()], delimiter=";"),
        "shouting.csv": to_csv_bytes(
            make_records(2), [column.upper() for column in LOAN_COLUMNS]
        ),
        "lacking.csv": to_csv_bytes(make_records(2), LOAN_COLUMNS[:-2]),
    }
    return [
        make_delivery(path, content, rng.randint(1, 2))
        for path, content in contents.items()
    ]


def _make_manifest(files: list[dict]) -> list[dict]:
    checksums = {
        file["file_path"]: hashlib.sha256(file["file_bytes"]).hexdigest()
        for file in files[1:]
    }
    checksums["big.csv"] = f" {checksums['big.csv'].upper()} "
    checksums.update(
        {
            "quoted.csv": "00ff",
            "header.csv": " ",
            "ragged.csv": None,
            "absent.csv": None,
        }
    )
    return [
        {"file_path": path, "pinned_sha256": checksum}
        for path, checksum in checksums.items()
    ]


def _make_policies() -> list[dict]:
    standard = vars(STANDARD_POLICY)
    overrides = {
        "standard": {},
        "overlap": {
            "default_statuses": [*CHARGED_OFF, "Current", "Current", None, "Fully Paid"]
        },
        "no_lists": dict.fromkeys(
            ["default_statuses", "non_default_statuses", "open_statuses"]
        ),
        "no_history": {"snapshot_date": date(1960, 1, 1)},
        "no_write_offs": {"charged_off_statuses": [], "fallback_lgd": 1.0},
        "unsmoothed": {
            "pd_smoothing_observations": 0,
            "snapshot_date": date(2013, 2, 1),
        },
        "undated": {"snapshot_date": None},
        "not_numbers": {"fallback_lgd": math.nan, "lgd_smoothing_exposure": math.inf},
        "negative": {"pd_smoothing_observations": -1},
    }
    return [
        {"policy_key": key, **standard, **override}
        for key, override in overrides.items()
    ]


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files = _make_deliveries(rng)
    return {
        "raw_loans": _loans(rng),
        "loan_updates": _make_updates(rng),
        "scenario_requests": _make_requests(rng),
        "source_files": files,
        "source_manifest": _make_manifest(files),
        "stress_scenarios": SCENARIOS,
        "risk_policies": _make_policies(),
    }
