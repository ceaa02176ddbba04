"""Test streaming jobs with restarts, batch retries, and late or duplicate rows."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanbook.errors import InvalidSettings, InvalidSource, LoanBookError
from loanbook.policy import Policy
from loanbook.schema import LOAN_COLUMNS
from loanbook.sources.tables import read_table
from loanbook.storage.files import write_text_file
from loanbook.streaming.book import CurrentLoans, StatusHistory
from loanbook.streaming.book_marts import OpenBookMonitor, SegmentLosses
from loanbook.streaming.extract import LoanIngest, VintageMonitor
from loanbook.streaming.feed import (
    ArrearsEpisodes,
    ChargeOffWindows,
    FeedControls,
    UpdateScoring,
)
from loanbook.streaming.file_intake import FileIntake
from loanbook.streaming.replays import require_later_batch_time
from loanbook.streaming.requests import SavedScenarios, ScenarioPricing
from loanbook.streaming.sources import watch_folder
from loanbook.warehouse.intake import quarantine_updates
from tests.builders import (
    make_arrow_table,
    to_csv_bytes,
    make_delivery,
    make_dataframe,
    write_stream_file,
    make_loan,
    make_request,
    update,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql_query
from tests.messy_book import SCENARIOS, make_messy_tables

STATEMENTS = {
    CurrentLoans: "merge_loan_updates",
    StatusHistory: "loan_status_history",
    SegmentLosses: "refresh_segment_losses",
    OpenBookMonitor: "stream_open_book",
    VintageMonitor: "stream_vintage_performance",
    FeedControls: "stream_feed_controls",
    UpdateScoring: "stream_expected_loss",
    ChargeOffWindows: "stream_charge_off_windows",
    ArrearsEpisodes: "stream_arrears_episodes",
    SavedScenarios: "saved_scenarios_upsert",
    ScenarioPricing: "stream_scenario_pricing",
    FileIntake: "stream_file_intake",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a job's input directory and runs the job."""

    def run(job, rows):
        return job.run(
            watch_folder(
                spark,
                write_stream_file(tmp_path / "inbox", job.source, rows),
                job.source,
            )
        )

    return run


def inject_failure_after(job, method_name):
    """Patch a job so that the named method raises after it completes."""
    original_method = getattr(job, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError("stopped on purpose")

    setattr(job, method_name, call_then_fail)
    return job


@pytest.mark.parametrize("kind", STATEMENTS)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, messy_dir, tmp_path, deliver, kind
):
    def create_job():
        return kind.from_tables(spark, messy_dir, str(tmp_path / "job"))

    rows = make_messy_tables()[kind.source]
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(inject_failure_after(create_job(), "commit_batch"), rows[0::3])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(inject_failure_after(create_job(), "write"), rows[1::3])
    assert_same_rows(
        deliver(create_job(), rows[2::3]), run_sql_query(messy_dir, STATEMENTS[kind])
    )


def test_loans_are_appended_exactly_once_across_restarts(
    spark, messy_dir, tmp_path, deliver
):
    rows = make_messy_tables()["raw_loans"]
    for batch in (rows[1::2], [], rows[0::2]):
        stored_df = deliver(LoanIngest(spark, str(tmp_path / "job")), batch)
    assert_same_rows(stored_df, run_sql_query(messy_dir, "stream_loan_ingest"))


@pytest.mark.parametrize("kind", [LoanIngest, OpenBookMonitor])
def test_restart_rejects_changed_policy(spark, empty_dir, tmp_path, deliver, kind):
    job_dir = str(tmp_path / "job")
    deliver(kind.from_tables(spark, empty_dir, job_dir), [])
    with pytest.raises(InvalidSettings, match="another policy"):
        deliver(
            kind.from_tables(
                spark, empty_dir, job_dir, Policy(open_statuses=("Current",))
            ),
            [],
        )


@pytest.mark.parametrize(
    ("kind", "row"),
    [
        (UpdateScoring, update(1, "2019-05-01", make_loan("Current", id=1))),
        (ScenarioPricing, make_request(1, 1, 2.0)),
    ],
)
def test_restart_reuses_benchmarks_from_first_run(
    spark, empty_dir, tmp_path, deliver, kind, row
):
    loans = [
        make_loan("Charged Off", total_rec_prncp=100),
        make_loan(),
        make_loan("Current"),
    ]
    initial_data_dir = write_tables(
        tmp_path, raw_loans=loans, stress_scenarios=SCENARIOS
    )
    kind.from_tables(spark, initial_data_dir, str(tmp_path / "job"))
    results = deliver(
        kind.from_tables(spark, empty_dir, str(tmp_path / "job")), [row]
    ).collect()
    assert results and all(result.expected_loss > 0 for result in results)


def test_running_job_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = VintageMonitor(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    query = job.start(
        watch_folder(spark, str(input_dir), job.source), interval="200 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            make_dataframe(spark, "raw_loans", [make_loan()]).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert {row.loans for row in job.result().collect()} == {expected_count}
    finally:
        query.stop()


def test_source_with_missing_column_is_rejected(spark, tmp_path):
    make_dataframe(spark, "raw_loans", [make_loan()]).drop("dti").write.parquet(
        str(tmp_path / "inbox")
    )
    with pytest.raises(InvalidSource, match="dti"):
        watch_folder(spark, str(tmp_path / "inbox"), "raw_loans")


@pytest.mark.parametrize("kind", [LoanIngest, VintageMonitor])
def test_new_file_with_missing_column_fails_until_corrected(
    spark, tmp_path, deliver, kind
):
    job = kind(spark, str(tmp_path / "job"))
    new_file = tmp_path / "inbox" / "z é.parquet"
    rows_before = deliver(job, [make_loan()]).collect()
    valid_table = make_arrow_table(
        "raw_loans", [{**make_loan("Charged Off"), "source_pos": 20}]
    )
    pq.write_table(valid_table.drop_columns("loan_status"), new_file)
    with pytest.raises(StreamingQueryException, match="z é.parquet lacks loan_status"):
        deliver(job, [])
    assert job.result().collect() == rows_before
    pq.write_table(valid_table, new_file)
    combined_dir = write_tables(
        tmp_path / "both", raw_loans=[make_loan(), *valid_table.to_pylist()]
    )
    assert_same_rows(
        deliver(job, []),
        run_sql_query(combined_dir, STATEMENTS.get(kind, "stream_loan_ingest")),
    )


@pytest.mark.parametrize("kind", [LoanIngest, VintageMonitor])
def test_existing_output_without_checkpoint_is_rejected(spark, tmp_path, deliver, kind):
    deliver(kind(spark, str(tmp_path / "job")), [make_loan()])
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(tmp_path / "job", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(InvalidSettings, match="another checkpoint"):
        deliver(kind(spark, str(tmp_path / "copy")), [make_loan()])


def test_scoring_restart_rejects_changed_scenarios(spark, empty_dir, tmp_path):
    UpdateScoring.from_tables(spark, empty_dir, str(tmp_path / "job"))
    scenario_subset_dir = write_tables(tmp_path, stress_scenarios=SCENARIOS[:-1])
    with pytest.raises(InvalidSettings, match="another set of scenarios"):
        UpdateScoring.from_tables(spark, scenario_subset_dir, str(tmp_path / "job"))


def test_batch_timestamps_must_strictly_increase(spark, tmp_path):
    for batch_id, timestamp_ms in enumerate([5, 6, 6]):
        write_text_file(
            spark,
            f"{tmp_path}/offsets/{batch_id}",
            f'v1\n{{"batchTimestampMs": {timestamp_ms}}}',
        )
    require_later_batch_time(spark, str(tmp_path), 1)
    with pytest.raises(LoanBookError, match="clock did not advance"):
        require_later_batch_time(spark, str(tmp_path), 2)


def test_incremental_backfills_store_each_row_once(spark, tmp_path):
    for file_count in (1, 2, 3):
        rows = [
            {**make_loan(), "source_pos": 100 * (file_count - 1) + n}
            for n in range(100)
        ]
        write_stream_file(tmp_path / "raw_loans.parquet", "raw_loans", rows)
        stored_df = LoanIngest(spark, str(tmp_path / "job")).backfill(str(tmp_path))
        assert sorted(row.source_pos for row in stored_df.collect()) == list(
            range(100 * file_count)
        )


def test_backfill_writes_multiple_batches_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    job = VintageMonitor(spark, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job.backfill(sample_dir), run_sql_query(sample_dir, "vintage_performance")
        )
    totals = [
        v.read("vintages").groupBy().sum("loans").first()[0]
        for v in job.store.versions()
    ]
    assert len(totals) >= 3 and totals == sorted(set(totals))


def test_late_updates_split_correct_and_merge_status_periods(spark, tmp_path, deliver):
    def apply_and_get_periods(*updates):
        rows = deliver(job, updates).orderBy("valid_from").collect()
        return [(row.valid_from.month, row.valid_to, row.loan_status) for row in rows]

    extract_df = make_dataframe(spark, "raw_loans", [make_loan("Current", id=1)])
    job = StatusHistory(spark, str(tmp_path / "job")).load(extract_df)
    assert apply_and_get_periods(
        update(1, "2019-08-01", make_loan("Current", id=1))
    ) == [(4, None, "Current")]
    assert apply_and_get_periods(
        update(2, "2019-06-01", make_loan("Default", id=1))
    ) == [
        (4, date(2019, 6, 1), "Current"),
        (6, date(2019, 8, 1), "Default"),
        (8, None, "Current"),
    ]
    assert apply_and_get_periods(
        update(3, "2019-06-01", make_loan("Current", id=1))
    ) == [(4, None, "Current")]


def test_late_update_merges_two_arrears_episodes(spark, tmp_path, deliver):
    job = ArrearsEpisodes(spark, str(tmp_path / "job"))
    first_update = update(1, "2019-05-01", make_loan("Default", id=1))
    last_update = update(2, "2019-07-30", make_loan("In Grace Period", id=1))
    assert deliver(job, [first_update, last_update]).count() == 2
    late_update = update(
        3, "2019-06-15", make_loan("In Grace Period", id=1, out_prncp=900)
    )
    assert deliver(job, [late_update, first_update]).collect() == [
        ("1", date(2019, 5, 1), date(2019, 7, 30), 3, "Default", 900)
    ]


def test_updated_loan_is_fully_retracted_from_previous_segment(
    spark, tmp_path, deliver
):
    extract = [
        make_loan("Charged Off", funded, id=funded, grade="A")
        for funded in (0.1, 0.2, 1e9)
    ]
    job = SegmentLosses(spark, str(tmp_path / "job"))
    unchanged_loan = make_loan(funded=0, id="x", purpose="boat", grade="A")
    job.load(make_dataframe(spark, "raw_loans", [*extract, unchanged_loan]))
    updates = [
        update(n, "2019-05-01", make_loan("Sold", id=row["id"]))
        for n, row in enumerate(extract)
    ]
    deliver(job, updates[:1])
    rows = deliver(job, updates).collect()
    assert {row.segment_value for row in rows} == {"A", "36", "boat", "AA"}
    assert {row[2:] for row in rows} == {(1, 0, 0, 0, 0, None)}


def test_records_without_id_are_quarantined(spark, tmp_path, deliver):
    job = CurrentLoans(spark, str(tmp_path / "job"))
    job.load(make_dataframe(spark, "raw_loans", [make_loan(id=1), make_loan(id=" ")]))
    missing_id_update = update(1, "2019-05-01", make_loan())
    stale_update = update(2, "2019-03-01", make_loan(id=1))
    deliver(job, [missing_id_update, stale_update])
    assert [row.change_type for row in deliver(job, [missing_id_update]).collect()] == [
        "unchanged"
    ]
    assert [row.source_pos for row in job.records_without_id().collect()] == [20]
    assert [row.update_id for row in job.updates_without_id().collect()] == [1]


def test_updates_over_thirty_days_late_are_quarantined(spark, tmp_path, deliver):
    job = ChargeOffWindows(spark, str(tmp_path / "job"))
    updates = [
        update(days, "2019-05-05", make_loan("Charged Off"), days)
        for days in (30, 31, 31)
    ]
    window_starts = sorted(row.window_start for row in deliver(job, updates).collect())
    assert window_starts == [date(2019, 4, day) for day in (8, 15, 22, 29)]
    assert [row.update_id for row in job.too_late().collect()] == [31]


def test_invalid_request_is_rejected_without_overwriting_scenario(
    spark, tmp_path, deliver
):
    job = SavedScenarios(spark, str(tmp_path / "job"))
    invalid_requests = [make_request(2, 1, 11.0), make_request(3, 1, 1.0, lgd=1.5)]
    assert deliver(job, invalid_requests).isEmpty()
    saved_df = deliver(job, [make_request(1, 1, 2.0, grade=" b "), *invalid_requests])
    assert saved_df.collect() == [(1, 1, None, "B", None, 2.0, None, 1, 2)]
    reasons = sorted(job.rejected().select("request_id", "reason").collect())
    assert reasons == [(2, "bad_multiplier"), (3, "bad_lgd")]


def test_file_intake_deduplicates_files_and_lists_rejects(spark, tmp_path, deliver):
    job = FileIntake(spark, str(tmp_path / "job"))
    content = to_csv_bytes([make_loan(), make_loan()])
    file_without_id = make_delivery("x", to_csv_bytes([], LOAN_COLUMNS[1:]))
    deliver(job, [make_delivery("b.csv", content, day=2), file_without_id])
    result_df = deliver(
        job,
        [
            make_delivery("z.csv", content, day=1),
            make_delivery("a.csv", content, day=3),
        ],
    )
    assert result_df.filter("valid").first()[1:] == ("z.csv", 3, True, 2, 2_000)
    assert job.records().count() == 2
    assert job.rejected().select("file_path", "missing_columns").collect() == [
        ("x", ["id"])
    ]


def test_each_distinct_update_is_either_accepted_or_quarantined(
    spark, messy_dir, tmp_path
):
    updates = read_table(spark, messy_dir, "loan_updates")
    accepted, quarantined = quarantine_updates(updates, str(tmp_path))
    assert not accepted.isEmpty() and not quarantined.isEmpty()
    stored_df = accepted.select(updates.columns).union(
        quarantined.select(updates.columns)
    )
    assert_same_rows(stored_df, updates.distinct())
