"""Tests for streaming jobs. A new stream processes each input file, so restarts are also covered."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from quorumscope.sources.schemas import PROVIDER_DAYS, PROVIDERS
from quorumscope.sources.sheets import HEADERS
from quorumscope.sources.store import TableStore
from quorumscope.streaming.rewards import OwnerDayRewards, ThresholdAlerts
from quorumscope.streaming.runner import commit_batch_once, process_available_files
from quorumscope.streaming.sheets import SheetUploads
from quorumscope.streaming.spells import EarningSessions
from quorumscope.streaming.updates import CorrectedNakamoto, UpdateLateness
from tests.support import assert_rows, day, make_source_df, write_table

JAN_4, JAN_25, FEB_1, FEB_8, FEB_16 = map(
    day, ["2024-01-04", "2024-01-25", "2024-02-01", "2024-02-08", "2024-02-16"]
)
EARLY = datetime(2024, 2, 3, 23, 59)
LATE = datetime(2024, 3, 1)


@pytest.fixture
def providers(spark):
    return make_source_df(
        spark, PROVIDERS, [(f"p{n}", f"o{n}" if n else None) for n in range(40)]
    )


@pytest.fixture
def deliver(spark, tmp_path):
    file_ids = count()

    def write_and_process(job, rows):
        write_table(
            tmp_path / "landing", job.source, rows, name=f"delivery{next(file_ids)}"
        )
        store = process_available_files(
            spark, job, str(tmp_path / "landing"), str(tmp_path / "store")
        )
        return store.read(job.result)

    return write_and_process


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_after_failure(
    deliver, providers, monkeypatch, committed
):
    job = OwnerDayRewards(providers)
    original_commit = TableStore.commit

    def fail_on_commit(store, **properties):
        if committed:
            original_commit(store, **properties)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", fail_on_commit)
        deliver(job, [(JAN_4, "p0", 1), (JAN_4, "p0", 1), (FEB_1, "p1", None)])

    rewards_df = deliver(
        job, [(JAN_4, "p0", 4), (None, "p1", 1), (FEB_1, "unlisted", 1)]
    )
    assert_rows(rewards_df, [(JAN_4, None, 6.0, 3), (FEB_1, "o1", None, 1)])


def test_store_rejects_different_job_and_mismatched_checkpoint(
    spark, deliver, tmp_path
):
    job = UpdateLateness()
    deliver(job, [])
    with pytest.raises(ValueError, match="belongs to the stream that keeps lateness"):
        deliver(SheetUploads(), [])
    with pytest.raises(ValueError, match="ends with batch 0"):
        commit_batch_once(
            job,
            str(tmp_path / "store"),
            make_source_df(spark, job.source, []),
            batch_id=2,
        )


def test_late_rows_update_and_retract_alerts(deliver, providers):
    job = ThresholdAlerts(providers)
    alerts_df = deliver(job, [(date, "p0", 1) for date in (JAN_4, FEB_1, FEB_8)])
    assert_rows(alerts_df, [(date, 1, 100.0) for date in (JAN_4, FEB_1, FEB_8)])

    late_rows = [(FEB_1, f"p{n}", 1) for n in range(1, 20)] + [
        (FEB_8, f"p{n}", 1) for n in range(1, 40)
    ]
    assert_rows(deliver(job, late_rows), [(JAN_4, 1, 100.0), (FEB_1, 10, 50.0)])
    assert_rows(deliver(job, []), [(JAN_4, 1, 100.0), (FEB_1, 10, 50.0)])


def test_late_row_merges_two_sessions(deliver, providers):
    job = EarningSessions(providers)
    sessions_df = deliver(job, [(date, "p1", 1) for date in (JAN_25, FEB_8, FEB_16)])
    assert sessions_df.count() == 3
    assert deliver(job, [(FEB_1, "p1", 0)]).count() == 3

    merged_df = deliver(job, [(FEB_1, "p1", 2), (FEB_8, "p1", 4)]).drop("dates")
    assert_rows(
        merged_df, [("o1", JAN_25, FEB_8, 3, 8.0), ("o1", FEB_16, FEB_16, 1, 1.0)]
    )


def test_late_row_rewrites_only_affected_month_partitions(
    spark, deliver, providers, tmp_path
):
    def get_folders() -> dict:
        store = TableStore(spark, str(tmp_path / "store"))
        return {
            month: store.folders(job.result, [month])
            for month in store.months(job.result)
        }

    job = EarningSessions(providers)
    dates = [day(f"2024-0{month}-28") for month in range(1, 7)]
    deliver(job, [(date, provider, 1) for date in dates for provider in ("p0", "p1")])
    before = get_folders()

    sessions_df = deliver(job, [(FEB_1, "p0", 2)])

    assert [
        month for month, after in get_folders().items() if after != before[month]
    ] == [202401, 202402]
    assert sessions_df.count() == 12
    assert_rows(
        sessions_df.filter("earning_days > 1").drop("dates"),
        [(None, dates[0], FEB_1, 2, 3.0)],
    )


def test_out_of_order_update_does_not_restore_retracted_record(
    spark, deliver, providers
):
    facts = [
        (JAN_4, "p1", 5),
        (JAN_4, "p1", 5),
        *((FEB_1, f"p{n}", 1) for n in range(6)),
    ]
    job = CorrectedNakamoto(make_source_df(spark, PROVIDER_DAYS, facts), providers)

    assert_rows(
        deliver(job, [(2, LATE, JAN_4, "p1", None, True)]), [("2024-02", 2, 6, 6.0)]
    )
    late_updates = [(1, EARLY, JAN_4, "p1", 7, False), (3, EARLY, FEB_1, "p1", 9, None)]
    assert_rows(deliver(job, late_updates), [("2024-02", 1, 6, 14.0)])


def test_redelivered_updates_are_deduplicated(deliver):
    job = UpdateLateness()
    late_update = (1, EARLY, JAN_4, "p1", 1, True)
    deliver(job, [late_update, late_update, (2, LATE, None, "p1", 1, True)])
    metrics_df = deliver(job, [late_update, (3, EARLY, FEB_8, "p1", 1, None)])
    expected = [
        (EARLY.date(), 2, 0, 1, 1, 12.5, JAN_4),
        (LATE.date(), 1, 1, 0, 0, None, None),
    ]
    assert_rows(metrics_df, expected)


def test_latest_upload_takes_precedence_regardless_of_arrival_order(deliver):
    # All sheets, including the malformed one, are synthetic test data.
    header = ",".join(HEADERS.values())
    newer_csv = f"{header}\n{JAN_4},1e6,2,3\n{JAN_4},2e6,4,\n{FEB_1},#REF!,1,1"
    older_csv = f"{header}\n{JAN_4},9e6,9,9\n{FEB_1},5e6,6,7"

    deliver(
        SheetUploads(), [(1, LATE, newer_csv), (2, LATE, '"unclosed'), (3, LATE, None)]
    )
    series_df = deliver(SheetUploads(), [(4, EARLY, older_csv)]).drop("uploaded_at")
    assert_rows(
        series_df, [(JAN_4, 1, 2, 2.0, 4.0, None, 2), (FEB_1, 4, 2, 5.0, 6.0, 7.0, 1)]
    )
