"""The streaming jobs under late events, redeliveries in later batches, and a stop in the middle of a batch."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankshelf.queries import discover_queries, get_reference_sql, streams
from rankshelf.sources.versioned import CommitLog, VersionedTable
from rankshelf.streaming import records, reviews
from rankshelf.streaming.feeds import read_feed
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)

BASE_TIME = dt.datetime(2024, 10, 1, 12)


def test_every_job_survives_redeliveries_and_a_stop_after_a_commit(
    spark, awkward, monkeypatch
):
    commit, stopped = CommitLog.commit, set()

    def commit_then_stop(log, *args, **details):
        commit(log, *args, **details)
        output = log.root.rpartition("/")[0]
        if (log.head.source or "").endswith("batch 1") and output not in stopped:
            stopped.add(output)
            raise RuntimeError("stopped between the table's commit and the stream's")

    def troubled_replay(archive, feed, inbox, job, _runs):
        def deliver(condition):
            archive.where(condition.format(archive.columns[0])).write.mode(
                "append"
            ).parquet(inbox)
            job(read_feed(spark, feed, inbox)).awaitTermination()

        deliver("{0} % 3 = 0")
        with pytest.raises(StreamingQueryException, match="stopped between"):
            deliver("{0} % 3 = 1 OR {0} % 6 = 0")
        deliver("{0} % 3 = 2 OR {0} % 2 = 0")

    monkeypatch.setattr(CommitLog, "commit", commit_then_stop)
    monkeypatch.setattr(streams, "replay", troubled_replay)
    jobs = [
        query
        for query in discover_queries().values()
        if query.__module__ == streams.__name__
    ]
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda query: assert_matches_sql(
                    query(spark, awkward), get_reference_sql(query), awkward
                ),
                jobs,
            )
        )
    assert len(stopped) == len(jobs) == 9


class StreamingJobHarness:
    """Delivers rows to a job one batch at a time, and shows the job's tables."""

    def __init__(self, spark, folder, name, job):
        self.spark, self.name, self.job = spark, name, job
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.inbox.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            create_arrow_table(self.name, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        self.job(
            read_feed(self.spark, self.name, str(self.inbox)), self.output
        ).awaitTermination()

    def table(self, name):
        return VersionedTable(self.spark, f"{self.output}/{name}").read()


def _make_fetch_event(fetch_id, minute, asin, salesrank, group="Book"):
    text = f"ASIN: {asin}\n group: {group}\n salesrank: {salesrank}"
    return fetch_id, BASE_TIME + dt.timedelta(minutes=minute), BASE_TIME, text


def _make_review_event(event_id, minute, rating):
    return (
        event_id,
        BASE_TIME + dt.timedelta(minutes=minute),
        BASE_TIME,
        "P1",
        "A1",
        rating,
        1,
        1,
    )


def test_best_sellers_are_published_and_refilled_after_each_batch(spark, tmp_path):
    feed = StreamingJobHarness(
        spark, tmp_path, "record_feed", partial(records.maintain_best_sellers, k=2)
    )
    for batch, expected in [
        (
            [
                _make_fetch_event(1, 0, "a", 1),
                _make_fetch_event(2, 0, "b", 2),
                _make_fetch_event(3, 0, "c", 3),
                _make_fetch_event(4, 0, "d", 4),
            ],
            "ab",
        ),
        ([_make_fetch_event(5, 1, "d", 0), _make_fetch_event(6, -9, "a", 99)], "da"),
        (
            [
                _make_fetch_event(7, 2, "d", -1),
                _make_fetch_event(8, 2, "a", 1, "Music"),
            ],
            "bca",
        ),
    ]:
        feed.deliver(*batch)
        lists = collect_sorted_rows(
            feed.table("best_sellers"), "product_group", "rank", "asin"
        )
        assert "".join(asin for *_, asin in lists) == expected


def test_fetches_without_an_asin_are_quarantined_once(spark, tmp_path):
    stored = create_df(spark, "products", [("a", 1, True, "Stored")])
    feed = StreamingJobHarness(
        spark,
        tmp_path,
        "record_feed",
        lambda stream, output: records.upsert_products(stream, stored, output),
    )
    for _ in range(2):
        feed.deliver(
            (1, BASE_TIME, BASE_TIME, "<html>Busy</html>"),
            (2, BASE_TIME, BASE_TIME, None),
        )
    assert collect_sorted_rows(feed.table("quarantine"), "fetch_id", "record_text") == [
        (1, "<html>Busy</html>"),
        (2, None),
    ]
    assert_rows_equal(feed.table("products"), [("a", 1, True, "Stored")])


def test_a_redelivery_counts_once_however_late(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path, "review_feed", reviews.ingest_reviews)
    for review in [
        _make_review_event(1, 0, 5),
        _make_review_event(2, 1_000_000, 5),
        _make_review_event(1, 0, 5),
    ]:
        feed.deliver(review)
    assert collect_sorted_rows(feed.table("accepted"), "event_id") == [(1,), (2,)]


def test_a_stream_does_not_start_over_on_filled_tables(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path, "review_feed", reviews.ingest_reviews)
    VersionedTable(spark, f"{feed.output}/accepted").append(
        create_df(spark, "review_feed", [_make_review_event(1, 0, 5)]), "batch 7"
    )
    with pytest.raises(FileNotFoundError, match="twice"):
        feed.deliver(_make_review_event(1, 0, 5))


def test_a_late_review_corrects_its_day_and_all_later_ones(spark, tmp_path):
    feed = StreamingJobHarness(
        spark, tmp_path, "review_feed", reviews.maintain_daily_rating
    )
    day = 24 * 60
    feed.deliver(
        _make_review_event(1, 0, 5),
        _make_review_event(2, day, 5),
        _make_review_event(3, 2 * day, 2),
    )
    feed.deliver(_make_review_event(4, day, 2))
    days = collect_sorted_rows(
        feed.table("daily_rating"), "review_date", "mean_rating", "running_mean"
    )
    assert [means for _, *means in days] == [[5, 5], [3.5, 4], [2, 3.5]]


def test_a_late_review_joins_two_sittings(spark, tmp_path):
    feed = StreamingJobHarness(
        spark, tmp_path, "review_feed", reviews.maintain_sessions
    )
    feed.deliver(_make_review_event(1, 0, 5), _make_review_event(2, 60, None))
    assert collect_sorted_rows(feed.table("sessions"), "n_reviews", "mean_rating") == [
        (1, 5.0),
        (1, None),
    ]
    feed.deliver(_make_review_event(3, 30, 2))
    assert collect_sorted_rows(
        feed.table("sessions"), "session_start", "n_reviews", "mean_rating"
    ) == [(BASE_TIME, 3, 3.5)]


def test_stored_reviews_are_read_only_once(spark, tmp_path):
    stored = create_df(spark, "reviews", [("P1", 1, BASE_TIME.date(), "A2", 1)])
    histories = iter([stored, stored.where("raise_error('read again') IS NULL")])

    def job(stream, output):
        return reviews.maintain_yearly_rating(stream, next(histories), output)

    feed = StreamingJobHarness(spark, tmp_path, "review_feed", job)
    feed.deliver(_make_review_event(1, 0, 5))
    feed.deliver(_make_review_event(1, 0, 5), _make_review_event(2, 0, 3))
    assert collect_sorted_rows(
        feed.table("yearly_rating"), "n_ratings", "n_new", "mean_rating"
    ) == [(3, 2, 3.0)]
