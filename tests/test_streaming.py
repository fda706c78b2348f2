"""Compare streaming results with batch results, using shuffled input, a simulated crash and restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginmill.operators.cleansing import (
    get_rejected_rows,
    stage_latest_records,
    get_valid_rows,
)
from marginmill.operators.daily import daily_sales
from marginmill.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, REGIONS
from marginmill.star import Star
from marginmill.streaming.base import read_feed
from marginmill.streaming.daily_sales import DailySales
from marginmill.streaming.feed_quality import FeedQuality
from marginmill.streaming.loss_alerts import LossAlerts
from marginmill.streaming.order_lines import OrderLineUpsert
from marginmill.streaming.unmatched_lines import UnmatchedLines
from tests.datasets import make_arrow_table, make_dirty_tables
from tests.support import as_tuples, assert_same_rows

pytestmark = pytest.mark.usefixtures("frequent_snapshots")

NUM_DELIVERIES = 3


@pytest.fixture
def star(spark, awkward_dir):
    return Star.read(spark, awkward_dir)


@pytest.fixture
def replay(spark, tmp_path):
    """Replay the dirty dataset in several deliveries, starting a new job instance for each.

    The second delivery crashes after its tables are written but before Spark commits the
    micro-batch, so it is processed twice.
    """

    def run_job(job_class, *args, crash=False):
        job = job_class(spark, str(tmp_path / "job"), *args)
        original_apply = job.apply

        def apply_then_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise OSError("lost power")

        if crash:
            job.apply = apply_then_crash
        feeds = {
            source: read_feed(spark, str(tmp_path / source.name), source)
            for source in job.sources
        }
        job.start(feeds).awaitTermination()
        return job

    def replay_deliveries(job_class, *args):
        tables = make_dirty_tables()
        for rows in tables.values():
            random.Random(1).shuffle(rows)
        for delivery in range(NUM_DELIVERIES):
            for source in job_class.sources:
                (tmp_path / source.name).mkdir(exist_ok=True)
                rows = tables[f"raw_{source.name}"][delivery::NUM_DELIVERIES]
                pq.write_table(
                    make_arrow_table(rows, source.raw_schema),
                    tmp_path / source.name / f"{delivery}.parquet",
                )
            if delivery == 1:
                with pytest.raises(StreamingQueryException, match="lost power"):
                    run_job(job_class, *args, crash=True)
            else:
                job = run_job(job_class, *args)
        return job

    return replay_deliveries


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_order_line_upsert(spark, star, replay):
    job = replay(OrderLineUpsert)
    raw_df = star.raw(ORDER_LINES)
    assert_same_rows(job.result(), stage_latest_records(raw_df, ORDER_LINES))
    assert_same_rows(
        get_rejected_rows(raw_df, ORDER_LINES), spark.read.parquet(job.quarantine_path)
    )


def test_daily_sales(star, replay):
    job = replay(DailySales, *map(star.staged, (CUSTOMERS, PRODUCTS, REGIONS)))
    assert_same_rows(job.result(), daily_sales(star.sales, ["region_id"]))


def test_feed_quality(spark, star, replay):
    raw_df = star.raw(ORDER_LINES)
    rejected_df = get_rejected_rows(raw_df, ORDER_LINES)
    defaulted_df = get_valid_rows(
        raw_df.filter("discount_percent IS NULL"), ORDER_LINES
    )
    metric_dfs = (
        raw_df,
        rejected_df.filter("reason = 'missing_value'"),
        rejected_df.filter("reason = 'oversize'"),
        defaulted_df,
    )
    daily_counts = defaultdict(lambda: [0, 0, 0, 0])
    for metric_index, df in enumerate(metric_dfs):
        for row in df.collect():
            daily_counts[row.received_at.date()][metric_index] += 1
    expected = [
        (day, *n, round_to_cents(Decimal(100 * (n[1] + n[2])) / n[0]))
        for day, n in daily_counts.items()
    ]
    assert as_tuples(replay(FeedQuality).result()) == sorted(expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_unmatched_lines(star, replay):
    headers, lines = (
        get_valid_rows(star.raw(source), source).collect()
        for source in (ORDERS, ORDER_LINES)
    )
    expected = {
        (line.order_line_id, line.order_id, line.received_at)
        for line in lines
        if not any(
            header.order_id == line.order_id
            and header.received_at <= line.received_at + timedelta(hours=24)
            for header in headers
        )
    }
    assert expected
    assert sorted(as_tuples(replay(UnmatchedLines).result())) == sorted(expected)


def test_loss_alerts(star, replay):
    lines_desc = sorted(
        get_valid_rows(star.raw(ORDER_LINES), ORDER_LINES).collect(), reverse=True
    )
    earliest_by_id = {}
    for line in sorted(lines_desc, key=lambda line: line.received_at):
        earliest_by_id.setdefault(line.order_line_id, line)
    windows = defaultdict(list)
    for line in earliest_by_id.values():
        net = line.quantity * line.unit_price * (100 - line.discount_percent) / 100
        for day_offset in range(7):
            window = (line.product_id, line.received_at.date() - timedelta(day_offset))
            windows[window].append(
                (
                    1,
                    round_to_cents(net),
                    round_to_cents(net - line.quantity * line.unit_cost),
                )
            )
    totals = [
        (*window, *map(sum, zip(*metrics))) for window, metrics in windows.items()
    ]
    expected = [row for row in totals if row[-1] <= -100]
    assert 0 < len(expected) < len(totals)
    assert sorted(as_tuples(replay(LossAlerts).result())) == sorted(expected)
