from datetime import date
from decimal import Decimal

import pytest

from martsmith.plans.sales import daily, jobs, sql, staging, star
from martsmith.plans.sales.retention import RETENTION_MART
from martsmith.sources.raw import read_raw
from tests.building import (
    SourceTables,
    ts,
    row_multiset,
    get_physical_plan,
    fail_before_commit,
)
from tests.comparison import assert_matches_sql


def make_order_line(
    line_no: int,
    file_day: int,
    sale_day: int | None,
    customer: int | None = 1,
    **overrides,
) -> dict:
    return {
        "line_no": line_no,
        "file_date": date(2022, 1, file_day),
        "id": line_no,
        "date_time": sale_day and ts(f"2022-01-{sale_day:02d} 12:00"),
        "customer_id": customer,
        "item_id": 1,
        "payment_amount": Decimal(10),
        **overrides,
    }


ORDER_LINES = [
    make_order_line(1, 2, 2),
    make_order_line(2, 2, 2, id=1, payment_amount=Decimal(99)),
    make_order_line(3, 3, 3, customer=2, city_id=4),
    make_order_line(4, 3, None, customer=3),
    make_order_line(5, 11, 2, status="refunded"),
    make_order_line(6, 11, 11, customer=None, item_id=None, status="refunded"),
]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.sales_customer_dimension, sql.SALES_CUSTOMER_DIMENSION),
        (jobs.sales_city_item_dimensions, sql.SALES_CITY_ITEM_DIMENSIONS),
        (jobs.sales_calendar, sql.SALES_CALENDAR),
        (jobs.sales_fact_load, sql.SALES_FACTS),
        (jobs.customer_retention_weekly, sql.CUSTOMER_RETENTION_WEEKLY),
        (jobs.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def assert_fully_loaded(warehouse, data_dir: str) -> None:
    assert_matches_sql(
        warehouse.read(staging.STAGING_TABLE), data_dir, sql.STAGED_LINES
    )
    assert_matches_sql(
        warehouse.read("sales/f_sales").drop("file_date"), data_dir, sql.SALES_FACTS
    )
    assert_matches_sql(
        warehouse.read(RETENTION_MART), data_dir, sql.CUSTOMER_RETENTION_WEEKLY
    )


def test_incremental_loads_match_full_load(spark, data_dir, warehouse):
    jobs.sales_daily_load(spark, data_dir, warehouse.root, last_day=date(2022, 5, 23))
    jobs.sales_daily_load(spark, data_dir, warehouse.root)
    rerun_report = jobs.sales_daily_load(
        spark, data_dir, warehouse.root, first_day=daily.get_last_loaded_date(warehouse)
    )
    assert_matches_sql(rerun_report, data_dir, sql.SALES_LOAD_REPORT)
    assert_matches_sql(
        warehouse.read("sales/d_customer"), data_dir, sql.SALES_CUSTOMER_DIMENSION
    )
    assert_fully_loaded(warehouse, data_dir)


@pytest.mark.parametrize("table", ["d_item", RETENTION_MART, daily.FILE_LOG_TABLE])
def test_next_run_recovers_from_partial_failure(spark, sources, warehouse, table):
    sources.add("user_order_log", ORDER_LINES)
    jobs.sales_daily_load(spark, sources.dir, warehouse.root, last_day=date(2022, 1, 2))
    with fail_before_commit(table):
        jobs.sales_daily_load(spark, sources.dir, warehouse.root)
    assert daily.get_last_loaded_date(warehouse) == date(2022, 1, 2)
    assert_matches_sql(
        jobs.sales_daily_load(spark, sources.dir, warehouse.root),
        sources.dir,
        sql.SALES_LOAD_REPORT,
    )
    assert_fully_loaded(warehouse, sources.dir)


def test_reloading_corrected_file_deletes_removed_lines(
    spark, sources, warehouse, tmp_path
):
    sources.add("user_order_log", ORDER_LINES)
    jobs.sales_daily_load(spark, sources.dir, warehouse.root)
    corrected = SourceTables(tmp_path / "corrected")
    corrected.add("user_order_log", [*ORDER_LINES[:4], ORDER_LINES[5]])
    jobs.sales_daily_load(
        spark, corrected.dir, warehouse.root, first_day=date(2022, 1, 11)
    )
    assert_fully_loaded(warehouse, corrected.dir)


def test_fact_load_overwrites_only_requested_sale_date(spark, sources, warehouse):
    sources.add("user_order_log", ORDER_LINES)
    for day in (2, 11, 2):
        facts = jobs.sales_fact_load(
            spark, sources.dir, warehouse.root, date(2022, 1, day)
        )
    assert row_multiset(facts, "date_id", "payment_amount") == row_multiset(
        [(20220102, 10), (20220102, -10), (20220111, -10)]
    )


def test_customer_dimension_keeps_name_variants_from_first_file(
    spark, sources, warehouse
):
    first_file = [
        make_order_line(1, 1, 1, first_name="Ann", city_id=3),
        make_order_line(2, 1, 1, first_name="Ann"),
        make_order_line(3, 1, 1),
    ]
    for lines in (first_file, [make_order_line(4, 2, 2, first_name="Anne", city_id=9)]):
        sources.add("user_order_log", lines)
        customers = jobs.sales_customer_dimension(spark, sources.dir, warehouse.root)
        assert row_multiset(customers, "first_name", "city_id") == row_multiset(
            [("Ann", 3), (None, None)]
        )


def test_staging_is_idempotent_for_files_with_and_without_status_column(
    warehouse, tmp_path
):
    # The truncated line is synthetic test data.
    files = {"2022-01-01": ['1,7,,,,,,,,"a, ""b""",1,5.00', "2,7,,,,,,,,again,1,6.00"]}
    files["2022-01-02"] = ["3,7,,,,,,,,c,1,7.00,refunded", "4,cut off"]
    for day, lines in files.items():
        partition_dir = tmp_path / "landing" / f"file_date={day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "sales.csv").write_text("\n".join(["header", *lines]))
    for _ in range(2):
        staged = staging.stage_files(str(tmp_path / "landing"), warehouse)
        assert row_multiset(staged, "line_no", "item_name", "status") == row_multiset(
            [(1, 'a, "b"', "shipped"), (3, "c", "refunded")]
        )
        assert row_multiset(warehouse.read(staging.REJECTS_TABLE)) == row_multiset(
            [(date(2022, 1, 2), "4,cut off")]
        )


def test_single_date_load_prunes_files_and_deduplicates_across_sale_dates(
    spark, sources
):
    sources.add(
        "user_order_log",
        [
            make_order_line(1, 3, 2),
            make_order_line(2, 3, 3, id=1),
            make_order_line(3, 3, 3, id=None),
            make_order_line(4, 9, 9),
        ],
    )
    selected_lines = star.select_lines_for_date_range(
        read_raw(spark, sources.dir, "user_order_log"),
        date(2022, 1, 3),
        date(2022, 1, 3),
    )
    assert "EqualTo(file_date,2022-01-03)" in get_physical_plan(selected_lines)
    assert row_multiset(
        jobs.sales_fact_load(spark, sources.dir, first_day=date(2022, 1, 3)), "line_no"
    ) == row_multiset([(3,)])


def test_late_arriving_file_is_loaded_into_mart(spark, warehouse, tmp_path):
    def write_and_load(files: dict[int, str]) -> dict:
        for day, text in files.items():
            partition_dir = tmp_path / "landing" / f"file_date=2022-01-0{day}"
            partition_dir.mkdir(parents=True)
            (partition_dir / "sales.csv").write_text(f"header\n{text}")
        mart = jobs.sales_files_load(spark, str(tmp_path / "landing"), warehouse.root)
        return dict(mart.select("item_id", "revision").collect())

    def make_csv_line(day: int, customer: int, item: int) -> str:
        return f"{day},1,2022-01-0{day} 12:00:00,,,{customer},,,{item},,1,5.00,shipped"

    assert write_and_load(
        {
            3: make_csv_line(3, customer=1, item=1),
            5: make_csv_line(5, customer=2, item=2),
        }
    ) == {1: "added", 2: "added"}
    # The truncated line is synthetic test data.
    assert write_and_load(
        {4: make_csv_line(4, customer=1, item=3) + "\n9,cut off"}
    ) == {1: "revised", 2: "unchanged", 3: "added"}
    assert warehouse.read(staging.REJECTS_TABLE).count() == 1
    paths_before = set((tmp_path / "warehouse").rglob("*"))
    assert (
        set(write_and_load({}).values()) == {"unchanged"}
        and set((tmp_path / "warehouse").rglob("*")) == paths_before
    )


def test_refund_counts_as_order_and_flags_customer_for_all_their_items(spark, sources):
    week_lines = [
        make_order_line(1, 3, 3),
        make_order_line(2, 4, 4, item_id=2, status="refunded"),
        make_order_line(3, 4, 4, customer=2),
    ]
    sources.add(
        "user_order_log",
        [
            *week_lines,
            make_order_line(4, 4, 4, customer=None, status="refunded"),
            make_order_line(5, 4, 2),
        ],
    )
    assert row_multiset(
        jobs.customer_retention_weekly(spark, sources.dir)
    ) == row_multiset(
        [
            ("weekly", "2021-W52", 1, 1, 0, 0, 10, None, 0),
            ("weekly", "2022-W01", 1, 1, 1, 1, 10, 10, 1),
            ("weekly", "2022-W01", 2, 0, 1, 1, None, -10, 1),
        ]
    )


def test_cohort_starts_at_first_purchase_and_excludes_refunds(spark, sources):
    purchases = [
        make_order_line(1, 3, 3),
        make_order_line(2, 9, 9, customer=2),
        make_order_line(3, 17, 17),
        make_order_line(4, 18, 18, payment_amount=None),
    ]
    sources.add(
        "user_order_log",
        [
            *purchases,
            make_order_line(5, 2, 2, status="refunded"),
            make_order_line(6, 10, 10, customer=None),
        ],
    )
    week_start = date(2022, 1, 3)
    cohorts = jobs.customer_cohort_retention(spark, sources.dir)
    assert row_multiset(cohorts) == row_multiset(
        [(week_start, 0, 2, 2, 1, 20), (week_start, 2, 2, 1, 0.5, 10)]
    )


def test_calendar_includes_every_day_of_months_with_sales(spark, sources):
    sources.add(
        "user_order_log", [make_order_line(1, 20, 20), make_order_line(2, 20, None)]
    )
    days = sorted(jobs.sales_calendar(spark, sources.dir).collect())
    assert [day.date_id for day in days] == list(range(20220101, 20220132))
    assert days[0][1:] == (
        date(2022, 1, 1),
        "2021-W52",
        date(2021, 12, 27),
        date(2022, 1, 1),
        6,
    )
