import csv
import shutil

import pytest

from marginmill.cli import main
from marginmill.schemas import WAREHOUSE_SOURCES
from tests.datasets import worked_example
from tests.support import as_text

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Write one CSV file for each of the five sources, with only the required columns."""
    source_dir = tmp_path_factory.mktemp("sources")
    tables = worked_example()
    for source in WAREHOUSE_SOURCES:
        columns = source.public.columns
        with open(source_dir / f"{source.name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [
                    columns,
                    *[row[: len(columns)] for row in tables[f"raw_{source.name}"]],
                ]
            )
    return source_dir


@pytest.fixture(scope="module")
def warehouse(spark, sources, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    assert (
        run(
            "load",
            sources,
            warehouse_dir,
            "--strict",
            "--any-date-form",
            "--null-text",
            "NA",
        )
        == 0
    )
    return warehouse_dir


def test_validation_succeeds_only_if_every_check_passes(
    sources, warehouse, tmp_path, caplog
):
    assert run("validate", sources, warehouse) == 0
    assert run("validate", tmp_path, warehouse) == 1
    assert "5 of 47 checks failed" in caplog.text


def test_missing_input_returns_nonzero_exit_code(tmp_path):
    assert run("load", tmp_path, tmp_path / "warehouse") == 1
    assert run("deploy", tmp_path) == 1
    assert run("refresh", tmp_path, tmp_path / "refresh", "monday") == 1


def test_sql_can_join_views_and_tables(spark, warehouse, tmp_path):
    statement = (
        "SELECT segment, sum(total_spend) AS spend "
        "FROM mart_customer_profitability JOIN dim_customer USING (customer_key) GROUP BY segment"
    )
    assert run("sql", warehouse, statement, "--output", tmp_path / "result") == 0
    assert as_text(spark.read.parquet(str(tmp_path / "result"))) == ["Retail 1442.07"]


def test_summary_command_writes_all_sections(spark, sources, tmp_path):
    assert run("summary", sources, tmp_path) == 0
    sections = {
        path.name: as_text(spark.read.parquet(str(path))) for path in tmp_path.iterdir()
    }
    assert sections.pop("summary")[0].startswith("5 5 2 6 7 2023-01-31 2024-01-07 342")
    assert len(sections.pop("high_volume_products")) == 5
    assert sections == {
        "category_profitability": [
            "A 1 1389.60 189.60 13.64",
            "B 2 52.47 -40.53 -77.23",
        ],
        "top_regions": ["North 1 1342.47 179.47 13.37", "South 2 99.60 -30.41 -30.53"],
        "worst_products": ["PRD2 2 Bulb -0.41 9.60 1 2", "PRD3 1 Rake -60.00 0.00 2 2"],
        "segment_performance": ["Retail 5 1442.07 149.07"],
    }


def test_other_commands_succeed_and_print_results(
    sources, warehouse, example_dir, tmp_path, capsys
):
    for name in ("orders", "order_lines"):
        (tmp_path / "feeds" / name).mkdir(parents=True)
        shutil.copy(f"{example_dir}/raw_{name}.parquet", tmp_path / "feeds" / name)
    commands = {
        ("audit", warehouse): "orders_without_lines",
        ("deploy", warehouse): "1442.07",
        ("export-marts", warehouse, tmp_path / "marts"): "149.06",
        ("export-sources", warehouse, tmp_path / "exported"): "",
        ("merge", tmp_path / "exported", tmp_path / "merged"): "",
        ("land", example_dir, tmp_path / "landing"): "2024-03",
        (
            "stream",
            "daily-sales",
            tmp_path / "feeds",
            tmp_path / "daily",
            "--warehouse",
            warehouse,
        ): "252.47",
        ("query", "top_regions", example_dir): "North",
    }
    for command, expected_output in commands.items():
        assert run(*command) == 0
        assert expected_output in capsys.readouterr().out
