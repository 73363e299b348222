"""Tests for the CLI as a scheduler would invoke it."""

import os

import pytest
from orderlake.cli import main
from orderlake.cli.arguments import day_range
from orderlake.streaming.sales import daily_mart
from tests.builders import MON, TUE, sales

# Synthetic order line with placeholders for the ID and amount.
CSV_LINE_TEMPLATE = "{},2026-07-06T08:00:00,P1,Lamp,2,10.50,{},a@example.com"


@pytest.fixture
def run(spark, capsys):
    """Return a CLI runner that captures stdout and drops tables afterwards to mimic a new process."""

    def run_command(*arguments: object, status: int = 0) -> str:
        try:
            assert main(list(map(str, arguments))) == status
        finally:
            for namespace in ("analytics", "raw"):
                if spark.catalog.databaseExists(namespace):
                    for table in spark.catalog.listTables(namespace):
                        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                        spark.sql(f"DROP {object_type} {namespace}.{table.name}")
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    "text", ["yesterday", "2026-02-30", "../secret", f"{TUE}..{MON}"]
)
def test_day_range_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        day_range(text)
