"""Tests for the command-line interface."""

from datetime import date

import pytest

from meterlake import cli, queries
from meterlake.errors import MeterlakeError
from meterlake.operators.billing import BillingTerms
from meterlake.queries import billing, governance
from tests.compare import assert_same_rows, run_reference_sql


def test_option_types_are_inferred_from_defaults():
    assert cli.parse_query_options(billing.aged_debt, ["as_of=2025-01-31"]) == {
        "as_of": date(2025, 1, 31)
    }
    assert cli.parse_query_options(governance.masked_customers, ["readers=a,b"]) == {
        "readers": ("a", "b")
    }
    assert cli.parse_query_options(
        billing.monthly_invoices, ["min_reads=5", "cap_kwh=9", "target=a=b"]
    ) == {
        "terms": BillingTerms(cap_kwh=9.0, min_reads=5),
        "target": "a=b",
    }


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [("day=2025-01-31", "it has: as_of"), ("as_of=soon", "not a value")],
)
def test_invalid_options_raise_descriptive_errors(setting, complaint):
    with pytest.raises(MeterlakeError, match=complaint):
        cli.parse_query_options(billing.aged_debt, [setting])


def test_queries_command_lists_registered_queries(capsys):
    assert cli.main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        queries.get_query_registry()
    )


def test_query_command_writes_parquet_output(spark, shared_lake, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "revenue_by_segment", shared_lake.root, "--output", output_path]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_sql("revenue_by_segment", odd_dir),
    )


def test_inspection_commands_print_expected_output(shared_lake, odd_source, capsys):
    commands = {
        "|gold      |fact_consumption ": ["tables", shared_lake.root],
        "char_count": ["totals", shared_lake.root, "bronze"],
        "|customers     |12            |0              |12 ": [
            "reconcile",
            odd_source,
            shared_lake.root,
        ],
        "another customer version: 0": ["catch-up", shared_lake.root],
        "9999-12-31": ["history", shared_lake.root, "ACC-0"],
        "supply_id: integer": ["peek", f"{odd_source}/meters"],
    }
    for expected_output, command in commands.items():
        assert cli.main(command) == 0
        assert expected_output in capsys.readouterr().out


def test_erase_command_removes_account_by_id(loaded_lake, capsys):
    assert cli.main(["erase", loaded_lake.root, "--account", "ACC-11"]) == 0
    assert cli.main(["verify-erasure", loaded_lake.root]) == 0
    capsys.readouterr()
    cli.main(["history", loaded_lake.root, "ACC-11"])
    assert "ACC-11" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["load", "{}"], "holds no delivery of readings"),
        (["query", "daily_trend"], "readings.parquet"),
        (["verify-erasure"], "erasure_keys"),
        (["stream", "ingest", "{}"], "needs the folder"),
    ],
)
def test_missing_input_is_reported_without_a_traceback(
    spark, tmp_path, capsys, command, complaint
):
    assert (
        cli.main([*(arg.format(tmp_path) for arg in command), str(tmp_path / "lake")])
        == 1
    )
    assert complaint in capsys.readouterr().err
