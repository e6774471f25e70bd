"""Test the command-line interface."""

from datetime import date

import pytest

from platewise import cli
from platewise.definitions import load_sql_definitions
from platewise.parameters import parse_parameters
from platewise.registry import discover_entry_points
from platewise.sources.stored import read_stored_table
from tests.builders import collect_scalar, write_tables

INVALID_SET_ARGS = [
    ["net_profit", "--set", text]
    for text in ("tariff", "tariff=1", "tariff.tax=1", "tariff.extra_fee=x")
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)


def test_list_includes_all_defined_queries(capsys):
    cli.main(["list"])
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    } >= load_sql_definitions().keys()


@pytest.mark.parametrize(
    ("name", "column"),
    [("customer_spend", "total_amount"), ("runner_weekly_pay", "pay_to_date")],
)
def test_show_displays_output_written_by_run(tiny_dir, tmp_path, capsys, name, column):
    cli.main(["run", name, "--input", tiny_dir, "--output", str(tmp_path)])
    assert column in capsys.readouterr().out
    cli.main(["show", name, "--output", str(tmp_path)])
    assert column in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["no_such_query"], ["customer_spend", "--every", "1 minute"], *INVALID_SET_ARGS],
)
def test_run_rejects_invalid_arguments(tiny_dir, arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", tiny_dir])


def test_missing_table_prints_single_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "items_ordered", "--input", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"platewise: There is no table order_lines in {tmp_path}\n"
    )


def test_set_overrides_prices_and_current_version_is_plain_parquet(
    spark, tmp_path, capsys
):
    tables = {
        "order_lines": [(1, 1, 3)],
        "deliveries": [(1, 1, None, 10)],
        "pizza_names": [(3, "St. Mary")],
    }
    run_args = [
        "run",
        "net_profit",
        "--input",
        write_tables(tmp_path / "in", **tables),
        "--output",
        str(tmp_path),
    ]
    # The second-latest version is not superseded yet because a replay may read it.
    for _ in range(2):
        cli.main(run_args)
    cli.main(
        [
            *run_args,
            "--set",
            "tariff.pizza_prices.St. Mary=14.50",
            "--set",
            "tariff.pay_per_km=0.4",
        ]
    )
    capsys.readouterr()
    cli.main(["folders", "net_profit", "--output", str(tmp_path)])
    folders = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert collect_scalar(spark.read.parquet(folders["current"])) == 10.5
    assert collect_scalar(read_stored_table(spark, str(tmp_path), "net_profit")) == 10.5
    assert collect_scalar(spark.read.parquet(folders["superseded"])) is None


@pytest.mark.parametrize(
    ("name", "parameter", "text", "value"),
    [
        ("signups_by_period", "anchor", "2021-01-04", date(2021, 1, 4)),
        ("rating_model", "cutoff", "2022-02-01", date(2022, 2, 1)),
        ("loyalty_report_job", "before_month", "4", 4),
        ("last_purchase_before_joining", "include_join_day", "false", False),
        ("launch_pizza", "pizza_name", "a=b", "a=b"),
    ],
)
def test_parameters_are_cast_to_type_of_default(name, parameter, text, value):
    assert (
        parse_parameters(discover_entry_points()[name], [f"{parameter}={text}"])[
            parameter
        ]
        == value
    )
