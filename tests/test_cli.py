"""Tests for the command-line interface."""

import csv
import inspect
import typing
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from casetally.catalog import JOBS
from casetally.cli import build_parser, build_job_kwargs, main
from casetally.sources.period import PER_RUN
from casetally.sources.workspace import materialize
from tests.builders import make_sale, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path):
    sales = [
        make_sale(
            fecha_venta="2024-03-05",
            direccion="Sur",
            estratificacion="Agua",
            gerencia=' "G" ',
        ),
        make_sale(fecha_venta="2024-03-05", direccion="Sur", estratificacion="Licores"),
        make_sale(fecha_venta="2025-03-05", direccion="Sur", estratificacion="Agua"),
    ]
    return write_tables(tmp_path, {"dm_venta": sales})


def test_every_job_has_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        required_args = [
            f"--{param.name.replace('_', '-')}={param.default}"
            for param in inspect.signature(job).parameters.values()
            if PER_RUN in typing.get_args(param.annotation)
        ]
        job_kwargs = build_job_kwargs(
            job, parser.parse_args([name, "--source=somewhere", *required_args])
        )
        assert job_kwargs == (inspect.getfullargspec(job).kwonlydefaults or {})
    assert all(name in parser.format_help() for name in JOBS)


def test_report_accepts_period_division_and_categories(folder, tmp_path):
    scope_args = "--start 2024-01-01 --end 2024-12-31 --division Sur --categories Agua Maltas".split()
    output_args = ["--output", str(tmp_path / "report"), "--format", "csv"]
    main(["monthly_brand_pack_report", "--source", folder, *scope_args, *output_args])
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert (row["gerencia"], row["mes"], row["PTR_Final"]) == (' "G" ', "03", "100.0")
    assert "Agrupador (Tipo 2.0)" in row


def test_accepts_table_location_and_previews_result(folder, capsys):
    main(["sales_by_year", "--table", f"dm_venta={folder}/dm_venta.parquet"])
    assert "Licores" in capsys.readouterr().out


@pytest.mark.parametrize("period", ["--start=2025-03-05", "--first-month=202503"])
def test_period_option_filters_report(folder, capsys, period):
    main(["sales_by_year", "--source", folder, period])
    preview = capsys.readouterr().out
    assert "2025" in preview
    assert "2024" not in preview


def test_run_cleans_up_only_its_own_intermediate_tables(spark, folder, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(1), "earlier")
    paths_before = set(checkpoint_dir.glob("*/*"))
    main(
        [
            "customer_abc_classes",
            "--source",
            folder,
            "--output",
            str(tmp_path / "classes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "classes")).count() == 2
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_does_not_overwrite_existing_output(folder):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["sales_by_year", "--source", folder, "--output", folder])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("daily_grain_count", "give --source"),
        ("daily_grain_count --source x --start 2030-01-01", "after its end"),
        ("sales_by_year --source x --first-month 2026-01", "yyyyMM"),
        ("daily_grain_count --source x --territory actual", "Unknown view"),
        ("audit_freshness --source x", "required: --as-of"),
        ("close_sales_period --source x", "required: --start, --end"),
        ("daily_grain_count --table sales=x", "NAME=LOCATION"),
        ("daily_grain_count --table dm_cliente=x", "no location for dm_venta"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
