from datetime import date, timedelta
from decimal import Decimal

import pytest

from swapmeet import cli
from swapmeet.model import TABLES
from swapmeet.plans.reports.sales import run_delivery_backlog
from swapmeet.sources.tables import read_table
from tests.support import collect_multiset


def test_lists_all_jobs_when_called_without_arguments(capsys):
    cli.main([])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in cli.find_jobs())


def test_job_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "backlog")
    cli.main(
        [
            "delivery_backlog",
            sample_dir,
            "--as-of",
            "2024-05-01",
            "--output",
            output_path,
        ]
    )
    expected = run_delivery_backlog(spark, sample_dir, date(2024, 5, 1))
    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        expected
    )


@pytest.mark.parametrize(
    "arguments, option, value",
    [
        ("top_sales data", "n", 5),
        ("top_sales data --n 3", "n", 3),
        ("top_rated_user_activity data --min-rating 4.9", "min_rating", Decimal("4.9")),
        ("duplicate_payments data --within 1:30:00", "within", timedelta(minutes=90)),
        ("top_sales data --conf a=b=c --conf d=", "conf", [("a", "b=c"), ("d", "")]),
        ("create_tables data --work-dir w --buckets 64", "buckets", 64),
    ],
)
def test_options_are_parsed_to_parameter_types(arguments, option, value):
    assert vars(cli.build_parser().parse_args(arguments.split()))[option] == value


def test_write_job_requires_work_dir(sample_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_users", sample_dir])
    assert "--work-dir" in capsys.readouterr().err


def test_csv_import_loads_latest_export_idempotently(
    spark, sample_dir, awkward_dir, tmp_path
):
    export_dir = str(tmp_path / "exported")
    import_dir = str(tmp_path / "imported")
    cli.main(["export_csv", sample_dir, "--work-dir", export_dir])
    cli.main(["export_csv", awkward_dir, "--work-dir", export_dir])
    cli.main(["import_csv", export_dir, "--work-dir", import_dir])
    cli.main(["import_csv", export_dir, "--work-dir", import_dir])
    for name in TABLES:
        expected = read_table(spark, awkward_dir, name)
        assert collect_multiset(
            read_table(spark, import_dir, name)
        ) == collect_multiset(expected)
