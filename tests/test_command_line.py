"""End-to-end tests that run the jobs through the CLI."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from realyield.cli import main
from realyield.jobs import upkeep
from realyield.jobs.publish import CONTROL_COLUMNS, DatasetPublisher
from realyield.jobs.warehouse import Warehouse
from realyield.queries import catalog
from tests.support import assert_matches_reference_sql, run_reference_sql, day, rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_output_without_overwriting_existing_files(
    spark, datasets, tmp_path
):
    command = [
        "query",
        "quote_board",
        "--data",
        datasets("awkward"),
        "--output",
        str(tmp_path / "board"),
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "board")), datasets("awkward"), "quote_board"
    )


def test_query_preserves_accents_in_non_utf8_locale(spark, datasets, tmp_path):
    query_name = "first_fund_per_wallet"
    output_dir = str(tmp_path / "result")
    subprocess.run(
        [
            sys.executable,
            "-m",
            "realyield",
            "query",
            query_name,
            "--data",
            datasets("awkward"),
            "--output",
            output_dir,
        ],
        cwd=tmp_path,
        env={
            **os.environ,
            "LC_ALL": "POSIX",
            "PYTHONPATH": str(Path(__file__).parents[1]),
        },
        check=True,
        timeout=600,
    )
    assert_matches_reference_sql(
        spark.read.parquet(output_dir), datasets("awkward"), query_name
    )


def test_republishing_dashboard_replaces_every_dataset(spark, datasets, tmp_path):
    command = ["dashboard", "--data", datasets("awkward"), "--output", str(tmp_path)]
    main(command)
    main([*command, "--metric", "rate", "--days", "7", "--fx-type", "Casa quieta"])
    publisher = DatasetPublisher(spark, str(tmp_path))
    assert {path.name for path in tmp_path.glob("[!_]*")} == set(CONTROL_COLUMNS)
    (previous_version_path,) = publisher.earlier("real_gap")
    assert_matches_reference_sql(
        spark.read.parquet(previous_version_path), datasets("awkward"), "real_gap"
    )
    all_files_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(tmp_path / "quote_board")
    )
    assert_matches_reference_sql(all_files_df, datasets("awkward"), "quote_board")
    assert_matches_reference_sql(
        publisher["market_panel"], datasets("awkward"), "market_panel_by_rate"
    )
    assert rows(publisher["period_kpis"], "start_date", "fx_pct") == [
        (day("2024-12-14"), 0)
    ]


def test_report_applies_as_of_fx_type_and_wallet_options(spark, datasets, tmp_path):
    options = [
        "--as-of",
        "2024-12-04",
        "--fx-type",
        "Cripto",
        "--wallets",
        "Alfa",
        "Beta",
    ]
    main(["report", "--data", datasets("awkward"), "--output", str(tmp_path), *options])
    publisher = DatasetPublisher(spark, str(tmp_path))
    assert rows(publisher["daily_returns"].selectExpr("max(panel_date)")) == [
        (day("2024-12-04"),)
    ]
    correlations = dict(
        rows(publisher["benchmark_correlation"], "instrument", "blue_correlation")
    )
    assert list(correlations) == ["Alfa", "Beta", "Dólar Cripto", "Inflación"]
    assert correlations["Dólar Cripto"] == 1


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_stream_loads_landing_files_into_warehouse(
    spark, datasets, tmp_path, file_format
):
    data_dir = datasets("sf0.001")
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    writer = spark.read.parquet(f"{data_dir}/payloads.parquet").write.partitionBy(
        "feed"
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").save(
        landing_dir, file_format
    )
    path_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse_dir,
        "--landing",
        landing_dir,
    ]
    main(["stream", "inflation", *path_args, "--format", file_format])
    loaded_df = Warehouse(spark, warehouse_dir)["inflation"].drop(
        "created_by_feed", "origin"
    )
    assert_matches_reference_sql(loaded_df, data_dir, "load_inflation")


def test_archive_writes_requested_months_idempotently(spark, datasets, tmp_path):
    for months in (["2024-08", "2024-10"], ["2024-10"]):
        main(
            [
                "archive",
                "--data",
                datasets("sf0.001"),
                "--output",
                str(tmp_path),
                "--months",
                *months,
            ]
        )
    totals_df = upkeep.monthly_control_totals(
        upkeep.PriceArchive(spark, str(tmp_path)).read()
    )
    expected = run_reference_sql(
        datasets("sf0.001"), "archive_prices_by_month"
    ).fetchall()
    assert rows(totals_df) == sorted(
        row for row in expected if row[0] in (day("2024-08-01"), day("2024-10-01"))
    )
