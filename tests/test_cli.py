"""End-to-end CLI tests, from file and database ingestion to warehouse loading."""

import json
from datetime import datetime

import pytest

from quayside.cli import main
from quayside.sinks.warehouse import ConnectorWarehouse
from tests.shop import make_feeds, sale
from tests.support import assert_rows


@pytest.fixture
def quayside(spark, tmp_path, capsys):
    args_file = tmp_path / "staging.args"
    args_file.write_text(
        f"--root '{tmp_path}' --env staging  # a comment\n--run-time 2024-04-05T06:00"
    )

    def run_cli(command, *args):
        status = main([command, f"@{args_file}", *map(str, args)], spark)
        return status, json.loads(capsys.readouterr().out)

    return run_cli


def test_daily_run_with_missing_feeds_publishes_nothing(quayside, tmp_path):
    with pytest.raises(FileNotFoundError, match="transactions, customers, products"):
        quayside("daily")
    assert not (tmp_path / "staging/published").exists()


def test_prod_connector_append_is_idempotent_and_does_not_print_secrets(
    spark, quayside, tmp_path, monkeypatch
):
    for feed, df in make_feeds(spark, sale(1))._asdict().items():
        df.write.parquet(str(tmp_path / f"landed_{feed}.parquet"))
    captured_options = []
    original_append = ConnectorWarehouse.append
    monkeypatch.setattr(
        ConnectorWarehouse,
        "append",
        lambda *args: captured_options.append(args[0].options)
        or original_append(*args),
    )
    # Dummy credentials for this test.
    monkeypatch.setenv("QUAYSIDE_CONNECTOR_USER", "made-up-user")
    monkeypatch.setenv("LOADER_SECRET", "made-up-secret")
    connector_args = [
        "--connector",
        "parquet",
        "--table-option",
        "path",
        "--table-prefix",
        f"{tmp_path}/warehouse/",
    ]
    option_args = [
        "--connector-option",
        "role=LOADER",
        "--connector-secret",
        "password=LOADER_SECRET",
    ]
    for env, day in (("prod", 1), ("prod", 1), ("dev", 2), ("prod", 3)):
        run_args = ["--env", env, "--run-time", f"2024-04-0{day}"]
        status, report = quayside(
            "curate",
            "--tables",
            tmp_path,
            *run_args,
            *connector_args,
            *option_args,
            "--load-mode",
            "append",
        )
        assert status == 0 and "made-up" not in str(report)
    loaded_df = spark.read.parquet(str(tmp_path / "warehouse/FACT_TRANSACTIONS"))
    assert_rows(
        loaded_df.select("transaction_id", "_ingestion_ts"),
        [(1, datetime(2024, 4, day)) for day in (1, 3)],
    )
    assert (
        captured_options[0].items()
        >= {
            "role": "LOADER",
            "user": "made-up-user",
            "password": "made-up-secret",
        }.items()
    )


def test_curate_and_named_query_row_counts_match(quayside, folder):
    _, curate_report = quayside("curate", "--tables", folder)
    _, query_report = quayside(
        "query", "--name", "revenue.daily_revenue", "--tables", folder
    )
    assert curate_report["agg_daily_revenue"]["rows"] == query_report["rows"] > 0


def test_ingestion_prints_its_manifest(quayside, tmp_path):
    (tmp_path / "items.csv").write_text("id\n1\n2\n")
    status, (entry,) = quayside(
        "ingest-csv", "--source", tmp_path / "items.csv", "--target-key", "items"
    )
    assert (status, entry["record_count"], entry["ingestion_timestamp"]) == (
        0,
        2,
        "2024-04-05T06:00:00",
    )
    assert (tmp_path / "staging" / entry["target"]).is_dir()


@pytest.mark.parametrize(("keys", "expected_status"), [((1, 2), 0), ((1, 1), 1)])
def test_validation_exit_code_reflects_critical_rule_failures(
    spark, quayside, tmp_path, keys, expected_status
):
    make_feeds(spark, *map(sale, keys)).transactions.write.parquet(
        str(tmp_path / "sales")
    )
    status, summary = quayside(
        "validate", "--dataset", "sales", "--path", tmp_path / "sales"
    )
    assert status == summary["critical_errors"] == expected_status
    assert (summary["dataset"], summary["total_rules"], len(summary["results"])) == (
        "sales",
        3,
        3,
    )


def test_validation_loads_rules_from_file(quayside, folder):
    dataset_args = [
        "--dataset",
        "landed_products",
        "--path",
        f"{folder}/landed_products.parquet",
    ]
    status, summary = quayside(
        "validate", *dataset_args, "--rules", f"{folder}/validation_rules.parquet"
    )
    assert (status, summary["total_rules"], summary["skipped"]) == (1, 4, 1)


def test_reconciliation_fails_when_datasets_differ(quayside, folder):
    landed_path = f"{folder}/landed_transactions.parquet"
    warehouse_path = f"{folder}/warehouse_transactions.parquet"
    for target_path, expected in (
        (landed_path, (0, "PASS")),
        (warehouse_path, (1, "FAIL")),
    ):
        path_args = ["--source", landed_path, "--target", target_path]
        status, report = quayside(
            "reconcile", "--name", "sales", *path_args, "--sum", "quantity"
        )
        assert (status, report["overall_status"]) == expected and len(
            report["checks"]
        ) == 2
