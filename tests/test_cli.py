"""Tests for the command-line interface. The shop data and the credential are synthetic."""

from pathlib import Path

import pytest

from tests.records import (
    make_customer,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_exports,
)
from tillworks.cli import main
from tillworks.session import unique_name


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Return a directory containing the exports, landing zone and tables of one successful run."""
    folder = tmp_path_factory.mktemp("cli")
    write_exports(
        folder / "exports",
        customers=[make_customer("c1"), make_customer("c2"), make_customer(None)],
        products=[make_product("p1")],
        orders=[
            make_order("o1"),
            make_order("o2", 2, customer_id="c2", order_total=25.0),
            make_order(None),
        ],
        order_items=[make_order_item("i1")],
        lines=[
            {
                "entity": "orders",
                "batch_no": 4,
                "line": '{"link": "https://files.test/a?sig=hush"}',
            }
        ],
    )
    assert (
        main(
            [
                "run",
                f"--exports={folder}/exports",
                f"--landing={folder}/landing",
                *tables(folder),
            ],
            spark,
        )
        == 0
    )
    return folder


def tables(folder: Path, name: str = "tables") -> list[str]:
    """Return the `--schema` and `--location` arguments.

    Each call uses a unique schema name, so the command starts from the files alone, as in a new session.
    """
    return [f"--schema={unique_name('shop')}", f"--location={folder / name}"]


def test_validate_sets_exit_status(spark, folder, capsys):
    assert main(["validate", *tables(folder)], spark) == 0
    assert main(["validate", *tables(folder, "nothing")], spark) == 1
    assert "exists on silver_orders" in capsys.readouterr().err


def test_rerun_is_idempotent_except_for_run_log(spark, folder):
    def list_part_files() -> set[Path]:
        return {
            path
            for path in folder.rglob("part-*")
            if not {"refresh_run_log", "_pending"} & set(path.parts)
        }

    files_before = list_part_files()
    assert (
        main(
            [
                "run",
                f"--exports={folder}/exports",
                f"--landing={folder}/landing",
                *tables(folder),
            ],
            spark,
        )
        == 0
    )
    assert list_part_files() == files_before


def test_sql_and_named_queries_read_stored_tables(spark, folder, tmp_path):
    main(
        [
            "sql",
            "SELECT revenue FROM gold_daily_sales",
            *tables(folder),
            f"--output={tmp_path}/sql",
        ],
        spark,
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sql")) == [(35,)]
    main(
        [
            "query",
            "top_customers",
            "--set=count=1",
            *tables(folder),
            f"--output={tmp_path}/top",
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top"), "customer_id"
    ) == [("c2",)]


def test_query_options_are_cast_to_type_of_default(spark, folder, capsys):
    options = [
        "--set=report_date=2025-01-31",
        "--set=min_idle_days=30",
        f"--exports={folder}/exports",
    ]
    main(["query", "unsold_active_products", *options], spark)
    assert "2025-01-01|       30|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["top_products"], "needs --exports or --schema"),
        (["silver_orders", "--schema=shop"], "needs --exports"),
        (["top_products", "--exports=x", "--set=size=1"], "no option size"),
        (["top_products", "--exports=x", "--set=count=many"], "a value like 100"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["query", *arguments], spark)
    assert complaint in capsys.readouterr().err


def test_query_rejects_exports_for_refreshed_warehouse(spark, folder, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "quarantine_orders",
                f"--exports={folder}/exports",
                *tables(folder),
            ],
            spark,
        )
    assert "omit --exports" in capsys.readouterr().err


def test_streaming_job_reads_stored_tables_and_resumes_from_checkpoint(
    spark, folder, tmp_path
):
    for run in ("first", "second"):
        main(
            [
                "query",
                "stream_dedup_bounded",
                *tables(folder),
                f"--output={tmp_path / run}",
            ],
            spark,
        )
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / run)), "order_id", "emitted"
        ) == [("o1", 1), ("o2", 1)]


def test_full_refresh_removes_withdrawn_batch(spark, folder, tmp_path, capsys):
    landing_arg = f"--landing={tmp_path}/landing"
    main(["land", f"--exports={folder}/exports", landing_arg], spark)
    main(["refresh", landing_arg, *tables(tmp_path), "--feeds", "orders"], spark)
    main(["withdraw", landing_arg, "orders", "2"], spark)
    main(
        [
            "refresh",
            landing_arg,
            *tables(tmp_path),
            "--full-refresh",
            "--feeds",
            "orders",
        ],
        spark,
    )
    main(["compact", *tables(tmp_path)], spark)

    main(["sql", "SELECT revenue FROM gold_daily_sales", *tables(tmp_path)], spark)
    assert " 10.00|" in capsys.readouterr().out
    main(["obsolete", *tables(tmp_path)], spark)
    assert {
        line.partition("/tables/")[2] for line in capsys.readouterr().out.split()
    } == {
        "feeds/orders/generation=1",
        "gold_daily_sales/version=1",
        "refresh_run_log/loads/load=1",
        "refresh_run_log/loads/load=2",
    }


def test_scan_fails_on_finding_without_printing_secret(spark, folder, capsys):
    assert main(["scan", f"--exports={folder}/exports"], spark) == 1
    report = capsys.readouterr().err
    assert "1 x storage_signature in landing_lines" in report and "hush" not in report
    assert (
        main(["scan", f"--exports={folder}/exports", "--allow", "orders:4"], spark) == 0
    )


def test_folder_scan_fails_on_secret_in_any_file(spark, folder, tmp_path, capsys):
    (tmp_path / ".env").write_text("AZURE_CLIENT_SECRET=hush")
    assert main(["scan", f"--folder={tmp_path}"], spark) == 1
    report = capsys.readouterr().err
    assert "client_secret in .env" in report and "hush" not in report
    assert main(["scan", f"--folder={tmp_path}", "--allow-files", ".env"], spark) == 0
    assert main(["scan", f"--folder={folder}/landing"], spark) == 0


def test_tables_support_column_promotion_and_clustering(
    spark, folder, tmp_path, capsys
):
    main(
        [
            "refresh",
            f"--landing={folder}/landing",
            *tables(tmp_path),
            "--feeds",
            "orders",
            "--skip-gold",
        ],
        spark,
    )
    main(["promote", "orders", "gift", "boolean", *tables(tmp_path)], spark)
    main(
        ["cluster", "bronze_orders", "order_total", "--clusters=2", *tables(tmp_path)],
        spark,
    )
    statement = "SELECT count(*) AS stored, count(gift) AS gifts FROM bronze_orders"
    main(["sql", statement, *tables(tmp_path), f"--output={tmp_path}/counts"], spark)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [(3, 0)]
    main(["obsolete", "--scratch", *tables(tmp_path)], spark)
    assert "/tillworks/stage_" in capsys.readouterr().out
