"""Tests for the CLI, run against the shared Spark session."""

import pytest

from orderloom import cli
from orderloom.streaming.payments import OrderPayments
from tests.support.comparison import values
from tests.support.rows import write_rows


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    """Return a function that runs a CLI command on a source directory and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(source_dir, *args):
        exit_code = cli.main(
            [*args, "--source", str(source_dir), "--target", str(tmp_path / "target")]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_jobs_command_lists_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "The refund payments of both systems." in capsys.readouterr().out


def test_build_writes_selected_generation(run, sample_dir, tmp_path):
    exit_code, output = run(
        sample_dir, "build", "--generation", "v1", "--marts", "discount_info"
    )
    assert exit_code == 0 and "discount_info" in output
    assert (tmp_path / "target/v1/orders/discount_info").is_dir()


@pytest.mark.parametrize("words", [["build"], ["run", "legacy_refunds"]])
def test_missing_sources_fail_with_error_message(run, tmp_path, words):
    exit_code, output = run(tmp_path / "nowhere", *words)
    assert exit_code == 1 and "legacy_orders is missing" in output


def test_run_writes_result_and_auxiliary_tables(run, sample_dir, tmp_path):
    assert run(sample_dir, "run", "approx_active_buyers")[0] == 0
    assert {path.name for path in (tmp_path / "target").iterdir()} == {
        "approx_active_buyers",
        "buyer_sketches",
    }


def test_refresh_refunds_is_idempotent(run, sources):
    source_dir = sources(
        store_transactions=[{"id": 1, "order_id": 1, "kind": "refund"}]
    )
    assert run(source_dir, "refresh-refunds") == (0, "replaced periods: 2024-03-01\n")
    assert run(source_dir, "refresh-refunds") == (0, "replaced periods: none\n")


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    write_rows(
        tmp_path / "landing/store_transactions/0.parquet",
        "store_transactions",
        [{"id": 1, "order_id": 4}],
    )
    assert run(tmp_path / "landing", "stream", "order_payments")[0] == 0
    assert values(
        OrderPayments(spark, str(tmp_path / "target")).read(), "order_id"
    ) == [4]


def test_sql_diff_and_obsolete_commands_run_on_built_warehouse(
    run, sources, capsys, tmp_path
):
    target = str(tmp_path / "target")
    for code in ("OLD", "NEW"):
        source_dir = sources(
            store_price_rules=[{"id": 1, "discount_codes": [{"code": code}]}]
        )
        run(source_dir, "build", "--marts", "discount_info")
    commands = {
        "NEW": [
            "sql",
            "SELECT discount_code FROM discount_info",
            "--warehouse",
            target,
        ],
        "unchanged_rows": [
            "diff",
            target,
            target,
            "--marts",
            "discount_info",
            "--target",
            str(tmp_path / "diff"),
        ],
        "discount_info/v1": ["obsolete", "--warehouse", target],
    }
    for expected, args in commands.items():
        assert cli.main(args) == 0 and expected in capsys.readouterr().out
