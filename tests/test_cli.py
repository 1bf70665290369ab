from __future__ import annotations

import pytest

from lendtally.cli import main
from tests.builders import (
    PARTIES,
    entry,
    make_instalment,
    loan,
    add_line_numbers,
    make_request,
)
from tests.compare import read_csv_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns the records it exports to CSV."""

    def run_command(*argv) -> list[str]:
        main([*map(str, argv), "--csv", str(tmp_path / "shown")], spark)
        csv_files = read_csv_files(capsys.readouterr().out.strip())
        return sorted(
            " ".join(record) for csv_file in csv_files for record in csv_file[1:]
        )

    return run_command


def test_end_to_end_from_load_to_month_end_close(run, folder_of, tmp_path):
    input_dir = folder_of(
        raw_companies=add_line_numbers(PARTIES),
        raw_loans=add_line_numbers([loan(1)]),
        raw_schedule=add_line_numbers([make_instalment(1, "2026-01-15")]),
        raw_transactions=add_line_numbers(
            [entry(1, "2025-10-01", "DISBURSEMENT"), entry(2, "2025-10-01")]
        ),
        posting_requests=[make_request(1, amount="99.50"), make_request(2, amount="0")],
    )
    common_args = "--store", tmp_path / "store", "--clock", "2026-02-05T07:00:00+01:00"
    assert "raw_transactions ORPHAN 1" in run(
        "load", *common_args, "--input", input_dir
    )
    assert run("post", *common_args, "--input", input_dir) == [
        " 1",
        "Amount must be > 0 1",
    ]
    assert run(
        "accrue", *common_args, "--month", "2025-11-09", "--through", "2025-12-09"
    ) == ["2025-11-01 1", "2025-12-01 1"]
    assert run("audit", *common_args, "--shortfall-tolerance", "0.50") == ["R001 1"]
    assert run(
        "close", *common_args, "--input", input_dir, "--month", "2026-01-31"
    ) == ["R001 1", "R002 1"]
    assert run(
        "close",
        *common_args,
        "--input",
        input_dir,
        "--month",
        "2026-01-31",
        "--shortfall-tolerance",
        "1",
    ) == ["R001 1"]
    assert "vw_findings 1" in run("register", *common_args, "closed_book")
    assert run(
        "sql", *common_args, "SELECT max(created_at), count(*) FROM loan_transactions"
    ) == ["2026-02-05 06:00:00 2"]
