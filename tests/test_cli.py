"""End-to-end CLI tests on a small helpdesk dataset."""

from datetime import date
from functools import partial

import pytest

from tests.support.frames import write_table
from ticket_marts.cli import main
from ticket_marts.plans.export import read_export
from ticket_marts.plans.queries import run_history

HEADER = "ticket_id,department_id,agent_id,created_at\n"


def call(sql_name, command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([f"--sql-name={sql_name}", command, *flags])


def test_trains_model_and_scores_later_tickets(spark, odd_data, tmp_path):
    run_cli = partial(
        call, "ml", model="department_routing", data=odd_data, model_dir=tmp_path / "m"
    )
    assert run_cli("train", before="2025-03-01") == 0
    assert run_cli("score", since="2025-03-20", output=tmp_path / "scores") == 0
    assert spark.read.parquet(str(tmp_path / "scores")).dropna().count() > 0


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "Which departments breach their SLA" in capsys.readouterr().out


def test_daily_run_requires_as_of(capsys):
    with pytest.raises(SystemExit):
        main(["daily", "--warehouse", "w", "--data", "d"])
    assert "--as-of" in capsys.readouterr().err
