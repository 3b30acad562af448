import json

import pytest

from everwas.cli import main
from everwas.servicedesk.schemas import SCHEMAS
from tests.building import batch, create_df, read_stored_shorthand


@pytest.fixture
def command(spark, warehouse, tmp_path, capsys):
    for table in ("id_log", "table_ids", "sync_log"):
        warehouse.materialize(table, create_df(spark, [], SCHEMAS[table]))
    config_path = tmp_path / "warehouse.toml"
    config_path.write_text(
        f'database = "{warehouse.database}"\n[delete_logs]\n[tables.item]\nprimary_key = ["id"]\n'
    )

    def run_cli(*args: str) -> tuple[int, list[str]]:
        exit_code = main([str(config_path), *args])
        return exit_code, [
            json.loads(line)["outcome"] for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_table_lifecycle(spark, warehouse, command):
    warehouse.materialize("item_incr", batch(spark, {1: "1@4", 2: "1@4", None: "1@4"}))
    assert command("preflight") == (1, ["missing_history"])
    assert command("validate") == (1, ["missing_history"])
    assert command("create", "item") == (0, ["done"])
    assert command("load", "--run-id", "night") == (1, ["count_mismatch"])
    assert command("quarantine") == (0, ["published"])
    warehouse.append("item_incr", batch(spark, {1: "2@5"}))
    assert command("backlog") == (0, ["published"])
    warehouse.append(
        "sync_log",
        create_df(spark, [(2, "item", 0, "east", None)], SCHEMAS["sync_log"]),
    )
    assert command("deletes") == (0, ["done"])
    assert command("validate") == (0, ["sound"])
    assert read_stored_shorthand(warehouse) == {1: "[1@4] 2@5", 2: "[1@4]x"}
    assert command("archive", "--keep-days", "0") == (0, ["done"])
    assert read_stored_shorthand(warehouse) == {1: "2@5", 2: "[1@4]x"}


def test_rejects_unknown_table(command):
    with pytest.raises(SystemExit):
        command("load", "other")
