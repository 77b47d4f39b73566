"""End-to-end CLI tests, from unpacking an archive to querying the resulting warehouse."""

import json
import zipfile

import pytest

from claimloom.cli import main
from claimloom.schema.layouts import INSTITUTIONAL, MAIN_CLAIMS, REVENUE
from tests.support.claim_set import ClaimSet, format_fixed_width, write_map_files
from tests.support.results import values


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


def test_processes_release_end_to_end(spark, store, command, tmp_path, monkeypatch):
    sources, incoming = ClaimSet(), ClaimSet()
    sources.patient("P1", program_date="2016-05-01")
    sources.release(1, "2016-12-31")
    incoming.facility_claim("O", "0450", price=250)
    inbox, delivery, maps, warehouse = (
        tmp_path / name for name in ("inbox", "delivery", "maps", "warehouse")
    )
    (inbox / "1").mkdir(parents=True)
    with zipfile.ZipFile(inbox / "1/december.zip", "w") as archive:
        for layout in (MAIN_CLAIMS, INSTITUTIONAL, REVENUE):
            archive.writestr(
                f"{layout.feed}.out",
                format_fixed_width(layout, incoming.tables[f"raw_{layout.feed}"][0])
                + "\n\n",
            )
    write_map_files(maps)
    source_dir = store(sources)

    with pytest.raises(SystemExit, match="fewer than 13 feeds"):
        command("unpack", inbox, delivery)
    assert "Release 1: skipped, 3 feeds." in command(
        "unpack", inbox, delivery, "--min-feeds", 3
    )
    report = command("validate", source_dir, delivery, "--review", tmp_path / "review")
    assert "incomplete" in report and "3 faulty lines" in report
    command("import", source_dir, warehouse, "--map-files", maps)
    assert "raw_revenue_codes" in command("load", delivery, warehouse)
    for step in (
        ["stage"],
        ["categorize"],
        ["profile", "--history"],
        ["backfill"],
        ["facts"],
        ["prune"],
        ["fold"],
    ):
        command(*step, warehouse)

    query = "SELECT * FROM {total_claims} JOIN {patient_snapshot} USING (recipient_id, release_num) WHERE pk = :pk"
    command(
        "sql",
        warehouse,
        query,
        "--parameters",
        '{"pk": 2}',
        "--output",
        tmp_path / "result",
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    columns = ("report_category", "adjusted_price_amt", "month_window", "current_risk")
    assert values(result_df, *columns) == [("ED", 250, 1, "Medium")]
    assert "EMERGENCY_OP" in command("query", "category_cost_rollup", warehouse)

    (maps / "report.csv").rename(maps / "ours.csv")
    (tmp_path / "names.json").write_text('{"report": {"file": "ours.csv"}}')
    assert "new_category2" in command(
        "revise", warehouse, maps, "--map-names", tmp_path / "names.json"
    )
    monkeypatch.setenv("CLAIMLOOM_EXTRACT_SECRET", "made up for the test")
    command("export", warehouse, tmp_path / "extract")
    assert "250.00" in command(
        "sql", tmp_path / "extract", "SELECT * FROM {research_extract}"
    )

    command("rollback", warehouse, 1)
    status = json.loads(command("status", warehouse))
    assert status["staged_releases"] == [1]
    assert any("raw_main_claims" in location for location in status["unused"])


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "risk_profile" in capsys.readouterr().err
