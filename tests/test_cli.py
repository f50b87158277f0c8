import json

import pytest

from railwait import catalog, cli, schemas
from railwait.commands.reports import AUDITS
from railwait.sources.tables import table_path
from tests.support import message, record, make_snapshot, write_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the output."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(line: str, status: int = 0) -> str:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_pipeline_end_to_end(run, tmp_path):
    (tmp_path / "feed").write_text(json.dumps([record(60), record(180), 7]))
    (tmp_path / "stations.csv").write_text("station,lat,lon\nQuay,-38.2,0.5\n")
    endpoints = [((tmp_path / "feed").as_uri(), "Red")]
    write_rows(tmp_path / "endpoints", endpoints, schemas.FEED_ENDPOINTS)

    assert json.loads(run("fetch @endpoints @snapshots --archive")) == {
        "answered": 1,
        "failed": 0,
    }
    assert json.loads(run("ingest @snapshots @topic @journal"))["sent"] == 2
    assert json.loads(run("consume @topic @bronze @drained"))["stored"] == 2
    assert json.loads(run("transform @bronze @gold --quarantine @rejects"))["rows"] == 2
    assert "total_records" in run("analyze @gold")
    run("dashboard @gold @stations.csv @dashboard")
    assert json.loads(run("export @gold @staging --files 1")) == {"files": 1}
    assert (
        json.loads(run("upload @staging @store --clock 2024-01-02T23:59"))["uploaded"]
        == 1
    )
    assert (tmp_path / "store/gold/2024/01/02/transformed_0.json").read_text().count(
        "Quay"
    ) == 2
    assert "transformed_0.json" in run("scan staging=@staging")
    assert json.loads(run("uploaded @staging @store @finished")) == {"rows": 1}
    assert json.loads(run("load @store @loaded @loading"))["good_lines"] == 2

    run("stream history @predictions @decoded --bronze @bronze --once")
    assert "|bronze|objects|2|" in run("health @bronze @staging @gold").replace(" ", "")
    inputs = ("endpoints", "snapshots", "topic", "bronze", "staging", "predictions")
    args = (
        " ".join(f"--{name} @{name}" for name in inputs) + " --stations @stations.csv"
    )
    results = {
        audit: json.loads(run(f"audit {audit} {args} --output @found"))
        for audit in AUDITS
    }
    empty_audits = {audit for audit, result in results.items() if not result["rows"]}
    assert empty_audits == {
        "outages",
        "frozen",
        "gaps",
        "unlocated",
        "spellings",
        "strays",
    }

    run("update-daily @predictions @daily")
    run("update-latest @predictions @latest")
    assert "|Red|Quay|2|2.0|60|" in run("read daily @daily").replace(" ", "")
    assert json.loads(run("read latest @latest --output @copy")) == {"rows": 1}

    assert json.loads(run("republish @predictions @topic")) == {"sent": 2}
    assert json.loads(run("backfill @bronze @topic @sound")) == {
        "from_bronze": 2,
        "from_topic": 2,
    }
    assert json.loads(run("dedupe @bronze @gold")) == {"rows": 2}


def test_cycle_reports_every_stage(run, tmp_path):
    write_rows(
        tmp_path / "snapshots/0.parquet",
        [make_snapshot(1, [record()])],
        schemas.FEED_SNAPSHOTS,
    )
    counts, _, report = run("cycle @snapshots @lake").partition("\n")
    assert list(json.loads(counts)) == ["ingest", "consume", "transform"]
    assert "Red" in report


def test_exits_nonzero_when_error_threshold_exceeded(run, tmp_path):
    write_rows(
        tmp_path / "snapshots/0.parquet", [make_snapshot(1, [])], schemas.FEED_SNAPSHOTS
    )
    assert "every run failed" in run("ingest @snapshots @out @journal", status=1)
    assert "every run failed" in run("cycle @snapshots @lake", status=1)

    write_rows(tmp_path / "endpoints", [("no address", "Red")], schemas.FEED_ENDPOINTS)
    assert "all 1 requests failed" in run("fetch @endpoints @failures", status=1)
    assert list(tmp_path.glob("failures/*/*.parquet"))

    write_rows(tmp_path / "topic/0.parquet", [message(0, "{")], schemas.TOPIC_MESSAGES)
    assert "budget of 0" in run(
        "consume @topic @bronze @progress --max-errors 0", status=1
    )
    assert json.loads(run("malformed @topic @quarantine")) == {"rows": 1}


def test_stream_reports_missing_inputs(run):
    assert "--topic and --stations" in run("stream bands @output @progress", status=1)


def test_lists_and_runs_named_queries(run, odd_data):
    assert len(run("--queries").splitlines()) == len(catalog.discover_queries())
    assert json.loads(run(f"query wait_summary {odd_data} --output @result")) == {
        "rows": 1
    }
    assert "no query" in run(f"query nonsense {odd_data}", status=1)


def test_archive_compaction_is_idempotent(run, odd_data):
    archive = table_path(odd_data, "bronze_files")
    assert json.loads(run(f"compact {archive} @table"))["added"] > 0
    assert json.loads(run(f"compact {archive} @table")) == {"added": 0}


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "positional arguments" in capsys.readouterr().out
