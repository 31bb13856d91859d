"""Test the command-line interface."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests.tables import make_activity, write_source
from waymeter import cli
from waymeter.jobs import JOBS


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert (
        parse("route_coverage in --output out --radius-m 50".split()).radius_m == 50.0
    )
    assert parse("radius_sensitivity in --radii-m 10 20".split()).radii_m == [10, 20]
    assert parse("sync_database_tables jdbc:x --spatial".split()).spatial is True
    options = parse(
        "drain_ledger_in_batches in --batch-size 7 --as-of 2030-01-01T00:00Z".split()
    )
    assert (options.batch_size, options.as_of) == (7, datetime(2030, 1, 1, tzinfo=UTC))


def test_runs_job_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = write_source(
        tmp_path, activities=[make_activity(1, [(0.0, 0.0), (0.0, 0.01)])]
    )
    cli.main(["track_lengths", source, "--result", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["points"].to_pylist() == [2]
