"""Test the command-line interface."""

from unittest.mock import Mock

import pytest

from estatehub.cli import main
from estatehub.jobs import all_jobs
from estatehub.settings import DEMO_SECRET, SECRET_ENV_VAR
from tests.support import values


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())


def test_lists_feeds_with_destinations(capsys):
    assert main(["feeds"]) == 0
    assert "table manager/customers by id" in capsys.readouterr().out


def test_http_config_file_enables_http_sender(spark, tmp_path, monkeypatch):
    job = Mock()
    monkeypatch.setitem(all_jobs(), "message_delivery", job)
    (tmp_path / "http.json").write_text(
        '{"base_urls": {"credit": "https://crm.example"}}'
    )
    main(
        [
            "run",
            "message_delivery",
            "--input",
            "landed",
            "--http",
            str(tmp_path / "http.json"),
        ]
    )
    assert job.call_args.kwargs["sender"].base_urls == {"credit": "https://crm.example"}


def test_persistent_store_requires_as_of_date_and_secret(monkeypatch):
    command = ["run", "hub_refresh", "--input", "landed", "--store", "hub"]
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main([*command, "--as-of", "2026-01-01"])
    monkeypatch.setenv(SECRET_ENV_VAR, DEMO_SECRET)
    with pytest.raises(SystemExit):
        main(command)


def test_run_accepts_settings_and_job_specific_options(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv(SECRET_ENV_VAR, DEMO_SECRET)
    path_args = {
        "--input": data_dir / "sf0.001",
        "--store": tmp_path,
        "--output": tmp_path / "out",
    }
    options = [
        "--as-of",
        "2025-12-31",
        "--pause",
        "portal",
        "--set",
        'feeds=["invoice_feed"]',
    ]
    assert (
        main(
            [
                "run",
                "hub_refresh",
                *(f"{k}={v}" for k, v in path_args.items()),
                *options,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "feed") == ["invoice_feed"]
    assert [path.name for path in (tmp_path / "destinations").iterdir()] == ["manager"]
