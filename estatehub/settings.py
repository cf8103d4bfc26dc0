"""Per-run configuration for hub jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Signing secret for the demo data. Deployments set the environment variable instead.
DEMO_SECRET = "demo-hook-secret"
SECRET_ENV_VAR = "ESTATEHUB_WEBHOOK_SECRET"


def _get_webhook_secret() -> str:
    return os.environ.get(SECRET_ENV_VAR, DEMO_SECRET)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` holds credentials and Spark's JDBC options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        store_dir: Shared directory for staging tables, destinations and stream checkpoints. Jobs
            that share it resume from each other's state. If unset, a job starts with empty
            state in a new directory under ``spark.checkpoint.dir``.
        input_paths: Path overrides for inputs outside the input directory, keyed by input name.
        as_of: The date on which leases and rental objects must be valid to count as active.
            Jobs never read the system clock, so reruns are deterministic. Defaults to the last
            day of the demo data.
        paused: Destination systems with delivery paused. They catch up when resumed.
        databases: The database that mirrors each destination system's tables, keyed by system.
        files_per_batch: Maximum input files per micro-batch. By default, one batch processes the
            whole backlog. Jobs that send messages in order always use that default.
        trigger_interval: Trigger interval that keeps streams running, such as "10 seconds". By
            default, streams process the backlog and stop.
        webhook_secret: The signature required on webhook requests.
    """

    store_dir: str | None = None
    input_paths: Mapping[str, str] = field(default_factory=dict)
    as_of: date = date(2025, 12, 31)
    paused: frozenset[str] = frozenset()
    databases: Mapping[str, Database] = field(default_factory=dict)
    files_per_batch: int | None = None
    trigger_interval: str | None = None
    webhook_secret: str = field(default_factory=_get_webhook_secret, repr=False)
