"""Schemas and readers for the landed inputs.

Each input is ``<name>.parquet`` in the input folder: either a single file or a folder to which new
files are added. Schemas are declared, so nothing is inferred and extra columns are never read. The
exception is ``arrivals``, which is a folder of text files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from estatehub.session import tune_shuffle_partitions
from estatehub.storage.folders import Folder, create_file_stream_reader
from estatehub.storage.tables import content_digest

WORKFLOW_IMAGE_SCHEMA = """
    proc_inst_id_ string, proc_def_key_ string, business_key_ string,
    super_process_instance_id_ string, task_def_key_ string, name_ string, assignee_ string,
    state_ string, delete_reason_ string, start_time_ timestamp, end_time_ timestamp,
    duration_ bigint
"""

SCHEMAS = {
    "webhook_events": """
        seq bigint, received_at timestamp, topic string, entity_key string, signature string,
        payload string
    """,
    "webhook_bodies": "seq bigint, topic string, signature string, body string",
    "polled_entities": "record_id string, entity string, record string",
    "code_lists": "code string, list_name string, record string",
    "poll_responses": """
        response_id bigint, endpoint string, run_no int, fetched_at timestamp, body string
    """,
    "workflow_changes": f"""
        lsn bigint, committed_at timestamp, source_table string, op string, id_ string,
        row_image struct<{WORKFLOW_IMAGE_SCHEMA}>
    """,
    "erp_contracts": """
        record_id string, kontrakt_id string, utleier_id string, kundenummer string,
        byggnummer string, kontrakt_navn string, gyldig_fra timestamp, gyldig_til timestamp,
        leie decimal(18,2), felleskost decimal(18,2), eiendomsskatt decimal(18,2),
        lokal_valuta string, status_kode int
    """,
    "erp_contract_lines": """
        unik_id bigint, kontrakt_nummer string, firma string, navn string, areal double,
        areal_ikke_medregnet double, antall double, leie_enhet string, leie_antall double,
        leie_kost_gruppe int, leie_art_gruppe_n1 string, aarlig_beloep double, status_kode int,
        lopende string, gyldig_fra timestamp, gyldig_til timestamp,
        frist_oppsigelse_leietaker string, frist_oppsigelse_utleier string,
        first_termination_leietaker timestamp, first_termination_utleier timestamp
    """,
    "erp_invoices": """
        seq bigint, run_no int, id string, firma_id string, kunde_nummer string,
        faktura_nummer string, kontraktsnummer string, fakturadato timestamp,
        forfallsdato timestamp, belop decimal(18,2), sum_innbetalt decimal(18,2),
        sum_utestaaende decimal(18,2), sum_utestaaende_forsinket decimal(18,2),
        faktura_sendt_elektronisk int, pdf_filnavn string, fil_finnes boolean
    """,
    "meter_readings": """
        seq bigint, series string, building_id string, meter_id string, customer_number string,
        mnd int, reading_type string, unit string, amount double
    """,
    "legacy_entities": """
        update_no bigint, exported_at timestamp, dataset string, entity_id string,
        version_at timestamp, deleted boolean, entity string
    """,
    "outbound_messages": """
        message_id bigint, published_at timestamp, subscription string, body string,
        responses array<int>
    """,
    "hub_log": "unique_id string, logged_at timestamp, event_type string, info string",
}


class MissingInputError(FileNotFoundError):
    """An input has not landed. Reading it as empty would delete everything downstream."""


class Inputs:
    """Batch and streaming readers for one input folder."""

    def __init__(
        self, spark: SparkSession, input_dir: str, path_overrides: Mapping[str, str]
    ):
        self.spark = spark
        self.folder = Folder(spark, input_dir)
        self._elsewhere = {
            name: Folder(spark, path) for name, path in path_overrides.items()
        }
        self._opened: dict[str, DataFrame] = {}
        self._editions: dict[str, str] = {}
        self.before_opening: Callable[[Folder], object] = lambda location: None

    def require(self, name: str) -> Folder:
        """Return an input's location, raising `MissingInputError` if it is missing or empty."""
        default_location = self.folder / (
            f"{name}.parquet" if name in SCHEMAS else name
        )
        location = self._elsewhere.get(name, default_location)
        if not any(location.names()):
            raise MissingInputError(f"input {name} has not landed at {location.path}")
        return location

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of the input as of its first access in this run."""
        if name not in self._opened:
            location = self._prepare(name)
            self.before_opening(location)
            rows = self.spark.read.schema(SCHEMAS[name]).parquet(location.path)
            self._opened.setdefault(name, rows)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the input as a file stream, oldest files first."""
        location = self._prepare(name)
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            SCHEMAS[name]
        )
        # A file stream requires a folder or a glob, so a single file is passed as a glob.
        source = (
            location.parent / f"{{{location.name}}}" if location.is_file() else location
        )
        return reader.parquet(source.path)

    def lines(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream ``<number>.jsonl`` files as each line's ``value``, file name and split offset."""
        reader = create_file_stream_reader(self.spark, files_per_batch)
        lines = reader.text(
            self._prepare(name).path, pathGlobFilter="[0-9]*.{jsonl,jsonl.gz}"
        )
        return lines.select(
            "value", "_metadata.file_name", "_metadata.file_block_start"
        )

    def edition(self, name: str) -> str:
        """Return a fingerprint of the input's files, cached on first access in this run."""
        return self.edition_at(self.require(name).qualified())

    def edition_at(self, path: str) -> str:
        """Hash the names, sizes and timestamps of the files at `path` without opening them."""
        if path not in self._editions:
            files = Folder(self.spark, path).files()
            self._editions.setdefault(
                path, files.agg(content_digest(*files.columns)).first()[0]
            )
        return self._editions[path]

    def _prepare(self, name: str) -> Folder:
        location = self.require(name)
        tune_shuffle_partitions(self.spark, location.size())
        return location
