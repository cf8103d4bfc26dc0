"""Small typed lookup tables, maintained manually as CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from estatehub.functions.fields import Field, flag, integer, number, shred, text
from estatehub.sources.polled import get_code_list_entries
from estatehub.storage.store import CSV_OPTIONS
from estatehub.workspace import Workspace

# Without an explicit null marker, Spark cannot distinguish an empty cell from a quoted ''.
_NULL_VALUE_OPTIONS = {"nullValue": r"\N"}


@dataclass(frozen=True)
class Lookup:
    """A lookup's CSV schema, and the matching field mapping for the code list of the same name."""

    name: str
    schema: str
    fields: Mapping[str, Field]


ENERGY_THRESHOLDS = Lookup(
    "energy_threshold",
    "code string, scale bigint, category string, threshold double, grade string",
    {
        "scale": integer("energiskalaid"),
        "category": text("buildingcategoryname"),
        "threshold": number("value"),
        "grade": text("grade"),
    },
)
VENDOR_CLASSES = Lookup(
    "vendor_class", "code string, active boolean", {"active": flag("aktiv")}
)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a semicolon-delimited lookup file. A header or type mismatch fails the job."""
    options = (
        CSV_OPTIONS
        | _NULL_VALUE_OPTIONS
        | {"mode": "FAILFAST", "enforceSchema": "false"}
    )
    return spark.read.schema(schema).options(**options).csv(path)


def load(workspace: Workspace, lookup: Lookup, keep_edition: bool) -> DataFrame:
    """Load a lookup from ``<name>.csv`` in the input folder, falling back to the landed code list.

    With `keep_edition`, the code list is first written to the store as a CSV snapshot and read
    back. This records the values a run used, in a format that can be edited and used as an override.
    """
    override_file = workspace.inputs.folder / f"{lookup.name}.csv"
    if override_file.exists():
        return read_csv(workspace.spark, override_file.path, lookup.schema)
    code_list_df = shred(
        get_code_list_entries(workspace.inputs.table("code_lists"), lookup.name),
        "record",
        lookup.fields,
    )
    if not keep_edition:
        return code_list_df
    snapshot_path = workspace.store.report(
        f"lookups/{lookup.name}", code_list_df, **_NULL_VALUE_OPTIONS
    )
    return read_csv(workspace.spark, snapshot_path, lookup.schema)
