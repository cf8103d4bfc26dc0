"""A PySpark integration hub for property management.

Raw webhooks, polls and change logs are loaded into keyed staging tables (`sources`), merged into
shared entities (`marts`), and published as tables and messages (`feeds`, `sinks`, `delivery`).
Every job is a function of ``(spark, input_dir, settings)`` that returns a DataFrame.
"""

from estatehub.settings import Settings

__all__ = ["Settings"]
