"""Load CSV exports of ownership addresses into a typed landing table, preserving text exactly.

The files are UTF-8 with a header, and quotes inside quoted fields are escaped by doubling. An empty
field is null and ``""`` is an empty string. Fields may span lines, so each file is read by a single
task: split large exports into many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ownergraph.sources.schemas import ID, SOURCE_ID, TEXT
from ownergraph.sources.scratch import materialize, scratch_scope
from ownergraph.sources.tables import Table

EXPORT_COLUMNS = ("address_id", "statementid", "address", "country")
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
INTEGER_PATTERN = r"\A-?[0-9]{1,20}\z"


def write_address_export(df: DataFrame, folder: str) -> None:
    """Write the ``EXPORT_COLUMNS`` of ``df`` to a new folder of CSV files."""
    df.select(*EXPORT_COLUMNS).write.options(**CSV_DIALECT, lineSep="\n").csv(folder)


def read_address_export(
    spark: SparkSession, folder: str, line_end: str = "\n"
) -> DataFrame:
    """Read an export as strings, adding a rejection ``reason`` that is null for valid records.

    The read fails unless the header lists the ``EXPORT_COLUMNS`` in order.
    """
    schema = StructType(
        [StructField(name, TEXT) for name in (*EXPORT_COLUMNS, "raw_record")]
    )
    records = spark.read.options(
        **CSV_DIALECT,
        # An explicit line separator stops the parser from normalizing line breaks inside fields.
        lineSep=line_end,
        multiLine=True,
        # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        columnNameOfCorruptRecord="raw_record",
    ).csv(folder, schema)
    reason = (
        F.when(F.col("raw_record").isNotNull(), "wrong number of fields")
        .when(
            F.col("address_id").try_cast(ID).isNull(),
            "address_id is not a whole number",
        )
        .when(
            ~F.col("statementid").rlike(INTEGER_PATTERN).eqNullSafe(True),
            "statementid is not a whole number of at most 20 digits",
        )
    )
    return records.withColumn("reason", reason)


class AddressLanding:
    """Typed landing table for ownership addresses, with a quarantine table for invalid records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.loaded = Table(spark, f"{folder}/ownership_addresses")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def load(self, export_folder: str, line_end: str = "\n") -> None:
        """Parse an export once and overwrite both tables with its records."""
        with scratch_scope():
            records = materialize(
                read_address_export(self.spark, export_folder, line_end)
            )
            self.quarantine.replace(records.filter(F.col("reason").isNotNull()))
            self.loaded.replace(
                records.filter(F.col("reason").isNull()).select(
                    F.col("address_id").cast(ID),
                    F.col("statementid").cast(SOURCE_ID),
                    "address",
                    "country",
                )
            )

    def outcome(self) -> DataFrame:
        """Return all records from the last load, with ``status`` ``loaded`` or ``quarantined``."""
        loaded = self.loaded.read().withColumn("status", F.lit("loaded"))
        quarantined = self.quarantine.read().select(
            F.col("address_id").try_cast(ID),
            "address",
            "country",
            F.lit("quarantined").alias("status"),
        )
        return loaded.unionByName(quarantined, allowMissingColumns=True)
