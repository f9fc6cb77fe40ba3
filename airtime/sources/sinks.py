"""Idempotent, append-only streaming sinks. Replaying a micro-batch does not create duplicates."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airtime.sources import catalog, filesystem
from airtime.sources.csv_files import CSV_DIALECT
from airtime.sources.endpoints import Endpoint
from airtime.sources.versioned import Step
from airtime.workspace import unique_name

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, Step], None]

_MANIFEST_FILE = "_FILES"


def _batch_name(step: Step) -> str:
    return f"{step.writer}-{step.number:010d}"


@dataclass(frozen=True)
class FolderSink:
    """A sink that stages each batch in a hidden subdirectory and commits it by renaming.

    Directory renames are not atomic on object stores, so each batch includes a file manifest. If a
    replay finds files missing, it moves the partial output to a hidden path and rewrites the batch.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def csv(cls, path: str, **options: str) -> "FolderSink":
        """Create a sink that writes headerless CSV files.

        All fields are quoted so readers do not strip a leading BOM from a file's first field.
        Malformed lines fail the read instead of being parsed as nulls.
        """
        return cls(
            path,
            "csv",
            {**CSV_DIALECT, "quoteAll": "true", "mode": "FAILFAST", **options},
        )

    def create(self, spark: SparkSession) -> "FolderSink":
        """Create the directory if needed, so it can be read before the first batch."""
        filesystem.make_folder(spark, self.path)
        return self

    def __call__(self, rows: DataFrame, step: Step) -> None:
        if not self.batch(step).is_complete(rows.sparkSession):
            self.put(rows, _batch_name(step))

    def batch(self, step: Step) -> "FolderSink":
        """Return a sink for one batch's subdirectory, which may not exist yet."""
        return replace(self, path=f"{self.path}/{_batch_name(step)}")

    def put(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows`` to the ``batch`` subdirectory, moving existing data to a hidden backup."""
        spark = rows.sparkSession
        batch_dir = f"{self.path}/{batch}"
        staging_dir = f"{self.path}/{unique_name('_draft')}"
        rows.write.options(**self.options).save(staging_dir, self.format)
        manifest = "\n".join(filesystem.list_names(spark, staging_dir))
        filesystem.write_file(
            spark, f"{staging_dir}/{_MANIFEST_FILE}", manifest.encode()
        )
        if filesystem.exists(spark, batch_dir):
            filesystem.publish(
                spark, batch_dir, f"{self.path}/{unique_name(f'_replaced_{batch}')}"
            )
        filesystem.publish(spark, staging_dir, batch_dir)

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether this batch directory has a manifest that matches its files."""
        if not filesystem.exists(spark, f"{self.path}/{_MANIFEST_FILE}"):
            return False
        expected_files = filesystem.read_text(
            spark, f"{self.path}/{_MANIFEST_FILE}"
        ).splitlines()
        return expected_files == filesystem.list_names(spark, self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed batches."""
        return spark.read.load(
            self.path, self.format, schema, recursiveFileLookup="true", **self.options
        )


@dataclass(frozen=True)
class TableSink:
    """A sink that writes to a Parquet table in the catalog."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType, location: str
    ) -> "TableSink":
        """Return a sink, creating the table if needed. Raise if an existing one is incompatible."""
        catalog.create_table(
            spark, name, schema, location, options={"recursiveFileLookup": "true"}
        )
        metadata = catalog.describe_table(spark, name)
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        is_compatible = (
            metadata.get("provider", "").lower() == "parquet"
            and options.get("recursivefilelookup", "").lower() == "true"
            and catalog.is_located_at(spark, name, location)
            and not catalog.get_added_columns(spark.table(name).schema, schema)
        )
        if not is_compatible:
            raise ValueError(
                f"{name} exists, but is not a Parquet table of these columns that reads the "
                f"subfolders of {location}."
            )
        return cls(spark, name, location)

    def __call__(self, rows: DataFrame, step: Step) -> None:
        FolderSink(self.location)(rows, step)
        self.spark.catalog.refreshTable(self.name)


@dataclass
class DatabaseSink:
    """A sink that writes to an external database or warehouse table with a unique ``key``.

    Tasks commit independently, so a failed batch may be partially written. Rows are tagged with
    ``batch_id``, and the first batch after startup or a failure inserts only the missing rows.
    """

    table: Endpoint
    key: str
    _next_new_step: Step | None = field(default=None, init=False, repr=False)

    def __call__(self, rows: DataFrame, step: Step) -> None:
        rows = rows.withColumn("batch_id", lit(step.number).cast("bigint"))
        if step != self._next_new_step:
            self.table.append(rows.limit(0))
            existing_df = self.table.read(rows.sparkSession).filter(
                col("batch_id") == step.number
            )
            rows = rows.join(existing_df.select(self.key), self.key, "left_anti")
        self._next_new_step = None
        self.table.append(rows)
        self._next_new_step = Step(step.writer, step.number + 1)


class SinkFailure(RuntimeError):
    """Raised when at least one required sink fails to write a batch."""


def fan_out(
    batch: DataFrame,
    step: Step,
    sinks: Mapping[str, Sink],
    optional: Collection[str] = (),
) -> None:
    """Attempt to write a batch to every sink, then raise if any required sink failed.

    Raising prevents the stream from committing the batch, so a restart replays it to the sinks that
    failed. Failures in ``optional`` sinks are only logged.
    """
    failures: dict[str, Exception] = {}
    for name, sink in sinks.items():
        try:
            sink(batch, step)
        except Exception as error:
            log.exception("Batch %d: writing to %s failed", step.number, name)
            if name not in optional:
                failures[name] = error
    if failures:
        cause = next(iter(failures.values()))
        raise SinkFailure(
            f"Batch {step.number} did not reach: {', '.join(failures)}"
        ) from cause
