"""Resumable workflow that publishes, archives and reports on uploaded viewing logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from airtime.operators.upsert import filter_new_rows
from airtime.plans.stages import stage
from airtime.plans.uploads import build_record_payloads, store_malformed_lines
from airtime.schemas import VIEW_SCHEMA
from airtime.sources.catalog import create_scratch_database
from airtime.sources.csv_files import register_raw_table
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import add_broker_metadata
from airtime.sources.sinks import FolderSink, Sink
from airtime.sources.uploads import read_landing_lines, read_lines, with_fields
from airtime.sources.versioned import Step, VersionedTable
from airtime.streaming.ingest import start_ingest
from airtime.streaming.runner import StreamSettings
from airtime.workspace import scratch_folder

DAILY_REGIONS_SQL = """
    SELECT CAST(timestamp AS DATE) AS view_date, region, count(*) AS views,
           count(DISTINCT user_id) AS unique_viewers, sum(duration_minutes) AS watch_minutes
    FROM IDENTIFIER(:archive)
    GROUP BY ALL"""

_WORKFLOW_NAME = "Viewership workflow"
_LEDGER_SCHEMA = StructType().add("file_id", LongType())


def viewership_workflow(
    spark: SparkSession,
    uploads: str | DataFrame,
    folder: str,
    name: str,
    warehouse: Sink | None = None,
    warehouse_is_optional: bool = False,
) -> VersionedTable:
    """Publish viewing logs, stream them into the archive table ``name``, and write a daily report.

    ``uploads`` is either a folder searched recursively for CSV files, or unparsed lines from the
    ``airtime.sources.uploads`` readers. Stage output is written under ``folder``. A rerun resumes
    after a failure and picks up new files; each file is published only once, so uploads must be
    immutable after landing. An optional warehouse's failure is only logged; any other failure
    raises ``StageFailure``.
    """
    stream = Endpoint.parquet(f"{folder}/records", recursiveFileLookup="true")
    archive_path = f"{folder}/archive"
    with stage(_WORKFLOW_NAME, "publish"):
        lines = (
            read_lines(spark, uploads, parsed=False)
            if isinstance(uploads, str)
            else uploads
        )
        _publish_once(lines, stream, f"{folder}/published", f"{folder}/rejects")
    with stage(_WORKFLOW_NAME, "ingest"):
        settings = StreamSettings(f"{folder}/checkpoint", interval=None)
        optional_sinks = ["warehouse"] if warehouse_is_optional else []
        start_ingest(
            spark,
            stream,
            warehouse,
            archive_path,
            f"{folder}/quarantine",
            settings,
            optional=optional_sinks,
        ).awaitTermination()
    with stage(_WORKFLOW_NAME, "register"):
        register_raw_table(spark, name, archive_path, VIEW_SCHEMA, header=False)
    with stage(_WORKFLOW_NAME, "report"):
        report = spark.sql(DAILY_REGIONS_SQL, args={"archive": name})
        report_table = VersionedTable.create(
            spark, f"{folder}/daily_report", report.schema
        )
        report_table.replace(report)
    return report_table


def _publish_once(
    lines: DataFrame, stream: Endpoint, ledger_path: str, rejects_path: str
) -> None:
    """Publish files missing from the ledger as a single batch, then record them in the ledger.

    The ledger version is the batch ID, so a retry can recover a published but unrecorded batch.
    """
    spark = lines.sparkSession
    sink = FolderSink(stream.options["path"]).create(spark)
    ledger = VersionedTable.create(spark, ledger_path, _LEDGER_SCHEMA)

    def record_published_batch() -> None:
        batch = sink.batch(Step("publish", ledger.version))
        if batch.is_complete(spark):
            ledger.append(batch.read(spark, _LEDGER_SCHEMA).distinct())

    record_published_batch()
    pending_lines = with_fields(
        filter_new_rows(ledger.read(), lines, "file_id") if ledger.version else lines
    )
    store_malformed_lines(pending_lines, rejects_path)
    payloads = build_record_payloads(pending_lines)
    if not payloads.isEmpty():
        sink(add_broker_metadata(payloads, stream), Step("publish", ledger.version))
        record_published_batch()


def run_viewership_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all uploaded logs and return views, viewers and watch time by date and region."""
    folder = scratch_folder(spark, "workflow")
    table_name = f"{create_scratch_database(spark, folder)}.archived_views"
    lines = read_landing_lines(spark, data_dir, "viewership_logs", parsed=False)
    return viewership_workflow(spark, lines, folder, table_name).read()
