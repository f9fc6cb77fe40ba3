"""Sources and sinks, defined by a Spark data source format and its options."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtime.sources import filesystem

_FILE_FORMATS = ("parquet", "orc", "csv", "json", "text")

# Default cap on micro-batch size when a stream processes a backlog of files.
_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Endpoint:
    """A directory, database table, topic or other resource accessed through a Spark connector.

    The caller supplies the connection options. They are excluded from ``repr`` to keep passwords
    out of logs.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def parquet(cls, path: str, **options: str) -> "Endpoint":
        """Create an endpoint for a Parquet file or directory."""
        return cls("parquet", {"path": path, **options})

    @classmethod
    def jdbc(cls, url: str, table: str, **properties: str) -> "Endpoint":
        """Create a JDBC endpoint. Pass ``partitionColumn`` and its bounds for large tables."""
        return cls("jdbc", {"url": url, "dbtable": table, **properties})

    @property
    def is_files(self) -> bool:
        """Whether this endpoint uses a file-based format."""
        return self.format in _FILE_FORMATS

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all rows in a single scan that allows predicate pushdown and column pruning."""
        return spark.read.load(format=self.format, schema=schema, **self.options)

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read as a stream. File sources use ``schema``; other connectors provide their own."""
        if not self.is_files:
            return spark.readStream.load(format=self.format, **self.options)
        options = dict(self.options)
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(_BYTES_PER_BATCH))
        path = options["path"]
        if filesystem.is_file(spark, path):
            # The file stream source only accepts directories and globs, so make the path a glob.
            options["path"] = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.load(format=self.format, schema=schema, **options)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table or directory if it does not exist."""
        df.write.save(format=self.format, mode="append", **self.options)
