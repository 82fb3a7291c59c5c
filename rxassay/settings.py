"""Library-specific Spark configuration. Set these options with ``--conf`` or ``spark.conf.set``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum number of rows of one key, graph edges or cells of one file assigned to a single task.
TASK_ROWS = IntSetting("spark.rxassay.taskRows", 1_000_000)
# Maximum bytes of one join key's rows assigned to a single task.
TASK_BYTES = IntSetting("spark.rxassay.taskBytes", 256 << 20)
# Broadcast threshold for lookup tables, compared with their measured, uncompressed size.
BROADCAST_BYTES = IntSetting("spark.rxassay.broadcastBytes", 64 << 20)
# Maximum input bytes per streaming micro-batch.
BATCH_BYTES = IntSetting("spark.rxassay.batchBytes", 256 << 30)
# Maximum number of records per block of an input file.
BLOCK_RECORDS = IntSetting("spark.rxassay.blockRecords", 20_000)
# Split size for reading files from a folder. Larger CSV files and JSON arrays are read in multiple splits.
SPLIT_BYTES = IntSetting("spark.rxassay.splitBytes", 4 << 20)
# Maximum number of empty cells materialized per worksheet for cataloging, profiling and repair.
MAX_EMPTY_CELLS = IntSetting("spark.rxassay.emptyCells", 100_000_000)
# Maximum number of URL list lines whose records are extracted and saved in one batch.
BATCH_LINES = IntSetting("spark.rxassay.batchLines", 250_000)
# Row count at which an append table's folder is no longer compacted, and above which a keyed table's bucket is split.
FOLDER_ROWS = IntSetting("spark.rxassay.folderRows", 16_000_000)
# Config key for the default output directory, used when a job isn't given one.
OUTPUT_DIR_KEY = "spark.rxassay.outputDir"
