"""Writers for reports and tables.

Reports are small (one row per advertiser and event type), and each is
delivered as one ordered CSV file with a header: the rows are moved to one
partition first and sorted inside it, since sorting and then shuffling would
not keep the order. Writes fail when the target exists unless a mode is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_report(df: DataFrame, path: str, order_by: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as a single header CSV part file under ``path``, sorted.

    Text is written exactly: Spark's CSV writer trims surrounding spaces by
    default, which would merge 'click ' into 'click'. Quotes inside a field are
    doubled, as in RFC 4180.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report` with its fixed schema.

    Reports hold no nulls, so no text stands for null: an empty quoted field
    reads back as empty text, as written.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a parquet table; with ``partition_by`` and mode
    ``overwrite``, only partitions present in ``df`` are replaced. Zstandard
    takes about half the space of the default for columns of random ids."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def filesystem_for(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme Spark reads)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = filesystem_for(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a written folder carries its success marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def single_part_file(spark: SparkSession, folder: str) -> str:
    """Path of the only data file Spark wrote into ``folder``."""
    fs, p = filesystem_for(spark, folder)
    parts = [
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file to ``target`` (any file system Spark can reach), failing
    if the target exists; the copy is written beside it and renamed in."""
    sfs, src = filesystem_for(spark, source)
    tfs, dst = filesystem_for(spark, target)
    if tfs.exists(dst):
        raise FileExistsError(target)
    jvm = spark.sparkContext._jvm
    # A published report is a plain file; no checksum side file next to it.
    tfs.setWriteChecksum(False)
    tmp = jvm.org.apache.hadoop.fs.Path(target + ".inprogress")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, src, tfs, tmp, False, True, conf)
    if not tfs.rename(tmp, dst):
        raise RuntimeError(f"could not publish {target}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = filesystem_for(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
