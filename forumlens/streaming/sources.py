"""Raw exports read as streams of files, in arrival order, with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import RAW_SCHEMAS
from forumlens.sources.raw import CSV_EXPORT_OPTIONS


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of raw table ``name`` found at ``path``.

    ``path`` is a folder that files land in, or one file; a single file is
    streamed from its folder with a file-name filter, since stream sources
    watch folders. Files are taken oldest first; ``max_files_per_trigger``
    bounds the size of each micro-batch. CSV exports are read with the same
    options as in batch (header row, multi-line bodies, padding kept).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_EXPORT_OPTIONS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(path).inputFiles()
    base = path.rstrip("/")
    leaf = base.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf):
        folder = base.rsplit("/", 1)[0] or "/"
        return reader.option("pathGlobFilter", leaf).load(folder)
    return reader.load(path)
