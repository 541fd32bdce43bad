"""Read line-oriented text files in order and write them with exact file names.

The plain text format is used throughout, because CSV would drop blank lines and quote empty fields.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import sum_preceding, with_running_aggregates
from freightflow.session import for_many_files
from freightflow.sources import files
from freightflow.sources.scratch import save, save_as_table
from freightflow.sources.tables import literal_table

WHOLE_FILE_BYTES = 1024 * 1024


def read_lines(
    spark: SparkSession, path: str, skipped: str | None = None, **options: str | bool
) -> DataFrame:
    """Recursively read the lines of all files under a path or glob pattern. The result is empty if nothing matches.

    The columns are ``path``, ``line``, ``split`` (the byte offset of the input split) and ``line_id``,
    which increases within a split. LF, CRLF and CR are all line terminators, unless overridden by
    ``options`` for Spark's text reader. Files whose names end in ``skipped`` are not opened.
    """
    file_filter = (
        ~col("_metadata.file_name").endswith(skipped) if skipped else lit(True)
    )
    try:
        with for_many_files(spark):
            lines = (
                _read_with_text_reader(spark, path, file_filter, **options)
                if options
                else _read_by_file_size(spark, path, file_filter)
            )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_table(
            spark, "path string, split bigint, line_id bigint, line string"
        )
    return lines.selectExpr(
        "path", "split", "monotonically_increasing_id() AS line_id", "line"
    )


def _read_with_text_reader(
    spark: SparkSession,
    paths: str | list[str],
    file_filter: Column,
    **options: str | bool,
) -> DataFrame:
    lines = spark.read.text(paths, recursiveFileLookup=True, **options).where(
        file_filter
    )
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def _read_by_file_size(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Read small files whole as binary, since the text reader's per-file overhead would dominate.

    Large files and those with a possible compression suffix use the text reader, by explicit path if there are few.
    """
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).where(
        file_filter
    )
    max_bytes = min(WHOLE_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
    is_uncompressed = col("_metadata.file_name").endswith(".txt") | ~col(
        "_metadata.file_name"
    ).contains(".")
    is_small = is_uncompressed & (col("_metadata.file_size") <= max_bytes)
    lines = _split_contents(binary_files.where(is_small))
    remaining_files = (
        binary_files.where(~is_small).select("path").take(files.LISTED_AT_ONCE)
    )
    if not remaining_files:
        return lines
    paths = (
        [files.escape_glob(row.path) for row in remaining_files]
        if len(remaining_files) < files.LISTED_AT_ONCE
        else path
    )
    return lines.union(_read_with_text_reader(spark, paths, file_filter & ~is_small))


def _split_contents(binary_files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into lines and strip a leading byte order mark, matching the text reader.

    Splitting would replace invalid UTF-8 bytes, so files containing any are split as Latin-1 to preserve them.
    """
    content_expr = "if(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content) AS content"
    split_expr = r"""if(
        is_valid_utf8(string(content)),
        split(string(content), '\r\n?|\n'),
        transform(split(decode(content, 'ISO-8859-1'), '\r\n?|\n'), piece -> string(encode(piece, 'ISO-8859-1')))
    ) AS pieces"""
    line_expr = "explode(slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))) AS line"
    contents = binary_files.selectExpr("_metadata.file_path AS path", content_expr)
    return contents.selectExpr("path", split_expr).selectExpr(
        "path", "0L AS split", line_expr
    )


def with_line_numbers(lines: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` per group to complete files from ``read_lines``, ordering the files by path.

    The files are read once and materialized. Line numbers are derived from per-split counts to avoid a full sort.
    """
    with for_many_files(lines.sparkSession):
        saved_lines = save_as_table(lines).frame
    splits = saved_lines.groupBy(*partition_by, "path", "split").agg(
        F.min("line_id").alias("first_id"), count("*").alias("count")
    )
    running_counts = with_running_aggregates(
        splits,
        order=["path", "split"],
        within=partition_by,
        n_before=sum_preceding(col("count")),
    )
    offsets = save(
        running_counts.selectExpr("path", "split", "n_before + 1 - first_id AS shift")
    )
    joined = join_lookup(saved_lines, offsets, ["path", "split"], spread_by=["line_id"])
    return joined.select(*lines.columns, expr("line_id + shift AS line_no"))


def write_files(lines: DataFrame, output_dir: str, file_names: Sequence[str]) -> None:
    """Write each ``line`` to ``output_dir/<file_name>`` for all ``file_names``, failing if any already exists.

    No shuffle is performed. Output from a single task becomes a plain file. Output from several tasks becomes
    a directory of part files, which Spark and Hadoop read as if it were one file.
    """
    spark = lines.sparkSession
    for name in file_names:
        files.fail_if_exists(spark, f"{output_dir}/{name}")
    with files.staging_folder(spark, output_dir) as staging_dir:
        lines.select("file_name", "line").write.mode("append").partitionBy(
            "file_name"
        ).text(staging_dir)
        for name in file_names:
            partition_dir = f"{staging_dir}/file_name={name}"
            if files.exists(spark, partition_dir):
                files.publish(
                    spark,
                    files.find_single_file(spark, partition_dir) or partition_dir,
                    f"{output_dir}/{name}",
                )
            else:
                files.create_file(spark, f"{output_dir}/{name}")
