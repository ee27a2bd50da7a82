"""CSV I/O for the two feed layouts: statistics office exports and plain table dumps."""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourtide.functions.numbers import parse_figure
from labourtide.session import default_config, create_small_dataframe
from labourtide.settings import DEFAULTS, Settings
from labourtide.sources import files
from labourtide.sources.schemas import Feed

# Quotes are escaped by doubling, and whitespace in fields is preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileLayout:
    """The encoding, header and footer structure of a CSV file format.

    Attributes:
        encoding: The file's character encoding.
        heading_lines: Number of leading lines to skip, regardless of content.
        has_footer: Whether footer notes follow the data. They can only be detected by their lack of an in-range year.
    """

    encoding: str
    heading_lines: int
    has_footer: bool

    def is_data(self, settings: Settings) -> Column:
        """Return a predicate that matches data records among the parsed lines after the header."""
        if self.has_footer:
            return F.col("year_text").isin([str(year) for year in settings.years])
        return F.col("line") != ""


# An export has nine lines of preamble before its header.
EXPORT_LAYOUT = FileLayout("ISO-8859-1", heading_lines=10, has_footer=True)
DUMP_LAYOUT = FileLayout("UTF-8", heading_lines=1, has_footer=False)


def feed_folder(folder: str, feed: Feed) -> str:
    """Return a feed's partition path within a delivery directory."""
    return f"{folder}/feed={feed.name}"


def read_feed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    layout: FileLayout,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read a feed's raw records from a delivery directory. Return an empty DataFrame if the feed has no files."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No delivery folder at {folder}")
    if not files.exists(spark, feed_folder(folder, feed)):
        return create_small_dataframe(spark, [], feed.schema)
    lines = read_lines(spark, feed_folder(folder, feed), layout)
    return (
        parse_lines(lines, [feed])
        .filter(layout.is_data(settings))
        .select(*feed.columns)
    )


def read_lines(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Read the lines after each file's header into column ``line``. Files may be compressed and of any size.

    Spark's CSV reader cannot skip a preamble, so this scans twice: first to count the lines in each input split and
    locate the end of each header, then to drop the lines up to that point. No lines are shuffled, and the broadcast
    has one row per split, like Spark's own scan plan. The read fails unless both scans use the same splits, which
    ``fixed_input_splits`` ensures even when the executor count changes.
    """
    block_start = F.col("_metadata.file_block_start")
    lines = spark.read.text(folder, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        block_start.alias("start"),
        F.xxhash64("_metadata.file_path", block_start).alias("block"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    blocks = lines.groupBy("file", "start").agg(
        F.min("arrival").alias("first"), F.count("*").alias("size")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file").orderBy("start")
    ) - F.col("size")
    lines_to_skip = (layout.heading_lines - line_offset).alias("heading")
    blocks = blocks.select(
        F.xxhash64("file", "start").alias("block"), "first", "size", lines_to_skip
    )

    index_in_block = F.col("arrival") - F.col("first")
    is_data = F.when(
        index_in_block.between(0, F.col("size") - 1), index_in_block >= F.col("heading")
    )
    data_lines = lines.join(F.broadcast(blocks), "block", "left").filter(
        is_data.otherwise(
            F.raise_error(
                f"The files in {folder} changed, or were cut differently, between two scans"
            )
        )
    )
    decoded = data_lines.select(
        F.decode(F.col("value").cast("binary"), layout.encoding).alias("line")
    )
    return decoded.select(strip_carriage_return(F.col("line")).alias("line"))


def fixed_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make input splits independent of the number of active executors.

    Also packs more small files into each partition. The default 4 MB open cost would start a task per 32 files.
    """
    n_partitions = str(spark.sparkContext.defaultParallelism)
    return default_config(
        spark,
        {
            "spark.sql.files.minPartitionNum": n_partitions,
            "spark.sql.files.openCostInBytes": "64k",
        },
    )


def split_lines(content: Column, layout: FileLayout) -> Column:
    """Decode file content into an array of lines, ignoring a trailing newline. Empty content gives an empty array."""
    lines = F.split(F.decode(strip_trailing_newline(content), layout.encoding), "\n")
    return F.when(F.length(content) > 0, lines).otherwise(F.array())


def strip_trailing_newline(content: Column) -> Column:
    """Remove one trailing newline from binary content, if present."""
    ends_with_newline = F.substring(content, -1, 1) == F.lit(b"\n")
    return F.when(
        ends_with_newline, F.substring(content, 1, F.length(content) - 1)
    ).otherwise(content)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on LF."""
    return F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)


def parse_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse column ``line`` as CSV and add the columns of the given feeds. Empty and missing fields are null.

    With multiple feeds, column ``feed`` identifies each line's feed, and columns specific to other feeds are null.
    """
    n_columns = max(len(feed.columns) for feed in feeds)
    parsed = F.from_csv(
        "line",
        ", ".join(f"_{position} string" for position in range(n_columns)),
        CSV_OPTIONS,
    )
    when_clauses = defaultdict(str)
    for feed in feeds:
        feed_condition = f"feed = '{feed.name}'" if len(feeds) > 1 else "true"
        for position, name in enumerate(feed.columns):
            when_clauses[name] += f" WHEN {feed_condition} THEN _{position}"
    # The inline generator blocks predicate pushdown, so a later filter on a field can't parse each line twice.
    return (
        lines.select("*", F.inline(F.array(parsed)))
        .selectExpr(
            *lines.columns,
            *(f"CASE{clauses} END AS {name}" for name, clauses in when_clauses.items()),
        )
        .withColumn("thousands", parse_figure("thousands"))
    )


def header_fields(content: Column, layout: FileLayout) -> Column:
    """Parse a file's header into an array of all its fields, or an empty array if the file ends before the header."""
    leading_bytes = F.substring_index(
        content.cast("string"), "\n", layout.heading_lines
    ).cast("binary")
    header = F.try_element_at(
        F.split(F.decode(leading_bytes, layout.encoding), "\n"),
        F.lit(layout.heading_lines),
    )
    quoted_pattern = r'"((?:[^"]++|"")*+)"?'
    fields = F.regexp_extract_all(
        strip_carriage_return(header), F.lit(rf"\G({quoted_pattern}|[^,]*+)(?:,|\z)")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(field)

    return F.coalesce(F.transform(fields, unquote), F.array())


def write_dump(rows: DataFrame, folder: str, feed: Feed) -> None:
    """Overwrite a feed's dump files. The layout has one record per line, so line breaks become spaces."""
    fields = [
        (
            F.col(name)
            if name == "thousands"
            else F.translate(name, "\r\n", "  ").alias(name)
        )
        for name in feed.columns
    ]
    rows.select(*fields).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        feed_folder(folder, feed), header=True
    )
