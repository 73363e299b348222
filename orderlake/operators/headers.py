"""CSV header parsing and column realignment. The cleaning job itself maps fields by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.csv_files import CSV_DIALECT


def parse_header_names(header_col: str = "header_line") -> Column:
    """Parse a header into trimmed, lowercase column names, removing any byte order mark."""
    fields = F.split(F.regexp_replace(header_col, "^\N{BYTE ORDER MARK}", ""), ",")
    return F.transform(fields, lambda field: F.lower(F.trim(field)))


def is_reordered(header_names: Column) -> Column:
    """Check whether ``header_names`` contains exactly ``ORDER_COLUMNS`` in a different order."""
    expected = F.lit(list(ORDER_COLUMNS))
    return (header_names != expected) & (
        F.sort_array(header_names) == F.sort_array(expected)
    )


def parse_csv_fields(line_col: str = "line_text") -> Column:
    """Parse a CSV record by position into a struct of unquoted ``ORDER_COLUMNS`` strings."""
    return F.from_csv(
        line_col, ", ".join(f"{name} string" for name in ORDER_COLUMNS), CSV_DIALECT
    )


def realign_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return all lines, restoring the expected field order for files with reordered columns."""
    header_names = parse_header_names()
    positions = F.array(
        *(F.array_position(header_names, name).cast("int") for name in ORDER_COLUMNS)
    )
    reordered_df = files_df.filter(is_reordered(header_names)).select(
        "file_id", positions.alias("positions")
    )

    fields = F.array(*(f"cells.{name}" for name in ORDER_COLUMNS))
    realigned_fields = [
        F.element_at(fields, F.col("positions")[index])
        for index in range(len(ORDER_COLUMNS))
    ]
    needs_realignment = F.isnotnull("positions") & (F.trim("line_text") != "")
    realigned_line = F.when(
        F.isnotnull("cells"), F.to_csv(F.struct(*realigned_fields), CSV_DIALECT)
    )
    return (
        lines_df.join(reordered_df, "file_id", "left")
        .withColumn("cells", F.when(needs_realignment, parse_csv_fields()))
        .withColumn("line_text", F.coalesce(realigned_line, "line_text"))
        .select(lines_df.columns)
    )
