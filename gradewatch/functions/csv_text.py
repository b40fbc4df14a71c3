"""CSV line parsing. Spark's reader uses one header for all files, but each upload has its own."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewatch.functions import sql

# Cell values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces and tabs."""
    return F.rlike(text, F.lit(r"\A[ \t]*+\z"))


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), content).otherwise(cell)


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into unquoted cells without trimming whitespace.

    Quotes that do not enclose a whole cell are treated as literal characters.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )
    has_quotes = F.contains(line, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def cell_value_sql(cells: str, index: str) -> str:
    """Build SQL for the cell at ``index``; null if out of bounds or a missing-value marker."""
    cell = f"get({cells}, {index})"
    markers = sql.array(map(sql.string, MISSING_MARKERS))
    return f"if(array_contains({markers}, {cell}), NULL, {cell})"
