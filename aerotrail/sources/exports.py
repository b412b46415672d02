"""CSV export files received as lines: header gate and typed parsing.

The ingestion jobs receive export files as a table of lines (file name, line
number, text). A file is gated on its header before any of its rows is bound
to a schema: columns are matched by name and order, case ignored, so a file
with swapped, renamed, missing or extra columns is rejected whole instead of
loading values into the wrong columns.

Lines are cleaned of a leading byte-order mark and a trailing carriage
return. Data lines are parsed with Spark's CSV parser (``from_csv``): commas
inside double quotes do not split, enclosing quotes are removed, missing
fields are null and extra fields are ignored. Ids that are not plain integers
in the 64-bit range become null while the other fields stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# expected header of each export kind, in order
FLIGHT_HEADER = ["passengerId", "flightId", "from", "to", "date"]
PASSENGER_HEADER = ["passengerId", "firstName", "lastName"]
HEADERS = {"flights": FLIGHT_HEADER, "passengers": PASSENGER_HEADER}
ID_COLUMNS = {"flights": ["passengerId", "flightId"], "passengers": ["passengerId"]}

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def export_kind(file_name: str | Column = "file_name") -> Column:
    """The folder after ``exports/``: ``flights`` or ``passengers``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.split(c, "/").getItem(1)


def header_matches(header: Column, expected: list[str]) -> Column:
    names = F.split(F.lower(header), ",", -1)
    return F.coalesce(names == F.array(*[F.lit(n.lower()) for n in expected]), F.lit(False))


def csv_header_check(lines: DataFrame) -> DataFrame:
    """One row per export file: kind, header, whether it is accepted, and its data lines."""
    kind = export_kind("file_name")
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, clean_line("line"))).alias("header"),
        F.sum(
            F.when((F.col("line_no") != 1) & (clean_line("line") != F.lit("")), 1).otherwise(0)
        ).cast("bigint").alias("data_lines"),
    )
    accepted = F.lit(False)
    for name, expected in HEADERS.items():
        accepted = F.when(F.col("kind") == F.lit(name), header_matches(F.col("header"), expected)).otherwise(
            accepted
        )
    return per_file.withColumn("kind", kind).select(
        "file_name", "kind", "header", accepted.alias("accepted"), "data_lines"
    )


def rejected_files(lines: DataFrame, kind: str) -> DataFrame:
    """Files of ``kind`` whose header does not match, with the header they carry."""
    return (
        csv_header_check(lines)
        .where((F.col("kind") == F.lit(kind)) & ~F.col("accepted"))
        .select("file_name", "header")
    )


def _id(text: Column) -> Column:
    """The text as a 64-bit integer when it is plain digits with an optional minus, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def parse_exports(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the accepted ``kind`` files: file_name, line_no and the header's columns."""
    expected = HEADERS[kind]
    prefix = f"exports/{kind}/"
    mine = lines.where(F.col("file_name").startswith(prefix))
    accepted = (
        csv_header_check(mine).where(F.col("accepted")).select("file_name")
    )
    schema = ", ".join(f"`{c}` STRING" for c in expected)
    body = (
        mine.where(F.col("line_no") != 1)
        .withColumn("text", clean_line("line"))
        .where(F.col("text") != F.lit(""))
        .join(accepted, "file_name", "left_semi")
        .select("file_name", "line_no", F.from_csv("text", schema, CSV_OPTIONS).alias("r"))
    )
    fields = []
    for c in expected:
        raw = F.col(f"r.{c}")
        value = F.when(raw != F.lit(""), raw)
        if c in ID_COLUMNS[kind]:
            value = _id(value)
        fields.append(value.alias(c))
    return body.select("file_name", "line_no", *fields)


def ingest(lines: DataFrame, kind: str, rejected_to: str) -> DataFrame:
    """The rows of accepted ``kind`` files; all rejected ones are listed, with their headers, in a new Parquet folder."""
    rejected_files(lines, kind).write.parquet(rejected_to)
    return parse_exports(lines, kind)


def require_accepted(lines: DataFrame, kind: str) -> None:
    """Raise ``ValueError`` listing every rejected file of ``kind`` with its header."""
    bad = rejected_files(lines, kind).collect()
    if bad:
        listing = "; ".join(f"{r.file_name}: {r.header!r}" for r in bad)
        raise ValueError(f"export files with a header that does not match the {kind} schema: {listing}")
