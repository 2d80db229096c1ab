"""Read creator lists that were submitted as comma-separated text, one row per line of a file.

Each file names its columns in its own header, so fields are placed file by file.  All of it is column
expressions; a file's lines are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field with the comma that ends it: in double quotes (inside which two stand for one), or plain.
# Text between a closing quote and the comma belongs to the field.
_FIELD = r'(?:"([^"]*+(?:""[^"]*+)*+)"([^,]*+)|((?:[^,"][^,]*+)?+)),'


def csv_fields(line: Column) -> Column:
    """The fields of one line of comma-separated text, or NULL when a quoted field isn't closed."""
    closed = F.concat(line, F.lit(","))
    groups = [F.regexp_extract_all(closed, F.lit(_FIELD), F.lit(i)) for i in (1, 2, 3)]
    fields = F.transform(F.arrays_zip(*[g.alias(n) for g, n in zip(groups, ("quoted", "rest", "plain"))]),
                         lambda f: F.concat(F.regexp_replace(f["quoted"], '""', '"'), f["rest"], f["plain"]))
    return F.when(closed.rlike(f"^(?:{_FIELD})*+$"), fields)


def read_submitted_lines(lines: DataFrame) -> DataFrame:
    """``line_no, file_name, line, handle, name, reason`` for every data line of the submitted files.

    A file's first non-blank line is its header; ``handle`` and ``name`` are the fields under those exact
    names, wherever they stand, and other columns and surplus fields are ignored.  An empty or missing name
    is NULL.  ``reason`` is NULL for a usable line, else ``no_handle_column`` (for every line of such a
    file, its header included), ``unclosed_quote`` or ``no_handle``.  Blank lines are skipped.
    """
    filled = lines.where(F.col("line").rlike(r"\S")).select("file_name", "line_no", "line", csv_fields(F.col("line")).alias("fields"))
    headers = filled.groupBy("file_name").agg(F.min(F.struct("line_no", "fields")).alias("h")).select(
        "file_name", F.col("h.line_no").alias("header_no"),
        *[F.coalesce(F.array_position("h.fields", F.lit(c)), F.lit(0)).cast("int").alias(f"{c}_at") for c in ("handle", "name")])
    placed = filled.join(headers, "file_name").where("line_no > header_no or handle_at = 0")

    def field(at: str) -> Column:
        return F.when(F.col(at) > 0, F.try_element_at("fields", F.nullif(F.col(at), F.lit(0))))

    reason = (F.when(F.col("handle_at") == 0, "no_handle_column")
              .when(F.col("fields").isNull(), "unclosed_quote")
              .when(~F.coalesce(field("handle_at").rlike(r"\S"), F.lit(False)), "no_handle"))
    return placed.select("line_no", "file_name", "line", field("handle_at").alias("handle"),
                         F.nullif(field("name_at"), F.lit("")).alias("name"), reason.alias("reason"))
