"""Readers for raw landed files: delimited text, commented and prose tables,
zipped station files, XML shards, JSON API pages, GeoJSON and spreadsheet cells.

Every reader returns a DataFrame with explicit string columns (codes keep their
leading zeros; callers cast), plus the file and a file-order ordinal wherever
"first" or "last" matters downstream. Readers take paths or globs, so one call
reads many files in parallel; nothing is parsed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Whitespace in any script (Java's \s alone is ASCII-only).
WS = r"(?U)\s+"
# A separator that never occurs in text, to read whole lines as one CSV column.
LINE_SEP = "\u0001"
INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strings(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def _charset(spark: SparkSession, encoding: str) -> None:
    """Allow the JVM's full charset list (e.g. windows-1252) for the CSV reader."""
    if encoding.lower().replace("_", "-") not in ("utf-8", "us-ascii", "iso-8859-1", "utf-16",
                                                  "utf-16be", "utf-16le", "utf-32"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def with_file_order(df: DataFrame, file_col: str = "file") -> DataFrame:
    """Add ``file`` (input path) and ``ordinal``, a stable order within a file.

    The ordinal is ``monotonically_increasing_id``, which grows with the
    position in a file when each file is one split (small files or
    non-splittable formats); readers below that need a file order use it.
    """
    return df.withColumn(file_col, F.input_file_name()) \
        .withColumn("ordinal", F.monotonically_increasing_id())


# --- S1: delimited files -----------------------------------------------------

def scan_delimited(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                   sep: str = ",", encoding: str = "UTF-8", trim: bool = True,
                   header: bool = True) -> DataFrame:
    """CSV files with a header, read as the given string columns, in column order.

    ``encoding`` may be any JVM charset (``windows-1252`` included); ``trim``
    strips blanks around every field.
    """
    _charset(spark, encoding)
    reader = (spark.read.schema(_strings(columns)).option("header", header).option("sep", sep)
              .option("encoding", encoding).option("mode", "PERMISSIVE"))
    if trim:
        reader = reader.option("ignoreLeadingWhiteSpace", True) \
            .option("ignoreTrailingWhiteSpace", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str | Sequence[str],
               encoding: str = "UTF-8") -> DataFrame:
    """``(file, line)``: every line of text files in any charset, quotes untouched."""
    _charset(spark, encoding)
    df = (spark.read.schema("line string").option("sep", LINE_SEP).option("quote", "")
          .option("escape", "").option("encoding", encoding).option("header", False)
          .csv(path))
    return df.withColumn("file", F.input_file_name())


# --- S2: CSV with comment lines ---------------------------------------------

def scan_commented_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                       min_year: int | None = None) -> DataFrame:
    """:func:`commented_csv_rows` of text files."""
    return commented_csv_rows(read_lines(spark, path), columns, min_year)


def commented_csv_rows(lines: DataFrame, columns: Sequence[str], min_year: int | None = None) -> DataFrame:
    """Rows of a CSV whose first field is an integer; ``#`` lines (also indented),
    blank lines and header lines are skipped. The first column is a year, kept
    from ``min_year`` on; it comes back as an int, other columns as text.
    Columns of ``lines`` other than ``line`` stay."""
    fields = F.transform(F.split(F.col("line"), ","), lambda s: F.trim(s))
    first = F.get(fields, 0)
    rows = lines.where(F.trim("line") != "").where(~F.ltrim("line").startswith("#")) \
        .where(first.rlike(INTEGER_TEXT)) \
        .select(*[c for c in lines.columns if c != "line"], *[F.get(fields, i).alias(c) for i, c in enumerate(columns)])
    rows = rows.withColumn(columns[0], F.col(columns[0]).cast("int"))
    if min_year is not None:
        rows = rows.where(F.col(columns[0]) >= min_year)
    return rows


# --- S3: tables inside prose --------------------------------------------------

def scan_text_table(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                    tags: Sequence[str], numeric_tail: int = 2,
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """:func:`text_table_rows` of text files."""
    return text_table_rows(read_lines(spark, path, encoding), columns, tags, numeric_tail)


def text_table_rows(lines: DataFrame, columns: Sequence[str], tags: Sequence[str], numeric_tail: int = 2) -> DataFrame:
    """Data rows hidden in prose: lines of exactly ``len(columns)`` whitespace tokens
    whose first token is one of ``tags`` and whose last ``numeric_tail`` tokens are
    numbers. The numeric columns come back as doubles; columns of ``lines`` other than ``line`` stay."""
    n = len(columns)
    kept = [c for c in lines.columns if c != "line"]
    tokens = F.split(F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", ""), WS)
    rows = lines.where(F.trim("line") != "").select(*kept, tokens.alias("_t")) \
        .where((F.size("_t") == n) & F.get(F.col("_t"), 0).isin(*tags))
    tail_ok = F.lit(True)
    for i in range(n - numeric_tail, n):
        tail_ok = tail_ok & F.get(F.col("_t"), i).rlike(NUMBER_TEXT)
    out = [F.get(F.col("_t"), i).alias(c) for i, c in enumerate(columns[:n - numeric_tail])]
    out += [F.get(F.col("_t"), i).cast("double").alias(c)
            for i, c in enumerate(columns) if i >= n - numeric_tail]
    return rows.where(tail_ok).select(*kept, *out)


# --- S4: zipped station files -------------------------------------------------

def unzip_members(spark: SparkSession, path: str | Sequence[str], member_prefix: str,
                  encoding: str = "latin-1") -> DataFrame:
    """``(file, line_no, line)`` of the first archive member named ``member_prefix*``.

    One archive per row of a ``binaryFile`` scan, unpacked on the executors;
    a broken archive or one without such a member yields no lines.
    """
    import io
    import zipfile

    import pandas as pd

    def unzip(frames):
        for frame in frames:
            out = []
            for file, content in zip(frame["path"], frame["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        names = [m for m in archive.namelist()
                                 if m.rsplit("/", 1)[-1].startswith(member_prefix)]
                        if not names:
                            continue
                        text = archive.read(names[0]).decode(encoding, errors="replace")
                except (zipfile.BadZipFile, OSError, EOFError):
                    continue
                for i, line in enumerate(text.splitlines()):
                    out.append((file, i, line))
            yield pd.DataFrame(out, columns=["file", "line_no", "line"])

    blobs = spark.read.format("binaryFile").load(path).select("path", "content")
    return blobs.mapInPandas(unzip, "file string, line_no long, line string")


def parse_with_header(lines: DataFrame, columns: Sequence[str], sep: str = ";") -> DataFrame:
    """Lines of delimited files whose first line (``line_no`` 0) is a header.

    Fields are picked by header name, with blanks around names ignored, so
    column order may differ between files; a missing column is null.
    """
    split = F.transform(F.split(F.col("line"), sep, -1), lambda s: F.trim(s))
    headers = lines.where(F.col("line_no") == 0).select("file", split.alias("_h"))
    data = lines.where(F.col("line_no") > 0).where(F.trim("line") != "") \
        .select("file", "line_no", split.alias("_v"))
    named = data.join(headers, "file").select(
        "file", "line_no", F.map_from_arrays(
            F.slice(F.col("_h"), 1, F.least(F.size("_h"), F.size("_v"))),
            F.slice(F.col("_v"), 1, F.least(F.size("_h"), F.size("_v")))).alias("_m"))
    return named.select("file", "line_no",
                        *[F.nullif(F.col("_m").getItem(c), F.lit("")).alias(c) for c in columns])


def scan_zipped_csv(spark: SparkSession, path: str | Sequence[str], member_prefix: str,
                    columns: Sequence[str], sep: str = ";") -> DataFrame:
    """Rows of the delimited member of every archive, with ``file`` and ``line_no``."""
    return parse_with_header(unzip_members(spark, path, member_prefix), columns, sep)


# --- S5: XML records ------------------------------------------------------------

def scan_xml_records(spark: SparkSession, path: str | Sequence[str], row_tag: str,
                     fields: Sequence[str], key: str, encoding: str = "UTF-16") -> DataFrame:
    """One row per ``row_tag`` element with the given child fields as text.

    Records without ``key`` are dropped. ``file`` and a file-order ``ordinal``
    come along, since the last record of a key wins downstream.
    """
    df = (spark.read.format("xml").option("rowTag", row_tag).option("encoding", encoding)
          .schema(_strings(fields)).load(path))
    df = with_file_order(df)
    return df.where(F.col(key).isNotNull() & (F.trim(F.col(key)) != ""))


# --- S6: JSON API pages --------------------------------------------------------

def scan_json_pages(spark: SparkSession, path: str | Sequence[str], record_ddl: str,
                    root: str = "data", status_field: str | None = None,
                    ok_status: Sequence[int] = (1,)) -> tuple[DataFrame, DataFrame]:
    """Records of landed API pages, either ``{"<root>": [...]}`` or a bare array.

    Returns ``(records, errors)``: records are ``(file, pos, <record fields>)``;
    errors are pages whose envelope carries ``status_field`` outside
    ``ok_status`` (null counts as fine), with the status found.
    """
    pages = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    first = F.substring(F.ltrim(F.col("value")), 1, 1)
    array_type = f"array<struct<{record_ddl}>>"
    envelope = f"struct<{root}: {array_type}" + (f", {status_field}: int" if status_field else "") \
        + ">"
    parsed = pages.select(
        "file",
        F.when(first == "[", F.from_json("value", array_type)).alias("_bare"),
        F.when(first == "{", F.from_json("value", envelope)).alias("_env"))
    records = parsed.select("file", F.coalesce(F.col("_bare"), F.col(f"_env.{root}"))
                            .alias("_r")) \
        .select("file", F.posexplode("_r").alias("pos", "_rec")).select("file", "pos", "_rec.*")
    if status_field:
        status = F.col(f"_env.{status_field}")
        errors = parsed.where(status.isNotNull() & ~status.isin(*ok_status)) \
            .select("file", status.alias("status"))
    else:
        errors = parsed.where(F.lit(False)).select("file", F.lit(None).cast("int").alias("status"))
    return records, errors


# --- S7: GeoJSON -------------------------------------------------------------------

GEOMETRY_TYPES = {
    "Point": "array<double>",
    "LineString": "array<array<double>>",
    "Polygon": "array<array<array<double>>>",
    "MultiPolygon": "array<array<array<array<double>>>>",
}


def scan_geojson(spark: SparkSession, path: str | Sequence[str], properties: Sequence[str],
                 geometry: str) -> DataFrame:
    """One row per feature of a FeatureCollection: ``feature_row`` (file order), the
    named properties as text and ``coordinates`` typed for ``geometry``. Features of
    another type, or whose coordinates do not parse as that type, are skipped."""
    schema = ("type string, features array<struct<type: string, properties: struct<"
              + ", ".join(f"`{p}`: string" for p in properties)
              + ">, geometry: struct<type: string, coordinates: string>>>")
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = doc.select(F.input_file_name().alias("file"),
                       F.posexplode("features").alias("feature_row", "_f"))
    coords = F.from_json(F.col("_f.geometry.coordinates"), GEOMETRY_TYPES[geometry])
    return feats.where(F.col("_f.geometry.type") == geometry).select(
        "file", "feature_row", *[F.col(f"_f.properties.`{p}`").alias(p) for p in properties],
        coords.alias("coordinates")).where(F.col("coordinates").isNotNull())


# --- S9: newest export ------------------------------------------------------------

def latest_snapshot_path(spark: SparkSession, pattern: str, by: str = "name") -> str | None:
    """Path of the newest file matching ``pattern``: greatest name or newest modification.

    Lists files without reading them (``binaryFile`` prunes ``content``); only
    the one winning path reaches the driver.
    """
    listing = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
    order = F.col("path") if by == "name" else F.struct("modificationTime", "path")
    row = listing.agg(F.max_by("path", order).alias("p")).first()
    return row["p"] if row else None


# --- S10: spreadsheet cell blocks ----------------------------------------------

def extract_sheet_block(cells: DataFrame, header_row: int, label: str, start_marker: str,
                        unit: str, date_col: int = 0) -> DataFrame:
    """Dates and values of one column block in many sheets held as a cell table.

    ``cells``: ``(file, sheet, row, col, text)``. The value column is the one
    whose header cell (row ``header_row``) equals ``label`` after its line
    breaks become spaces. The block runs from the row after the first
    ``start_marker`` cell in ``date_col`` whose value cell reads ``unit`` up to
    the next ``start_marker`` row with another unit (or the sheet's end).
    Rows keep a valid date and a numeric value. Returns
    ``(file, sheet, row, date, value)``.
    """
    keys = ["file", "sheet"]
    norm = F.trim(F.regexp_replace(F.col("text"), r"[\r\n]+", " "))
    header = cells.where((F.col("row") == header_row) & (norm == label)) \
        .groupBy(*keys).agg(F.min("col").alias("_vcol"))
    col_cells = cells.join(header, keys)
    first = col_cells.where(F.col("col") == F.col("_vcol")).select(
        *keys, "row", F.trim("text").alias("_value"))
    marks = cells.where((F.col("col") == date_col) & (F.trim("text") == start_marker)) \
        .select(*keys, "row").join(first, [*keys, "row"], "left")
    start = marks.where(F.col("_value") == unit).groupBy(*keys).agg(F.min("row").alias("_start"))
    stops = marks.join(start, keys).where(
        (F.col("row") > F.col("_start")) & ~F.col("_value").eqNullSafe(F.lit(unit))) \
        .groupBy(*keys).agg(F.min("row").alias("_stop"))
    bounds = start.join(stops, keys, "left")
    dates = cells.where(F.col("col") == date_col).select(*keys, "row", F.col("text").alias("_d"))
    block = first.join(bounds, keys).where(
        (F.col("row") > F.col("_start"))
        & (F.col("_stop").isNull() | (F.col("row") < F.col("_stop")))) \
        .join(dates, [*keys, "row"])
    date = F.coalesce(F.try_to_timestamp(F.substring(F.col("_d"), 1, 19),
                                         F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"),
                      F.expr("try_to_date(_d, 'yyyy-MM-dd')"))
    value = F.regexp_replace(F.col("_value"), ",", ".")
    return block.select(*keys, "row", date.alias("date"),
                        F.when(value.rlike(NUMBER_TEXT), value.cast("double")).alias("value")) \
        .where(F.col("date").isNotNull() & F.col("value").isNotNull())


# --- S11: export ------------------------------------------------------------------

def export_records(df: DataFrame, path: str, fmt: str, columns: Sequence[str],
                   mode: str = "errorifexists") -> None:
    """Write ``columns`` in that order as UTF-8 JSON Lines or CSV with a header."""
    out = df.select(*columns).write.mode(mode)
    if fmt == "json":
        out.option("encoding", "UTF-8").json(path)
    elif fmt == "csv":
        out.option("header", True).option("encoding", "UTF-8").csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def first_present(df: DataFrame, candidates: Sequence[str]) -> Column | None:
    """The first of ``candidates`` that is a column of ``df`` (schema aliases)."""
    for c in candidates:
        if c in df.columns:
            return F.col(c)
    return None
