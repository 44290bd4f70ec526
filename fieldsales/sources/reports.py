"""Report sinks: CSV and Parquet exports, and the published-sheet store.

The sheet store is one Parquet dataset partitioned by ``sheet_name``.
Replacing a sheet overwrites only its partition (dynamic partition
overwrite); appending adds files to it.  Every sink writes nothing when the
report is empty, so an earlier report survives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions.columns import full_time_text, sheet_time_text
from fieldsales.operators.facts import REPORT_COLUMNS
from fieldsales.sources import schemas
from fieldsales.sources.tables import conform

# Reading a report back: a quoted empty field is '' and an unquoted empty field is NULL
# (the NUL character never occurs, so no other text reads as NULL).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
}

SHEET_COLUMNS = [f.name for f in schemas.REPORT_SHEET.fields if f.name != "sheet_name"]
CUMULATIVE_SHEET = "sales_sync"


def report_name(start_date, end_date, rep_id: int | None) -> str:
    rep = "all" if rep_id is None else str(rep_id)
    return f"report_{rep}_{start_date}_to_{end_date}"


class EmptyReport(ValueError):
    """A report that was to be published has no rows; nothing was written."""


def _csv_field(name: str, kind: str) -> Column:
    """One field as CSV text: quotes doubled, special characters and '' quoted, NULL left empty."""
    text = full_time_text(name) if kind == "timestamp_ntz" else F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[,"\\t\\r\\n]'), quoted).otherwise(text), F.lit(""))


def export_csv(report: DataFrame, out_dir: str, name: str) -> DataFrame | None:
    """Write the report, newest first, as the one CSV file ``out_dir/name.csv`` with a header.

    One file is one reviewer's download, so one task sorts and writes it.  It
    is written beside its place and then takes the place of an older file in
    one step.  Returns the rows written, or None (and writes nothing, keeping
    an older file) when the report is empty.
    """
    newest_first = [F.col("created_at").desc(), F.col("invoice_id").desc()]
    rows = report.select(*REPORT_COLUMNS)
    if rows.isEmpty():
        return None
    line = F.concat_ws(",", *[_csv_field(c, kind) for c, kind in rows.dtypes])
    header = F.lit(",".join(REPORT_COLUMNS) + "\n")
    # Row ids count from 0 in the single partition, so the header leads the first line.
    lines = rows.repartition(1).sortWithinPartitions(*newest_first).select(
        F.when(F.monotonically_increasing_id() == 0, F.concat(header, line)).otherwise(line).alias("value"))
    staging = f"{out_dir.rstrip('/')}/.{name}-{uuid.uuid4().hex}"
    lines.write.text(staging)
    _publish_single_file(rows.sparkSession, staging, f"{out_dir.rstrip('/')}/{name}.csv")
    return rows.orderBy(*newest_first)


def _publish_single_file(spark: SparkSession, staging: str, target: str) -> None:
    """Move the only part file of ``staging``, a folder of this run, to ``target`` and remove the folder."""
    jvm, hadoop_conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    folder = fs_package.Path(staging)
    fs = folder.getFileSystem(hadoop_conf)
    part = fs.globStatus(fs_package.Path(f"{staging}/part-*"))[0].getPath()
    overwrite = spark.sparkContext._gateway.new_array(getattr(fs_package, "Options$Rename"), 1)
    overwrite[0] = getattr(fs_package, "Options$Rename").OVERWRITE
    fs_package.FileContext.getFileContext(fs.getUri(), hadoop_conf).rename(part, fs_package.Path(target), overwrite)
    fs.delete(folder, True)


def read_csv_report(spark, path: str) -> DataFrame:
    """Read an exported CSV report back with its types."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, t) for c, t in (
        ("invoice_id", T.LongType()), ("client_name", T.StringType()), ("amount", T.DoubleType()),
        ("quantity", T.LongType()), ("created_at", T.TimestampNTZType()), ("notes", T.StringType()),
        ("product_name", T.StringType()), ("rep_name", T.StringType()))])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def export_parquet_by_rep(report: DataFrame, out_dir: str) -> DataFrame | None:
    """Write every rep's extract in one job, one folder per rep_name.

    Rows are range-partitioned by (rep_name, invoice_id): each rep's folder
    gets few files, and a rep holding a third of the rows is written by many
    tasks.  Returns the rows, or None when empty.
    """
    rows = report.select(*REPORT_COLUMNS)
    if rows.isEmpty():
        return None
    (rows.repartitionByRange("rep_name", "invoice_id")
     .write.mode("overwrite").partitionBy("rep_name").parquet(out_dir))
    return rows


def sheet_rows(report: DataFrame, uploaded_at: str | None = None, time_as_text: bool = False) -> DataFrame:
    """Report rows in sheet column order, optionally stamped and with time as text."""
    created = sheet_time_text("created_at") if time_as_text else F.col("created_at")
    cols = [F.col("invoice_id"), created.alias("created_at"), F.col("client_name"),
            F.col("product_name"), F.col("quantity"), F.col("amount"), F.col("rep_name")]
    if uploaded_at is not None:
        cols.append(F.lit(uploaded_at).alias("uploaded_at"))
    return report.select(*cols)


def stamp_text(now) -> str:
    """Upload stamp ``yyyy-MM-dd HH:mm:ss``, fixed once per run."""
    return now.strftime("%Y-%m-%d %H:%M:%S")


def read_sheet(store: DataFrame, sheet_name: str) -> DataFrame:
    """One sheet's rows as stored (exact, case-sensitive name); no rows if absent."""
    return conform(store.where(F.col("sheet_name") == F.lit(sheet_name)), schemas.REPORT_SHEET) \
        .select(*SHEET_COLUMNS)


def publish_replace(report: DataFrame, sheet_name: str, now) -> DataFrame:
    """The sheet's new content: the report stamped with the upload time."""
    return sheet_rows(report, stamp_text(now))


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are NULL in every row ('' is a value).

    One aggregate counts the non-NULL values of every column at once.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def publish_append(old_rows: DataFrame, report: DataFrame) -> DataFrame:
    """The cumulative sheet after appending ``report``: old rows, then new rows.

    Columns NULL in every old row are dropped from the old side first; the
    sides are aligned by name, and a column one side lacks is NULL there.
    Nothing is de-duplicated, so a rerun appends the same rows again.
    """
    old = drop_all_null_columns(old_rows)
    new = sheet_rows(report, time_as_text=True)
    return old.unionByName(new, allowMissingColumns=True)


def write_sheet(rows: DataFrame, store_path: str, sheet_name: str, mode: str) -> bool:
    """Write ``rows`` as sheet ``sheet_name`` of the store; False (nothing written) if empty.

    ``mode`` "replace" overwrites only that sheet's partition; "append" adds
    the rows to it.
    """
    if rows.isEmpty():
        return False
    out = conform(rows.withColumn("sheet_name", F.lit(sheet_name)), schemas.REPORT_SHEET)
    writer = out.write.partitionBy("sheet_name").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite" if mode == "replace" else "append").parquet(store_path)
    return True


def write_sheets(rows: DataFrame, store_path: str) -> bool:
    """Replace every sheet named in ``rows`` whole; all other sheets stay as they are.

    False, with nothing written, when there are no rows.
    """
    if rows.isEmpty():
        return False
    out = conform(rows.withColumn("created_at", sheet_time_text("created_at")), schemas.REPORT_SHEET)
    (out.repartitionByRange("sheet_name", "invoice_id").write.partitionBy("sheet_name")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store_path))
    return True


def read_store(spark, store_path: str) -> DataFrame:
    return conform(spark.read.parquet(store_path), schemas.REPORT_SHEET)


def read_published(spark, store_path: str, sheet_name: str) -> DataFrame:
    """One sheet of the store at ``store_path``."""
    return read_sheet(read_store(spark, store_path), sheet_name)
