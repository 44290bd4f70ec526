"""Typed loading of the tables that live as Parquet datasets under one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsales.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones.

    An absent column gets its upgrade default (or NULL); a NULL inside a present
    column is kept.  Extra columns are dropped.  This is a projection only, so
    column pruning and filter pushdown still reach the Parquet scan.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
        else:
            c = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of all folders ``name=N`` in ``path``, in order."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))


def change_log(root: str, kind: str) -> str:
    """Where jobs keep invoices ``created`` or ``deleted`` since the invoice table was written."""
    return f"{root.rstrip('/')}/invoices_{kind}"


def _finished(spark: SparkSession, log: str, mark: str, rows: str) -> list[str]:
    """Folders with the ``rows`` of all batches whose last output, ``mark``, exists."""
    return [f"{log}/{rows}/batch_id={b}" for b in folder_numbers(spark, f"{log}/{mark}", "batch_id")]


def with_changes(spark: SparkSession, root: str, invoices: DataFrame, marks: bool = True) -> DataFrame:
    """``invoices`` with those created since, and marked as deleted where a request asked for it.

    Without such changes the table is returned as it is.  ``marks=False``
    leaves the deletions out.
    """
    created = _finished(spark, change_log(root, "created"), "progress", "invoices")
    deleted = _finished(spark, change_log(root, "deleted"), "applied", "applied") if marks else []
    if created:
        invoices = invoices.unionByName(conform(spark.read.parquet(*created), schemas.INVOICES))
    if deleted:
        gone = spark.read.parquet(*deleted).select("invoice_id").distinct().withColumn("_gone", F.lit(True))
        invoices = invoices.join(gone, "invoice_id", "left").withColumn(
            "is_deleted", F.coalesce("_gone", "is_deleted")).select(*schemas.INVOICES.fieldNames())
    return invoices


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as last written, conformed to its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema, schemas.UPGRADE_DEFAULTS.get(name))


def read_table(spark: SparkSession, root: str, name: str, marks: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``; invoices come with the changes made since they were written."""
    stored = read_stored(spark, root, name)
    return with_changes(spark, root, stored, marks) if name == "invoices" else stored


def upgrade_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring an older copy of base table ``name`` to the current columns."""
    return conform(df, schemas.TABLES[name], schemas.UPGRADE_DEFAULTS.get(name))


def _month(day) -> str:
    import datetime as dt
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d.strftime("%Y-%m")


def read_invoices_between(spark: SparkSession, root: str, start_date, end_date) -> DataFrame:
    """Invoices that can fall on days ``start_date``..``end_date``.

    When the table is stored in ``month=yyyy-MM`` folders, only the folders of
    those months are listed and read (partition pruning); the exact day filter
    is still up to the caller.  A flat table is read whole and relies on
    Parquet statistics of created_at.
    """
    path = table_path(root, "invoices")
    raw = spark.read.parquet(path)
    if "month" in raw.columns:
        # Read the folder names as text so 'yyyy-MM' is never taken for a date.
        typed = T.StructType([T.StructField(f.name, T.StringType() if f.name == "month" else f.dataType)
                              for f in raw.schema.fields])
        raw = spark.read.schema(typed).parquet(path)
        raw = raw.where(F.col("month").between(_month(start_date), _month(end_date)))
    return with_changes(spark, root, conform(raw, schemas.INVOICES, schemas.UPGRADE_DEFAULTS.get("invoices")))


@dataclass
class Tables:
    """Lazy, cached-per-instance access to every table under one folder."""

    spark: SparkSession
    root: str
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def invoices_between(self, start_date, end_date) -> DataFrame:
        return read_invoices_between(self.spark, self.root, start_date, end_date)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])
