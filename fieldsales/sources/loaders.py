"""Loading jobs: the merged invoice table and bootstrapping the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions.columns import parse_legacy_time
from fieldsales.sources import schemas
from fieldsales.sources.tables import conform, table_path, upgrade_schema

MERGED_INVOICE_COLUMNS = [f.name for f in schemas.INVOICES.fields] + ["source"]


def merge_invoices(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current and legacy invoices as one typed table, nothing dropped or merged.

    Legacy rows get the columns they lack (product '' and not deleted) and
    their time text is read as wall-clock time; malformed text gives NULL.
    Current rows keep every value, NULL flags included.
    """
    cur = upgrade_schema(current, "invoices").withColumn("source", F.lit("current"))
    old = conform(legacy, schemas.INVOICES_LEGACY).select(
        "invoice_id", "client_id", "amount", "quantity",
        parse_legacy_time("created_at").alias("created_at"), "notes",
        F.lit("").alias("product_name"), F.lit(False).alias("is_deleted"),
        F.lit("legacy").alias("source"))
    return cur.select(*MERGED_INVOICE_COLUMNS).unionByName(old.select(*MERGED_INVOICE_COLUMNS))


def load_invoices(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """Read both exports and merge them; an older current export gets the defaults of the columns it lacks."""
    current = spark.read.parquet(current_path)
    legacy = spark.read.schema(schemas.INVOICES_LEGACY).parquet(legacy_path)
    return merge_invoices(current, legacy)


def write_invoices(merged: DataFrame, out_path: str, mode: str = "errorifexists") -> None:
    """Write the typed invoice table, one folder per calendar month of created_at.

    Month folders let period reports prune whole months; NULL times land in
    the default partition.  Rows are range-partitioned by (month, invoice_id):
    each task writes one stretch of one or two months, and a busy month is
    split across many tasks instead of landing in one.
    """
    (merged.withColumn("month", F.date_format("created_at", "yyyy-MM"))
     .repartitionByRange("month", "invoice_id")
     .write.mode(mode).partitionBy("month").parquet(out_path))


ADMIN_USERNAME = "admin"
BASE_TABLES = ("accounts", "account_id_marks", "shops", "invoices")


def missing_admin(accounts: DataFrame, admin_hash: str) -> DataFrame:
    """One active 'admin' account when no account has exactly that name, else no row.

    It gets the next user_id (1 for an empty table).
    """
    if not (isinstance(admin_hash, str) and len(admin_hash) == 64):
        raise ValueError("admin_hash must be a 64-character digest")
    has_admin = accounts.where(F.col("username") == ADMIN_USERNAME).exists()
    next_id = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0)) + 1).scalar()
    return accounts.sparkSession.range(1).select(
        next_id.cast("long").alias("user_id"), F.lit(ADMIN_USERNAME).alias("username"),
        F.lit(admin_hash).alias("password_hash"), F.lit("Admin").alias("role"),
        F.lit(True).alias("is_active")).where(~has_admin)


def ensure_admin(accounts: DataFrame, admin_hash: str) -> DataFrame:
    """Accounts plus the missing admin; running it on its own output changes nothing."""
    accounts = upgrade_schema(accounts, "accounts")
    return accounts.unionByName(missing_admin(accounts, admin_hash))


def init_tables(spark: SparkSession, root: str, admin_hash: str) -> DataFrame:
    """Create missing base tables empty, make sure an admin exists; return accounts.

    Rows on file are never rewritten: an admin that is missing is appended, so
    a run that fails midway loses nothing.
    """
    for name in BASE_TABLES:
        spark.createDataFrame([], schemas.TABLES[name]).write.mode("ignore").parquet(table_path(root, name))
    path = table_path(root, "accounts")
    admin = missing_admin(upgrade_schema(spark.read.parquet(path), "accounts"), admin_hash).collect()
    if admin:
        spark.createDataFrame(admin, schemas.ACCOUNTS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schemas.ACCOUNTS).parquet(path)
