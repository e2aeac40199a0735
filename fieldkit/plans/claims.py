"""Claims-table jobs: load every stored claims CSV file into the typed claims
table and profile it.  Each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import profiling
from ..operators.history import versions
from ..session import materialize, scratch_dir
from ..sources import claims as C
from ._io import saved, table

NUMERIC_PROFILE = ["total_claim_amount", "policy_annual_premium", "months_as_customer"]


def parsed_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.parse_claims(C.read_claim_files(spark, table(base_dir, "claim_files")))


def typed_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.claims_table(parsed_claims(spark, base_dir))


def claims_csv_load(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed claims table, the records that don't fit it and what became of each
    file (``claims``, ``quarantine`` and ``file_status`` below ``out``, by default a fresh
    folder) and return the first."""
    out = out or scratch_dir(spark, "claims-load")
    parsed = materialize(parsed_claims(spark, base_dir), "parsed-claims")
    saved(C.quarantined_claims(parsed), out, "quarantine")
    saved(C.file_status(C.read_claim_files(spark, table(base_dir, "claim_files")), parsed), out, "file_status")
    return saved(C.claims_table(parsed), out, "claims")


def claims_file_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored file: accepted and quarantined record counts and a status."""
    files = C.read_claim_files(spark, table(base_dir, "claim_files"))
    return C.file_status(files, C.parse_claims(files))


def csv_profile(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write a profile of every column of the stored CSV files, without a declared schema, and
    what became of each file (``profile`` and ``file_status`` below ``out``); return the profile."""
    out = out or scratch_dir(spark, "csv-profile")
    files = C.read_claim_files(spark, table(base_dir, "claim_files"))
    records = materialize(C.named_records(files), "csv-records")
    saved(C.file_status(files, records), out, "file_status")
    names = C.cut_records(files).select(F.explode("header").alias("column")).distinct()
    return saved(profiling.infer_columns(records.where("_reason IS NULL"), names, C.MISSING_TOKENS), out, "profile")


def claims_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.quarantined_claims(parsed_claims(spark, base_dir))


def table_head(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = C.accepted_claims(parsed_claims(spark, base_dir))
    first = profiling.head(acc, [F.col("path"), F.col("record_no")], 5)
    return first.select("path", "record_no", "claim_id", "policy_number", "months_as_customer",
                        "policy_annual_premium", "incident_type", "total_claim_amount")


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.shape(typed_claims(spark, base_dir), n_columns=len(C.CLAIM_COLUMNS))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(typed_claims(spark, base_dir), C.CLAIM_COLUMNS)


def columns_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.columns_with_nulls(null_counts(spark, base_dir))


def _describe(spark, base_dir, approx):
    claims = typed_claims(spark, base_dir).select(*NUMERIC_PROFILE)
    # Parse once: the summary and the quartile ranking both read the values.
    values = materialize(profiling.long_values(claims, NUMERIC_PROFILE), "claims-values")
    d = profiling.describe(values, ["column"], approx_accuracy=approx)
    names = spark.createDataFrame([(c,) for c in NUMERIC_PROFILE], "column string")
    return names.join(d, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return _describe(spark, base_dir, None)


def numeric_describe_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return _describe(spark, base_dir, 1000)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(typed_claims(spark, base_dir), "incident_type")


def claims_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per claim id from its latest submission: later files win (by
    modified_at, then path) and, within a file, the last record."""
    acc = C.accepted_claims(parsed_claims(spark, base_dir)).where(F.col("claim_id").isNotNull())
    return C.latest_per_claim(acc)


def claims_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every version of each claim with the time it was valid, the records that don't
    fit the schema and what became of each file (``history``, ``quarantine`` and
    ``file_status`` below ``out``); return the first.  A resubmission that changes nothing is no version."""
    out = out or scratch_dir(spark, "claims-history")
    files = C.read_claim_files(spark, table(base_dir, "claim_files"))
    parsed = materialize(C.parse_claims(files), "parsed-claims")
    saved(C.quarantined_claims(parsed), out, "quarantine")
    saved(C.file_status(files, parsed), out, "file_status")
    submitted = C.accepted_claims(parsed).where("claim_id IS NOT NULL")
    history = versions(submitted, "claim_id", ["modified_at", "path", "record_no"], C.CLAIM_COLUMNS)
    before = F.lag("total_claim_amount").over(Window.partitionBy("claim_id").orderBy("version"))
    return saved(history.select("claim_id", "version", "valid_from", "valid_to", (F.col("total_claim_amount") - before).alias("amount_change"),
                                "path", *[c for c in C.CLAIM_COLUMNS if c != "claim_id"]), out, "history")


def claims_incremental_load(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Merge the claims files that ``out`` doesn't hold yet into its table keyed by
    claim id, later submissions replacing earlier ones.

    ``out/files`` lists the merged files, so a second run takes only new ones.  A run
    writes its rejected records, merges, and then lists its files; if it is lost on the
    way, the next one does the same work again and nothing is counted twice."""
    from pyspark.sql import types as T
    from ..operators.upsert import append_rows, latest_rows, path_exists, read_batch_outputs, read_rows, write_batch_output
    root = out or scratch_dir(spark, "claims-merge")
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("modified_at", T.TimestampType()),
                           T.StructField("record_no", T.LongType())]
                          + list(C.CLAIM_SCHEMA.fields))
    files = C.read_claim_files(spark, table(base_dir, "claim_files"))
    ledger = f"{root}/files"
    if path_exists(spark, ledger):
        files = files.join(read_batch_outputs(spark, ledger), ["path", "modified_at"], "left_anti")
    files = materialize(files, "new-claim-files")
    if not files.isEmpty():
        merged = files.select("path", "modified_at")
        # A run is named by its files, so one that is repeated replaces its own output.
        run = merged.agg(F.sum(F.xxhash64("path", "modified_at").cast("decimal(38,0)"))).first()[0]
        parsed = materialize(C.parse_claims(files), "parsed-claims")
        write_batch_output(C.quarantined_claims(parsed), f"{root}/quarantine", f"run{run}")
        append_rows(C.accepted_claims(parsed).where(F.col("claim_id").isNotNull()).select(*schema.names), f"{root}/claims")
        write_batch_output(merged, ledger, f"run{run}")
    held = latest_rows(read_rows(spark, f"{root}/claims", schema), ["claim_id"], ["modified_at", "path", "record_no"])
    return held.select("path", *C.CLAIM_COLUMNS)
