"""Insurance-claims CSV files stored one per row: parse every file into typed
claim records with a declared schema, and quarantine records that do not fit.

Parsing stays JVM-side: records are cut from the file text with a regular
expression that keeps quoted line breaks inside their field, fields are cut the
same way, and columns are picked by header name, so files may order their
columns differently or lack some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The claim record columns and their declared types.
CLAIM_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_number", T.StringType()),
    T.StructField("policy_bind_date", T.DateType()),
    T.StructField("months_as_customer", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("policy_state", T.StringType()),
    T.StructField("policy_deductable", T.LongType()),
    T.StructField("policy_annual_premium", T.DoubleType()),
    T.StructField("umbrella_limit", T.LongType()),
    T.StructField("incident_date", T.DateType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("collision_type", T.StringType()),
    T.StructField("incident_severity", T.StringType()),
    T.StructField("authorities_contacted", T.StringType()),
    T.StructField("incident_city", T.StringType()),
    T.StructField("property_damage", T.StringType()),
    T.StructField("police_report_available", T.StringType()),
    T.StructField("total_claim_amount", T.DoubleType()),
    T.StructField("injury_claim", T.DoubleType()),
    T.StructField("property_claim", T.DoubleType()),
    T.StructField("vehicle_claim", T.DoubleType()),
    T.StructField("auto_make", T.StringType()),
    T.StructField("notes", T.StringType()),
])
CLAIM_COLUMNS = [f.name for f in CLAIM_SCHEMA.fields]

# Field values read as missing (the pandas default set plus the empty field).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# One field.  A quote opens a quoted field (which may hold commas, line breaks and
# doubled quotes) only at the field's start; elsewhere it is a character like any
# other.  A field whose quote is never closed runs to the end of the text.
_FIELD = '(?:"(?:[^"]++|"")*+"[^,\\r\\n]*+|[^",\\r\\n][^,\\r\\n]*+|"[\\s\\S]*+$)?+'
RECORD_PATTERN = f'({_FIELD}(?:,{_FIELD})*+)(?:\\r\\n|\\n|\\r|$)'
# Read from the record with a comma put in front of it.
FIELD_PATTERN = f',({_FIELD})'
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def read_claim_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def _unquote(field: Column) -> Column:
    """The field's value: what stands between its quotes, doubled ones halved, and
    what follows the closing quote as it is."""
    inside = F.regexp_replace(F.regexp_extract(field, '^"((?:[^"]++|"")*+)', 1), '""', '"')
    after = F.regexp_extract(field, '^"(?:[^"]++|"")*+"([\\s\\S]*)$', 1)
    return F.when(field.startswith('"'), F.concat(inside, after)).otherwise(field)


def cut_records(files: DataFrame) -> DataFrame:
    """One row per file: its path and time, the ``header``'s names and the fields of each
    non-blank record below it, in order, as ``body``."""
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1),
                       lambda r: r != F.lit(""))
    per_file = files.select("path", "modified_at", records.alias("_records"))

    def fields(rec: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(FIELD_PATTERN), 1),
                           _unquote)

    # Fields are cut inside the per-file array, before any explode; that is a barrier, so
    # later filters never re-run the regular expressions.
    body = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    return per_file.select("path", "modified_at", fields(F.col("_records")[0]).alias("header"), F.transform(body, fields).alias("body"))


def named_records(files: DataFrame) -> DataFrame:
    """Every record of files with any header: path, record_no, ``header``, ``fields`` and
    ``_reason``, which is set where there are more fields than names."""
    out = cut_records(files).select("path", "header", F.posexplode("body").alias("_pos", "fields"))
    return out.select("path", (F.col("_pos") + 1).cast("long").alias("record_no"), "header", "fields",
                      F.when(F.size("fields") > F.size("header"), F.lit("too many fields")).alias("_reason"))


def split_records(files: DataFrame) -> DataFrame:
    """One row per non-blank record: path, modified_at, record_no (from 1, header
    excluded), the header's field count, the record's fields (unquoted) and
    ``_raw``, the record's value for each claim column in declared order (null
    when absent or a missing-value token)."""
    names = F.array(*[F.lit(c) for c in CLAIM_COLUMNS])
    # Header positions are looked up once per file.
    per_file = cut_records(files).select(
        "path", "modified_at", F.size("header").alias("_n_header"),
        F.transform(names, lambda c: F.array_position(F.col("header"), c)).alias("_where"), "body")
    out = per_file.select("path", "modified_at", "_n_header", "_where",
                          F.posexplode("body").alias("_pos", "fields"))
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    raw = F.transform(F.col("_where"), lambda i: F.when(
        (i > 0) & (i <= F.size("fields")), F.element_at(F.col("fields"), i.cast("int"))))
    raw = F.transform(raw, lambda v: F.when(~F.array_contains(tokens, v), v))
    return out.select("path", "modified_at", (F.col("_pos") + 1).cast("long").alias("record_no"),
                      "_n_header", "fields", raw.alias("_raw"))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date")
    if isinstance(dtype, T.StringType):
        return raw
    return F.when(raw.rlike(_NUMBER), raw.try_cast(dtype))


def parse_claims(files: DataFrame) -> DataFrame:
    """Every record with its typed columns and ``_reason`` (null when accepted).

    A record is rejected when it has more fields than its header or a present
    value does not convert to its column's type; missing-value tokens become
    null and '?' is kept as a value."""
    recs = split_records(files)
    cols = {f.name: _typed(F.col("_raw")[k], f.dataType)
            for k, f in enumerate(CLAIM_SCHEMA.fields)}
    bad = [F.when(F.col("_raw")[k].isNotNull() & cols[f.name].isNull(), F.lit(f"bad {f.name}"))
           for k, f in enumerate(CLAIM_SCHEMA.fields)
           if not isinstance(f.dataType, T.StringType)]
    too_many = F.when(F.size("fields") > F.col("_n_header"), F.lit("too many fields"))
    typed = F.struct(*[v.alias(n) for n, v in cols.items()],
                     F.coalesce(too_many, *bad).alias("_reason"))
    # A one-element inline is a barrier for filter push-down: the typed values
    # are computed once per record, however often later filters use them.
    return recs.select("path", "modified_at", "record_no", "fields",
                       F.inline(F.array(typed))).select(
        "path", "modified_at", "record_no", *CLAIM_COLUMNS, "_reason", "fields")


def accepted_claims(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_reason").isNull()).drop("_reason", "fields")


def quarantined_claims(parsed: DataFrame) -> DataFrame:
    """Rejected records with their file, position, reason and raw fields."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "path", "record_no", F.col("_reason").alias("reason"),
        F.array_join("fields", ",").alias("raw_record"))


def claims_table(parsed: DataFrame) -> DataFrame:
    """The typed claims table: path plus the 23 claim columns."""
    return accepted_claims(parsed).select("path", *CLAIM_COLUMNS)


def latest_per_claim(accepted: DataFrame) -> DataFrame:
    """One row per claim_id: the record from the latest file (modified_at, then
    path) and, within that file, the last record.  A partial aggregate, so a
    claim resubmitted many times costs no more than any other."""
    rec = F.struct(*[F.col(c) for c in ["path", *CLAIM_COLUMNS]])
    order = F.struct("modified_at", "path", "record_no")
    return (accepted.groupBy("claim_id").agg(F.max_by(rec, order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in ["path", *CLAIM_COLUMNS]]))


def read_claim_csv_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Claims CSV files under a folder, one row per file (path relative to the
    folder, modification time, text), ready for ``parse_claims``.

    A missing folder raises FileNotFoundError; a file whose bytes are not UTF-8
    text is kept with null content, so ``file_status`` reports it and the other
    files still load.  Zero-byte files hold no records and are not listed."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        raise FileNotFoundError(path)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    prefix = fs.makeQualified(jpath).toString().rstrip("/") + "/"
    text = F.col("content").cast("string")
    return files.select(
        F.when(F.col("path").startswith(prefix),
               F.substring(F.col("path"), len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
        .alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.when(F.is_valid_utf8(text), text).alias("content"))


def file_status(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: records accepted and quarantined, and a status of 'OK',
    'EMPTY' (no header) or 'UNREADABLE' (not UTF-8 text)."""
    per_file = parsed.groupBy("path").agg(
        F.count_if(F.col("_reason").isNull()).alias("accepted"),
        F.count_if(F.col("_reason").isNotNull()).alias("quarantined"))
    has_header = F.regexp_replace(F.coalesce(F.col("content"), F.lit("")), "[\\r\\n\\ufeff]", "") != ""
    base = files.select("path", F.col("content").isNull().alias("_bad"), has_header.alias("_hdr"))
    return base.join(per_file, "path", "left").select(
        "path",
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        F.when(F.col("_bad"), "UNREADABLE").when(~F.col("_hdr"), "EMPTY").otherwise("OK")
        .alias("status"))
