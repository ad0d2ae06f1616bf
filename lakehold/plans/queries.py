"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds the landing listing (``landing_files``), the schema registry
(``source_schemas``) and the portal logs (``catalogue_pages``,
``api_responses``) as Parquet tables. Jobs that need staged or archived data run
(or resume) the load first; the load is idempotent, so a finished load is only
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions import lineage as L
from lakehold.operators import archive as AR
from lakehold.operators import comparables as CP
from lakehold.operators import drafts as DR
from lakehold.operators.schemas import bind_source_schema as _bind, load_registry, registry_frame
from lakehold.plans.ingest import API_SOURCE, Lake, ingest, read_archive, route_report
from lakehold.plans.session import lake_root, load_inputs, loaded_lake, work_root
from lakehold.sources import avro as A
from lakehold.sources import backup as B
from lakehold.sources import catalogue as C
from lakehold.sources import landing as LD

# Base of the portal's record query; the resource id and a closing quote follow.
PORTAL_SQL_BASE = (
    "https://opendata.portal.example.test/data/api/action/datastore_search_sql"
    "?sql=SELECT%20*%20from%20%22"
)
# Column names of the income tables and the API records, as the sources publish them.
INCOME_POPULATION = "Població"
INCOME_INDEX = "Índex RFD Ciutat = 100"

# Feed families, by source-name prefix.
LISTING_PREFIX = "listings-"
INCOME_PREFIX = "income-"


def listing_sources():
    return F.col("source").startswith(LISTING_PREFIX)


def income_sources():
    return F.col("source").startswith(INCOME_PREFIX)

ARCHIVE_COLUMNS = [
    "row_key",
    "source",
    "file_format",
    "stem",
    "version_ts",
    "kind",
    "n_records",
    "data_file",
    "metadata_schema",
]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return LD.read_table(spark, d, name)


def _registry(spark, d):
    return load_registry(_t(spark, d, "source_schemas"))


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _read(lake: Lake, table: str, schema: str) -> DataFrame:
    df = lake.read(table)
    return df if df is not None else _empty(lake.spark, schema)


# ---------------------------------------------------------------- listing and lineage


def scan_file_manifest(spark: SparkSession, d: str) -> DataFrame:
    return LD.file_manifest(_t(spark, d, "landing_files"))


def derive_file_lineage(spark: SparkSession, d: str) -> DataFrame:
    paths = _t(spark, d, "landing_files").select("path").distinct()
    p = F.col("path")
    name = L.file_name(p)
    return paths.select(
        "path",
        L.parent_folder(p).alias("source"),
        L.top_folder(p).alias("top_source"),
        name.alias("file_name"),
        L.stem_of(name).alias("stem"),
        L.format_of(name).alias("file_format"),
    )


def format_version_stamp(spark: SparkSession, d: str) -> DataFrame:
    ts = _t(spark, d, "landing_files").select("modified_at").distinct()
    m = F.col("modified_at")
    return ts.select(
        "modified_at", L.version_second(m).alias("version_ts"), L.date_part(m).alias("date_part"), L.time_part(m).alias("time_part")
    )


def build_staged_name(spark: SparkSession, d: str) -> DataFrame:
    v = _t(spark, d, "landing_files").select("path", "modified_at").distinct()
    return L.with_lineage(v).select("path", "modified_at", "typed_name", "raw_name")


def _api_names(spark, d) -> DataFrame:
    """API names staged by the typed load (typed, or raw on fallback) and by the raw load."""
    names = [_manifest(_lake(spark, d, mode)).filter(_is_api()).select("staged_name") for mode in ("typed", "raw")]
    return names[0].unionByName(names[1])


def parse_staged_name(spark: SparkSession, d: str) -> DataFrame:
    names = build_staged_name(spark, d)
    allnames = (
        names.select(F.explode(F.array_compact(F.array("typed_name", "raw_name"))).alias("staged_name"))
        .unionByName(_api_names(spark, d))
        .distinct()
    )
    p = L.parse_staged_name(F.col("staged_name"))
    return allnames.select("staged_name", p.alias("p")).select("staged_name", "p.*")


def select_sources(spark: SparkSession, d: str) -> DataFrame:
    return LD.select_sources(_t(spark, d, "landing_files"), API_SOURCE)


def bind_source_schema(spark: SparkSession, d: str) -> DataFrame:
    return _bind(_t(spark, d, "landing_files"), _t(spark, d, "source_schemas"))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return LD.late_arrivals(_t(spark, d, "landing_files"))


# ---------------------------------------------------------------- scans


def scan_binary_recursive(spark: SparkSession, d: str) -> DataFrame:
    return LD.binary_versions(_t(spark, d, "landing_files"))


# ---------------------------------------------------------------- validation


# ---------------------------------------------------------------- portal


def extract_catalog_links(spark: SparkSession, d: str) -> DataFrame:
    return C.extract_links(_t(spark, d, "catalogue_pages")).select("page_id", "link_pos", "resource_id", "stem")


def build_api_url(spark: SparkSession, d: str) -> DataFrame:
    ids = extract_catalog_links(spark, d).filter(F.col("resource_id").isNotNull()).select("resource_id").distinct()
    return ids.select("resource_id", C.api_url(PORTAL_SQL_BASE, F.col("resource_id")).alias("url"))


def fetch_api_resources(spark: SparkSession, d: str) -> DataFrame:
    r = C.resolve_resources(_t(spark, d, "catalogue_pages"), _t(spark, d, "api_responses"))
    return r.select("resource_id", "n_requests", "response_id", "error")


def unwrap_api_records(spark: SparkSession, d: str) -> DataFrame:
    return C.unwrap_records(_t(spark, d, "api_responses"))


def concat_raw_records(spark: SparkSession, d: str) -> DataFrame:
    used = C.used_responses(_t(spark, d, "catalogue_pages"), _t(spark, d, "api_responses"))
    return used.select(
        "resource_id",
        F.size("records_json").cast("bigint").alias("n_lines"),
        C.json_lines_blob(F.col("records_json")).alias("blob"),
    )


def _fresh_dir(spark, tag: str) -> str:
    import uuid

    return f"{work_root(spark)}/lakehold-exports/{tag}-{uuid.uuid4().hex}"


def restore_landing(spark: SparkSession, d: str) -> DataFrame:
    """Back up every scan of the landing folder, then restore the folder as each scan saw it.

    One row per restored file, with the first scan that listed its bytes under any path.
    """
    landing, backup = _t(spark, d, "landing_files"), _fresh_dir(spark, "backup")
    scans = sorted(r.scan_id for r in landing.select("scan_id").distinct().collect())
    for k in scans:
        B.back_up_scan(landing.filter(F.col("scan_id") == k), k, backup)
    restored = _empty(spark, f"scan_id int, {B.LISTING}")
    for k in scans:
        files = B.restore_scan(spark, backup, k, _fresh_dir(spark, f"landing-{k}"))
        restored = restored.unionByName(files.withColumn("scan_id", F.lit(k)))
    first = B.backed_up(spark, backup).groupBy("sha256").agg(F.min("scan").alias("stored_scan_id")) if scans else _empty(spark, "sha256 string, stored_scan_id int")
    return restored.join(first, "sha256").select("scan_id", "path", "modified_at", "n_bytes", "sha256", "stored_scan_id")


# ---------------------------------------------------------------- staging (typed load)


def _lake(spark, d, mode="typed") -> Lake:
    return loaded_lake(spark, d, mode)


MANIFEST_SCHEMA = (
    "staged_name string, kind string, source string, file_format string, stem string, version_ts timestamp, "
    "key_ts timestamp, origin string, scan_id int, n_records bigint, n_bytes bigint, fallback_reason string, "
    "response_id bigint, attempt string"
)


def _manifest(lake: Lake) -> DataFrame:
    return _read(lake, "manifest", MANIFEST_SCHEMA)


def _is_api(lake_source: str = API_SOURCE):
    return F.col("file_format").isNotNull() & (F.col("source") == lake_source) & F.col("version_ts").isNull()


def stage_files_avro(spark: SparkSession, d: str) -> DataFrame:
    m = _manifest(_lake(spark, d))
    return m.filter((F.col("kind") == "typed") & ~_is_api()).select(
        "staged_name", "source", "file_format", "stem", "version_ts", "scan_id", "n_records"
    )


def stage_files_raw(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "raw")
    raw = lake.read("staged_raw")
    return raw.filter(~_is_api()).select(
        "staged_name", "source", "stem", "file_format", "version_ts", "scan_id", "n_bytes", "sha256"
    )


def stage_api_avro(spark: SparkSession, d: str) -> DataFrame:
    m = _manifest(_lake(spark, d))
    return m.filter((F.col("kind") == "typed") & _is_api()).select(
        "staged_name", F.col("origin").alias("resource_id"), "stem", "response_id", "n_records"
    )


def stage_api_raw(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d, "raw")
    raw = _read(lake, "staged_raw", "staged_name string, origin string, stem string, content binary, source string, file_format string, version_ts timestamp")
    text = F.col("content").cast("string")
    return raw.filter(_is_api()).select(
        "staged_name",
        F.col("origin").alias("resource_id"),
        "stem",
        (F.length(text) - F.length(F.regexp_replace(text, "\n", ""))).cast("bigint").alias("n_records"),
        text.alias("records_text"),
    )


def staging_manifest(spark: SparkSession, d: str) -> DataFrame:
    m = _manifest(_lake(spark, d))
    return m.select(
        "staged_name",
        "kind",
        "source",
        "file_format",
        "stem",
        "version_ts",
        "origin",
        "scan_id",
        "n_records",
        "n_bytes",
        "fallback_reason",
    )


def _file_report(lake: Lake) -> DataFrame:
    return lake.read("file_report")


def skip_already_staged(spark: SparkSession, d: str) -> DataFrame:
    r = _file_report(_lake(spark, d))
    return r.select("scan_id", "path", "source", "stem", "file_format", "version_ts", "status")


def first_version_wins(spark: SparkSession, d: str) -> DataFrame:
    r = _file_report(_lake(spark, d))
    return r.filter((F.col("status") == "new") & (F.col("identity_size") > 1)).select(
        "scan_id", "path", "source", "stem", "file_format", "version_ts", F.col("identity_first").alias("kept")
    )


def fallback_to_raw(spark: SparkSession, d: str) -> DataFrame:
    r = route_report(_lake(spark, d))
    return r.select("scan_id", "source", "n_new_files", "route", "reason", "n_invalid")


def ingest_run_summary(spark: SparkSession, d: str) -> DataFrame:
    lake = _lake(spark, d)
    r = _file_report(lake)
    m = _manifest(lake).filter(~_is_api() & (F.col("kind") == "typed"))
    recs = m.groupBy("scan_id").agg(F.sum("n_records").cast("bigint").alias("n_records"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    out = r.groupBy("scan_id").agg(
        F.countDistinct("path").cast("bigint").alias("n_listed"),
        n(F.col("status") == "new").alias("n_new"),
        n(F.col("status") == "already_staged").alias("n_already_staged"),
        n(F.col("outcome") == "typed").alias("n_typed"),
        n(F.col("outcome") == "raw").alias("n_raw"),
        n(F.col("outcome") == "dropped").alias("n_dropped"),
        n(F.col("outcome") == "ignored").alias("n_ignored"),
    )
    return out.join(recs, "scan_id", "left").withColumn("n_records", F.coalesce("n_records", F.lit(0)).cast("bigint"))


def ingest_one_source(spark: SparkSession, d: str, source: str) -> DataFrame:
    """Load each scan in two steps, first ``source`` alone and then the rest; the staged files with their load."""
    inputs, root = load_inputs(spark, d), lake_root(spark, d, f"{source}-first")
    for k in sorted(r.scan_id for r in inputs.landing.select("scan_id").distinct().collect()):
        ingest(spark, root, inputs, scans=[k], source=source)
        lake = ingest(spark, root, inputs, scans=[k])
    loads = spark.createDataFrame([(c.attempt, c.load_no) for c in lake.log("runs")], "attempt string, load_no int")
    # one row per load
    return _manifest(lake).join(F.broadcast(loads), "attempt").select("staged_name", "kind", "source", "scan_id", "load_no")


def trace_landing_files(spark: SparkSession, d: str) -> DataFrame:
    """Every listed file's outcome, its archive row, and whether that row can give its content back."""
    lake = _lake(spark, d)
    return AR.trace_files(_file_report(lake), _archive(spark, d), _manifest(lake), _t(spark, d, "landing_files"))


def route_by_extension(spark: SparkSession, d: str) -> DataFrame:
    typed_lake = _manifest(_lake(spark, d)).filter(~_is_api()).select("staged_name", "kind", "file_format")
    raw_lake = _manifest(_lake(spark, d, "raw")).filter(~_is_api()).select("staged_name", "kind", "file_format")
    names = typed_lake.unionByName(raw_lake).dropDuplicates(["staged_name"])
    route = F.when(F.col("kind") == "typed", "typed").when(F.col("file_format") == "parquet", "skip").otherwise("raw")
    return names.select("staged_name", "kind", "file_format", route.alias("route"))


def build_row_key(spark: SparkSession, d: str) -> DataFrame:
    pieces = [_manifest(_lake(spark, d)), _manifest(_lake(spark, d, "raw"))]
    m = pieces[0].unionByName(pieces[1]).dropDuplicates(["staged_name"])
    return m.select(
        "staged_name", L.row_key(F.col("source"), F.col("file_format"), F.col("stem"), F.col("key_ts")).alias("row_key")
    )


def _typed_files(lake: Lake) -> DataFrame:
    return lake.read("staged_typed").filter(~_is_api())


def scan_avro(spark: SparkSession, d: str) -> DataFrame:
    return A.avro_records(_typed_files(_lake(spark, d)))


def extract_avro_schema(spark: SparkSession, d: str) -> DataFrame:
    t = _typed_files(_lake(spark, d)).select("staged_name", "source", A.embedded_fields(F.col("avro")).alias("fields_json"))
    return t.select("staged_name", "source", F.json_array_length("fields_json").cast("bigint").alias("n_fields"), "fields_json")


def pack_records_json(spark: SparkSession, d: str) -> DataFrame:
    t = _typed_files(_lake(spark, d))
    return t.select("staged_name", "n_records", A.decode_json_array(F.col("avro")).alias("payload"))


# ---------------------------------------------------------------- archive


def _archive(spark, d, where=None) -> DataFrame:
    a = read_archive(_lake(spark, d), where)
    if a is None:
        return _empty(
            spark,
            "row_key string, source string, file_format string, stem string, version_ts timestamp, kind string, "
            "n_records bigint, data_file binary, metadata_schema string, staged_name string, load_seq int",
        )
    return a


def promote_archive(spark: SparkSession, d: str) -> DataFrame:
    return _archive(spark, d).select(*ARCHIVE_COLUMNS)


def ingest_landing(spark: SparkSession, d: str) -> DataFrame:
    return promote_archive(spark, d)


def promote_typed(spark: SparkSession, d: str) -> DataFrame:
    a = _archive(spark, d).filter(F.col("kind") == "typed")
    return a.select(
        "row_key", "source", "file_format", "stem", "version_ts", "n_records",
        F.col("data_file").cast("string").alias("data_file"), "metadata_schema",
    )


def promote_raw(spark: SparkSession, d: str) -> DataFrame:
    a = _archive(spark, d).filter(F.col("kind") == "raw")
    return a.select(
        "row_key", "source", "file_format", "stem", "version_ts",
        F.length("data_file").cast("bigint").alias("n_bytes"), "data_file", "metadata_schema",
    )


def upsert_archive(spark: SparkSession, d: str) -> DataFrame:
    """Per archive key: the run that first wrote it and how many runs wrote it.

    Every promotion upserts the whole staging area (unchanged rows are re-put as
    no-ops), so a key is written by each committed promotion from its first on.
    """
    lake = _lake(spark, d)
    a = lake.read("archive")
    runs = F.array(*[F.lit(s) for s, _ in lake.committed_promotions()])
    first = a.groupBy("row_key").agg(F.min("load_seq").cast("int").alias("first_scan_id"))
    return first.select(
        "row_key",
        "first_scan_id",
        F.size(F.filter(runs, lambda s: s >= F.col("first_scan_id"))).cast("bigint").alias("n_writes"),
    )


def scan_archive_cells(spark: SparkSession, d: str) -> DataFrame:
    return AR.cells(_archive(spark, d))


def lookup_archive(spark: SparkSession, d: str, source: str, file_format: str) -> DataFrame:
    where = (F.col("source") == source) & (F.col("file_format") == file_format)
    return AR.lookup(_archive(spark, d, where), source=source, file_format=file_format).select(
        "row_key", "stem", "version_ts", "kind"
    )


def file_version_history(spark: SparkSession, d: str) -> DataFrame:
    return AR.version_history(_archive(spark, d))


def latest_file_versions(spark: SparkSession, d: str) -> DataFrame:
    return AR.latest_versions(_archive(spark, d))


def archive_source_stats(spark: SparkSession, d: str) -> DataFrame:
    return AR.source_stats(_archive(spark, d))


# ---------------------------------------------------------------- analytics


def scan_parquet(spark: SparkSession, d: str, table: str = "landing_files", n: int = 20) -> DataFrame:
    """Preview a Parquet table: its first ``n`` rows by key (the preview is the feature)."""
    df = _t(spark, d, table)
    keys = [c for c in ("path", "scan_id", "source", "page_id", "response_id") if c in df.columns]
    cols = [c for c in df.columns if c != "content"]
    return df.select(*cols).orderBy(*keys).limit(n)
