"""The load: stage every landing scan, typed where possible else raw, then promote.

Layout of a lake root (all Parquet, all append-only):

``staged/``        one row per staged file: lineage and counts, plus for typed
                   files the Avro container (schema embedded) and for raw files
                   the untouched bytes, each as a binary cell
``manifest/``      the load log, one row per staged name, written after the data
``file_report/``   per run, every listed file with its status and outcome
``api_report/``    per run, every catalogued resource and why it was (not) staged
``api_wanted/``, ``api_answers/``  what a harvest asked the portal for, and its responses
``quarantine/``    per run, every record or file that broke its source schema
``runs/``          the commit log of staging runs (one tiny file per commit)
``archive/``       promoted rows keyed ``source$format$stem$version``
``superseded/``    keys of archive rows replaced by a later promotion of the same key
``promotions/``    the commit log of promotions

Every table carries ``attempt``: a run writes its data under a fresh attempt id
and commits by appending one row to ``runs/`` (then ``promotions/``). Readers
only see committed attempts, so a run stopped at any point leaves nothing
visible and is simply redone; nothing is ever deleted. Runs are the landing
scans in ascending order; newness is an anti-join against committed names. A run may
take one source of a scan only; a later run of the whole scan then stages the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.config import BROADCAST_MAX_ROWS, broadcast_if_small, hadoop_path_exists, limit_python_batches, merge_small_partitions, work_root
from lakehold.functions import lineage as L
from lakehold.operators import validate as V
from lakehold.operators.schemas import RecordSchema, registry_frame
from lakehold.plans.harvest import Portal, fetch_missing
from lakehold.sources import avro as A
from lakehold.sources import catalogue as C
from lakehold.sources import records as R
from lakehold.sources.folder import list_folder, schema_files, with_contents

API_SOURCE = "immigration_rates"

MANIFEST_COLUMNS = [
    "staged_name",
    "kind",
    "source",
    "file_format",
    "stem",
    "version_ts",
    "key_ts",
    "origin",
    "scan_id",
    "n_records",
    "n_bytes",
    "fallback_reason",
    "response_id",
]


STAGED_SCHEMA = (
    "staged_name string, kind string, source string, file_format string, stem string, version_ts timestamp, "
    "key_ts timestamp, origin string, scan_id int, n_records bigint, n_bytes bigint, fallback_reason string, "
    "response_id bigint, sha256 string, fields_json string, avro binary, content binary"
)
STAGED_COLUMNS = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
_TYPES = dict(c.split() for c in STAGED_SCHEMA.split(", "))
SCHEMAS = {
    "staged": f"{STAGED_SCHEMA}, attempt string",
    "manifest": ", ".join(f"{c} {_TYPES[c]}" for c in MANIFEST_COLUMNS) + ", attempt string",
    "file_report": (
        "path string, source string, top_source string, is_direct boolean, stem string, file_format string, version_ts timestamp, "
        "status string, outcome string, staged_name string, identity_size bigint, identity_first boolean, route string, "
        "reason string, file_valid boolean, has_schema boolean, scan_id int, attempt string"
    ),
    "api_report": (
        "resource_id string, stem string, dataset_url string, n_requests bigint, response_id bigint, error string, scan_id int, attempt string"
    ),
    "api_wanted": "resource_id string, stem string, dataset_url string, scan_id int, attempt string",
    "api_answers": (
        "resource_id string, response_id bigint, requested_at timestamp, http_status int, body string, scan_id int, attempt string"
    ),
    "quarantine": (
        "path string, modified_at timestamp, file_sha256 string, source string, pos bigint, error string, field string, "
        "scan_id int, attempt string"
    ),
    "archive": (
        "row_key string, file_format string, stem string, version_ts timestamp, kind string, n_records bigint, data_file binary, "
        "metadata_schema string, staged_name string, load_seq int, attempt string, source string"
    ),
    "superseded": "row_key string, load_seq int, staged_name string, attempt string",
    "skipped": "staged_name string, source string, scan_id int, attempt string",
}


class Commit(NamedTuple):
    """One row of a commit log.

    ``source``: the only source that a staging run took, or null for all of them.
    ``run``: the staging attempt that a promotion took. ``load_no`` numbers staging runs from 1.
    """

    scan_id: int
    attempt: str
    source: str | None = None
    run: str | None = None
    load_no: int | None = None


COMMIT_SCHEMA = "scan_id int, attempt string, source string, run string, load_no int"


@dataclass
class LoadInputs:
    """What a load reads: the landing listing, the schema registry and the portal.

    ``landing`` may hold the files' bytes as ``content``; else ``read`` adds them to the (path)
    rows of new files.
    The portal is either given as logs (``pages``, ``responses``), which one run of a load stages,
    or as ``portal``; then every run fetches what isn't stored yet.
    """

    landing: DataFrame
    schemas: DataFrame | None
    registry: dict[str, RecordSchema]
    pages: DataFrame | None = None
    responses: DataFrame | None = None
    api_source: str = API_SOURCE
    portal: Portal | None = None
    read: Callable[[DataFrame], DataFrame] | None = None


class Lake:
    """A lake root: staging area, load log and archive, with committed-attempt reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list[Commit]] = {}
        R.allow_repeated_keys(spark)
        limit_python_batches(spark)
        merge_small_partitions(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return hadoop_path_exists(self.spark, self.path(table))

    def stored(self, table: str) -> DataFrame:
        """All rows of a table. Declared schemas keep partition names as text: a source folder ``007`` is not the number 7."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def log(self, table: str) -> list[Commit]:
        """A commit log (one row per commit, bounded by the number of runs), read once per Lake."""
        if table not in self._logs:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path(table)).collect() if self.exists(table) else []
            self._logs[table] = sorted((Commit(*r) for r in rows), key=lambda c: (c.scan_id, c.load_no or 0, c.attempt))
        return list(self._logs[table])

    def committed_runs(self) -> list[tuple[int, str]]:
        return [(c.scan_id, c.attempt) for c in self.log("runs")]

    def committed_promotions(self) -> list[tuple[int, str]]:
        return [(c.scan_id, c.attempt) for c in self.log("promotions")]

    def staged_before(self, scan_id: int, source: str | None = None, reread: bool = False) -> bool:
        """Whether a committed run took this scan, or this source of it."""
        if reread:
            self._logs.pop("runs", None)
        return any(c.scan_id == scan_id and c.source in (None, source) for c in self.log("runs"))

    def unpromoted(self, reread: bool = False) -> list[Commit]:
        """Committed staging runs that no committed promotion has taken yet."""
        if reread:
            self._logs.pop("promotions", None)
        done = {c.run for c in self.log("promotions")}
        return [c for c in self.log("runs") if c.attempt not in done]

    def read(self, table: str, attempts: list[str] | None = None) -> DataFrame | None:
        """Rows of committed attempts only (partition-pruned on ``attempt``)."""
        kind = {"staged_typed": "typed", "staged_raw": "raw"}.get(table)
        if kind is not None:
            df = self.read("staged", attempts)
            return None if df is None else df.filter(F.col("kind") == kind)
        if attempts is None:
            log = self.committed_promotions() if table in ("archive", "superseded", "skipped") else self.committed_runs()
            attempts = [a for _, a in log]
        if not attempts or not self.exists(table):
            return None
        return self.stored(table).filter(F.col("attempt").isin(attempts))

    def append(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(table))

    def commit(self, table: str, commits: list[Commit]) -> None:
        """Append the commit rows (one file, so the commit is all or nothing)."""
        rows = self.spark.createDataFrame(commits, COMMIT_SCHEMA).withColumn("committed_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(self.path(table))
        self._logs.pop(table, None)


# ---------------------------------------------------------------- staging


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _prior_names(lake: Lake) -> DataFrame | None:
    m = lake.read("manifest")
    return None if m is None else m.select("staged_name").distinct()


def classify_listing(listing: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Mark each listed file new or already staged, with collision flags among new files.

    Works on narrow key columns only; file contents are joined in later for the
    new files alone.
    """
    keys = L.with_lineage(listing)
    if prior is None:
        status = keys.withColumn("already", F.lit(False))
    else:
        names = keys.select("path", F.explode(F.array_compact(F.array("typed_name", "raw_name"))).alias("staged_name"))
        hit = names.join(prior, "staged_name", "left_semi").select("path").distinct().withColumn("_hit", F.lit(True))
        status = keys.join(hit, "path", "left").withColumn("already", F.coalesce(F.col("_hit"), F.lit(False))).drop(
            "_hit"
        )
    status = status.withColumn("status", F.when(F.col("already"), "already_staged").otherwise("new"))
    new = F.col("status") == "new"
    # Subfolder files have no typed name; partition them by path so they don't pile up in one task.
    wt = Window.partitionBy(F.coalesce(F.col("typed_name"), F.col("path"))).orderBy("path")
    wi = Window.partitionBy("source", "stem", "file_format", "version_ts")
    newf = status.filter(new)
    flags = newf.select(
        "path",
        F.when(F.col("typed_name").isNull(), F.lit(True)).otherwise(F.row_number().over(wt) == 1).alias("keep_typed"),
        F.count(F.lit(1)).over(wi).alias("identity_size"),
        (F.row_number().over(wi.orderBy("path")) == 1).alias("identity_first"),
    )
    return status.join(flags, "path", "left")


def _join_contents(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Files with their bytes. Merged, never broadcast: Spark can't foresee how large the contents are."""
    return files.join(contents.hint("merge"), "path")


def _route_by_source(validated_direct: DataFrame, new_files: DataFrame, registry: dict, mode: str) -> DataFrame:
    """Per source with new files: route (typed/raw), reason, counts of new and invalid direct files."""
    has_schema = F.col("top_source").isin(list(registry)) if registry else F.lit(False)
    counts = new_files.groupBy("top_source").agg(
        F.sum(F.col("is_direct").cast("int")).cast("bigint").alias("n_new_files")
    )
    invalid = validated_direct.groupBy("top_source").agg(
        F.sum((~F.col("valid")).cast("int")).cast("bigint").alias("n_invalid")
    )
    out = counts.join(invalid, "top_source", "left").withColumn("n_invalid", F.coalesce("n_invalid", F.lit(0)).cast("bigint"))
    if mode == "raw":
        route = F.lit("raw")
        reason = F.lit("raw_mode")
    else:
        route = F.when(has_schema & (F.col("n_invalid") == 0), "typed").otherwise("raw")
        reason = F.when(~has_schema, "no_schema").when(F.col("n_invalid") > 0, "invalid_file")
    return out.withColumn("route", route).withColumn(
        "reason", F.when(F.col("route") == "typed", F.lit(None).cast("string")).otherwise(reason)
    ).withColumn("n_invalid", F.when(has_schema, F.col("n_invalid")).otherwise(F.lit(0).cast("bigint")))


def _staged_frame(df: DataFrame) -> DataFrame:
    """Project onto the staged table's columns, filling the ones a kind doesn't have with nulls."""
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(_TYPES[c]).alias(c) for c in STAGED_COLUMNS])


def stage_run(
    lake: Lake,
    inputs: LoadInputs,
    scan_id: int,
    mode: str = "typed",
    codec: str = "null",
    api: bool = True,
    exclusive: bool = False,
    source: str | None = None,
) -> str:
    """Stage one landing scan; returns the committed attempt id.

    ``mode="typed"`` validates schema-bound sources and sends a whole source raw
    when any of its new direct files fails; ``mode="raw"`` stores every file raw.
    ``codec`` compresses Avro blocks (``null`` or ``deflate``). ``api`` also stages the
    portal's resources in this run (their logs carry no scan, so one staging per load is
    enough; staged names are never staged again). ``source`` reads and stages only the
    files under that source's folder.
    """
    spark = lake.spark
    attempt = uuid.uuid4().hex
    registry = inputs.registry
    prior = _prior_names(lake)

    scan = inputs.landing.filter(F.col("scan_id") == scan_id)
    if source is not None:
        scan = scan.filter(F.col("path").startswith(f"{source}/"))
        registry = {name: schema for name, schema in registry.items() if name == source}
    listing = scan.select("scan_id", "path", "modified_at", "n_bytes").dropDuplicates(["path"])
    classified = classify_listing(listing, prior).persist()

    new_keys = classified.filter(F.col("status") == "new").select("path")
    if inputs.read is not None:
        contents = inputs.read(new_keys)
    else:
        contents = scan.select("path", "content").join(broadcast_if_small(new_keys), "path", "left_semi")
        contents = contents.groupBy("path").agg(F.first("content").alias("content"))
    new_files = _join_contents(classified.filter(F.col("status") == "new"), contents)

    has_schema = F.col("top_source").isin(list(registry)) if registry else F.lit(False)
    if mode == "typed" and registry:
        direct = new_files.filter(F.col("is_direct") & has_schema)
        checked = V.validate_files(direct, registry, schema_source="top_source")
        # Checkpoint the (content-free) result: it cuts the lineage holding the generated
        # check expressions, so the later jobs of the run neither recompute nor re-ship them.
        validated = checked.select(
            "path", "modified_at", "top_source", "source", "file_format", "stem", "version_ts", "typed_name",
            "valid", "first_error", "file_error", "n_records", "record_errors", "records_json",
            R.sha256_hex(F.col("content")).alias("file_sha256"),
        ).checkpoint()
    else:
        validated = None
    vd = validated if validated is not None else _empty(spark, "top_source string, valid boolean")
    routes = _route_by_source(vd, new_files, registry, mode).persist()
    # One verdict per source reaches the driver and comes back as literals: no join on
    # the (possibly skewed) source key.
    verdicts = {r.top_source: (r.route, r.reason) for r in routes.select("top_source", "route", "reason").collect()}
    route_col = F.lit("raw")
    reason_col = F.lit(None).cast("string")
    typed_sources = sorted(k for k, (r, _) in verdicts.items() if r == "typed")
    by_reason: dict = {}
    for k, (r, why) in verdicts.items():
        if r == "raw":
            by_reason.setdefault(why, []).append(k)
    if typed_sources:
        route_col = F.when(F.col("top_source").isin(typed_sources), "typed").otherwise("raw")
    for why, srcs in sorted(by_reason.items(), key=lambda x: str(x[0])):
        reason_col = F.when(F.col("top_source").isin(sorted(srcs)), F.lit(why)).otherwise(reason_col)

    # Only files that go raw compete for a raw name: typed and ignored ones never take it.
    to_raw = classified.filter((F.col("status") == "new") & (route_col == "raw"))
    raw_winners = to_raw.groupBy("raw_name").agg(F.min("path").alias("path")).select("path", F.lit(True).alias("keep_raw"))
    decided = new_files.withColumn("route", route_col).withColumn("reason", reason_col)
    decided = decided.join(broadcast_if_small(raw_winners), "path", "left")
    outcome = (
        F.when((F.col("route") == "typed") & F.col("is_direct") & F.col("keep_typed"), "typed")
        .when((F.col("route") == "typed") & F.col("is_direct"), "dropped")
        .when(F.col("route") == "typed", "ignored")
        .when(F.col("keep_raw"), "raw")
        .otherwise("dropped")
    )
    decided = decided.withColumn("outcome", outcome).persist()

    # Typed files: conformed records, encoded as Avro with the source schema embedded.
    # The registry is bounded by MAX_REGISTRY_ROWS (checked when it was loaded).
    reg = F.broadcast(registry_frame(spark, registry).select("source", "schema_json", "fields_json"))
    if validated is not None:
        typed = (
            validated.join(decided.filter(F.col("outcome") == "typed").select("path"), "path", "left_semi")
            .join(reg, validated.top_source == reg.source)
            .drop(reg.source)
        )
        typed_rows = typed.select(
            F.col("typed_name").alias("staged_name"),
            F.col("top_source").alias("source"),
            "file_format",
            "stem",
            "version_ts",
            F.col("version_ts").alias("key_ts"),
            F.col("path").alias("origin"),
            F.lit(scan_id).cast("int").alias("scan_id"),
            "n_records",
            F.lit(None).cast("bigint").alias("n_bytes"),
            F.lit(None).cast("string").alias("fallback_reason"),
            F.lit(None).cast("bigint").alias("response_id"),
            "fields_json",
            A.encode_container(F.col("schema_json"), F.col("records_json"), F.col("typed_name"), F.lit(codec)).alias(
                "avro"
            ),
        )
        quarantine = V.error_rows(validated, ["path", "modified_at", "file_sha256", "top_source"])
    else:
        typed_rows = None
        quarantine = None

    raw = decided.filter(F.col("outcome") == "raw")
    raw_rows = raw.select(
        F.col("raw_name").alias("staged_name"),
        "source",
        "file_format",
        "stem",
        "version_ts",
        F.col("version_ts").alias("key_ts"),
        F.col("path").alias("origin"),
        F.lit(scan_id).cast("int").alias("scan_id"),
        F.lit(None).cast("bigint").alias("n_records"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.col("reason").alias("fallback_reason"),
        F.lit(None).cast("bigint").alias("response_id"),
        R.sha256_hex(F.col("content")).alias("sha256"),
        "content",
    )

    api_typed, api_raw, api_report = (
        _stage_api(lake, inputs, prior, scan_id, mode, codec, attempt) if api else (None, None, None)
    )

    part = ["scan_id", "attempt"]
    with_attempt = F.lit(attempt)
    staged = _staged_frame(raw_rows.withColumn("kind", F.lit("raw")))
    for extra, kind in ((typed_rows, "typed"), (api_typed, "typed"), (api_raw, "raw")):
        if extra is not None:
            staged = staged.unionByName(_staged_frame(extra.withColumn("kind", F.lit(kind))))
    lake.append(staged.withColumn("attempt", with_attempt), "staged", part)

    # Per listed file: status, outcome, and for new files the source's route (the
    # per-source route report is an aggregate of this table, see ``route_report``).
    validity = (
        validated.select("path", F.col("valid").alias("file_valid")) if validated is not None
        else _empty(spark, "path string, file_valid boolean")
    )
    report = (
        classified.join(decided.select("path", "outcome", "route", "reason"), "path", "left")
        .join(validity, "path", "left")
        .select(
            F.lit(scan_id).cast("int").alias("scan_id"),
            "path",
            "source",
            "top_source",
            "is_direct",
            "stem",
            "file_format",
            "version_ts",
            "status",
            "outcome",
            F.when(F.col("outcome") == "typed", F.col("typed_name"))
            .when(F.col("outcome") == "raw", F.col("raw_name"))
            .alias("staged_name"),
            "identity_size",
            "identity_first",
            "route",
            "reason",
            "file_valid",
            has_schema.alias("has_schema"),
        )
    )
    lake.append(report.withColumn("attempt", with_attempt), "file_report", part)
    if api_report is not None:
        lake.append(api_report.withColumn("scan_id", F.lit(scan_id)).withColumn("attempt", with_attempt), "api_report", part)
    if quarantine is not None:
        lake.append(
            quarantine.withColumnRenamed("top_source", "source")
            .withColumn("scan_id", F.lit(scan_id))
            .withColumn("attempt", with_attempt),
            "quarantine",
            part,
        )

    _finish_run(lake, scan_id, attempt, source, exclusive)
    for df in (classified, decided, routes):
        df.unpersist()
    return attempt


def _finish_run(lake: Lake, scan_id: int, attempt: str, source: str | None, exclusive: bool) -> None:
    """Write the manifest from what was actually stored, then commit the run."""
    stored = lake.stored("staged").filter(F.col("attempt") == attempt)
    lake.append(stored.select(*MANIFEST_COLUMNS).withColumn("attempt", F.lit(attempt)), "manifest", ["scan_id", "attempt"])
    if not (exclusive and lake.staged_before(scan_id, source, reread=True)):
        load_no = 1 + max((c.load_no or 0 for c in lake.log("runs")), default=0)
        lake.commit("runs", [Commit(scan_id, attempt, source, load_no=load_no)])


def stage_portal(lake: Lake, inputs: LoadInputs, scan_id: int, mode: str = "typed", codec: str = "null") -> str:
    """Stage only the portal's resources, as the run of ``scan_id``; returns the committed attempt id."""
    attempt = uuid.uuid4().hex
    typed, raw, report = _stage_api(lake, inputs, _prior_names(lake), scan_id, mode, codec, attempt)
    rows = _staged_frame(typed.withColumn("kind", F.lit("typed")) if typed is not None else raw.withColumn("kind", F.lit("raw")))
    for table, found in (("staged", rows), ("api_report", report.withColumn("scan_id", F.lit(scan_id)))):
        lake.append(found.withColumn("attempt", F.lit(attempt)), table, ["scan_id", "attempt"])
    _finish_run(lake, scan_id, attempt, inputs.api_source, exclusive=True)
    return attempt


def _stage_api(lake: Lake, inputs: LoadInputs, prior: DataFrame | None, scan_id: int, mode: str, codec: str, attempt: str):
    """Stage catalogued API resources: typed when every new used response validates, else raw."""
    src = inputs.api_source
    if inputs.portal is not None:
        used, report = fetch_missing(lake, inputs.portal, scan_id, attempt, src)
    elif inputs.pages is None or inputs.responses is None:
        return None, None, None
    else:
        report = C.resolve_resources(inputs.pages, inputs.responses).drop("requested_at")
        used = C.used_responses(inputs.pages, inputs.responses).filter(F.col("stem").isNotNull())
    used = used.withColumn("typed_name", L.api_typed_name(F.lit(src), F.col("stem"))).withColumn(
        "raw_name", L.api_raw_name(F.lit(src), F.col("stem"))
    )
    # A staged name is never replaced: within a run the earliest used response wins a shared name.
    w = Window.partitionBy("stem").orderBy("requested_at", "response_id")
    used = used.withColumn("_rank", F.row_number().over(w))
    if prior is not None:
        used = used.join(prior.withColumnRenamed("staged_name", "typed_name"), "typed_name", "left_anti").join(
            prior.withColumnRenamed("staged_name", "raw_name"), "raw_name", "left_anti"
        )
    schema = inputs.registry.get(src)
    if mode == "typed" and schema is not None:
        used = used.withColumn("_chk", V.validate_record_texts(F.col("records_json"), schema)).persist()
        any_bad = used.agg(F.max(F.col("_chk.n_bad")).alias("m")).collect()[0].m
        typed_ok = (any_bad or 0) == 0
        reason = None if typed_ok else "invalid_records"
    else:
        typed_ok = False
        reason = "no_schema" if schema is None else "raw_mode"

    first = used.filter(F.col("_rank") == 1)
    key_ts = L.version_second(F.col("requested_at"))
    typed_rows = raw_rows = None
    if typed_ok:
        typed_rows = first.select(
            F.col("typed_name").alias("staged_name"),
            F.lit(src).alias("source"),
            F.lit("json").alias("file_format"),
            "stem",
            F.lit(None).cast("timestamp").alias("version_ts"),
            key_ts.alias("key_ts"),
            F.col("resource_id").alias("origin"),
            F.lit(scan_id).cast("int").alias("scan_id"),
            F.size("records_json").cast("bigint").alias("n_records"),
            F.lit(None).cast("bigint").alias("n_bytes"),
            F.lit(None).cast("string").alias("fallback_reason"),
            "response_id",
            F.lit(schema.fields_json()).alias("fields_json"),
            A.encode_container(
                F.lit(schema.schema_json), F.col("_chk.records_json"), F.col("typed_name"), F.lit(codec)
            ).alias("avro"),
        )
    else:
        blob = C.json_lines_blob(F.col("records_json"))
        raw_rows = first.select(
            F.col("raw_name").alias("staged_name"),
            F.lit(src).alias("source"),
            F.lit("json").alias("file_format"),
            "stem",
            F.lit(None).cast("timestamp").alias("version_ts"),
            key_ts.alias("key_ts"),
            F.col("resource_id").alias("origin"),
            F.lit(scan_id).cast("int").alias("scan_id"),
            F.size("records_json").cast("bigint").alias("n_records_lines"),
            F.length(blob).cast("bigint").alias("n_bytes"),
            F.lit(reason).cast("string").alias("fallback_reason"),
            "response_id",
            F.sha2(blob, 256).alias("sha256"),
            blob.alias("content"),
        ).drop("n_records_lines").withColumn("n_records", F.lit(None).cast("bigint"))
    return typed_rows, raw_rows, report.select("resource_id", "stem", "dataset_url", "n_requests", "response_id", "error")


# ---------------------------------------------------------------- promotion


def promote_runs(lake: Lake, runs: list[Commit]) -> str:
    """Promote the files staged by committed runs into the archive; returns the attempt.

    Several pending runs are promoted in one job; each row keeps the run that
    staged it as ``load_seq``, so the result equals promoting them one by one.
    Staged Parquet files aren't promoted; the table ``skipped`` lists them.
    """
    attempt = uuid.uuid4().hex
    run_attempts = [c.attempt for c in runs]
    pieces = []
    typed = lake.read("staged_typed", run_attempts)
    if typed is not None:
        pieces.append(
            typed.select(
                L.row_key(F.col("source"), F.col("file_format"), F.col("stem"), F.col("key_ts")).alias("row_key"),
                "source",
                "file_format",
                "stem",
                F.col("key_ts").alias("version_ts"),
                F.lit("typed").alias("kind"),
                "n_records",
                F.encode(A.decode_json_array(F.col("avro")), "UTF-8").alias("data_file"),
                A.embedded_fields(F.col("avro")).alias("metadata_schema"),
                "staged_name",
                "scan_id",
            )
        )
    raw = lake.read("staged_raw", run_attempts)
    if raw is not None:
        skipped = raw.filter(F.col("file_format") == "parquet").select("staged_name", "source", "scan_id")
        skipped.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(lake.path("skipped"))
        pieces.append(
            raw.filter(F.col("file_format") != "parquet").select(
                L.row_key(F.col("source"), F.col("file_format"), F.col("stem"), F.col("key_ts")).alias("row_key"),
                "source",
                "file_format",
                "stem",
                F.col("key_ts").alias("version_ts"),
                F.lit("raw").alias("kind"),
                F.lit(None).cast("bigint").alias("n_records"),
                F.col("content").alias("data_file"),
                F.lit(None).cast("string").alias("metadata_schema"),
                "staged_name",
                "scan_id",
            )
        )
    if pieces:
        rows = pieces[0]
        for p in pieces[1:]:
            rows = rows.unionByName(p)
        rows = rows.withColumn("load_seq", F.col("scan_id").cast("int")).drop("scan_id")
    still_open = lambda: set(runs) <= set(lake.unpromoted(reread=True))
    commit_archive(lake, rows if pieces else None, attempt, [Commit(c.scan_id, attempt, run=c.attempt) for c in runs], still_open)
    return attempt


def commit_archive(lake: Lake, rows: DataFrame | None, attempt: str, commits: list[Commit], wanted: Callable[[], bool] = lambda: True) -> None:
    """Put whole rows into the archive, in place of any with the same key; seen by readers once committed.

    ``wanted`` is asked last: if another writer was faster, nothing is committed.
    """
    if rows is not None:
        # Few and large files per source, however many tasks the rows come from.
        lake.append(rows.withColumn("attempt", F.lit(attempt)).hint("rebalance", "source"), "archive", ["source"])
        _record_superseded(lake, attempt)
    if wanted():
        lake.commit("promotions", commits)


def _record_superseded(lake: Lake, attempt: str) -> None:
    """Record the archive rows whose key this promotion writes again (a whole-row replace).

    Only key columns are compared; readers then drop the superseded rows with a
    size-checked anti-join instead of regrouping the whole archive on every read.
    """
    new = lake.stored("archive").filter(F.col("attempt") == attempt)
    new_keys = new.select("row_key", "load_seq", "staged_name")
    order = F.struct(F.col("load_seq"), F.col("staged_name"))
    # Within this promotion, the latest (load_seq, staged_name) of a key wins.
    best = new_keys.groupBy("row_key").agg(F.max(order).alias("_best"))
    losers_here = new_keys.join(best, "row_key").filter(order != F.col("_best")).select(
        "row_key", "load_seq", "staged_name"
    )
    pieces = [losers_here]
    old = lake.read("archive")
    if old is not None:
        old_keys = old.select("row_key", "load_seq", "staged_name")
        pieces.append(old_keys.join(new_keys.select("row_key").distinct(), "row_key", "left_semi"))
    superseded = pieces[0]
    for p in pieces[1:]:
        superseded = superseded.unionByName(p)
    superseded.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(lake.path("superseded"))


def route_report(lake: Lake) -> DataFrame | None:
    """Per run and source with new files: new direct files, route, reason and invalid files."""
    r = lake.read("file_report")
    if r is None:
        return None
    new = r.filter(F.col("status") == "new")
    return new.groupBy("scan_id", F.col("top_source").alias("source")).agg(
        F.sum(F.col("is_direct").cast("int")).cast("bigint").alias("n_new_files"),
        F.first("route", ignorenulls=True).alias("route"),
        F.first("reason", ignorenulls=True).alias("reason"),
        F.sum(F.when(F.col("has_schema") & ~F.coalesce(F.col("file_valid"), F.lit(True)), 1).otherwise(0))
        .cast("bigint")
        .alias("n_invalid"),
    )


def read_archive(lake: Lake, where=None) -> DataFrame | None:
    """The archive as one row per row_key: a key promoted again keeps its latest whole row.

    Rows replaced by a later promotion are listed (keys only) in ``superseded/`` at
    write time; reading drops them with an anti-join against that normally tiny set.
    ``where`` (a predicate on source/format/stem columns, which are part of the key)
    is applied before the dedupe, so source partitions are pruned on both sides.
    """
    a = lake.read("archive")
    if a is None:
        return None
    if where is not None:
        a = a.filter(where)
    gone = lake.read("superseded")
    if gone is None:
        return a
    gone = gone.select("row_key", "load_seq", "staged_name")
    return a.join(broadcast_if_small(gone, BROADCAST_MAX_ROWS), ["row_key", "load_seq", "staged_name"], "left_anti")


def ingest_folder(spark: SparkSession, root: str, folder: str, schema_folder: str, scan_id: int, mode: str = "typed") -> Lake:
    """Load what a landing folder holds now, with the record schemas of ``<source>.avsc`` files.

    ``scan_id`` numbers the load; a load that was committed under its number isn't run again. Only
    the contents of files that aren't staged yet are read.
    """
    landing = list_folder(spark, folder, scan_id)
    inputs = LoadInputs(landing, None, schema_files(schema_folder), read=lambda files: with_contents(files, folder))
    return ingest(spark, root, inputs, mode=mode, scans=[scan_id])


def ingest(
    spark: SparkSession,
    root: str,
    inputs: LoadInputs,
    mode: str = "typed",
    promote: bool = True,
    stop_after: int | None = None,
    codec: str = "null",
    scans: list[int] | None = None,
    source: str | None = None,
) -> Lake:
    """Run (or resume) the load over the landing scans in ascending order.

    Safe to rerun: committed runs and promotions are skipped, and an interrupted
    attempt is redone under a new attempt id. ``stop_after`` stops after that many
    new commits (staging or promotion), which is how a stop is simulated. ``scans``
    takes only these scans (default: all). ``source`` reads, stages and promotes only
    that source; a later load of the same scan without it stages the others.
    """
    lake = Lake(spark, root)
    work_root(spark)  # runs checkpoint intermediate results; make sure there is a folder for them
    if scans is None:
        scans = [r.scan_id for r in inputs.landing.select("scan_id").distinct().collect()]
    steps = 0
    api_pending = source in (None, inputs.api_source)
    for k in sorted(scans):
        if not lake.staged_before(k, source):
            if stop_after is not None and steps >= stop_after:
                return lake
            if source is not None and source == inputs.api_source:
                if api_pending:
                    stage_portal(lake, inputs, k, mode=mode, codec=codec)
            else:
                api = api_pending and not lake.staged_before(k, inputs.api_source)
                stage_run(lake, inputs, k, mode=mode, api=api, codec=codec, exclusive=True, source=source)
            api_pending = api_pending and inputs.portal is not None
            steps += 1
    if promote:
        pending = [c for c in lake.unpromoted() if source is None or c.source == source]
        if pending and not (stop_after is not None and steps >= stop_after):
            promote_runs(lake, pending)
    return lake
