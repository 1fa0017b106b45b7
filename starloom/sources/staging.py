"""Staging, export and publication of warehouse outputs.

Layout under a warehouse root (a folder the cluster shares):

* ``runs/run_id=<id>/<layer>/<table>`` every output of one run;
* ``commits/run_id=<id>``              one commit record per published run;
* ``versions/<number>.json``           one record per version of the edited catalogue and customers;
* ``run_history``                      append-only table;
* ``audit/run=<id>``                   audit entries of one run;
* ``dq_results/run_id=<id>``           rule results of one run.

A run writes all of its outputs first and publishes them with a single
commit record written last; readers take the newest committed run.  The record
names the run that holds each table, so a run that rewrites only some tables
carries the others forward.  A run
that fails or halts never writes its commit record, so previously published
outputs stay current and untouched.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def run_folder(root: str, run_id: str) -> str:
    return os.path.join(root, "runs", f"run_id={run_id}")


def layer_path(root: str, run_id: str, layer: str, table: str) -> str:
    return os.path.join(run_folder(root, run_id), layer, table)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite one Parquet dataset (an empty frame still leaves its schema).

    A run holds every row in several layers, so they are compressed as the extracts are.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a layer and continue from the written copy.

    Reading the written files back cuts the lineage: later stages and task
    retries start from durable files, not from recomputation.
    """
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def stage_all(spark: SparkSession, frames: dict[str, tuple[DataFrame, str]],
              max_parallel: int = 16) -> dict[str, DataFrame]:
    """Write several independent layers at once and read each back.

    The writes are separate Spark jobs submitted from a small thread pool, so
    their scheduling and commit overheads overlap instead of adding up; the
    cluster runs their tasks side by side.  Any failure is raised once every
    submitted write has finished.
    """
    def one(item):
        name, (df, path) = item
        return name, stage(spark, df, path)

    return dict(_in_parallel(one, list(frames.items()), max_parallel))


def write_all(jobs: list, max_parallel: int = 16) -> None:
    """Run independent write callables concurrently; raise the first failure."""
    list(_in_parallel(lambda job: job(), jobs, max_parallel))


def _in_parallel(fn, items, max_parallel):
    from concurrent.futures import ThreadPoolExecutor

    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(items))) as pool:
        futures = [pool.submit(fn, i) for i in items]
        errors = [f.exception() for f in futures]
        for err in errors:
            if err is not None:
                raise err
        return [f.result() for f in futures]


def export_dataset(df: DataFrame, path: str) -> None:
    """Write a dashboard dataset as Parquet and as CSV with a header.

    The CSV copy is written from the Parquet copy, so the dataset is computed
    once.
    """
    write_parquet(df, os.path.join(path, "parquet"))
    written = df.sparkSession.read.schema(df.schema).parquet(os.path.join(path, "parquet"))
    (written.write.mode("overwrite").option("header", "true").option("escape", '"')
     .csv(os.path.join(path, "csv")))


def read_dataset(spark: SparkSession, path: str) -> DataFrame | None:
    """A written dataset, or ``None`` when it does not exist."""
    try:
        return spark.read.parquet(os.path.join(path, "parquet"))
    except AnalysisException:
        return None


_COMMIT = "run_id string, committed_at timestamp, layers array<string>"


def commit(spark: SparkSession, root: str, run_id: str, layers: list[str], committed_at=None,
           namespace: str = "commits", carried: dict[str, str] | None = None) -> None:
    """Publish a run: one small record written after every output exists.

    ``layers`` are the ``layer/table`` names that the run wrote; ``carried`` maps
    further tables to the earlier runs that hold them.
    """
    when = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables = {**(carried or {}), **{name: run_id for name in layers}}
    record = spark.createDataFrame([(run_id, when, layers, tables)], f"{_COMMIT}, tables map<string,string>")
    record.drop("run_id").write.mode("overwrite").json(
        os.path.join(root, namespace, f"run_id={run_id}"))


def published_run(spark: SparkSession, root: str, namespace: str = "commits") -> str | None:
    """The run id of the newest committed run, if any."""
    try:
        commits = spark.read.schema("committed_at timestamp, layers array<string>, run_id string") \
            .json(os.path.join(root, namespace))
    except AnalysisException:
        return None
    row = commits.agg(F.max_by("run_id", "committed_at").alias("r")).first()
    return row["r"] if row else None


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Each published ``layer/table`` with the run that holds it."""
    run_id = published_run(spark, root)
    if run_id is None:
        return {}
    record = spark.read.schema("layers array<string>, tables map<string,string>").json(
        os.path.join(root, "commits", f"run_id={run_id}")).first()
    return record["tables"] or {name: run_id for name in record["layers"]}


def read_published(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame | None:
    """A published table, or ``None`` when there is none of that name."""
    run_id = published_tables(spark, root).get(f"{layer}/{table}")
    return spark.read.parquet(layer_path(root, run_id, layer, table)) if run_id else None


class PublishConflict(RuntimeError):
    """Another run has published a table since this run read it."""


_PUBLISHING = threading.Lock()  # for runs of one process on a local disk, where a rename may overwrite


def catalogue_version(spark: SparkSession, root: str) -> int:
    """The number of the newest published version of the edited tables; 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "versions"))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()), default=0)


def _holders(spark: SparkSession, root: str, version: int) -> dict:
    """Each edited table of a version, with the run that holds it and the version that brought it."""
    if not version:
        return {}
    record = spark.read.text(os.path.join(root, "versions", f"{version:012}.json"), wholetext=True).first()
    return json.loads(record[0])


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table as the last edits left it, or ``None`` when none was published."""
    held = _holders(spark, root, catalogue_version(spark, root)).get(table)
    return spark.read.parquet(os.path.join(run_folder(root, held["run_id"]), table)) if held else None


def publish(spark: SparkSession, root: str, run_id: str, tables: list[str], started_from: int) -> int:
    """Publish edited tables of a run beside those of other runs, all at once.

    Each version is one small file that names the run of every table, and a version can be
    created only once.  A run that comes second reads what the first one published and adds its own
    tables to that; if the first one published one of the same tables since ``started_from``, the
    version that this run has read, this run must start again: :class:`PublishConflict`.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    while True:
        last = catalogue_version(spark, root)
        held = _holders(spark, root, last)
        newer = [t for t in tables if t in held and held[t]["version"] > started_from]
        if newer:
            raise PublishConflict(f"{', '.join(newer)} changed since version {started_from}; start again from version {last}")
        version = last + 1
        record = held | {t: {"run_id": run_id, "version": version} for t in tables}
        target = hadoop.Path(os.path.join(root, "versions", f"{version:012}.json"))
        draft = hadoop.Path(os.path.join(root, "versions", f"_{run_id}-{version}"))
        files = target.getFileSystem(conf)
        out = files.create(draft, True)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        with _PUBLISHING:
            if not files.exists(target):
                none = spark._sc._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
                try:
                    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, none)
                    return version
                except Py4JJavaError as error:
                    if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                        raise
        files.delete(draft, False)


def append_audit(entries: DataFrame, root: str, run_id: str) -> None:
    """Keep a run's audit entries; runs write side by side, each into a folder of its own."""
    entries.write.mode("append").parquet(os.path.join(root, "audit", f"run={run_id}"))


def append(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table."""
    df.write.mode("append").parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_run_history(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every run record appended under a warehouse root (empty when none)."""
    return read_table_or_empty(spark, os.path.join(root, "run_history"), schema)


def read_dq_results(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame | None:
    """Rule results of one run; without a run id, or when it has none, the newest run's."""
    path = os.path.join(root, "dq_results")
    try:
        results = spark.read.parquet(path)
    except AnalysisException:
        return None
    if run_id is not None:
        one = results.where(F.col("run_id") == run_id)
        if one.limit(1).count():
            return one
    newest = results.agg(F.max_by("run_id", "checked_at").alias("r")).first()["r"]
    return results.where(F.col("run_id") == newest)
