"""The change queue replayed continuously, with a result equal to one batch replay.

Each micro-batch appends its records (each ``seq`` once) to a retained copy
of the queue.  When every new pending record comes after all records already
applied, only the new records are replayed onto the previous tables; when a
record arrives late (its ``seq`` is below one already applied), the touched
tables are recomputed from the base tables and the whole retained queue.
Either way the tables after a batch equal a replay of everything received so
far in ``seq`` order.  Versions are written per batch id (see ``versions``),
so retries and restarts give the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators import replay
from rollbook.sources.tables import RAW_SCHEMAS
from rollbook.streaming import versions

LOG_DDL = RAW_SCHEMAS["change_log"]
MARK_DDL = "applied_through bigint"


def start_change_replay(
    records: DataFrame, base: dict[str, DataFrame], output: str, checkpoint: str, available_now: bool = True,
    as_of: str | None = None,
) -> StreamingQuery:
    """Starts the continuous replay of ``records`` into the tables of ``base`` (declared names)."""
    log_root = f"{output}/log"
    mark_root = f"{output}/applied"
    schemas = {name: df.schema for name, df in base.items()}

    def table_root(name: str) -> str:
        return f"{output}/tables/{name}"

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        old_log = versions.previous(spark, log_root, batch_id, LOG_DDL)
        fresh = df.dropDuplicates(["seq"]).join(old_log.select("seq"), "seq", "left_anti")
        log = old_log.unionByName(fresh.select(*old_log.columns))
        versions.write_version(log, log_root, batch_id)
        log = versions.latest(spark, log_root, LOG_DDL)
        mark = versions.previous(spark, mark_root, batch_id, MARK_DDL).collect()
        applied_through = mark[0]["applied_through"] if mark else None
        new_pending = replay.queued_records(fresh)
        lo = new_pending.agg(F.min("seq")).collect()[0][0]
        in_order = applied_through is None or lo is None or lo > applied_through
        if in_order and applied_through is not None:
            state = {n: _previous_table(spark, table_root(n), batch_id, schemas[n], base[n]) for n in base}
            new_state, _ = replay.replay_all(state, new_pending, as_of)
        else:
            new_state, _ = replay.replay_all(dict(base), log, as_of)
        for name, table in new_state.items():
            versions.write_version(table, table_root(name), batch_id)
        hi = replay.queued_records(log).agg(F.max("seq")).collect()[0][0]
        versions.write_version(spark.createDataFrame([(hi,)], MARK_DDL), mark_root, batch_id)

    writer = records.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _previous_table(spark: SparkSession, root: str, batch_id: int, schema, base: DataFrame) -> DataFrame:
    earlier = [b for b in versions.batch_ids(spark, root) if b < batch_id]
    if not earlier:
        return base
    return versions.read_version(spark, root, earlier[-1], schema)


def current_tables(spark: SparkSession, output: str, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = {}
    for name, df in base.items():
        root = f"{output}/tables/{name}"
        ids = versions.batch_ids(spark, root)
        out[name] = versions.read_version(spark, root, ids[-1], df.schema) if ids else df
    return out
