"""Tenant scoping and integrity audits, driven by the declared schema.

The database the platform was designed for enforces these rules row by row as
rows arrive.  Here they run in bulk over whole tables and report violations as
rows, so a nightly audit over every school is a handful of scans and joins:

- ``check_domains``: one pass per table; all enumerated columns are tested in
  one projection and only violations are exploded (no shuffle until the final
  de-duplication of the violations themselves).
- ``check_unique``: every table is read once for all its keys, and one count
  covers all tables; partial aggregation keeps the shuffle to one row per
  distinct key per task.
- ``check_references``: the distinct values of all references are compared with
  the parents' ids in one join, so a school with a third of all rows sends one
  value per task; only then are the rows that hold a missing value looked up.

``state`` is a dict from table name to DataFrame.  ``declared`` maps those
names to the declared table they hold when the names differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schema
from rollbook.sources.snapshots import school_of_key


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _declared(name: str, declared: dict[str, str] | None) -> str:
    return (declared or {}).get(name, name)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def check_domains(state: dict[str, DataFrame], declared: dict[str, str] | None = None) -> DataFrame:
    """(table_name, row_id, rule, value) for every value outside its column's allowed set; null passes."""
    parts = []
    for name, df in state.items():
        rules = [c for c in schema.TABLES.get(_declared(name, declared), []) if c.allowed and c.name in df.columns]
        if not rules:
            continue
        checks = [
            F.when(F.col(c.name).isNotNull() & ~_as_text(F.col(c.name)).isin(list(c.allowed)),
                   F.struct(F.lit(f"domain:{c.name}").alias("rule"), _as_text(F.col(c.name)).alias("value")))
            for c in rules
        ]
        bad = df.select(_as_text(F.col(df.columns[0])).alias("row_id"), F.explode(F.array_compact(F.array(*checks))).alias("v"))
        parts.append(bad.select(F.lit(name).alias("table_name"), "row_id", "v.rule", "v.value"))
    out = _union(parts)
    return out.dropDuplicates(["table_name", "row_id", "rule"])


def check_unique(state: dict[str, DataFrame], declared: dict[str, str] | None = None) -> DataFrame:
    """(table_name, rule, key_value, occurrences) for primary and natural keys held more than once."""
    parts = []
    for name, df in state.items():
        table = _declared(name, declared)
        keys = [("pk", (schema.primary_key(table),))] + [("natural", k) for k in schema.NATURAL_KEYS.get(table, [])]
        held = [
            F.when(
                reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]),
                F.struct(F.lit(rule).alias("rule"), F.lit(",".join(cols)).alias("columns"), F.array(*[_as_text(F.col(c)) for c in cols]).alias("key_value")),
            )
            for rule, cols in keys if all(c in df.columns for c in cols)
        ]
        if held:
            parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array_compact(F.array(*held)))))
    counted = _union(parts).groupBy("table_name", "rule", "columns", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1).drop("columns")


def references_of(state: dict[str, DataFrame], declared: dict[str, str] | None = None) -> list[tuple[str, str, str]]:
    """(child, column, parent) of every declared reference whose two tables are in ``state``."""
    by_declared = {_declared(n, declared): n for n in state}
    out = []
    for child, column, parent, _ in schema.FOREIGN_KEYS:
        if child in by_declared and parent in by_declared and column in state[by_declared[child]].columns:
            out.append((by_declared[child], column, by_declared[parent]))
    return out


def check_references(
    state: dict[str, DataFrame],
    declared: dict[str, str] | None = None,
    extra: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """(table_name, row_id, column, value) for every non-null reference with no parent row."""
    references = references_of(state, declared) + list(extra or [])
    held = []
    for child in dict.fromkeys(child for child, _, _ in references):
        df = state[child]
        values = [
            F.struct(F.lit(column).alias("column"), F.lit(parent).alias("parent"), _as_text(F.col(column)).alias("value"))
            for of, column, parent in references if of == child
        ]
        held.append(df.select(F.lit(child).alias("table_name"), _as_text(F.col(df.columns[0])).alias("row_id"), F.inline(F.array(*values))))
    held = _union(held).filter(F.col("value").isNotNull())
    ids = _union([
        state[parent].select(F.lit(parent).alias("parent"), _as_text(F.col(schema.primary_key(_declared(parent, declared)))).alias("value"))
        for parent in dict.fromkeys(parent for _, _, parent in references)
    ])
    missing = held.select("parent", "value").distinct().join(ids, ["parent", "value"], "left_anti")
    orphans = held.join(missing, ["parent", "value"], "left_semi")
    return orphans.select("table_name", "row_id", "column", "value").dropDuplicates(["table_name", "row_id", "column"])


# How each raw table is tied to a school when scoping.
SCHOOL_OF = {
    "tenants": lambda df: F.col("id"),
    "snapshot_pushes": lambda df: school_of_key(F.col("store_key")),
}


def scope_to_schools(state: dict[str, DataFrame], schools: DataFrame) -> dict[str, DataFrame]:
    """Each table restricted to the rows of the given schools (``schools.school_id``), document stores included.

    Rows are kept with a left semi join on the school, so nothing is duplicated
    and no school outside the list is read past the join.  Tables without a
    school column (payment reviews) follow their parent payment.  An empty list
    keeps nothing.  This is a data filter, not an access control.
    """
    wanted = schools.select(F.col("school_id").alias("_sid")).distinct()
    out: dict[str, DataFrame] = {}
    for name, df in state.items():
        if name == "payment_reviews":
            continue
        school = SCHOOL_OF.get(name, lambda d: F.col("school_id"))(df)
        out[name] = df.join(wanted, school == wanted["_sid"], "left_semi")
    if "payment_reviews" in state and "sub_payments" in out:
        paid = out["sub_payments"].select(F.col("id").alias("_pid")).distinct()
        reviews = state["payment_reviews"]
        out["payment_reviews"] = reviews.join(paid, reviews["payment_id"] == paid["_pid"], "left_semi")
    return out


def _parents_first(table: str, refs: dict[str, list[tuple[str, str, str]]]) -> list[str]:
    """``table`` and all tables that deletes cascade to, each after every table it is reached from."""
    done: dict[str, None] = {}

    def visit(name: str) -> None:
        for child, _, action in refs.get(name, []):
            if action == "cascade" and child != name and child not in done:
                visit(child)
        done[name] = None

    visit(table)
    return list(reversed(done))


def cascade_delete(
    state: dict[str, DataFrame],
    table: str,
    keys: DataFrame,
    declared: dict[str, str] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Deletes rows of ``table`` whose id is in ``keys.id`` and applies every reference's action.

    Cascading references delete the referring rows (and theirs, parents first);
    set-null references blank the column in surviving rows; a refusing
    reference blocks the whole delete of the requested key it stems from,
    unless the referring row goes in the same delete.  Each deleted row carries
    the requested key (``root``) it descends from, so one blocked request never
    stops another.  Returns the new tables and a report of (table_name, action,
    rows) with actions deleted, nulled and refused; a row counts once per action,
    and a deleted one never as nulled.
    """
    refs = {}
    by_declared = {_declared(n, declared): n for n in state}
    for child, column, parent, action in schema.FOREIGN_KEYS:
        if child in by_declared and parent in by_declared and column in state[by_declared[child]].columns:
            refs.setdefault(by_declared[parent], []).append((by_declared[child], column, action))

    def pk(name: str) -> str:
        return schema.primary_key(_declared(name, declared))

    requested = keys.select(F.col("id").alias("_key")).distinct()
    deleted: dict[str, DataFrame] = {table: requested.select(F.col("_key"), F.col("_key").alias("root"))}
    nulls: list[tuple[str, str, DataFrame]] = []
    blockers: list[tuple[str, DataFrame]] = []
    for parent in _parents_first(table, refs):
        gone = deleted[parent].withColumnRenamed("_key", "_pkey")
        for child, column, action in refs.get(parent, []):
            if child == parent:
                continue
            cdf = state[child]
            hit = cdf.join(gone, cdf[column] == F.col("_pkey"), "inner").select(F.col(pk(child)).alias("_key"), "root").distinct()
            if action == "cascade":
                deleted[child] = deleted[child].unionByName(hit).distinct() if child in deleted else hit
            elif action == "set_null":
                nulls.append((child, column, hit))
            else:
                blockers.append((child, hit))
    staying = [hit.join(deleted[child], ["_key", "root"], "left_anti") if child in deleted else hit for child, hit in blockers]
    refused = _union([hit.select("root") for hit in staying])
    refused_roots = refused.distinct() if refused is not None else requested.select(F.col("_key").alias("root")).limit(0)
    report = []
    new_state = dict(state)
    effective = {name: gone.join(refused_roots, "root", "left_anti").select("_key").distinct() for name, gone in deleted.items()}
    for name, gone in effective.items():
        df = state[name]
        new_state[name] = df.join(gone, df[pk(name)] == gone["_key"], "left_anti")
        report.append(gone.select(F.lit(name).alias("table_name"), F.lit("deleted").alias("action"), "_key"))
    for child, column, hit in nulls:
        nulled = hit.join(refused_roots, "root", "left_anti").select("_key").distinct()
        if child in effective:
            nulled = nulled.join(effective[child], "_key", "left_anti")
        cur = new_state[child]
        marked = cur.join(nulled.withColumn("_null", F.lit(True)), cur[pk(child)] == nulled["_key"], "left")
        new_state[child] = marked.withColumn(column, F.when(F.col("_null"), F.lit(None).cast(cur.schema[column].dataType)).otherwise(F.col(column))).select(*cur.columns)
        report.append(nulled.select(F.lit(child).alias("table_name"), F.lit("nulled").alias("action"), "_key"))
    report.append(refused_roots.select(F.lit(table).alias("table_name"), F.lit("refused").alias("action"), F.col("root").alias("_key")))
    counts = _union(report).distinct().groupBy("table_name", "action").agg(F.count(F.lit(1)).alias("rows"))
    return new_state, counts
