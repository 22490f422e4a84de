"""Numeric comparison of measure sheets: sum per key on both sides, then compare.

Both sides go through ONE aggregation: rows are tagged with their side, grouped by
(scope, keys), and each measure is summed twice with a side condition. That replaces the
classic "aggregate each side, then full outer join" (two aggregations plus a shuffle join)
with a single shuffle that map-side partial aggregation shrinks before it leaves the
executor. Null keys group together natively. Sums are exact: values are summed as decimals,
so the 1e-9 tolerance never fires on floating-point rounding of the addition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiermatch.operators.normalize import measure_values

# Keys (in identifier order) and measures of each measure dataset.
DATASET_LAYOUTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "payroll_detail": (("entity", "business_unit", "department", "cost_center", "employee_id", "period_end"),
                       ("salary", "bonus_target")),
    "headcount_summary": (("entity", "business_unit", "department", "cost_center", "period_end"),
                          ("headcount", "fte")),
    "gl_balances": (("entity", "cost_center", "account_member", "period_end"), ("amount",)),
}

ALL_KEYS = ("entity", "business_unit", "department", "cost_center", "employee_id", "account_member", "period_end")
ALL_MEASURES = ("headcount", "fte", "salary", "bonus_target", "amount")
SUM_KEYS = ("dimension", "dataset_name", *ALL_KEYS)

# Exact decimal used for sums of double measures; integral measures are summed as they are.
SUM_TYPE = "decimal(38,12)"
TOLERANCE = 1e-9


def _exact(c: str, dtype: str) -> Column:
    return F.col(c) if dtype in ("bigint", "int") else F.col(c).cast(SUM_TYPE)


def _key_text(c: str, dtype: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string")


def identifier(keys: Sequence[str], dtypes: dict[str, str], fallback: Column | None) -> Column:
    """'key=value' for the non-null keys in order, joined by ', '; ``fallback`` when all are null."""
    parts = [F.when(F.col(k).isNotNull(), F.concat(F.lit(f"{k}="), _key_text(k, dtypes[k]))) for k in keys]
    joined = F.concat_ws(", ", *parts)
    if fallback is None:
        return joined
    # the joined text is empty exactly when every key is null ("k=" alone is never empty)
    return F.when(joined != F.lit(""), joined).otherwise(fallback)


def side_sums(rows: DataFrame, group: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per group with presence flags and exact sums of each measure per side."""
    dtypes = dict(rows.dtypes)
    aggs = [F.max(F.col("side") == "source").alias("in_source"), F.max(F.col("side") == "target").alias("in_target")]
    for m in measures:
        value = _exact(m, dtypes[m])
        for prefix, side in (("s", "source"), ("t", "target")):
            total = F.sum(F.when(F.col("side") == side, value)).cast(SUM_TYPE)
            aggs.append(F.coalesce(total, F.lit(0).cast(SUM_TYPE)).alias(f"{prefix}_{m}"))
    return rows.groupBy(*group).agg(*aggs)


def _dataset_cells(dataset_col: str = "dataset_name") -> Column:
    """Array of (measure_column, source sum, target sum) for the measures of each row's dataset."""
    expr = None
    for name, (_, measures) in DATASET_LAYOUTS.items():
        cells = F.array(*[F.struct(F.lit(m).alias("measure_column"), F.col(f"s_{m}").cast(SUM_TYPE).alias("s"),
                                   F.col(f"t_{m}").cast(SUM_TYPE).alias("t")) for m in measures])
        expr = F.when(F.col(dataset_col) == name, cells) if expr is None else expr.when(F.col(dataset_col) == name, cells)
    other = F.array(*[F.struct(F.lit(m).alias("measure_column"), F.col(f"s_{m}").cast(SUM_TYPE).alias("s"),
                               F.col(f"t_{m}").cast(SUM_TYPE).alias("t")) for m in ALL_MEASURES])
    return expr.otherwise(other)


def _project_keys(rows: DataFrame, *more: str) -> DataFrame:
    """Blank out the key columns a dataset does not use, so one grouping serves every dataset; ``more`` columns are kept."""
    cols = []
    for k in ALL_KEYS:
        used = [name for name, (keys, _) in DATASET_LAYOUTS.items() if k in keys]
        if len(used) == len(DATASET_LAYOUTS):
            cols.append(F.col(k))
            continue
        known = F.col("dataset_name").isin(*DATASET_LAYOUTS.keys())
        keep = F.col("dataset_name").isin(*used) | ~known
        cols.append(F.when(keep, F.col(k)).alias(k))
    return rows.select("side", "dimension", "dataset_name", *cols, *ALL_MEASURES, *more)


def measure_key_sums(measures: DataFrame) -> DataFrame:
    """Per (dimension, dataset_name, keys): presence per side and exact sums, from canonical measure rows."""
    return side_sums(_project_keys(measures), SUM_KEYS, ALL_MEASURES)


def keyed_measures(raw: DataFrame) -> DataFrame:
    """Canonical measure rows, exact repeats once, under the keys of their dataset and dealt out by all of these keys.

    Sums by key then need no second shuffle. A busy cost centre is spread by its periods, employees and accounts.
    A raw text travels beside its key only where the two differ, which still tells any two raw rows apart.
    """
    given = {c: f"given_{c}" for c in raw.columns if c != "period_end"}
    rows = raw.select("*", *[F.col(c).alias(g) for c, g in given.items()])
    keyed = _project_keys(measure_values(rows, *given.values()), *given.values())
    # an empty text always equals its key or has a null key, so it can stand for null where a null got a default
    texts = [F.when(~F.col(g).eqNullSafe(F.col(c)), F.coalesce(F.col(g), F.lit(""))).alias(g) if c in SUM_KEYS else F.col(g)
             for c, g in given.items()]
    distinct = keyed.select("side", *SUM_KEYS, *ALL_MEASURES, *texts).repartition(*SUM_KEYS).distinct()
    return distinct.select("side", *SUM_KEYS, *ALL_MEASURES)


def raw_key_sums(raw: DataFrame) -> DataFrame:
    """``measure_key_sums`` of raw measure rows, with one shuffle for both the repeats and the sums."""
    return side_sums(keyed_measures(raw), SUM_KEYS, ALL_MEASURES)


def unequal_sums(sums: DataFrame) -> DataFrame:
    """The sums of the keys whose sides disagree, with ``equal_cells``.

    All other keys of a dataset share one row: their equal cells are added up and its other columns are null, so
    ``numeric_differences`` finds the same rows here as in ``sums``.
    """
    values = [c for c in sums.columns if c not in ("dimension", "dataset_name")]
    differs = (F.col("in_source") != F.col("in_target")) | F.exists(_dataset_cells(), lambda c: F.abs(c["s"] - c["t"]) > F.lit(TOLERANCE))
    marked = sums.select("dimension", "dataset_name", _equal_cells().alias("_equal"), differs.alias("_differs"), *values)
    return (marked.groupBy("dimension", "dataset_name", *[F.when(F.col("_differs"), F.col(c)).alias(c) for c in values])
            .agg(F.sum("_equal").cast("long").alias("equal_cells")))


def _row_identifier(dtypes: dict[str, str]) -> Column:
    expr = None
    for name, (keys, _) in DATASET_LAYOUTS.items():
        ident = identifier(keys, dtypes, F.col("dataset_name"))
        expr = F.when(F.col("dataset_name") == name, ident) if expr is None else expr.when(F.col("dataset_name") == name, ident)
    return expr.otherwise(identifier(ALL_KEYS, dtypes, F.col("dataset_name")))


def numeric_differences(measures: DataFrame | None, sums: DataFrame | None = None, key_values: bool = False) -> DataFrame:
    """Missing key rows, extra key rows and measure sums that differ by more than the tolerance.

    ``sums`` may pass in already computed sums by key, or those of ``unequal_sums``; ``measures`` is not read then.
    With ``key_values``, a column of that name lists the key values that the row identifier is made of.
    """
    sums = measure_key_sums(measures) if sums is None else sums
    dtypes = dict(sums.dtypes)
    with_id = sums.withColumn("row_identifier", _row_identifier(dtypes))
    scope = ["dimension", "dataset_name"]
    if key_values:
        with_id = with_id.withColumn("key_values", F.array_compact(F.array(*[_key_text(k, dtypes[k]) for k in ALL_KEYS])))
        scope.append("key_values")
    return differences(with_id, scope, _dataset_cells())


def differences(sums: DataFrame, scope: Sequence[str], cells: Column) -> DataFrame:
    """Turn per-key side sums into difference rows (kind, measure_column, source_value, target_value)."""
    scope = list(scope)
    one_sided = sums.where(F.col("in_source") != F.col("in_target")).select(
        *scope, "row_identifier",
        F.when(F.col("in_source"), F.lit("missing_in_target")).otherwise(F.lit("extra_in_target")).alias("kind"),
        F.lit(None).cast("string").alias("measure_column"), F.lit(None).cast("double").alias("source_value"),
        F.lit(None).cast("double").alias("target_value"))
    matched = (sums.where(F.col("in_source") & F.col("in_target"))
               .select(*scope, "row_identifier", F.explode(cells).alias("c"))
               .where(F.abs(F.col("c.s") - F.col("c.t")) > F.lit(TOLERANCE))
               .select(*scope, "row_identifier", F.lit("value_differs").alias("kind"),
                       F.col("c.measure_column").alias("measure_column"),
                       F.col("c.s").cast("double").alias("source_value"),
                       F.col("c.t").cast("double").alias("target_value")))
    return one_sided.unionByName(matched)


def _equal_cells() -> Column:
    """Number of measures with equal sums, for a key on both sides."""
    equal = F.filter(_dataset_cells(), lambda c: F.abs(c["s"] - c["t"]) <= F.lit(TOLERANCE))
    return F.when(F.col("in_source") & F.col("in_target"), F.size(equal)).otherwise(0)


def cell_summary(measures: DataFrame | None, sums: DataFrame | None = None) -> DataFrame:
    """Per (dimension, dataset_name): equal and differing measure cells, one-sided key rows."""
    sums = measure_key_sums(measures) if sums is None else sums
    cells = _dataset_cells()
    per_key = sums.select(
        "dimension", "dataset_name", "in_source", "in_target", _equal_cells().alias("eq"),
        F.when(F.col("in_source") & F.col("in_target"),
               F.size(F.filter(cells, lambda c: F.abs(c["s"] - c["t"]) > F.lit(TOLERANCE)))).otherwise(0).alias("ne"))
    return per_key.groupBy("dimension", "dataset_name").agg(
        F.sum("eq").cast("long").alias("equal_cells"), F.sum("ne").cast("long").alias("differing_cells"),
        F.sum(F.when(F.col("in_source") & ~F.col("in_target"), 1).otherwise(0)).cast("long").alias("missing_rows"),
        F.sum(F.when(~F.col("in_source") & F.col("in_target"), 1).otherwise(0)).cast("long").alias("extra_rows"))


PATH_KEYS = ("level_1_entity", "level_2_business_unit", "level_3_department", "level_4_cost_center")
PATH_MEASURES = ("headcount", "total_salary")


def path_differences(path_rows: DataFrame) -> DataFrame:
    """Headcount and salary totals per org path (level cells trimmed, empty as null), both sides."""
    from hiermatch.functions.text import strip_ws
    distinct = path_rows.select("side", *PATH_KEYS, *PATH_MEASURES).distinct()
    keyed = distinct.select("side", *[F.when(strip_ws(k) != "", strip_ws(k)).alias(k) for k in PATH_KEYS],
                            *PATH_MEASURES)
    sums = side_sums(keyed, list(PATH_KEYS), PATH_MEASURES)
    dtypes = dict(keyed.dtypes)
    with_id = sums.withColumn("row_identifier", identifier(PATH_KEYS, dtypes, None))
    cells = F.array(*[F.struct(F.lit(m).alias("measure_column"), F.col(f"s_{m}").cast(SUM_TYPE).alias("s"),
                               F.col(f"t_{m}").cast(SUM_TYPE).alias("t")) for m in PATH_MEASURES])
    return differences(with_id, [], cells).select("row_identifier", "kind", "measure_column",
                                                  "source_value", "target_value")


def ledger_rollup_differences(canonical_hierarchy: DataFrame, measures: DataFrame) -> DataFrame:
    """Ledger amounts rolled up each side's account hierarchy; members whose totals differ.

    Amounts are first summed per (side, account member) - one row per member, however many
    ledger lines - and only those sums walk up the hierarchy, pair by pair, with shortest-path
    dedupe so a member reachable twice still counts once per ancestor.
    """
    from hiermatch.operators.closure import edges_of, reach
    account = canonical_hierarchy.where(F.col("dimension") == "account")
    edges = edges_of(account, ["side"])
    amounts = (measures.where((F.col("dataset_name") == "gl_balances") & F.col("amount").isNotNull()
                              & F.col("account_member").isNotNull())
               .groupBy("side", "account_member")
               .agg(F.sum(F.col("amount").cast(SUM_TYPE)).alias("amount")))
    start = amounts.select("side", F.col("account_member").alias("origin"), F.col("account_member").alias("node"),
                           F.lit(0).alias("depth"))
    pairs = reach(start, edges, ["side"], "up")
    totals = (pairs.join(amounts.withColumnRenamed("account_member", "origin"), on=["side", "origin"])
              .groupBy("side", F.col("node").alias("member_name")).agg(F.sum("amount").alias("total")))
    members = (account.select(F.col("member_name"))
               .unionByName(account.where(F.col("parent_name").isNotNull()).select(F.col("parent_name").alias("member_name")))
               .distinct())
    src = totals.where(F.col("side") == "source").select("member_name", F.col("total").alias("s"))
    tgt = totals.where(F.col("side") == "target").select("member_name", F.col("total").alias("t"))
    joined = members.join(src, "member_name", "left").join(tgt, "member_name", "left")
    s = F.coalesce(F.col("s"), F.lit(0).cast(SUM_TYPE))
    t = F.coalesce(F.col("t"), F.lit(0).cast(SUM_TYPE))
    return (joined.where(F.abs(s - t) > F.lit(TOLERANCE))
            .select("member_name", s.cast("double").alias("source_total"), t.cast("double").alias("target_total")))


def _sql_ws() -> str:
    from hiermatch.functions.text import WHITESPACE
    return WHITESPACE.replace("'", "''")


def _clean_sql(c: str) -> str:
    t = f"trim({c}, '{_sql_ws()}')"
    return f"CASE WHEN lower({t}) IN ('', 'nan', 'none', 'null') THEN NULL ELSE {t} END AS {c}"


def _canonical_measures_sql() -> str:
    keys = ", ".join(_clean_sql(c) for c in ("entity", "business_unit", "department", "cost_center", "employee_id",
                                             "account_member"))
    nan = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("fte", "salary", "bonus_target",
                                                                                   "amount"))
    return f"""
m_raw AS (SELECT DISTINCT * FROM measure_rows),
m AS (
  SELECT side,
         coalesce(lower(trim(dimension, '{_sql_ws()}')),
                  CASE WHEN trim(dataset_name, '{_sql_ws()}') = 'gl_balances' THEN 'account' ELSE 'entity' END)
           AS dimension,
         trim(dataset_name, '{_sql_ws()}') AS dataset_name, {keys}, period_end, headcount, {nan}
  FROM m_raw)"""


def _dataset_sums_sql(name: str, keys: tuple[str, ...], measures: tuple[str, ...]) -> str:
    sums = ", ".join(
        f"coalesce(sum(CASE WHEN side = '{side}' THEN CAST({m} AS DECIMAL(38,12)) END), 0) AS {p}_{m}"
        for m in measures for p, side in (("s", "source"), ("t", "target")))
    ident_parts = ", ".join(
        f"CASE WHEN {k} IS NOT NULL THEN '{k}=' || "
        + (f"strftime({k}, '%Y-%m-%d')" if k == "period_end" else f"CAST({k} AS VARCHAR)") + " END"
        for k in keys)
    return f"""
  SELECT dimension, dataset_name,
         coalesce(nullif(concat_ws(', ', {ident_parts}), ''), dataset_name) AS row_identifier,
         bool_or(side = 'source') AS in_s, bool_or(side = 'target') AS in_t, {sums}
  FROM m WHERE dataset_name = '{name}' GROUP BY dimension, dataset_name, {", ".join(keys)}"""


def _numeric_sql(select_rows: str) -> str:
    parts = []
    for name, (keys, measures) in DATASET_LAYOUTS.items():
        parts.append(f"g_{name} AS ({_dataset_sums_sql(name, keys, measures)})")
    return "WITH " + _canonical_measures_sql() + ",\n" + ",\n".join(parts) + "\n" + select_rows


def _numeric_differences_body() -> str:
    selects = []
    for name, (_, measures) in DATASET_LAYOUTS.items():
        selects.append(f"""SELECT dimension, dataset_name, row_identifier,
  CASE WHEN in_s THEN 'missing_in_target' ELSE 'extra_in_target' END AS kind,
  NULL::VARCHAR AS measure_column, NULL::DOUBLE AS source_value, NULL::DOUBLE AS target_value
FROM g_{name} WHERE in_s <> in_t""")
        for m in measures:
            selects.append(f"""SELECT dimension, dataset_name, row_identifier, 'value_differs', '{m}',
  CAST(s_{m} AS DOUBLE), CAST(t_{m} AS DOUBLE)
FROM g_{name} WHERE in_s AND in_t AND abs(s_{m} - t_{m}) > 1e-9""")
    return "\nUNION ALL\n".join(selects)


def _cell_summary_body() -> str:
    selects = []
    for name, (_, measures) in DATASET_LAYOUTS.items():
        eq = " + ".join(f"CASE WHEN in_s AND in_t AND abs(s_{m} - t_{m}) <= 1e-9 THEN 1 ELSE 0 END" for m in measures)
        ne = " + ".join(f"CASE WHEN in_s AND in_t AND abs(s_{m} - t_{m}) > 1e-9 THEN 1 ELSE 0 END" for m in measures)
        selects.append(f"""SELECT dimension, dataset_name, CAST(sum({eq}) AS BIGINT) AS equal_cells,
  CAST(sum({ne}) AS BIGINT) AS differing_cells,
  CAST(sum(CASE WHEN in_s AND NOT in_t THEN 1 ELSE 0 END) AS BIGINT) AS missing_rows,
  CAST(sum(CASE WHEN in_t AND NOT in_s THEN 1 ELSE 0 END) AS BIGINT) AS extra_rows
FROM g_{name} GROUP BY dimension, dataset_name""")
    return "\nUNION ALL\n".join(selects)


# Reference SQL (DuckDB) for the numeric comparison and its per-dataset cell summary.
NUMERIC_DIFFERENCES_SQL = _numeric_sql(_numeric_differences_body())
NUMERIC_CELL_SUMMARY_SQL = _numeric_sql(_cell_summary_body())

PATH_DIFFERENCES_SQL = f"""
WITH p AS (SELECT DISTINCT side, level_1_entity, level_2_business_unit, level_3_department, level_4_cost_center,
                  headcount, total_salary FROM path_rows),
k AS (SELECT side,
  nullif(trim(level_1_entity, '{_sql_ws()}'), '') AS level_1_entity,
  nullif(trim(level_2_business_unit, '{_sql_ws()}'), '') AS level_2_business_unit,
  nullif(trim(level_3_department, '{_sql_ws()}'), '') AS level_3_department,
  nullif(trim(level_4_cost_center, '{_sql_ws()}'), '') AS level_4_cost_center, headcount, total_salary FROM p),
g AS (SELECT concat_ws(', ',
    CASE WHEN level_1_entity IS NOT NULL THEN 'level_1_entity=' || level_1_entity END,
    CASE WHEN level_2_business_unit IS NOT NULL THEN 'level_2_business_unit=' || level_2_business_unit END,
    CASE WHEN level_3_department IS NOT NULL THEN 'level_3_department=' || level_3_department END,
    CASE WHEN level_4_cost_center IS NOT NULL THEN 'level_4_cost_center=' || level_4_cost_center END)
      AS row_identifier,
  bool_or(side = 'source') AS in_s, bool_or(side = 'target') AS in_t,
  coalesce(sum(CASE WHEN side = 'source' THEN CAST(headcount AS DECIMAL(38,12)) END), 0) AS s_headcount,
  coalesce(sum(CASE WHEN side = 'target' THEN CAST(headcount AS DECIMAL(38,12)) END), 0) AS t_headcount,
  coalesce(sum(CASE WHEN side = 'source' THEN CAST(total_salary AS DECIMAL(38,12)) END), 0) AS s_total_salary,
  coalesce(sum(CASE WHEN side = 'target' THEN CAST(total_salary AS DECIMAL(38,12)) END), 0) AS t_total_salary
  FROM k GROUP BY level_1_entity, level_2_business_unit, level_3_department, level_4_cost_center)
SELECT row_identifier, CASE WHEN in_s THEN 'missing_in_target' ELSE 'extra_in_target' END AS kind,
  NULL::VARCHAR AS measure_column, NULL::DOUBLE AS source_value, NULL::DOUBLE AS target_value
FROM g WHERE in_s <> in_t
UNION ALL
SELECT row_identifier, 'value_differs', 'headcount', CAST(s_headcount AS DOUBLE), CAST(t_headcount AS DOUBLE)
FROM g WHERE in_s AND in_t AND abs(s_headcount - t_headcount) > 1e-9
UNION ALL
SELECT row_identifier, 'value_differs', 'total_salary', CAST(s_total_salary AS DOUBLE), CAST(t_total_salary AS DOUBLE)
FROM g WHERE in_s AND in_t AND abs(s_total_salary - t_total_salary) > 1e-9
"""


def _ledger_sql() -> str:
    from hiermatch.operators.normalize import CANONICAL_HIERARCHY_CTES
    return ("WITH " + CANONICAL_HIERARCHY_CTES + ", " + _canonical_measures_sql() + """,
acc AS (SELECT * FROM canonical WHERE dimension = 'account'),
e AS (SELECT DISTINCT side, member_name AS child, parent_name AS parent FROM acc WHERE parent_name IS NOT NULL),
amt AS (SELECT side, account_member, sum(CAST(amount AS DECIMAL(38,12))) AS amount FROM m
        WHERE dataset_name = 'gl_balances' AND amount IS NOT NULL AND account_member IS NOT NULL GROUP BY ALL),
up AS (
  WITH RECURSIVE u(side, origin, node, path) AS (
    SELECT side, account_member, account_member, [account_member] FROM amt
    UNION ALL
    SELECT u.side, u.origin, e.parent, list_append(u.path, e.parent)
    FROM u JOIN e ON e.side = u.side AND e.child = u.node WHERE NOT list_contains(u.path, e.parent))
  SELECT DISTINCT side, origin, node FROM u),
tot AS (SELECT up.side, up.node AS member_name, sum(amt.amount) AS total
        FROM up JOIN amt ON amt.side = up.side AND amt.account_member = up.origin GROUP BY ALL),
mem AS (SELECT member_name FROM acc UNION SELECT parent_name FROM acc WHERE parent_name IS NOT NULL),
j AS (SELECT mem.member_name,
        coalesce((SELECT total FROM tot WHERE tot.side = 'source' AND tot.member_name = mem.member_name), 0) AS s,
        coalesce((SELECT total FROM tot WHERE tot.side = 'target' AND tot.member_name = mem.member_name), 0) AS t
      FROM mem)
SELECT member_name, CAST(s AS DOUBLE) AS source_total, CAST(t AS DOUBLE) AS target_total
FROM j WHERE abs(s - t) > 1e-9""")


# Reference SQL (DuckDB) for the ledger roll-up comparison.
LEDGER_ROLLUP_SQL = _ledger_sql()

# Reference SQL (DuckDB) for the canonical measure rows.
NORMALIZE_MEASURES_SQL = "WITH " + _canonical_measures_sql() + " SELECT * FROM m"
