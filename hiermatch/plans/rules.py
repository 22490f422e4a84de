"""Rule planning: which dimensions have data, the default rule catalogue, and rule selection.

The facts that drive planning are tiny (a handful of dimensions, a rule sheet of a few dozen
rows); they are computed as DataFrames and only their few result rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.functions.text import strip_ws

# The seven checks that compare hierarchy rows.
HIERARCHY_CHECKS = ("missing_members_in_target", "parent_existence", "parent_mismatch", "duplicate_members",
                    "leaf_flag_consistency", "level_consistency", "row_level_match")
KNOWN_CHECKS = HIERARCHY_CHECKS + ("numeric_value_match", "mapping_completeness", "rollup_preservation")

# Default rule catalogue: (number, check_type, rule_name, severity), nine per dimension.
COMMON_RULES = (
    (1, "missing_members_in_target", "Missing members in target", "high"),
    (2, "parent_existence", "Parent existence", "high"),
    (3, "parent_mismatch", "Source parent vs target parent mismatch", "high"),
    (4, "duplicate_members", "Duplicate members", "high"),
    (5, "leaf_flag_consistency", "Leaf/non-leaf consistency", "medium"),
    (6, "level_consistency", "Level consistency", "medium"),
    (7, "row_level_match", "Row-level hierarchy match", "medium"),
    (8, "numeric_value_match", "Numeric value match", "high"),
    (9, "mapping_completeness", "Mapping completeness", "high"),
)
# The extra account rule: (rule_id, check_type, rule_name, severity), optional.
ROLLUP_RULE = ("ACCOUNT_099", "rollup_preservation", "Rollup preservation", "medium")

class UnknownCheckTypeError(ValueError):
    """An enabled rule names a check type this engine does not know."""


def dimensions_by_side(canonical_hierarchy: DataFrame, canonical_measures: DataFrame) -> DataFrame:
    """(dimension, in_source, in_target, available) from canonical hierarchy and measure rows."""
    both = (canonical_hierarchy.select("side", "dimension")
            .unionByName(canonical_measures.select("side", "dimension"))
            .where(F.col("dimension").isNotNull()))
    return (both.groupBy("dimension")
            .agg(F.max(F.col("side") == "source").alias("in_source"),
                 F.max(F.col("side") == "target").alias("in_target"))
            .select("dimension", "in_source", "in_target", (F.col("in_source") & F.col("in_target")).alias("available")))


def raw_available_dimensions(hierarchy_rows: DataFrame, measure_rows: DataFrame) -> DataFrame:
    """Dimensions named (trimmed, lower case) in raw hierarchy or measure rows on both sides."""
    both = (hierarchy_rows.select("side", F.lower(strip_ws("dimension")).alias("dimension"))
            .unionByName(measure_rows.select("side", F.lower(strip_ws("dimension")).alias("dimension")))
            .where(F.col("dimension").isNotNull()))
    return (both.groupBy("dimension")
            .agg(F.max(F.col("side") == "source").alias("s"), F.max(F.col("side") == "target").alias("t"))
            .where(F.col("s") & F.col("t")).select("dimension"))


def rule_catalog(dimensions: DataFrame) -> DataFrame:
    """Nine common rules per dimension plus the optional account roll-up rule."""
    entries = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(check).alias("check_type"), F.lit(name).alias("rule_name"),
                                 F.lit(severity).alias("severity")) for n, check, name, severity in COMMON_RULES])
    per_dim = dimensions.select("dimension", F.explode(entries).alias("r")).select(
        F.concat(F.upper("dimension"), F.lit("_"), F.format_string("%03d", F.col("r.n"))).alias("rule_id"),
        "dimension", "r.check_type", "r.rule_name", "r.severity", F.lit(True).alias("enabled"),
        F.lit(False).alias("optional"))
    rollup = dimensions.where(F.col("dimension") == "account").select(
        F.lit(ROLLUP_RULE[0]).alias("rule_id"), "dimension", F.lit(ROLLUP_RULE[1]).alias("check_type"),
        F.lit(ROLLUP_RULE[2]).alias("rule_name"), F.lit(ROLLUP_RULE[3]).alias("severity"),
        F.lit(True).alias("enabled"), F.lit(True).alias("optional"))
    return per_dim.unionByName(rollup)


def select_rules(rules: DataFrame, availability: DataFrame, catalog: DataFrame, canonical_hierarchy: DataFrame,
                 canonical_measures: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rules a run executes: enabled candidate rules whose data exists.

    Candidates are the given rules of available dimensions, or the catalogue when none is left.
    Raises UnknownCheckTypeError for an enabled candidate with an unknown check type.
    """
    available = availability.where("available").select("dimension")
    candidates = rules.join(available, on="dimension", how="left_semi")
    if candidates.isEmpty():
        candidates = catalog
    enabled = candidates.where(F.col("enabled"))
    unknown = [f"{r['rule_id']} ({r['check_type']})" for r in
               enabled.where(~F.col("check_type").isin(*KNOWN_CHECKS) | F.col("check_type").isNull())
               .select("rule_id", "check_type").distinct().collect()]
    if unknown:
        raise UnknownCheckTypeError(f"enabled rule with unknown check type: {', '.join(unknown)}")
    facts = data_facts(canonical_hierarchy, canonical_measures, mapping)
    joined = enabled.join(F.broadcast(facts), on="dimension", how="left")

    def has(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    keep = (F.when(F.col("check_type").isin(*HIERARCHY_CHECKS), has("has_hierarchy"))
            .when(F.col("check_type") == "mapping_completeness", has("has_mapping"))
            .when(F.col("check_type") == "numeric_value_match", has("has_measures"))
            .when(F.col("check_type") == "rollup_preservation",
                  (F.col("dimension") == "account") & has("has_hierarchy"))
            .otherwise(F.lit(False)))
    return joined.where(keep).select("rule_id", "dimension", "rule_name", "check_type", "severity")


def data_facts(canonical_hierarchy: DataFrame, canonical_measures: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per dimension: whether hierarchy rows, measure rows and mapping rows exist (either side)."""
    h = canonical_hierarchy.select("dimension").distinct().withColumn("has_hierarchy", F.lit(True))
    m = canonical_measures.select("dimension").distinct().withColumn("has_measures", F.lit(True))
    p = mapping.where(F.col("dimension").isNotNull()).select("dimension").distinct().withColumn("has_mapping", F.lit(True))
    dims = h.select("dimension").unionByName(m.select("dimension")).unionByName(p.select("dimension")).distinct()
    return (dims.join(h, "dimension", "left").join(m, "dimension", "left").join(p, "dimension", "left"))


def requested_dimensions(registry_latest: DataFrame, availability: DataFrame) -> DataFrame:
    """Per run: the dimensions its request text names (else both), limited to available ones.

    When none of the requested dimensions is available, every available dimension is used.
    """
    text = F.lower(F.col("request_text"))
    named = F.filter(F.array(F.when(text.contains("account"), F.lit("account")),
                             F.when(text.contains("entity"), F.lit("entity"))), lambda x: x.isNotNull())
    requested = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("account"), F.lit("entity")))
    runs = registry_latest.select("run_id", requested.alias("requested"))
    # the available dimensions are a handful of names: a bounded planning fact read on the driver
    avail = sorted(r["dimension"] for r in availability.where("available").select("dimension").collect())
    avail_arr = F.array(*[F.lit(d) for d in avail]) if avail else F.array().cast("array<string>")
    hits = F.array_intersect("requested", avail_arr)
    chosen = F.when(F.size(hits) > 0, hits).otherwise(avail_arr)
    return runs.select("run_id", F.explode(chosen).alias("dimension"))


def _sql_ws() -> str:
    from hiermatch.functions.text import WHITESPACE
    return WHITESPACE.replace("'", "''")


def _canonical_measures_cte() -> str:
    from hiermatch.operators.numeric import _canonical_measures_sql
    return _canonical_measures_sql()


def _canonical_ctes() -> str:
    from hiermatch.operators.canonical_sql import CANONICAL_HIERARCHY_CTES
    return CANONICAL_HIERARCHY_CTES


# Reference SQL (DuckDB) for rule planning. The CTEs below are shared by the run-level SQL.
RAW_DIMENSIONS_CTE = f"""
raw_dims AS (
  SELECT dimension FROM (
    SELECT side, lower(trim(dimension, '{_sql_ws()}')) AS dimension FROM hierarchy_rows
    UNION ALL SELECT side, lower(trim(dimension, '{_sql_ws()}')) FROM measure_rows) x
  WHERE dimension IS NOT NULL GROUP BY dimension HAVING bool_or(side = 'source') AND bool_or(side = 'target'))"""

CATALOG_CTE = ("""
common(n, check_type, rule_name, severity) AS (VALUES """ + ", ".join(
    f"({n}, '{c}', '{name}', '{sev}')" for n, c, name, sev in COMMON_RULES) + f"""),
catalog AS (
  SELECT upper(d.dimension) || '_' || lpad(CAST(c.n AS VARCHAR), 3, '0') AS rule_id, d.dimension, c.check_type,
         c.rule_name, c.severity, true AS enabled, false AS optional
  FROM raw_dims d, common c
  UNION ALL
  SELECT '{ROLLUP_RULE[0]}', dimension, '{ROLLUP_RULE[1]}', '{ROLLUP_RULE[2]}', '{ROLLUP_RULE[3]}', true, true
  FROM raw_dims WHERE dimension = 'account')""")

RULE_CATALOG_SQL = ("WITH " + RAW_DIMENSIONS_CTE + "," + CATALOG_CTE
                    + " SELECT rule_id, dimension, check_type, severity, enabled, optional FROM catalog")

AVAILABILITY_CTES = _canonical_ctes() + ", " + _canonical_measures_cte() + """,
availability AS (
  SELECT dimension, bool_or(side = 'source') AS in_source, bool_or(side = 'target') AS in_target,
         bool_or(side = 'source') AND bool_or(side = 'target') AS available
  FROM (SELECT side, dimension FROM canonical UNION ALL SELECT side, dimension FROM m) x
  WHERE dimension IS NOT NULL GROUP BY dimension)"""

AVAILABLE_DIMENSIONS_SQL = "WITH " + AVAILABILITY_CTES + " SELECT * FROM availability"

SELECTION_CTES = AVAILABILITY_CTES + "," + RAW_DIMENSIONS_CTE + "," + CATALOG_CTE + f""",
rules_n AS (
  SELECT rule_id, lower(trim(dimension, '{_sql_ws()}')) AS dimension, rule_name, check_type,
         coalesce(severity, 'medium') AS severity,
         coalesce(lower(trim(enabled, '{_sql_ws()}')) IN ('1', 'true', 't', 'y', 'yes'), false) AS enabled
  FROM check_rules),
candidates AS (
  SELECT rule_id, dimension, rule_name, check_type, severity, enabled FROM rules_n
  WHERE dimension IN (SELECT dimension FROM availability WHERE available)
  UNION ALL
  SELECT rule_id, dimension, rule_name, check_type, severity, enabled FROM catalog
  WHERE NOT EXISTS (SELECT 1 FROM rules_n WHERE dimension IN (SELECT dimension FROM availability WHERE available))),
mapping_dims AS (
  SELECT DISTINCT lower(trim(dimension, '{_sql_ws()}')) AS dimension FROM member_mappings
  WHERE trim(source_member_name, '{_sql_ws()}') IS NOT NULL AND trim(source_member_name, '{_sql_ws()}') <> ''
    AND dimension IS NOT NULL),
selected AS (
  SELECT rule_id, dimension, rule_name, check_type, severity FROM candidates c
  WHERE enabled AND CASE
    WHEN check_type IN ({", ".join(f"'{c}'" for c in HIERARCHY_CHECKS)})
      THEN c.dimension IN (SELECT dimension FROM canonical)
    WHEN check_type = 'mapping_completeness' THEN c.dimension IN (SELECT dimension FROM mapping_dims)
    WHEN check_type = 'numeric_value_match' THEN c.dimension IN (SELECT dimension FROM m)
    WHEN check_type = 'rollup_preservation' THEN c.dimension = 'account' AND 'account' IN (SELECT dimension FROM canonical)
    ELSE false END)"""

RULE_SELECTION_SQL = "WITH " + SELECTION_CTES + " SELECT * FROM selected"

REQUESTED_DIMENSIONS_SQL = "WITH " + AVAILABILITY_CTES + """,
latest AS (SELECT DISTINCT * FROM run_registry QUALIFY created_at = max(created_at) OVER (PARTITION BY run_id)),
req AS (
  SELECT run_id, d AS dimension FROM latest,
    (VALUES ('account'), ('entity')) v(d)
  WHERE contains(lower(request_text), d)
     OR (NOT contains(lower(request_text), 'account') AND NOT contains(lower(request_text), 'entity'))),
avail AS (SELECT dimension FROM availability WHERE available),
hits AS (SELECT r.run_id, r.dimension FROM req r JOIN avail a USING (dimension))
SELECT run_id, dimension FROM hits
UNION ALL
SELECT l.run_id, a.dimension FROM latest l, avail a WHERE l.run_id NOT IN (SELECT run_id FROM hits)"""
