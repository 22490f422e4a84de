"""Normalizers: raw sheet rows to canonical hierarchy, mapping, rule and measure rows.

Each normalizer is one projection over the raw table plus, for hierarchies, joins to the
derived levels and leaf flags. Exact repeated raw rows count once everywhere ("a sheet loaded
twice is one sheet").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiermatch.functions.text import clean_text, flag_value, strip_ws, truncated_int
from hiermatch.operators.closure import derive_leaf_flags, derive_levels
from hiermatch.operators.positions import add_earlier_rows, ordered_position, position_in_stretch, stretch
from hiermatch.operators.canonical_sql import CANONICAL_HIERARCHY_CTES, _sql_ws
from hiermatch.session import cut_lineage

# Default written when a hierarchy row names no source system.
DEFAULT_SOURCE_SYSTEM = "Oracle Smart View"
DEFAULT_MAPPING_STATUS = "active"
DEFAULT_MAPPING_RULE = "exact_match"
DEFAULT_SEVERITY = "medium"

HIERARCHY_TEXT_COLUMNS = ("member_code", "member_name", "parent_name", "level", "leaf_flag", "sort_order",
                          "member_description", "source_system")

CANONICAL_HIERARCHY_COLUMNS = ("side", "dimension", "file_name", "row_ord", "member_code", "member_name",
                               "parent_name", "level", "leaf_flag", "sort_order", "member_description",
                               "source_system")

MEASURE_KEY_TEXT_COLUMNS = ("entity", "business_unit", "department", "cost_center", "employee_id",
                            "account_member")
MEASURE_VALUE_COLUMNS = ("headcount", "fte", "salary", "bonus_target", "amount")


class MissingColumnError(ValueError):
    """Raised when an input lacks a column the normalizer cannot do without."""


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} is missing required column(s): {', '.join(missing)}")


def union_sheets(raw: DataFrame) -> DataFrame:
    """All delivered sheet rows with exact repeats (every column equal, nulls equal) once."""
    return raw.distinct()


def clean_strings(raw: DataFrame) -> DataFrame:
    """Null-text cleanup of every text cell of hierarchy rows; every row kept."""
    return raw.select("side", "file_name", "row_ord", *[clean_text(c).alias(c) for c in HIERARCHY_TEXT_COLUMNS])


def coerce_flags(rules: DataFrame) -> DataFrame:
    """Rule flags parsed to booleans; one row per input row."""
    return rules.select("rule_id", flag_value("enabled").alias("enabled"), flag_value("optional").alias("optional"))


def _cleaned(distinct: DataFrame, dimension: Column, *more: str) -> DataFrame:
    return (distinct.select(
        "side", dimension.alias("dimension"), "file_name", "row_ord",
        clean_text("member_code").alias("member_code"), clean_text("member_name").alias("member_name"),
        clean_text("parent_name").alias("parent_name"), clean_text("level").alias("level_text"),
        clean_text("leaf_flag").alias("leaf_text"), clean_text("sort_order").alias("sort_text"),
        clean_text("member_description").alias("member_description"), F.col("source_system"), *more)
        .where(F.col("member_name").isNotNull()))


def cleaned_hierarchy_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with cleaned text and a non-null member: the base of every hierarchy job."""
    require_columns(raw, ("member_name",), "hierarchy input")
    return _cleaned(raw.distinct(), F.lower(strip_ws("dimension")))


# Consecutive lines of a file that are cleaned and numbered together.
LINES_PER_STRETCH = 1 << 14


def numbered_hierarchy_rows(raw: DataFrame) -> DataFrame:
    """``cleaned_hierarchy_rows`` with numbers and flags read from their texts, and each row's position (``_inner``) in its
    stretch of lines (``_bucket``).

    Rows are dealt out by stretch, so that repeats and positions are found with one shuffle.
    """
    require_columns(raw, ("member_name",), "hierarchy input")
    keys = ["side", "dimension", "file_name", "_bucket"]
    dealt = (raw.withColumns({"_dimension": F.lower(strip_ws("dimension")), "_bucket": stretch("row_ord", LINES_PER_STRETCH)})
             .repartition("side", "_dimension", "file_name", "_bucket").distinct())
    leaf = F.when(F.col("leaf_text").isNotNull(), F.lower("leaf_text").isin("1", "true", "t", "y", "yes"))
    read = {"level": truncated_int("level_text"), "leaf_flag": leaf, "sort_order": truncated_int("sort_text")}
    return (_cleaned(dealt, F.col("_dimension"), "_bucket").withColumn("_inner", position_in_stretch(keys, "row_ord"))
            .withColumns(read).drop("level_text", "leaf_text", "sort_text"))


def normalize_hierarchy(raw: DataFrame) -> DataFrame:
    """Canonical hierarchy rows of both sides and all dimensions in one plan.

    level: given number truncated, else the derived level; leaf_flag: given flag, else "never a
    parent"; sort_order: given number truncated, else the 1-based position by (file_name, row_ord)
    within side and dimension; source_system defaults when null.

    What is derived is looked up for the rows that lack a value; the others need no further shuffle.
    """
    # materialised once: levels, leaf flags and positions all read it
    rows = cut_lineage(numbered_hierarchy_rows(raw))
    complete = F.col("level").isNotNull() & F.col("leaf_flag").isNotNull() & F.col("sort_order").isNotNull()
    positioned = add_earlier_rows(rows.where(~complete), rows, ["side", "dimension"], ["side", "dimension", "file_name", "_bucket"], "_pos")
    derived = derive_leaf_flags(derive_levels(positioned, whole=rows), whole=rows).withColumns({
        "level": F.coalesce("level", "derived_level"), "leaf_flag": F.coalesce("leaf_flag", "derived_leaf"),
        "sort_order": F.coalesce("sort_order", F.col("_pos").cast("int"))})
    both = rows.where(complete).select(*CANONICAL_HIERARCHY_COLUMNS).unionByName(derived.select(*CANONICAL_HIERARCHY_COLUMNS))
    return both.withColumn("source_system", F.coalesce("source_system", F.lit(DEFAULT_SOURCE_SYSTEM)))


def dedupe_hierarchy(canonical: DataFrame) -> DataFrame:
    """First row per (side, dimension, member, parent, level), sort_order renumbered 1..n.

    "First" is the smallest (file_name, row_ord): a hash aggregate with ``min_by``, no window
    over a whole hierarchy. Renumbering uses bucketed positions.
    """
    keys = ["side", "dimension", "member_name", "parent_name", "level"]
    others = [c for c in CANONICAL_HIERARCHY_COLUMNS if c not in keys]
    firsts = (canonical.groupBy(*keys)
              .agg(F.min_by(F.struct(*others), F.struct("file_name", "row_ord")).alias("_first"))
              .select(*keys, "_first.*"))
    positioned = ordered_position(firsts, ["side", "dimension"], ["file_name"], "row_ord", name="_pos")
    return positioned.select(*[F.col("_pos").cast("int").alias("sort_order") if c == "sort_order" else F.col(c)
                               for c in CANONICAL_HIERARCHY_COLUMNS])


def normalize_mapping(raw: DataFrame) -> DataFrame:
    """Canonical mapping rows: one per mapping_id with a non-blank source member."""
    require_columns(raw, ("source_member_name",), "mapping input")
    source = strip_ws("source_member_name")
    # mapping_id is unique per row, so no dedupe shuffle is needed
    return (raw.where(source.isNotNull() & (source != ""))
            .select("mapping_id", F.lower(strip_ws("dimension")).alias("dimension"),
                    source.alias("source_member_name"), strip_ws("target_member_name").alias("target_member_name"),
                    F.coalesce(F.col("mapping_status"), F.lit(DEFAULT_MAPPING_STATUS)).alias("mapping_status"),
                    F.coalesce(F.col("mapping_rule"), F.lit(DEFAULT_MAPPING_RULE)).alias("mapping_rule"),
                    clean_text("notes").alias("notes")))


def active_mappings(mapping: DataFrame) -> DataFrame:
    """Mapping rows whose status, lower-cased but not trimmed, is 'active'."""
    return mapping.where(F.lower(F.col("mapping_status")) == F.lit("active"))


def normalize_rules(raw: DataFrame) -> DataFrame:
    """Canonical rule rows; a repeated rule_id is kept."""
    return raw.select("rule_id", F.lower(strip_ws("dimension")).alias("dimension"), "rule_name", "check_type",
                      F.coalesce(F.col("severity"), F.lit(DEFAULT_SEVERITY)).alias("severity"),
                      flag_value("enabled").alias("enabled"), flag_value("optional").alias("optional"),
                      "description", "business_rationale")


def measure_dimension(dimension_col: str = "dimension", dataset_col: str = "dataset_name"):
    """Trimmed lower-case dimension; when null, 'account' for ledger balances and 'entity' otherwise."""
    dim = F.lower(strip_ws(dimension_col))
    fallback = F.when(strip_ws(dataset_col) == F.lit("gl_balances"), F.lit("account")).otherwise(F.lit("entity"))
    return F.coalesce(dim, fallback)


def _nan_to_null(c: str):
    col = F.col(c)
    return F.when(~F.isnan(col), col) if c != "headcount" else col


def measure_values(raw: DataFrame, *more: str) -> DataFrame:
    """Raw measure rows with canonical names and values, exact repeats included, and the columns ``more`` as they are."""
    return raw.select(
        "side", measure_dimension().alias("dimension"), strip_ws("dataset_name").alias("dataset_name"),
        *[clean_text(c).alias(c) for c in MEASURE_KEY_TEXT_COLUMNS],
        "period_end", *[_nan_to_null(c).alias(c) for c in MEASURE_VALUE_COLUMNS], *more)


def normalize_measures(raw: DataFrame) -> DataFrame:
    """Canonical measure rows: one per distinct raw row (loaded_at dropped afterwards).

    The dedupe deals rows out by a hash of the whole row, so a cost centre that holds a large share of
    all rows is spread over all tasks. Groupings by key that follow add up within each task first.
    """
    return measure_values(raw.distinct())


CANONICAL_HIERARCHY_SQL = "WITH " + CANONICAL_HIERARCHY_CTES + " SELECT * FROM canonical"


def measure_columns(raw: DataFrame) -> DataFrame:
    """Per (side, dataset_name, numeric column): how many non-null, non-NaN values it carries.

    One pass: each row is unpivoted into (column, has value) pairs and counted per dataset.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure_column"),
                                         (F.col(c).isNotNull() & ~F.isnan(F.col(c))).alias("v"))
                                for c in MEASURE_VALUE_COLUMNS]))
    return (raw.select("side", "dataset_name", cells.alias("c"))
            .where(F.col("c.v"))
            .groupBy("side", "dataset_name", F.col("c.measure_column").alias("measure_column"))
            .agg(F.count(F.lit(1)).cast("long").alias("non_null")))


def dataset_manifest(raw: DataFrame) -> DataFrame:
    """Distinct rows and non-null measure cells per (side, dimension, dataset_name)."""
    distinct = raw.distinct()
    filled = sum((F.col(c).isNotNull() & ~F.isnan(F.col(c))).cast("long") for c in MEASURE_VALUE_COLUMNS)
    return (distinct.select("side", measure_dimension().alias("dimension"),
                            strip_ws("dataset_name").alias("dataset_name"), filled.alias("cells"))
            .groupBy("side", "dimension", "dataset_name")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.sum("cells").cast("long").alias("measure_cells")))


def note_sections(notes: DataFrame) -> DataFrame:
    """Blank-line separated sections of each note, trimmed, empty ones dropped, numbered from one."""
    pieces = F.split(F.regexp_replace(F.col("text"), "\r\n", "\n"), "\n\n")
    kept = F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != F.lit(""))
    return (notes.select("note_id", F.posexplode(kept).alias("pos", "section"))
            .select("note_id", (F.col("pos") + 1).cast("int").alias("section_no"), "section"))


def _clean_sql(expr: str) -> str:
    t = f"trim({expr}, '{_sql_ws()}')"
    return f"CASE WHEN lower({t}) IN ('', 'nan', 'none', 'null') THEN NULL ELSE {t} END"


def _flag_sql(expr: str) -> str:
    return f"coalesce(lower(trim({expr}, '{_sql_ws()}')) IN ('1', 'true', 't', 'y', 'yes'), false)"


# Reference SQL (DuckDB) for the row-level normalizers.
CLEAN_STRINGS_SQL = "SELECT side, file_name, row_ord, " + ", ".join(
    f"{_clean_sql(c)} AS {c}" for c in HIERARCHY_TEXT_COLUMNS) + " FROM hierarchy_rows"

COERCE_FLAGS_SQL = (f"SELECT rule_id, {_flag_sql('enabled')} AS enabled, {_flag_sql('optional')} AS optional "
                    "FROM check_rules")

UNION_SHEETS_SQL = "SELECT DISTINCT * FROM hierarchy_rows"

DERIVE_LEVELS_SQL = ("WITH " + CANONICAL_HIERARCHY_CTES + " SELECT side, dimension, file_name, row_ord, member_name, "
                     "parent_name, CAST(derived_level AS INTEGER) AS derived_level FROM h_derived")

DERIVE_LEAF_FLAGS_SQL = ("WITH " + CANONICAL_HIERARCHY_CTES + """,
cc AS (SELECT side, dimension, parent_name, count(*) AS n FROM h_rows WHERE parent_name IS NOT NULL GROUP BY ALL)
SELECT r.side, r.dimension, r.file_name, r.row_ord, r.member_name, cc.n IS NULL AS derived_leaf,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS child_count
FROM h_rows r LEFT JOIN cc ON cc.side = r.side AND cc.dimension = r.dimension AND cc.parent_name = r.member_name""")

DEDUPE_HIERARCHY_CTES = CANONICAL_HIERARCHY_CTES + """,
dd_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY side, dimension, member_name, parent_name, level
                                 ORDER BY file_name, row_ord) AS rn
    FROM canonical) WHERE rn = 1),
deduped AS (
  SELECT side, dimension, file_name, row_ord, member_code, member_name, parent_name, level, leaf_flag,
         CAST(row_number() OVER (PARTITION BY side, dimension ORDER BY file_name, row_ord) AS INTEGER) AS sort_order,
         member_description, source_system
  FROM dd_first)"""

DEDUPE_HIERARCHY_SQL = "WITH " + DEDUPE_HIERARCHY_CTES + " SELECT * FROM deduped"

NORMALIZE_MAPPING_SQL = f"""
SELECT mapping_id, lower(trim(dimension, '{_sql_ws()}')) AS dimension,
       trim(source_member_name, '{_sql_ws()}') AS source_member_name,
       trim(target_member_name, '{_sql_ws()}') AS target_member_name,
       coalesce(mapping_status, 'active') AS mapping_status, coalesce(mapping_rule, 'exact_match') AS mapping_rule,
       {_clean_sql('notes')} AS notes
FROM member_mappings
WHERE trim(source_member_name, '{_sql_ws()}') IS NOT NULL AND trim(source_member_name, '{_sql_ws()}') <> ''"""

NORMALIZE_RULES_SQL = f"""
SELECT rule_id, lower(trim(dimension, '{_sql_ws()}')) AS dimension, rule_name, check_type,
       coalesce(severity, 'medium') AS severity, {_flag_sql('enabled')} AS enabled,
       {_flag_sql('optional')} AS optional, description, business_rationale
FROM check_rules"""

_VALUE = "({c} IS NOT NULL AND NOT isnan({c}))"

MEASURE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT side, dataset_name, '{c}' AS measure_column, count(*) AS non_null FROM measure_rows "
    f"WHERE {_VALUE.format(c=c) if c != 'headcount' else 'headcount IS NOT NULL'} GROUP BY side, dataset_name"
    for c in MEASURE_VALUE_COLUMNS)

DATASET_MANIFEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM measure_rows)
SELECT side,
       coalesce(lower(trim(dimension, '{_sql_ws()}')),
                CASE WHEN trim(dataset_name, '{_sql_ws()}') = 'gl_balances' THEN 'account' ELSE 'entity' END) AS dimension,
       trim(dataset_name, '{_sql_ws()}') AS dataset_name, count(*) AS rows,
       CAST(sum(""" + " + ".join(
    f"CASE WHEN {_VALUE.format(c=c) if c != 'headcount' else 'headcount IS NOT NULL'} THEN 1 ELSE 0 END"
    for c in MEASURE_VALUE_COLUMNS) + """) AS BIGINT) AS measure_cells
FROM d GROUP BY ALL"""

NOTE_SECTIONS_SQL = f"""
WITH parts AS (
  SELECT note_id, string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10) || chr(10)) AS p FROM note_files),
pieces AS (SELECT note_id, unnest(range(1, len(p) + 1)) AS i, unnest(p) AS piece FROM parts),
kept AS (SELECT note_id, i, trim(piece, '{_sql_ws()}') AS section FROM pieces WHERE trim(piece, '{_sql_ws()}') <> '')
SELECT note_id, CAST(row_number() OVER (PARTITION BY note_id ORDER BY i) AS INTEGER) AS section_no, section
FROM kept"""
