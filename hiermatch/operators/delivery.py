"""Tables from delivered workbooks whose columns differ from file to file.

Each file's header line is found among its own lines and turned into a map from column to position. The maps are
one row per file; joined to the lines, they let a single plan read all layouts at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.functions.text import snake_case, strip_ws
from hiermatch.operators import normalize as N
from hiermatch.operators.canonical_sql import _sql_ws
from hiermatch.sources.files import DELIVERED_LINES_SQL, FIXED_FILE_TYPES
from hiermatch.sources.tables import RAW_SCHEMAS

HIERARCHY_TYPES = {kind: kind.split("_")[0] for kinds in FIXED_FILE_TYPES.values() for kind in kinds.values() if "_" in kind}

# Accepted header texts of each column, in snake case.
HIERARCHY_HEADERS = {
    "member_name": ("member_name", "member", "node", "node_name", "child", "child_name", "member_label", "hierarchy_member"),
    "parent_name": ("parent_name", "parent", "parent_member", "parent_node", "parent_label"),
    "level": ("level", "lvl", "depth", "hierarchy_level", "generation", "level_number"),
    "leaf_flag": ("leaf_flag", "is_leaf", "leaf", "terminal", "is_terminal", "leaf_node"),
}
MAPPING_HEADERS = {
    "source_member_name": ("source_member_name", "source_member", "source_value", "source_member_value",
                           "source_hierarchy_member", "smartview_member", "from_member"),
    "target_member_name": ("target_member_name", "target_member", "target_value", "target_member_value",
                           "target_hierarchy_member", "curated_member", "adls_member", "to_member"),
} | {c: (c,) for c in ("dimension", "mapping_status", "mapping_rule", "notes")}
RULE_HEADERS = {c: (c,) for c in RAW_SCHEMAS["check_rules"].fieldNames()}


def header_maps(lines: DataFrame, headers: Mapping[str, Sequence[str]], needed: Sequence[str]) -> DataFrame:
    """``file_path, header_row, places``: where each file's first line that names all ``needed`` columns has them.

    ``places`` holds a position from 1 for each column of ``headers``, the leftmost of several, or null.
    """
    columns = F.create_map(*[F.lit(x) for column, texts in headers.items() for text in texts for x in (text, column)])
    named = F.transform("cells", lambda c: F.try_element_at(columns, snake_case(c)))
    place = lambda column: F.nullif(F.array_position("named", F.lit(column)), F.lit(0)).cast("int").alias(column)
    found = lines.select("file_path", "row_idx", named.alias("named")).where(
        F.array_size(F.array_intersect("named", F.array(*map(F.lit, needed)))) == len(needed))
    found = found.select("file_path", "row_idx", F.struct(*map(place, headers)).alias("places"))
    return found.groupBy("file_path").agg(F.min("row_idx").alias("header_row"), F.min_by("places", "row_idx").alias("places"))


def data_rows(lines: DataFrame, maps: DataFrame, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """The lines below each file's header, with a column for each of ``headers`` and ``given``, the columns the file has."""
    given = F.array_compact(F.array(*[F.when(F.col(f"places.{c}").isNotNull(), F.lit(c)) for c in headers]))
    return lines.join(maps, "file_path").where("row_idx > header_row").select(
        "side", "file_path", "dataset_type", "row_idx", given.alias("given"),
        *[F.get("cells", F.col(f"places.{c}") - 1).alias(c) for c in headers])


def hierarchy_lines(lines: DataFrame) -> DataFrame:
    """The lines of hierarchy workbooks; the type of a file names its dimension."""
    return lines.where(F.col("dataset_type").isin(*HIERARCHY_TYPES))


def delivered_hierarchy(lines: DataFrame) -> DataFrame:
    """Canonical hierarchy rows, each member, parent and level once, of all hierarchy workbooks together."""
    lines = hierarchy_lines(lines)
    rows = data_rows(lines, header_maps(lines, HIERARCHY_HEADERS, ["member_name"]), HIERARCHY_HEADERS)
    named = {"file_name": F.col("file_path"), "row_ord": F.col("row_idx"), "dimension": F.substring_index("dataset_type", "_", 1)}
    raw = rows.select(*[(named.get(f.name) if f.name in named else F.col(f.name) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMAS["hierarchy_rows"]])
    return N.dedupe_hierarchy(N.normalize_hierarchy(raw))


def delivered_mappings(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Canonical mapping rows of all mapping workbooks, each once.

    A workbook without a dimension column gets the dimension that has more of its source members in ``hierarchy``;
    none when two have equally many.
    """
    lines = lines.where("dataset_type = 'mapping'")
    rows = data_rows(lines, header_maps(lines, MAPPING_HEADERS, ["source_member_name", "target_member_name"]), MAPPING_HEADERS)
    rows = N.normalize_mapping(rows.withColumn("mapping_id", F.struct("file_path", F.array_contains("given", "dimension").alias("stated"))))
    rows = rows.select("mapping_id.*", *MAPPING_HEADERS)
    members = hierarchy.select(F.col("dimension").alias("found"), F.col("member_name").alias("source_member_name")).distinct()
    votes = (rows.where("not stated").select("file_path", "source_member_name").distinct().join(members, "source_member_name")
             .groupBy("file_path", "found").count()
             .groupBy("file_path").agg(F.sort_array(F.collect_list(F.struct("count", "found")), asc=False).alias("votes")))
    clear = F.coalesce(F.get("votes", F.lit(1))["count"], F.lit(0)) < F.get("votes", F.lit(0))["count"]
    winner = votes.select("file_path", F.when(clear, F.get("votes", F.lit(0))["found"]).alias("voted"))
    return (rows.join(winner, "file_path", "left")
            .withColumn("dimension", F.when(F.col("stated"), F.col("dimension")).otherwise(F.col("voted")))
            .select("dimension", "source_member_name", "target_member_name", "mapping_status", "mapping_rule", "notes").distinct())


def delivered_rules(lines: DataFrame) -> DataFrame:
    """Canonical rule rows of all rule workbooks, each once; without an enabled column all of a file's rules are enabled."""
    lines = lines.where("dataset_type = 'rules'")
    rows = data_rows(lines, header_maps(lines, RULE_HEADERS, ["rule_id"]), RULE_HEADERS).where(strip_ws("rule_id") != "")
    enabled = F.when(F.array_contains("given", "enabled"), F.col("enabled")).otherwise(F.lit("true"))
    return N.normalize_rules(rows.withColumn("enabled", enabled)).distinct()


def files_without_rows(lines: DataFrame) -> DataFrame:
    """``side, file_path, dataset_type, missing`` of files of known type that give no rows for want of a header or of lines below it."""
    parts = []
    for chosen, headers, needed in (
            (hierarchy_lines(lines), HIERARCHY_HEADERS, ["member_name"]),
            (lines.where("dataset_type = 'mapping'"), MAPPING_HEADERS, ["source_member_name", "target_member_name"]),
            (lines.where("dataset_type = 'rules'"), RULE_HEADERS, ["rule_id"])):
        maps = header_maps(chosen, headers, needed)
        last = chosen.groupBy("side", "file_path", "dataset_type").agg(F.max("row_idx").alias("last"))
        parts.append(last.join(maps, "file_path", "left").where("header_row is null or last <= header_row").select(
            "side", "file_path", "dataset_type",
            F.when(F.col("header_row").isNull(), F.lit(", ".join(needed))).otherwise(F.lit("lines")).alias("missing")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _snake_sql(cell: str) -> str:
    return (f"lower(regexp_replace(regexp_replace(trim({cell}, '{_sql_ws()}'), '[^0-9a-zA-Z]+', '_', 'g'), "
            "'^_+|_+$', '', 'g'))")


def _rows_sql(name: str, types: str, headers: Mapping[str, Sequence[str]], needed: Sequence[str]) -> str:
    """CTEs that end in ``name``: the data rows of the files whose type matches, columns named as in ``headers``."""
    place = lambda texts: "least(" + ", ".join(f"nullif(list_position(names, '{t}'), 0)" for t in (*texts, texts[0])) + ")"
    return f"""
{name}_lines AS (SELECT *, [{_snake_sql('c')} FOR c IN cells] AS names FROM delivered_lines WHERE {types}),
{name}_places AS (SELECT *, {', '.join(f'{place(t)} AS at_{c}' for c, t in headers.items())} FROM {name}_lines),
{name}_headers AS (
  SELECT * FROM {name}_places WHERE {' AND '.join(f'at_{c} IS NOT NULL' for c in needed)}
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY row_idx) = 1),
{name} AS (
  SELECT l.side, l.file_path, l.dataset_type, l.row_idx, {', '.join(f'h.at_{c} IS NOT NULL AS has_{c}' for c in headers)},
         {', '.join(f'l.cells[h.at_{c}] AS {c}' for c in headers)}
  FROM {name}_lines l JOIN {name}_headers h ON h.file_path = l.file_path AND l.row_idx > h.row_idx)"""


DELIVERED_HIERARCHY_CTES = (
    f"delivered_lines AS ({DELIVERED_LINES_SQL}),"
    + _rows_sql("sheet_hierarchies", "dataset_type LIKE '%\\_source' ESCAPE '\\' OR dataset_type LIKE '%\\_target' ESCAPE '\\'",
                HIERARCHY_HEADERS, ["member_name"]) + """,
hierarchy_rows AS (
  SELECT side, file_path AS file_name, row_idx AS row_ord, string_split(dataset_type, '_')[1] AS dimension,
         NULL::VARCHAR AS member_code, member_name, parent_name, level, leaf_flag, NULL::VARCHAR AS sort_order,
         NULL::VARCHAR AS member_description, NULL::VARCHAR AS source_system
  FROM sheet_hierarchies),""" + N.DEDUPE_HIERARCHY_CTES)

# Reference SQL (DuckDB) for the hierarchy and the mappings of a delivery.
DELIVERED_HIERARCHY_SQL = "WITH " + DELIVERED_HIERARCHY_CTES + """
SELECT side, dimension, file_name AS file_path, row_ord AS row_idx, member_name, parent_name, level, leaf_flag FROM deduped"""

DELIVERED_MAPPINGS_CTES = (
    DELIVERED_HIERARCHY_CTES + "," + _rows_sql("sheet_mappings", "dataset_type = 'mapping'", MAPPING_HEADERS,
                                               ["source_member_name", "target_member_name"]) + f""",
cleaned AS (
  SELECT m.file_path, m.has_dimension, n.* FROM sheet_mappings m, LATERAL (
    SELECT lower(trim(m.dimension, '{_sql_ws()}')) AS dimension, trim(m.source_member_name, '{_sql_ws()}') AS source_member_name,
           trim(m.target_member_name, '{_sql_ws()}') AS target_member_name, coalesce(m.mapping_status, 'active') AS mapping_status,
           coalesce(m.mapping_rule, 'exact_match') AS mapping_rule, {N._clean_sql('m.notes')} AS notes) n
  WHERE n.source_member_name <> ''),
votes AS (
  SELECT c.file_path, count(DISTINCT c.source_member_name) FILTER (d.dimension = 'account') AS a,
         count(DISTINCT c.source_member_name) FILTER (d.dimension = 'entity') AS e
  FROM cleaned c JOIN deduped d ON d.member_name = c.source_member_name GROUP BY c.file_path),
delivered_mappings AS (
  SELECT DISTINCT CASE WHEN c.has_dimension THEN c.dimension WHEN v.a > v.e THEN 'account' WHEN v.e > v.a THEN 'entity' END AS dimension,
         c.source_member_name, c.target_member_name, c.mapping_status, c.mapping_rule, c.notes
  FROM cleaned c LEFT JOIN votes v ON v.file_path = c.file_path)""")

DELIVERED_MAPPINGS_SQL = "WITH " + DELIVERED_MAPPINGS_CTES + " SELECT * FROM delivered_mappings"
