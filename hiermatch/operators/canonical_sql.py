"""Reference SQL (DuckDB dialect) for the canonical hierarchy rows.

Kept in its own module because several operator modules build their reference SQL on it.
Views named after the raw tables must exist.
"""

from __future__ import annotations


def _sql_ws() -> str:
    from hiermatch.functions.text import WHITESPACE
    return WHITESPACE.replace("'", "''")


# Reference SQL (DuckDB dialect) for the canonical hierarchy rows. Views named after the raw
# tables must exist. Later queries build on the CTE ``canonical`` it defines.
CANONICAL_HIERARCHY_CTES = f"""
h_raw AS (SELECT DISTINCT * FROM hierarchy_rows),
h_trim AS (
  SELECT side, lower(trim(dimension, '{_sql_ws()}')) AS dimension, file_name, row_ord,
         trim(member_code, '{_sql_ws()}') AS member_code, trim(member_name, '{_sql_ws()}') AS member_name,
         trim(parent_name, '{_sql_ws()}') AS parent_name, trim(level, '{_sql_ws()}') AS level_text,
         trim(leaf_flag, '{_sql_ws()}') AS leaf_text, trim(sort_order, '{_sql_ws()}') AS sort_text,
         trim(member_description, '{_sql_ws()}') AS member_description, source_system
  FROM h_raw),
h_clean AS (
  SELECT side, dimension, file_name, row_ord,
    CASE WHEN lower(member_code) IN ('', 'nan', 'none', 'null') THEN NULL ELSE member_code END AS member_code,
    CASE WHEN lower(member_name) IN ('', 'nan', 'none', 'null') THEN NULL ELSE member_name END AS member_name,
    CASE WHEN lower(parent_name) IN ('', 'nan', 'none', 'null') THEN NULL ELSE parent_name END AS parent_name,
    CASE WHEN lower(level_text) IN ('', 'nan', 'none', 'null') THEN NULL ELSE level_text END AS level_text,
    CASE WHEN lower(leaf_text) IN ('', 'nan', 'none', 'null') THEN NULL ELSE leaf_text END AS leaf_text,
    CASE WHEN lower(sort_text) IN ('', 'nan', 'none', 'null') THEN NULL ELSE sort_text END AS sort_text,
    CASE WHEN lower(member_description) IN ('', 'nan', 'none', 'null') THEN NULL ELSE member_description END
      AS member_description,
    source_system
  FROM h_trim),
h_rows AS (SELECT * FROM h_clean WHERE member_name IS NOT NULL),
h_fp AS (
  SELECT side, dimension, member_name, first(parent_name ORDER BY file_name, row_ord) AS fp
  FROM h_rows WHERE parent_name IS NOT NULL GROUP BY ALL),
h_members AS (
  SELECT DISTINCT r.side, r.dimension, r.member_name, f.fp
  FROM h_rows r LEFT JOIN h_fp f USING (side, dimension, member_name)),
h_chain AS (
  WITH RECURSIVE walk(side, dimension, start, cur, steps, path) AS (
    SELECT side, dimension, member_name, member_name, 0, [member_name] FROM h_members
    UNION ALL
    SELECT w.side, w.dimension, w.start, m.fp, w.steps + 1, list_append(w.path, m.fp)
    FROM walk w JOIN h_members m ON m.side = w.side AND m.dimension = w.dimension AND m.member_name = w.cur
    WHERE m.fp IS NOT NULL AND m.fp <> w.cur AND NOT list_contains(w.path, m.fp))
  SELECT * FROM walk),
h_last AS (
  SELECT side, dimension, start, arg_max(cur, steps) AS cur, max(steps) AS steps
  FROM h_chain GROUP BY ALL),
h_depth AS (
  SELECT l.side, l.dimension, l.start AS member_name, l.steps AS depth
  FROM h_last l LEFT JOIN h_members m ON m.side = l.side AND m.dimension = l.dimension AND m.member_name = l.cur
  WHERE m.member_name IS NULL OR m.fp IS NULL OR m.fp = l.cur),
h_parents AS (SELECT DISTINCT side, dimension, parent_name FROM h_rows WHERE parent_name IS NOT NULL),
h_derived AS (
  SELECT r.*,
    CASE WHEN r.parent_name IS NULL OR r.parent_name = r.member_name THEN 0
         WHEN NOT EXISTS (SELECT 1 FROM h_members m WHERE m.side = r.side AND m.dimension = r.dimension
                          AND m.member_name = r.parent_name) THEN 1
         WHEN d.depth IS NOT NULL THEN d.depth + 1
         ELSE 0 END AS derived_level,
    p.parent_name IS NULL AS derived_leaf,
    row_number() OVER (PARTITION BY r.side, r.dimension ORDER BY r.file_name, r.row_ord) AS pos
  FROM h_rows r
  LEFT JOIN h_depth d ON d.side = r.side AND d.dimension = r.dimension AND d.member_name = r.parent_name
  LEFT JOIN h_parents p ON p.side = r.side AND p.dimension = r.dimension AND p.parent_name = r.member_name),
canonical AS (
  SELECT side, dimension, file_name, row_ord, member_code, member_name, parent_name,
    CAST(coalesce(CASE WHEN isfinite(TRY_CAST(level_text AS DOUBLE))
                            AND abs(TRY_CAST(level_text AS DOUBLE)) < 2147483648
                       THEN trunc(TRY_CAST(level_text AS DOUBLE)) END, derived_level) AS INTEGER) AS level,
    CASE WHEN leaf_text IS NULL THEN derived_leaf
         ELSE lower(leaf_text) IN ('1', 'true', 't', 'y', 'yes') END AS leaf_flag,
    CAST(coalesce(CASE WHEN isfinite(TRY_CAST(sort_text AS DOUBLE))
                            AND abs(TRY_CAST(sort_text AS DOUBLE)) < 2147483648
                       THEN trunc(TRY_CAST(sort_text AS DOUBLE)) END, pos) AS INTEGER) AS sort_order,
    member_description, coalesce(source_system, 'Oracle Smart View') AS source_system
  FROM h_derived)
"""

