"""Deliveries of workbooks with differing columns. All workbooks here are made up for the tests."""

import tempfile

import pytest

from hiermatch.operators import delivery as D
from hiermatch.plans import delivery as PLAN
from hiermatch.sources.files import delivered_lines

SCHEMA = "side string, file_path string, sheet_idx int, sheet_name string, row_idx bigint, cells array<string>, delivered_at timestamp"
TREE = [["Total_Cost", None, "0", "no"], ["Rent", "Total_Cost", "1", "yes"], ["Fleet", "Total_Cost", "1", "yes"]]


def _delivery(spark, workbooks):
    """``{path: [sheet, ...]}`` as delivered lines; the first folder is the side."""
    rows = [(path.split("/")[0], path, k, f"s{k}", i, cells, None)
            for path, sheets in workbooks.items() for k, sheet in enumerate(sheets) for i, cells in enumerate(sheet)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def workbooks():
    swapped = [["Extract"], [None, None], ["Parent Node", "Node Name", "DEPTH", "is terminal"]] + [[p, m, *rest] for m, p, *rest in TREE]
    return {
        "source/a/Account_Hierarchy_SOURCE.xlsx": [[["Member", "Parent", "Level", "Leaf"], *TREE], [["Member"], ["from an old sheet"]]],
        "target/a/dim_account_hierarchy.xlsx": [swapped],
        "source/b/account_hierarchy_source.xlsx": [[["Label", "Rolls up to"], ["Lost", None]]],
        "target/b/account_hierarchy_source.xlsx": [[["Member"], ["name of the other side"]]],
        "source/a/hierarchy_mapping.xlsx": [[["From member", "To member", "Mapping status"], ["Rent", "Rental", "ACTIVE"], [" ", "x", None]]],
        "source/b/hierarchy_mapping.xlsx": [[["Source Member", "Target Member", "Dimension"], ["Rent", "Rental", " Entity"]]],
        "source/c/hierarchy_mapping.xlsx": [[["from_member", "to_member"], ["nobody", "x"]]],
    }


def test_layouts_give_one_hierarchy(spark, workbooks):
    found = D.delivered_hierarchy(delivered_lines(_delivery(spark, workbooks))).collect()
    rows = sorted((r.side, r.member_name, r.parent_name, r.level, r.leaf_flag) for r in found)
    assert rows == sorted((side, m, p, int(level), leaf == "yes") for side in ("source", "target") for m, p, level, leaf in TREE)


def test_dimension_of_mappings_comes_from_their_members(spark, workbooks):
    twice = workbooks | {"source/z/hierarchy_mapping.xlsx": workbooks["source/a/hierarchy_mapping.xlsx"]}
    for delivery in (workbooks, twice):
        delivered = _delivery(spark, delivery)
        found = D.delivered_mappings(delivered_lines(delivered), PLAN.hierarchy_of(delivered)).collect()
        assert sorted(found, key=str) == sorted([
            ("account", "Rent", "Rental", "ACTIVE", "exact_match", None), ("entity", "Rent", "Rental", "active", "exact_match", None),
            (None, "nobody", "x", "active", "exact_match", None)], key=str)


def test_unusable_deliveries_fail(spark, workbooks):
    with pytest.raises(ValueError, match="target"):
        delivered_lines(_delivery(spark, {p: s for p, s in workbooks.items() if p.startswith("source")}))
    with pytest.raises(ValueError, match="holds a hierarchy"):
        PLAN.hierarchy_of(_delivery(spark, {p: s for p, s in workbooks.items() if "/b/" in p}))


def test_equal_sides_pass_but_for_mappings(spark, workbooks):
    delivered, out = _delivery(spark, workbooks), tempfile.mkdtemp(prefix="delivery-")
    hierarchy = PLAN.hierarchy_of(delivered)
    for _ in range(2):  # a repeated run replaces its output
        results = PLAN.validate(delivered, hierarchy, "run 1", out).collect()
        failed = {r.check_type: r.failed_count for r in results if r.status == "FAILED"}
        assert failed == {"mapping_completeness": 2} and len(results) == 9
    unread = spark.read.parquet(f"{out}/delivery/unread_files").collect()
    assert [(r.file_path, r.missing) for r in unread] == [("source/b/account_hierarchy_source.xlsx", "member_name")]
