"""The order change log against a plain walk over the records in stored order."""

import pytest

from supplyline.plans import jobs
from supplyline.sources.tables import read_table


def walk(records):
    """Change rows of records given as dicts in stored order."""
    log, last = [], {}
    for rec in records:
        key = rec["order_id"]
        if key is None:
            continue
        mine = [row for row in log if row["order_id"] == key] if key in last else []
        differing = [c for c in rec if key in last and rec[c] != last[key][c]]
        if key not in last or differing:
            for row in mine:
                row["is_current"] = False
            log.append({**rec, "change_no": len(mine) + 1, "change_type": "update" if mine else "insert",
                        "changed_columns": ",".join(differing) or None, "is_current": True})
        last[key] = rec
    return log


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_change_log_matches_walk(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = read_table(spark, folder, "supply_orders", with_position=True).collect()
    rows.sort(key=lambda r: r["_source_row"])
    expected = walk([{k: v for k, v in r.asDict().items() if not k.startswith("_source")} for r in rows])
    got = [r.asDict() for r in jobs.order_change_log(spark, folder).collect()]

    def place(row):
        return row["order_id"], row["change_no"]

    assert sorted(got, key=place) == sorted(expected, key=place)
    assert any(r["change_type"] == "update" for r in got)
