"""The run log on rows written here, and the estimates against exact figures."""

from __future__ import annotations

import os

from pickpath.jobs import worklist_jobs


def test_estimates_are_close_to_exact_figures(spark, sf_mid):
    lines = worklist_jobs.clean_due_list(spark, sf_mid).select("channel", "unit", "material", "quantity").toPandas()
    exact = lines.groupby("channel")["material"].nunique()
    found = {r["channel"]: r["distinct_materials"] for r in worklist_jobs.approx_distinct_materials(spark, sf_mid).collect()}
    assert found.keys() == set(exact.index)
    assert all(abs(found[c] - n) <= 0.05 * n for c, n in exact.items())

    known = lines[lines["quantity"].notna()].assign(unit=lines["unit"].str.strip().str.upper())
    groups = worklist_jobs.approx_quantity_quantiles(spark, sf_mid).collect()
    assert sum(r["n_lines"] for r in groups) == len(known)
    for r in groups:
        same_unit = known["unit"].isna() if r["unit"] is None else known["unit"] == r["unit"]
        own = known[(known["channel"] == r["channel"]) & same_unit]["quantity"].astype(float)
        assert len(own) == r["n_lines"]
        for share, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert (own < value).sum() - 1 <= share * len(own) <= (own <= value).sum() + 1
