"""What is known of materials is put together once for all channels."""

from __future__ import annotations

from pickpath import tables
from pickpath.plans import worklists as wl
from pickpath.tables import Inputs


def test_channels_share_material_facts_and_reservations(spark, sf_small, monkeypatch):
    written = []
    write = tables.materialize
    monkeypatch.setattr(tables, "materialize", lambda df, name: written.append(name) or write(df, name))
    assert wl.all_worklists(Inputs(spark, sf_small)).select("channel").distinct().count() == 3
    assert sorted(written) == ["material-facts", "reservations"]
