"""Tests that incremental merges into stored histories and panels match a full rebuild."""

import re
from itertools import product

from tests.building import collect_sorted_rows, make_small_market
from tests.comparing import assert_same_rows
from tickerloom.plans.panel import add_listings, panel_table
from tickerloom.schemas import HISTORY


def test_add_listings_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    market = make_small_market().market(spark)
    table = panel_table(spark, str(tmp_path))
    add_listings(market.listing(market.universe.where("ticker = 'NEW'")), table)
    added_df = add_listings(market, table)
    assert collect_sorted_rows(
        added_df.where("ticker = 'NEW'").select("reason").distinct()
    ) == [("new_date",)]
    assert add_listings(market, table).isEmpty()
    assert_same_rows(table.read().toArrow(), market.panel().toArrow(), tolerance=0)
