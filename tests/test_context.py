"""How the surroundings of pairs are counted."""

from __future__ import annotations

import re

from basketcast.jobs import context
from helpers import data_folder


def test_copies_of_a_categorys_events_stay_where_they_are(spark):
    features = context.pair_context_features(spark, data_folder("sf0.01"))
    plan = re.sub(r"#\d+L?", "", features._jdf.queryExecution().executedPlan().toString())
    assert "hashpartitioning(user_id, item_category," in plan
    assert "hashpartitioning(label_day, user_id, item_id, item_category," not in plan
