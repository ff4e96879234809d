"""What publishing hands to the stores' connectors."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Row

from fleetstats.plans.publish import publish_through_connectors
from fleetstats.sources.curated import observations


def test_unknown_write_mode_sends_nothing(spark, sf001):
    route = Row(route_id=1, store="documents", write_mode="replace", result_name="top_models", form="sql")
    with pytest.raises(ValueError, match="does not take write mode 'replace'"):
        publish_through_connectors(spark, observations(spark, sf001), [route], lambda r: pytest.fail("sent"))


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_documents_take_the_route_s_write_mode(spark, sf001, mode):
    place = {"target_database": "db", "target_collection": "models"}
    route = Row(route_id=1, store="documents", write_mode=mode, result_name="top_models", form="dataframe", **place)
    sent = publish_through_connectors(spark, observations(spark, sf001), [route], lambda r: ("noop", {}))
    assert sent == [(1, {"database": "db", "collection": "models"}, 10)]
