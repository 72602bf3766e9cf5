"""Feed filters, change detection, diff-stat refresh, listings and the flat layout."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repopulse.operators import ingest
from repopulse.session import new_run_dir
from repopulse.sources import flat
from repopulse.sources.tables import Tables
from tests import reference_ingest as R
from tests.compare import normalized
from tests.conftest import data_dir
from tests.test_ingest_reference import same

ROOT = "odd"


@pytest.mark.parametrize("feed", ["pulls", "issues"])
@pytest.mark.parametrize("state", ["all", "open", "closed"])
def test_filter_feed_by_state(spark, feed, state):
    root = data_dir(ROOT)
    records, _ = R.landed(root)
    expected = []
    for r in records:
        if r["feed"] != feed or (feed == "issues" and not (isinstance(r["rec"], dict)
                                                           and "pull_request" not in r["rec"])):
            continue
        raw = R.text(r["rec"], "state")
        if state == "all" or raw == state:
            expected.append({"path": r["path"], "position": r["position"], "repo": r["repo"],
                             "id": R.integer(r["rec"], "id"), "raw_state": raw})
    if state == "closed" and feed == "pulls":
        assert any(R.get(r["rec"], "merged_at") for r in records if r["feed"] == "pulls"
                   and R.text(r["rec"], "state") == "closed"), "merged PRs are closed in the raw feed"
    same(ingest.filter_feed_by_state(Tables(spark, root).api_pages, feed, state), expected)


def test_a_table_reads_alike_by_plain_path_and_uri(spark):
    root = data_dir(ROOT)
    assert Tables(spark, f"file:{root}").releases.count() == Tables(spark, root).releases.count() > 0
    assert Tables(spark, f"file:{root}/none").releases.isEmpty()


def test_flat_layout_round_trip(spark):
    root = data_dir(ROOT)
    prs = Tables(spark, root).pull_requests
    folder = new_run_dir(spark, "flat-test")
    flat.write_flat_table(flat.export_flat_table(prs), folder)
    text = flat.read_flat_table(spark, folder)
    assert dict(text.dtypes)["labels"] == "string"
    back = flat.import_flat_table(text)
    cols = prs.columns
    assert normalized(back.select(*cols).collect()) == normalized(prs.select(*cols).collect())
