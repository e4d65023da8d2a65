"""Streamed workflows equal those of one import over all exports, in whatever order versions arrive."""

import pandas as pd
import pytest

from sparkmigrate.plans.migrate import migrate_workflows
from sparkmigrate.sinks.buckets import BucketStore
from sparkmigrate.streaming import workflows

COLUMNS = ["process_id", "pos", "title", "step_order", "status", "user_login", "groups"]


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.select(COLUMNS).collect()))


@pytest.mark.parametrize("newest_first", [False, True])
def test_any_order_and_a_restart_give_the_same_steps(spark, data_root, tmp_path, newest_first):
    """Earlier versions with other steps are made up from the exports, so that later ones must replace or withdraw rows."""
    tables = f"{data_root}/sf0.001"
    exports = pd.read_parquet(f"{tables}/process_exports.parquet")
    earlier = exports.iloc[::2].assign(
        modified=lambda d: d["modified"] - pd.Timedelta(days=400),
        xml=lambda d: d["xml"].str.replace("</tasks>", "<task><name>Old step</name><priority>0</priority><order>99</order><status>3</status>"
                                           "<editionType>0</editionType></task></tasks>", n=1))
    landed = pd.concat([exports, earlier]).sort_values("modified", ascending=not newest_first)
    size = len(landed) // 3 + 1
    source = f"{tmp_path}/part-*.parquet"
    for part in range(3):
        landed.iloc[part * size : (part + 1) * size].to_parquet(tmp_path / f"part-{part}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        if part == 0:
            workflows.stream_workflows(spark, tables, f"{tmp_path}/work", source)
    got = workflows.stream_workflows(spark, tables, f"{tmp_path}/work", source, max_files_per_trigger=1)
    assert _rows(got) == _rows(migrate_workflows(spark, tables))
    assert BucketStore(spark, f"{tmp_path}/work/state").last() == 2


def test_a_batch_touches_only_its_buckets(spark, data_root, tmp_path):
    exports = spark.read.parquet(f"{data_root}/sf0.001/process_exports.parquet")
    store, one = BucketStore(spark, str(tmp_path / "state")), exports.limit(1)
    workflows.merge_versions(exports, store, 0)
    workflows.merge_versions(one, store, 1)
    workflows.merge_versions(one, store, 1)
    assert store.last() == 1 and store.places(0) == store.places(1)  # a repeated version changes nothing
    workflows.merge_versions(one.selectExpr("export_path", "folder", "modified + interval 1 day as modified", "xml"), store, 2)
    before, after = store.places(1), store.places(2)
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    held = [spark.read.parquet(*places.values()).count() for places in (before, after)]
    assert held == [exports.select("export_path").distinct().count()] * 2
