"""CSV text, typed-in rows, snapshots and the full-load cleaning rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from matchday.sources.snapshots import SnapshotStore
from tests.helpers import small_dataset, table


def test_snapshot_publish_restore_and_stop_before_manifest(spark, tmp_path):
    ds = small_dataset(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert store.latest() is None
    first = store.publish(dict(ds.items()))
    restored = store.restore()
    for name in ds:
        assert Counter(restored[name].collect()) == Counter(ds[name].collect())
    assert first.entries["player"].next_id == 4 and first.entries["country"].next_id is None
    # A run that stops after writing tables but before its manifest leaves no trace
    # in what readers see.
    ds["player"].limit(1).write.parquet(str(tmp_path / "store" / "data" / "v000002-stopped"))
    assert store.latest().version == 1
    second = store.publish({"player": ds["player"].where("player_id < 2")},
                           counters={"player": 10})
    assert second.version == 2 and second.entries["player"].next_id == 10
    assert second.entries["club"].path == first.entries["club"].path
    third = store.publish({"player": ds["player"].where("player_id < 1")})
    assert third.entries["player"].next_id == 10  # counters never go down
    assert store.restore()["player"].count() == 1
