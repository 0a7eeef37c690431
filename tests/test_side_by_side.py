"""Steps that don't need each other run at the same time."""

import threading
from tillsight.plans import cycles
from tillsight.plans.cycles import Warehouse
from tillsight.plans.jobs import CLEANING, Sources
from tillsight.session import side_by_side


def test_steps_meet_and_keep_their_order(spark):
    meeting = threading.Barrier(3, timeout=30)
    assert side_by_side(spark, [lambda i=i: (meeting.wait() >= 0, i) for i in range(3)]) == [(True, i) for i in range(3)]
    assert side_by_side(spark, []) == []


def test_tables_written_together_are_all_audited(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.put_all("gold", {f"t{i}": spark.range(i) for i in range(6)})
    assert [(r["table_name"], r["row_count"]) for r in wh.audit().collect()] == [(f"t{i}", i) for i in range(6)]


def test_silver_tables_are_written_several_at_a_time(spark, sf001, tmp_path, monkeypatch):
    meeting = threading.Barrier(2, timeout=60)
    started = []

    def write(df, root, layer, name, write=cycles.overwrite_table, **options):
        started.append(name)
        if len(started) <= 2:
            meeting.wait()
        return write(df, root, layer, name, **options)
    monkeypatch.setattr(cycles, "overwrite_table", write)
    wh = Warehouse(spark, str(tmp_path))
    stored = cycles.refresh_silver(Sources(spark, sf001), wh)
    assert list(stored) == list(wh.written) == list(CLEANING) and sorted(started) == sorted(CLEANING)
