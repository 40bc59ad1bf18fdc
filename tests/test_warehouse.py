import pytest

from txnrisk.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_versions_switch_in_one_step(spark, scratch, monkeypatch):
    w = Warehouse(spark, scratch)
    one, two = (spark.createDataFrame([(i, "x")], "id long, kind string") for i in (1, 2))
    assert not w.has("a") and rows(w.read("a", one.schema)) == []
    w.commit(replace={"a": one}, append={"b": one}, partition_by={"b": "kind"}, marks={"batch": 3})
    before = w.read("a")

    # a job that dies before its commit leaves everything as it was
    monkeypatch.setattr(Warehouse, "_publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        w.commit(replace={"a": two}, append={"b": two}, marks={"batch": 4})
    monkeypatch.undo()
    assert rows(w.read("a")) == rows(w.read("b")) == [(1, "x")] and w.mark("batch") == 3

    w.commit(replace={"a": two}, append={"b": two})
    assert rows(w.read("a")) == [(2, "x")] and rows(w.read("b")) == [(1, "x"), (2, "x")]
    assert rows(before) == [(1, "x")]  # a reader of the old version isn't disturbed
    assert rows(w.new_rows("b", spark.createDataFrame([(2, "y"), (3, "y")], one.schema), ["id"])) == [(3, "y")]


def test_second_writer_of_a_version_fails(spark, scratch, monkeypatch):
    w = Warehouse(spark, scratch)
    df = spark.range(1)
    old = w.newest()
    w.commit(append={"a": df})
    monkeypatch.setattr(w, "newest", lambda: old)
    with pytest.raises(RuntimeError, match="another job"):
        w.commit(append={"a": df})
    assert rows(Warehouse(spark, scratch).read("a")) == [(0,)]
