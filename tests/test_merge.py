"""Upsert into a versioned table: batch versions win, other keys stay, and a
repeated merge changes nothing."""

from trailmix.operators.merge import VersionedTable, upsert


def test_upsert_and_repeat(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.commit(spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, v string"))
    batch = spark.createDataFrame([(2, "B"), (2, "C"), (3, "c"), (4, "d")], "k long, v string")
    first = sorted(map(tuple, upsert(table, batch, "k").collect()))
    assert first == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    again = sorted(map(tuple, upsert(table, batch, "k").collect()))
    assert again == first
    assert table.current_version() == 3


def test_unfinished_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1, "a")], "k long, v string"))
    # A version folder without the commit marker, as a stopped write leaves it.
    (tmp_path / "t" / "v=2").mkdir()
    assert table.current_version() == 1
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_tables_from_two_folders_stay_readable(spark, data_dir):
    from trailmix.plans.post_jobs import lexicon_ingest

    first, second = (lexicon_ingest(spark, f"{data_dir}/{x}") for x in ("sf0.001", "odd"))
    assert first.count() > 0 and second.count() > 0
