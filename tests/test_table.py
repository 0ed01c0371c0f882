"""Tables change by whole commits."""

import json
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.samples import make_dataframe, values
from tickloom.schemas import LONG, STRING, schema
from tickloom.sources import files
from tickloom.sources.table import ConcurrentRewriteError, Table
from tickloom.streaming.runner import for_each_batch, await_termination

SCHEMA = schema(day=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, "day", ["value"])
    table.append(make_dataframe(spark, SCHEMA, [("mon", 1), ("tue", 2)]), "first")
    return table


def content(table):
    return values(table.read(), "day", "value")


def test_an_absent_table_is_empty(spark, tmp_path):
    absent = Table(spark, str(tmp_path / "absent"), SCHEMA, "day").read()
    assert (absent.schema, absent.count()) == (SCHEMA, 0)


def test_a_load_or_seed_takes_effect_once(spark, table):
    more = make_dataframe(spark, SCHEMA, [("mon", 3)])
    table.append(more, "first")
    assert not table.seed(more)
    table.append(more, "second")
    table.rewrite(lambda rows: rows.limit(0), load="second")
    assert content(table) == [("mon", 1), ("mon", 3), ("tue", 2)]


def test_a_failed_rewrite_changes_nothing(table):
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(lambda rows: rows.filter(raise_error("disk full").isNull()))
    assert content(table) == [("mon", 1), ("tue", 2)]


def test_a_reader_keeps_its_version(table):
    before = table.read()
    table.rewrite(lambda rows: rows.withColumn("value", col("value") * 10))
    assert values(before, "value") == [1, 2]
    assert content(table) == [("mon", 10), ("tue", 20)]
    assert [folder.rsplit("/", 2)[1:] for folder in table.superseded_folders()] == [
        ["commit=00000001-append", "day=mon"],
        ["commit=00000001-append", "day=tue"],
    ]


def test_a_patch_leaves_other_partitions_alone_and_can_empty_its_own(table):
    untouched = table.partitions()["tue"]
    table.rewrite(lambda rows: rows.withColumn("day", lit("wed")), {"mon"})
    assert content(table) == [("tue", 2), ("wed", 1)]
    assert table.partitions()["tue"] == untouched
    assert [folder.rsplit("/", 1)[1] for folder in table.superseded_folders()] == [
        "day=mon"
    ]


def test_rows_appended_during_a_rewrite_stay(spark, table):
    def while_ingest_runs(rows):
        table.append(make_dataframe(spark, SCHEMA, [("mon", 3)]))
        return rows.filter("value = 2")

    table.rewrite(while_ingest_runs)
    assert content(table) == [("mon", 3), ("tue", 2)]


def test_the_slower_of_two_rewrites_is_refused(table):
    def overtaken(rows):
        table.rewrite(lambda same: same.filter("value = 1"))
        return rows.filter("value = 2")

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(overtaken)
    assert content(table) == [("mon", 1)]


def test_loaded_files_are_remembered_beyond_their_commits(spark, table, tmp_path):
    def offer(folder, value):
        (tmp_path / folder).mkdir(parents=True)
        row = pa.table({"day": ["wed"], "value": [value]})
        pq.write_table(row, tmp_path / folder / "same name.parquet")
        return table.unloaded(spark.read.parquet(f"{tmp_path}/in/*"))

    rows, new_files = offer("in/first", 3)
    table.append(rows, sources=new_files)
    table.rewrite(lambda same: same)
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))

    assert values(offer("in/second", 4)[0], "value") == [4]
    assert content(table) == [("mon", 1), ("tue", 2), ("wed", 3)]


def test_odd_partition_values_read_back_unchanged(spark, table):
    rows = [(day, 1) for day in ("", "007", "a b", "a/b=c%", "x*[1]{y}")]
    table.replace(make_dataframe(spark, SCHEMA, rows))
    assert content(table) == rows
    assert set(table.partitions()) == {day for day, _ in rows}


def test_a_stream_gets_appended_rows_with_their_partition_and_no_rewritten_ones(
    spark, table, out
):
    rows = [(day, 3) for day in ("", "a b+c", "a/b=c%", "日")]
    table.rewrite(lambda same: same)
    table.append(make_dataframe(spark, SCHEMA, rows))
    delivered = Table(spark, out, SCHEMA)
    await_termination(
        for_each_batch(
            table.stream(), delivered.append, f"{out}/_checkpoint", follow=False
        )
    )
    assert content(delivered) == content(table)


def test_rival_writers_lose_no_append_and_apply_no_rewrite_twice(spark, table):
    def write(number):
        table.append(make_dataframe(spark, SCHEMA, [("wed", number)]))
        with suppress(ConcurrentRewriteError):
            table.rewrite(lambda same: same)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(3, 15)))
    assert values(table.read(), "value") == list(range(1, 15))


def test_a_rewrite_that_is_overtaken_at_the_last_step_is_refused(table, monkeypatch):
    def after_a_rival(*arguments):
        monkeypatch.undo()
        table.rewrite(lambda rows: rows.filter("value = 1"))
        files.publish_folder(*arguments)

    monkeypatch.setattr(files, "publish_folder", after_a_rival)
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(lambda rows: rows.filter("value = 2"))
    assert content(table) == [("mon", 1)]


def test_a_commit_whose_writer_stopped_is_finished_by_the_next_reader(
    spark, table, monkeypatch
):
    with monkeypatch.context() as stopped:
        stopped.setattr(files, "move_if_present", lambda *_: None)
        table.append(make_dataframe(spark, SCHEMA, [("wed", 3)]))
    assert values(table.read(), "value") == [1, 2, 3]


@pytest.mark.parametrize("commits", [10, 10_000])
def test_an_append_touches_few_files_however_long_the_history(
    spark, table, monkeypatch, commits
):
    for version in range(2, commits + 1):
        entry = Path(table.path, f"_log/{version:08d}")
        entry.mkdir()
        (entry / "commit.json").write_text(json.dumps({"version": version}))
    touched = Counter()

    def counted(step):
        def call(*arguments):
            found = step(*arguments)
            touched[step.__name__] += len(found) if step.__name__ == "glob" else 1
            return found

        return call

    for name in ("glob", "read_json", "exists"):
        monkeypatch.setattr(files, name, counted(getattr(files, name)))
    table.append(make_dataframe(spark, SCHEMA, [("wed", 3)]), "stream#7")
    assert touched["glob"] == 1 and touched["read_json"] == 2 and touched["exists"] < 64
    assert table.head().version == commits + 1
    assert table.head().holds("stream#6") and not table.head().holds("stream#8")


def test_parts_below_a_bound_are_not_opened(spark, table):
    for value in (5, 7):
        table.append(make_dataframe(spark, SCHEMA, [("wed", value)]), high=value)
    assert values(table.read(since=6), "value") == [1, 2, 7]
