from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from landloom.distributed.staging import staged
from landloom.llm import pipeline
from landloom.llm.kd_sharding import write_shards
from landloom.llm.output_codes import LanguageModel
from landloom.llm.pipeline import keep_identified, read_stage, run_stages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = generate_text(30, "item")
OTHER_LANGUAGE = "sch ung ein ber zu"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    pq.write_table(DOCUMENTS.empty_table(), folder / "documents.parquet")
    return folder


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = [
        (n, generate_text(60, n), "aa", "small" if n < 20 else "large")
        for n in range(150)
    ]
    clean += [
        (n, generate_text(60, n, OTHER_LANGUAGE), "bb", None) for n in range(150, 190)
    ]
    clean += [
        (None, generate_text(40, "no id"), None, "small"),
        (190, generate_text(9000, "long"), "aa", "large"),
    ]
    unidentifiable = [(200, None, "aa"), (201, "", "aa"), (202, "12 34 !", "aa")]
    duplicates = [
        clean[0],
        (210, clean[1][1], "aa"),
        (211, clean[2][1] + " kalo", "aa"),
    ]
    contaminated = (220, f"{generate_text(80, 'before')} {BENCHMARK_ITEM}", "aa")

    result_columns = ("score", "leaks", "epoch")
    docs = with_conflicting_columns(
        documents(spark, [*clean, *unidentifiable, *duplicates, contaminated]),
        *result_columns,
    )
    columns, id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = staged(stage(spark, docs, str(folder)))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert id_counts[:3] == [
        count_ids([*clean, *duplicates, contaminated]),
        count_ids([*clean, contaminated]),
        count_ids(clean),
    ]
    assert (
        all(id_counts[3][n] in (1, 2) for n in range(20))
        and sum(id_counts[3][n] for n in range(20)) > 30
    )
    assert set(id_counts[3]) < set(id_counts[2]) and id_counts[4] == id_counts[3]
    sharded_rows = records(docs)
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == len(
        sharded_rows
    )
    assert all(
        row[name] == "extra"
        for row in sharded_rows
        for name in (*CONFLICTING_COLUMNS, "score", "leaks")
    )

    sharded_rows.sort(key=lambda row: row["progress"])
    for shard in range(24):
        slots = [row["slot"] for row in sharded_rows if row["shard"] == shard]
        assert slots == list(range(len(slots)))
    samples = [
        (row["epoch"], row["doc_id"])
        for row in sharded_rows
        if row["source"] == "small"
    ]
    assert samples == sorted(samples, key=lambda sample: sample[0]) and len(
        set(samples)
    ) == len(samples)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder):
    text_rows = [
        (n, generate_text(30, n), "aa", source)
        for n, source in ((None, None), (3, "tie"))
    ]
    text_rows += [(4, generate_text(15, 4), None, "twice")] * 2
    blank_rows = [(1, None), (2, "", "aa", "tie"), (2, "", "aa", "tie")]
    docs = with_conflicting_columns(documents(spark, text_rows + blank_rows))

    def count_output_ids(stage):
        rows = records(stage(spark, docs, str(folder)))
        assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
        return Counter(row["doc_id"] for row in rows)

    with ThreadPoolExecutor(5) as pool:
        id_counts = list(
            pool.map(count_output_ids, dict(corpus_pipeline.STAGES).values())
        )
    expected = [
        text_rows,
        text_rows[:-1] + blank_rows,
        text_rows + blank_rows,
        text_rows,
        text_rows + blank_rows,
    ]
    assert id_counts == [Counter(row[0] for row in rows) for rows in expected]


def test_language_filter_keeps_unlabelled_corpus_and_drops_ambiguous_rows(
    spark, folder, monkeypatch
):
    unlabelled_df = documents(
        spark, [(1, "some words"), (2, "12 !"), (3, None), (4, "文字")]
    )
    assert collect_sorted_tuples(
        keep_identified(spark, unlabelled_df, str(folder)), "doc_id"
    ) == [(1,), (4,)]
    model = LanguageModel.fit(["some", "words"], ["aa", "bb"])
    model.weights[:] = 0
    monkeypatch.setattr(pipeline, "train_language_model", lambda _: model)
    assert keep_identified(spark, unlabelled_df, str(folder)).isEmpty()


def test_final_stage_can_be_written_partitioned_by_shard(spark, folder, tmp_path):
    sharded_df = spark.range(6).selectExpr("int(id % 2) AS shard", "id div 2 AS slot")
    stages = [("place", lambda *_: sharded_df)]
    assert collect_sorted_tuples(
        run_stages(spark, str(folder), stages, tmp_path, write_shards)
    ) == collect_sorted_tuples(sharded_df)
    assert sorted(path.name for path in tmp_path.glob("1-*/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_empty_corpus_writes_output_for_every_stage(spark, folder, tmp_path):
    sharded_df = corpus_pipeline.run(spark, str(folder), str(tmp_path))
    added_columns = ["epoch", "progress", "size", "shard", "slot"]
    assert sharded_df.isEmpty() and sharded_df.columns == [
        *DOCUMENTS.names,
        *added_columns,
    ]
    assert len(list(tmp_path.glob("[1-5]-*"))) == 5


def test_resumes_from_failed_stage_unless_input_changed(spark, tmp_path):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    calls = Counter()

    def write_documents(count):
        table = pa.Table.from_pylist([{"doc_id": n} for n in range(count)], DOCUMENTS)
        pq.write_table(table, tmp_path / "documents.parquet")

    def filter_positive_ids(spark, docs, data_dir):
        calls["thin"] += 1
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, data_dir):
        calls["fail_once"] += 1
        return docs.filter(
            assert_true(col("doc_id") + calls["fail_once"] > 2, "stop").isNull()
        )

    stages = [("thin", filter_positive_ids), ("fail_once", fail_once)]
    write_documents(3)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_stages(spark, input_dir, stages, output_dir)
    assert read_stage(spark, output_dir, 1).count() == 2
    with pytest.raises(FileNotFoundError):
        read_stage(spark, output_dir, 2)

    for _ in range(2):
        assert collect_sorted_tuples(
            run_stages(spark, input_dir, stages, output_dir), "doc_id"
        ) == [(1,), (2,)]
    assert calls == {"thin": 1, "fail_once": 2}

    with pytest.raises(ValueError, match="other stages or tables"):
        run_stages(spark, input_dir, stages[::-1], output_dir)
    write_documents(5)
    with pytest.raises(ValueError, match="other stages or tables"):
        run_stages(spark, input_dir, stages, output_dir)
