"""Corpus pipeline tests. The toxic term and the credential are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.cluster import ARROW_BATCH_BYTES_CONF, materialize
from tablewright.llm.packing import CAPACITY, assemble_sequences
from tablewright.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_values


def run_pipeline_stages(spark, docs, data_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    """Write a corpus: ids 100-119 are toxic, 120-179 clean, 180-181 (near) duplicates; 182 has a secret."""
    texts = [f"{random_text(n, 50)} zork zork" for n in range(20)] + [
        random_text(n, 99) for n in range(20, 80)
    ]
    texts += [
        texts[20],
        replace_random_words(texts[21], 0, 1),
        "password = made-up-value",
    ]
    docs = documents(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts, 100)]
    )
    path = tmp_path_factory.mktemp("corpus")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{path}/documents.parquet")
    table(doc_id=range(105, 160), toxic=[1] * 15 + [0] * 40).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *stage_dfs, packed_df = run_pipeline_stages(spark, docs, folder).values()
    non_toxic_df, deduplicated_df, redacted_df, mixed_df = stage_dfs
    assert all(result.dtypes == docs.dtypes for result in stage_dfs)
    assert sorted(collect_values(non_toxic_df, "doc_id")) == list(range(120, 183))
    assert sorted(collect_values(deduplicated_df, "doc_id")) == [*range(120, 180), 182]
    assert collect_rows(redacted_df.exceptAll(deduplicated_df)) == [
        (182, "password = [REDACTED]", "a", 21)
    ]

    word_counts = dict(
        collect_rows(
            mixed_df.groupBy("source").agg(F.sum(F.size(F.split("text", " "))))
        )
    )
    assert word_counts == pytest.approx({"a": 5_943 / 3, "b": 5_943 * 2 / 3}, abs=99)
    assert_same_rows(packed_df.select("doc_id"), mixed_df.select("doc_id"))
    assert_same_rows(corpus_pipeline.run(spark, folder), packed_df)


def test_packing_stage_preserves_all_tokens(spark, folder):
    docs = documents(spark, [random_text(0, 3_000), random_text(1, 50), None])
    packed_df = materialize(corpus_pipeline.pack_sequences(spark, docs, folder))
    pieces_df = tokenize_into_pieces(docs, CAPACITY)
    assert_same_rows(packed_df.select(pieces_df.columns), pieces_df)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


@pytest.mark.parametrize("name", ["toxicity", "near_duplicates", "packing"])
def test_stage_limits_arrow_batch_size(spark, folder, name):
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[name](session, documents(session, []), folder)

    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(800, numPartitions=1).select(
        F.lit("x" * 10_000).alias("text")
    )
    batch_sizes = collect_values(
        texts_df.mapInArrow(count_batch_rows, "n_rows long"), "n_rows"
    )
    assert sum(batch_sizes) == 800 and max(batch_sizes) <= 110


def test_lower_batch_limit_is_preserved_without_truncating_text(spark, folder):
    session = spark.newSession()
    texts = [random_text(0, 3_000), None, random_text(1, 50), random_text(0, 900)]
    session.conf.set(ARROW_BATCH_BYTES_CONF, 100)
    packed_df = corpus_pipeline.pack_sequences(
        session, documents(session, texts).coalesce(1), folder
    )
    pieces_df = tokenize_into_pieces(documents(spark, texts), CAPACITY)
    assert_same_rows(packed_df.select(pieces_df.columns), collect_rows(pieces_df))
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "100"


def test_run_restores_batch_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    corpus_pipeline.run(session, folder)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"


@pytest.mark.parametrize(
    "rows, counts", [([], [0, 0, 0]), (edge_case_rows(), [14, 11, 11])]
)
def test_edge_case_rows_and_empty_table(spark, folder, rows, counts):
    docs = with_clashing_columns(documents(spark, rows))
    *stage_dfs, packed_df = run_pipeline_stages(spark, docs, folder).values()
    assert all(result.columns == docs.columns for result in stage_dfs)
    assert [result.count() for result in stage_dfs[:3]] == counts
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), stage_dfs[-1].select("doc_id")
    )
