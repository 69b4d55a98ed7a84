import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm.neighbours import build_index, search
from tests.support.compare import assert_same_rows, collect_rows

POINTS = np.random.default_rng(0).normal(size=(2_000, 10)).astype(np.float32)


def embeddings(table, ids, vectors):
    ids = pa.array(ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    return table(vec_id=ids, embedding=vectors, node=ids, vector=ids, distance=ids)


def euclidean_distances(point) -> np.ndarray:
    return np.linalg.norm(POINTS.astype(float) - point, axis=1)


@pytest.fixture(scope="module")
def index(table):
    return build_index(embeddings(table, range(len(POINTS)), list(POINTS)), degree=10)


def test_nn_descent_graph_has_high_recall(index):
    graph = dict(collect_rows(index.graph))
    assert len(graph) == len(POINTS) and max(map(len, graph.values())) <= 22
    recalls = [
        np.isin(np.argsort(euclidean_distances(POINTS[n]))[1:11], graph[n]).mean()
        for n in graph
    ]
    assert np.mean(recalls) >= 0.85


def test_search_has_high_recall_for_indexed_and_new_queries(table, index, caplog):
    caplog.set_level("INFO", "tablewright")
    queries = {n: POINTS[n] for n in range(0, 2_000, 20)} | {
        -n: -POINTS[n] for n in range(1, 100)
    }
    queries_df = embeddings(table, queries, queries.values())
    results_pdf = search(index, queries_df, beam_width=16, min_recall=0.99).toPandas()
    assert "with a beam of 24" in caplog.text
    recalls = []
    for query_id, rows in results_pdf.sort_values("rank").groupby("query_id"):
        exact_distances = euclidean_distances(queries[query_id])
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows["score"].is_monotonic_increasing
        )
        assert rows["score"].tolist() == pytest.approx(
            exact_distances[rows["vec_id"]], rel=1e-12
        )
        nearest_ids = [n for n in np.argsort(exact_distances) if n != query_id][:10]
        recalls.append(np.isin(nearest_ids, rows["vec_id"]).mean())
    assert len(recalls) == len(queries) and np.mean(recalls) >= 0.97


def test_search_handles_invalid_vectors_ties_and_many_duplicates(table):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [(0, [1, 0]), (0, [1, 0]), (None, [1, 0])]
    rows += [(1, [1, 2]), (2, [1, -2]), (2, [9, 9]), (3, [2])]
    rows += [*enumerate(invalid_vectors, 10), *((n, [4, 4]) for n in range(100, 600))]
    vectors_df = embeddings(table, *zip(*rows))
    results_df = search(
        build_index(vectors_df), vectors_df.where("vec_id IN (0, 11, 12, 101)"), k=4
    )
    assert_same_rows(
        results_df,
        [(0, 1, 3, 1.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0), (0, 4, 100, 5.0)]
        + [(101, rank, n, 0.0) for rank, n in enumerate([100, 102, 103, 104], 1)],
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_search_returns_no_rows_without_neighbours(table, n_rows):
    vectors_df = embeddings(table, range(n_rows), [[1.0]] * n_rows)
    assert search(build_index(vectors_df), vectors_df).collect() == []
