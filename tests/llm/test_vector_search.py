import numpy as np

from tally.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(rows, queries, k):
    out = []
    for q, a in queries:
        found = sorted(
            (-sum(x * y for x, y in zip(a, b)), v)
            for v, b in rows
            if a and b and len(a) == len(b) and v is not None and v != q
        )
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(found[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_several_blocks(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-70, 70, (150, 9)).tolist()
    vectors += [vectors[0]] * 40 + [[1, 2]] * 3 + [[0] * 9] * 5 + [None]
    rows = list(enumerate(vectors)) + [(None, vectors[1])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    queries = df.where("vec_id % 4 = 0")
    got = vector_search.top_by_inner_product(df, queries, 7, row_block=60, query_block=20)
    asked = [(i, v) for i, v in rows if i is not None and i % 4 == 0]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, asked, 7)


def test_quantising_leaves_out_unusable_vectors(spark):
    rows = [(0, [0.5, -0.01]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [float("-inf")]), (5, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    got = df.select("vec_id", vector_search.quantised("v", 64)).collect()
    assert dict(map(tuple, got)) == {0: [32, -1], 1: None, 2: None, 3: None, 4: None, 5: None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.top_by_inner_product(empty, empty, 5).collect() == []


def test_embedding_neighbours(spark, data_root):
    base = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    rows = [(r.vec_id, [int(np.floor(x * 64)) for x in r.embedding]) for r in table]
    got = vector_search.embedding_neighbours_at(spark, base).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
