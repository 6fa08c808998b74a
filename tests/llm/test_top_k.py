"""Tests that branch-and-bound top-k search exactly matches brute-force search."""

import random

import duckdb
import numpy as np
from pyspark.sql.functions import col, lit

from tests.support import frame, collect_rows
from visitloom.llm.queries import nearest_vectors
from visitloom.llm.queries_sql import NEAREST_VECTORS
from visitloom.llm.top_k import quantize, top_k


def test_query_matches_reference_sql(spark, shop_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{shop_dir}/embeddings.parquet'"
    )
    assert sorted(collect_rows(nearest_vectors(spark, shop_dir))) == sorted(
        connection.execute(NEAREST_VECTORS).fetchall()
    )


def test_handles_ties_ragged_vectors_and_large_scores_across_blocks(spark, large_scale):
    rng = random.Random(4)
    vectors = {
        i: [rng.randint(-3, 3) for _ in range(rng.choice([0, 5, 19, 19]))]
        for i in range(-20, 900)
    }
    vectors |= {1000 + i: [2] * 19 for i in range(400)} | {
        2000 + i: [2**30, i, -1] for i in range(12)
    }
    invalid_rows = [(3000, None), (3010, [1, None]), (3020, [2**40]), (None, [9] * 19)]
    df = frame(
        spark,
        [*vectors.items(), (10, vectors[10]), *invalid_rows],
        "vec_id bigint, vector array<bigint>",
    )
    df = df.withColumns({"rank": lit("extra"), "row": lit("extra")})

    result = top_k(
        df.filter(col("vec_id") % 10 == 0), df, 4, query_block=70, candidate_block=500
    )

    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[i])), i)
            for i in vectors
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:4], 1)
        ]
    assert sorted(collect_rows(result)) == expected


def test_handles_fewer_than_k_candidates_and_invalid_components(spark):
    embeddings = [
        (0, [0.5, -0.001]),
        (1, [0.25, 1.0]),
        (2, [np.nan, 1.0]),
        (3, [np.inf, 1.0]),
        (4, [3e38, 1.0]),
    ]
    df = frame(spark, embeddings, "vec_id bigint, vector array<float>").withColumn(
        "vector", quantize("vector")
    )
    assert sorted(collect_rows(top_k(df, df))) == [
        (0, 1, 1, 128 * 64 - 256),
        (1, 1, 0, 128 * 64 - 256),
    ]
