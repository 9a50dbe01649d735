"""How often the trees bring pairs at the similarity threshold together. All signatures are made up."""

import numpy as np

from cropwise.llm import near_duplicates as near


def test_pairs_at_the_threshold_meet_at_every_depth(spark, tmp_path):
    rng, pairs = np.random.default_rng(3), 1500
    one = rng.integers(-(2**31), 2**31, (pairs, near.SIGNATURE))
    other = np.where(rng.random(one.shape) < near.THRESHOLD_PERCENT / 100, one, rng.integers(-(2**31), 2**31, one.shape))
    rows = [(2 * i + side, signature.tolist()) for i, both in enumerate(zip(one, other, strict=True)) for side, signature in enumerate(both)]
    members = near._roots(spark.createDataFrame(rows, "node_id long, signature array<int>"))
    for depth in range(1, near.MAX_DEPTH + 1):
        members.write.parquet(f"{tmp_path}/{depth}")
        members = spark.read.parquet(f"{tmp_path}/{depth}")
        met = members.selectExpr("node_id div 2 AS pair").distinct().count()
        assert met >= 0.95 * pairs, depth
        members = near._branch(members)
