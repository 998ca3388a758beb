"""Low-dimensional user embeddings in which nearby users in the graph have a large dot product."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, log1p

from tieweave.graph.arrays import xxhash64
from tieweave.graph.blocks import USER_COLUMNS, Block, Blocks, Columns, BlockState
from tieweave.operators.edges import expand_by_endpoint
from tieweave.plans.scratch import materialize

DIMENSIONS = 32
SMOOTHING_STEPS = 6


def embed_users(
    weighted_links: DataFrame,
    dimensions: int = DIMENSIONS,
    steps: int = SMOOTHING_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for every linked user.

    Runs power iteration from random vectors: each step replaces a user's vector with the weighted sum over itself
    and its neighbours, which preserves community structure and averages out noise (Chen et al., "Fast and
    accurate network embeddings via very sparse random projection", 2019). Each step is one shuffle, and unlike
    Word2Vec on random walks, no machine ever holds all vectors. Sums use double precision, but vectors are
    exchanged in single precision when the graph spans multiple blocks.
    """
    axis_columns = [f"axis_{axis}" for axis in range(dimensions)]
    single_row_df = weighted_links.sparkSession.range(1, numPartitions=1)
    axis_seeds = tuple(
        single_row_df.selectExpr(
            *(f"xxhash64({seed}, '{axis}')" for axis in axis_columns)
        ).first()
    )

    def compute_next_vectors(
        block: Block, state: BlockState
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next vectors and each user's weighted degree. The initial state only yields the degrees."""
        sums = block.sums(state) + block.own(state)
        if not state.kept.size:
            return (
                np.column_stack(
                    [
                        xxhash64(block.users, axis_seed) / 2.0**63
                        for axis_seed in axis_seeds
                    ]
                ),
                sums,
            )
        return sums / np.linalg.norm(sums, axis=1, keepdims=True), state.kept

    def propagate_vectors(block: Block, state: BlockState) -> BlockState:
        vectors, weighted_degrees = compute_next_vectors(block, state)
        # Normalize by weighted degree so that hubs do not dominate their neighbours' embeddings.
        return block.for_sums(
            (vectors / np.sqrt(weighted_degrees)).astype(dtype, order="C"),
            kept=weighted_degrees,
        )

    def finalize_embeddings(block: Block, state: BlockState) -> Columns:
        return block.rows(
            **dict(zip(axis_columns, compute_next_vectors(block, state)[0].T))
        )

    with Blocks(
        expand_by_endpoint(weighted_links).withColumn("weight", log1p("weight")),
        by_circle=True,
    ) as blocks:
        dtype = np.float32 if blocks.count > 1 else np.float64
        state = blocks.start(
            lambda block: block.for_sums(np.ones((len(block.users), 1)))
        )
        for _ in range(steps):
            state = blocks.step(state, propagate_vectors)
        embeddings = blocks.read(
            state,
            finalize_embeddings,
            ", ".join([USER_COLUMNS, *(f"{axis} double" for axis in axis_columns)]),
        )
        return materialize(
            embeddings.select("user_id", array(*axis_columns).alias("embedding"))
        )
