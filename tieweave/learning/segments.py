"""Segment users by their sending and receiving activity."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, log1p

from tieweave.folders import Folder
from tieweave.learning.linear import as_vector
from tieweave.operators.network import compute_user_degrees
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import MaterializedResult
from tieweave.sources.tables import VersionedTable

NUM_SEGMENTS = 6

_TRAFFIC_COLUMNS = ("sent", "received", "out_degree", "in_degree")


def segment_users(
    edges: DataFrame,
    centres_folder: Folder,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means on log-scaled traffic counts. ``segment`` 0 is the least active."""
    users = MaterializedResult(
        compute_user_degrees(edges).select("user_id", *_TRAFFIC_COLUMNS),
        count=count("*"),
    )
    feature_cols = [log1p(name) for name in _TRAFFIC_COLUMNS]

    centres = [[0.0] * len(_TRAFFIC_COLUMNS)]
    if users["count"]:
        # Most users have the same four counts as many others, so fit on distinct points weighted by frequency.
        points = (
            users.rows.groupBy(*_TRAFFIC_COLUMNS)
            .count()
            .select(as_vector(feature_cols), "count")
        )
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=0.01
        ).fit(points)
        centres = sorted(
            (centre.tolist() for centre in model.clusterCenters()), key=sum
        )
    centres_df = create_literal_df(
        edges.sparkSession, enumerate(centres), "segment int, centre array<double>"
    )
    VersionedTable(centres_folder).publish(centres_df)

    distances = array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(feature_cols, centre))
            for centre in centres
        )
    )
    return users.rows.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
