"""Song ranking and embedding models based on play order within sessions."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonelake.feeds import LISTENS
from tonelake.functions.events import SONG_KEY
from tonelake.functions.vectors import add, dot, l2_normalize
from tonelake.operators.joins import skew_safe_join
from tonelake.operators.rows import number_rows
from tonelake.operators.sequences import Sequences
from tonelake.operators.walks import page_rank
from tonelake.plans.models import SEED
from tonelake.plans.reports.playback import session_plays
from tonelake.session import task_count
from tonelake.sources.tables import read_feed
from tonelake.storage.lake import Lake
from tonelake.storage.layout import empty_dataframe
from tonelake.storage.scratch import materialize, stage

DIMENSIONS = 32

# ALS shuffles factors between all pairs of blocks, so the block count scales with sqrt(edges).
_EDGES_PER_EXCHANGE = 4_000


def song_graph(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the song transition graph and return its songs and edges.

    Each song has a `node` ID and a `plays` count. An edge's `weight` counts how often `target`
    directly followed a different `source`, ignoring duplicate rows. Node IDs are assigned in
    artist and title order, which also breaks ties between plays with the same timestamp.
    """
    plays = session_plays(listens)
    songs = number_rows(
        plays.groupBy(*SONG_KEY).agg(F.count("*").alias("plays")), SONG_KEY, "node"
    )
    indexed_plays = stage(
        skew_safe_join(plays, songs, SONG_KEY).select("sessionid", "ts", "node")
    )
    steps = Sequences.of(indexed_plays, "sessionid", "ts", "node").with_next()
    transitions = (
        steps.select("node", "next.node")
        .toDF("source", "target")
        .filter("source != target")
    )
    return songs, materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by weighted PageRank over the song transition graph.

    The damping factor is 0.85 and the scores sum to 1.
    """
    songs, edges = song_graph(read_feed(spark, data_dir, LISTENS))
    return songs.join(page_rank(songs, edges), "node").select(*SONG_KEY, "score")


def embed_songs(listens: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Compute a unit `vector` per song by factorising the song transition matrix.

    Most songs have few plays to train on, so each vector is averaged with its artist's centroid.
    If none of an artist's songs has a transition, their vectors are zero.
    """
    songs, edges = song_graph(listens)
    song_vector = F.ifnull("own", F.array_repeat(F.lit(0.0), dimensions))
    songs = songs.join(_factorise(edges, dimensions), "node", "left").withColumn(
        "own", song_vector
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("own"), F.col("plays").cast("double"))
    )
    artist_means = songs.groupBy("artist").agg(mean.alias("mean"))
    centroids = artist_means.select("artist", l2_normalize("mean").alias("typical"))
    smoothed = skew_safe_join(songs, centroids, ["artist"]).withColumn(
        "vector", add("own", "typical")
    )
    return smoothed.select(
        *SONG_KEY, "plays", l2_normalize("vector").cast("array<float>").alias("vector")
    )


def _factorise(edges: DataFrame, dimensions: int) -> DataFrame:
    """Return a unit vector (`own`) per connected `node`. ALS keeps the factors distributed."""
    n_edges = edges.count()
    if not n_edges:
        return empty_dataframe(
            edges.sparkSession, StructType.fromDDL("node bigint, own array<double>")
        )
    symmetric_edges = edges.union(edges.select("target", "source", "weight")).groupBy(
        "source", "target"
    )
    affinity = symmetric_edges.agg(F.log1p(F.sum("weight"))).toDF(
        "user", "item", "rating"
    )
    als = ALS(
        rank=dimensions, implicitPrefs=True, alpha=5, regParam=0.1, maxIter=6, seed=SEED
    )
    n_blocks = math.ceil(math.sqrt(n_edges / _EDGES_PER_EXCHANGE))
    model = als.setNumBlocks(min(n_blocks, task_count(edges.sparkSession))).fit(
        affinity
    )
    factors = model.userFactors.toDF("node", "a").join(
        model.itemFactors.toDF("node", "b"), "node"
    )
    summed = factors.select(
        "node", add(l2_normalize("a"), l2_normalize("b")).alias("own")
    )
    return materialize(summed.withColumn("own", l2_normalize("own")))


def nearest_songs(
    vectors: DataFrame, artist: str, song: str, count: int = 10
) -> DataFrame:
    """Return a seed song's `count` nearest neighbours by cosine `similarity`, for song radio."""
    is_seed = (F.col("artist") == artist) & (F.col("song") == song)
    seed = vectors.filter(is_seed).first()
    if seed is None:
        raise LookupError(f"there is no vector for {song!r} by {artist!r}")
    similarity = dot("vector", F.lit(seed.vector)).alias("similarity")
    candidates = vectors.filter(~is_seed).select(*SONG_KEY, similarity)
    return candidates.orderBy(F.desc("similarity"), *SONG_KEY).limit(count)


def song_embeddings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Train and publish song embeddings from play order, for radio and similarity search."""
    vectors = embed_songs(read_feed(spark, data_dir, LISTENS))
    return Lake(spark, lake_root).publish("song_embeddings", vectors)
