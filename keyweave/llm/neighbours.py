"""Approximate nearest neighbour search with balanced posting lists, based on Chen et al., "SPANN" (2021).

Every vector is assigned to its nearest posting list, and boundary vectors are replicated to several.
A query traverses a centroid graph and probes the lists within a given ratio of the distance to the
nearest one. This pruning ratio is calibrated to the smallest value that reaches a recall target against
brute force, so the search cost adapts to the data. Lists are joined to their queries in tiles of bounded size.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from keyweave.llm.centroids import MAX_BATCH_ELEMENTS, CentroidGraph, squared_distances
from keyweave.operators.ranking import first_n
from keyweave.plans.scratch import materialize, scratch_path
from keyweave.plans.skew import MAX_HOT_KEYS, TILE, copartition_into_tiles
from keyweave.sources.filesystem import require_new_output

# Maximum number of elements in the centroid training sample (64 MB). The centroids take at most a quarter of that.
MAX_SAMPLE_NUMBERS = 2**23
SAMPLES_PER_LIST, LEAST_SAMPLES_PER_LIST = 128, 4
# Maximum number of queries collected to the driver for brute-force comparison with every vector.
MAX_BRUTE_FORCE_QUERIES = 1000
TILE_ROWS = 1500
# With larger components, a squared distance would overflow a double.
MAX_COMPONENT = 1e150
RATIOS = [1.0, *(1 + 0.005 * 1.15**step for step in range(50)), math.inf]

_FOUND = "query_id bigint, vec_id bigint, score double"
_LISTS = "list bigint, centroid array<double>, links array<bigint>, residents bigint"


class PostingIndex:
    """An index that ``build`` wrote to the directory ``path``. Any later session can open and search it."""

    def __init__(self, spark: SparkSession, path: str):
        # Safe to collect: one row per list, so the centroids hold at most a quarter of MAX_SAMPLE_NUMBERS.
        lists_table = (
            spark.read.schema(_LISTS).parquet(f"{path}/lists").toArrow().sort_by("list")
        )
        self._graph = CentroidGraph(
            _to_matrix(lists_table["centroid"]),
            _to_matrix(lists_table["links"]).astype(int),
        )
        self._residents = lists_table["residents"].to_numpy()
        self.width = self._graph.centroids.shape[1]
        self.members = spark.read.parquet(f"{path}/members")

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        path: str | None = None,
        max_replicas: int = 4,
        boundary_ratio: float = 1.1,
        seed: int = 0,
    ) -> "PostingIndex":
        """Index the ``(vec_id, embedding)`` rows in the new directory ``path``, which defaults to a scratch path.

        A row is skipped if its id is null, or its vector is null, empty, all zeros or has a component that
        is null, not finite or larger in magnitude than ``MAX_COMPONENT``. Vectors whose dimension is not the
        most common one are also skipped. Rows are deduplicated by id, keeping the smallest vector. Other
        columns are ignored. An empty index returns no results.

        The number of lists is about the square root of the row count. A vector is assigned to up to
        ``max_replicas`` lists within ``boundary_ratio`` times the distance to the nearest. The centroids are
        written last, so an interrupted build cannot be opened. ``embeddings_df`` is scanned several times.
        """
        spark = embeddings_df.sparkSession
        path = path or scratch_path(spark, "posting-index")
        require_new_output(spark, path)
        vectors_df = _get_valid_vectors(embeddings_df)
        most_common_dim = (
            vectors_df.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        dim, num_rows = most_common_dim or (1, 0)
        vectors_df = vectors_df.filter(F.size("vector") == dim)

        sample_size = min(
            math.isqrt(num_rows) * SAMPLES_PER_LIST, MAX_SAMPLE_NUMBERS // dim
        )
        sample = (
            _sample_distinct_vectors(vectors_df, num_rows, sample_size)
            if num_rows
            else np.zeros((1, 1))
        )
        num_lists = max(
            min(math.isqrt(num_rows), len(sample) // LEAST_SAMPLES_PER_LIST), 1
        )
        graph = CentroidGraph.fit(sample, num_lists, seed)

        members_df = _assign_inverted_lists(
            vectors_df,
            graph,
            lambda graph, batch: graph.assign(batch, max_replicas, boundary_ratio),
        )
        members_df.write.parquet(f"{path}/members")
        _write_inverted_lists(
            graph,
            spark.read.schema(members_df.schema).parquet(f"{path}/members"),
            f"{path}/lists",
        )
        return cls(spark, path)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        trial_queries: int = 200,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score, trial_recall)`` for each query's ``k`` approximate nearest neighbours.

        Queries have the same schema and validation rules as indexed rows. A query never matches its
        own id, and gets all other rows if there are no more than ``k``. ``score`` is the exact Euclidean
        distance in double precision; ties go to the smaller id. The pruning ratio is calibrated to reach
        ``recall`` on ``trial_queries`` queries sampled by hash, and ``trial_recall`` is the recall measured on them.
        """
        if k < 1 or not 0 <= recall <= 1:
            raise ValueError("k must be at least 1, and the recall between 0 and 1")
        queries_df = materialize(
            _get_valid_vectors(queries_df).filter(F.size("vector") == self.width),
            "queries",
        )
        # Among duplicates of a vector, only the k + 1 smallest ids can ever appear in a result.
        candidates_df = _limit_per_key(self.members, "vector", "vec_id", k + 1)
        ratio, trial_recall = self._calibrate(
            queries_df, candidates_df, k, recall, trial_queries
        )

        primary_counts = self._residents
        probed_df = _assign_inverted_lists(
            queries_df,
            self._graph,
            lambda graph, batch: graph.select(batch, ratio, primary_counts, k + 1),
        )
        routes_df = materialize(probed_df, "routes")
        join_sides = [
            df.selectExpr("explode(lists) AS list", "vec_id", "vector")
            for df in (routes_df, candidates_df)
        ]
        probes, postings = (
            df.groupBy("list", *TILE)
            for df in copartition_into_tiles(*join_sides, "list", TILE_ROWS)
        )
        matches_df = probes.cogroup(postings).applyInArrow(
            lambda queries, candidates: _find_k_nearest(queries, candidates, k), _FOUND
        )
        return _top_k_per_query(matches_df, k).withColumn(
            "trial_recall", F.lit(trial_recall)
        )

    def _calibrate(
        self,
        queries_df: DataFrame,
        candidates_df: DataFrame,
        k: int,
        recall: float,
        trial_queries: int,
    ) -> tuple[float, float]:
        """Return the smallest of ``RATIOS`` that reaches ``recall`` on the trial queries, and the recall it achieves."""
        if not 1 <= trial_queries <= MAX_BRUTE_FORCE_QUERIES:
            raise ValueError(
                f"use 1 to {MAX_BRUTE_FORCE_QUERIES} trial queries, not {trial_queries}"
            )
        query_sample = (
            queries_df.orderBy(F.xxhash64(F.lit("trial"), "vec_id"))
            .limit(trial_queries)
            .toArrow()
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), TILE_ROWS):
                    yield from _find_k_nearest(
                        query_sample, pa.table(batch.slice(start, TILE_ROWS)), k
                    ).to_batches()

        ground_truth = _top_k_per_query(
            candidates_df.select("vec_id", "vector").mapInArrow(
                search_brute_force, _FOUND
            ),
            k,
        )
        ground_truth = (
            candidates_df.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        if not ground_truth:
            return RATIOS[0], 1.0

        def compute_recall(ratio: float) -> float:
            selected_lists = self._graph.select(
                _to_matrix(query_sample["vector"]), ratio, self._residents, k + 1
            )
            probed_lists = {
                query_id: set(lists.tolist())
                for query_id, lists in zip(
                    query_sample["vec_id"].to_pylist(), selected_lists
                )
            }
            return sum(
                not probed_lists[query_id].isdisjoint(lists)
                for query_id, lists in ground_truth
            ) / len(ground_truth)

        ratio = RATIOS[bisect_left(RATIOS, recall, key=compute_recall)]
        return ratio, compute_recall(ratio)


def _assign_inverted_lists(
    rows: DataFrame,
    graph: CentroidGraph,
    select_lists: Callable[[CentroidGraph, np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Add a ``lists`` column with the list ids that ``select_lists`` returns for each ``vector``."""
    graph_broadcast = rows.sparkSession.sparkContext.broadcast(vars(graph))

    @F.arrow_udf(ArrayType(IntegerType()))
    def assign_lists(vectors: pa.Array) -> pa.Array:
        assignments = select_lists(
            CentroidGraph(**graph_broadcast.value), _to_matrix(vectors)
        )
        return pa.array(
            [list_ids.astype(np.int32) for list_ids in assignments],
            pa.list_(pa.int32()),
        )

    return rows.withColumn("lists", assign_lists("vector"))


def _write_inverted_lists(
    graph: CentroidGraph, members_df: DataFrame, path: str
) -> None:
    """Write one row per list. ``residents`` counts the vectors for which it is the primary (nearest) list."""
    primary_counts = np.zeros(len(graph.centroids), int)
    for list_id, count in members_df.groupBy(F.col("lists")[0]).count().collect():
        primary_counts[list_id] = count
    columns = [
        np.arange(len(primary_counts)),
        list(graph.centroids),
        list(graph.links),
        primary_counts,
    ]
    lists_table = pa.table(columns, names=["list", "centroid", "links", "residents"])
    members_df.sparkSession.createDataFrame(lists_table).coalesce(1).write.parquet(path)


def _get_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) <= MAX_COMPONENT)
    valid_df = embeddings_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return _limit_per_key(
        valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector"),
        "vec_id",
        "vector",
        1,
    )


def _limit_per_key(rows: DataFrame, key: str, order_col: str, n: int) -> DataFrame:
    """Keep the first ``n`` rows per key.

    Only the rows of keys over the limit are shuffled, unless there are more than ``MAX_HOT_KEYS`` such keys.
    """
    key_hash = F.xxhash64(key)
    key_counts_df = rows.groupBy(key_hash.alias("crowd")).count()
    hot_keys = (
        key_counts_df.filter(F.col("count") > n)
        .select("crowd")
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    if not len(hot_keys):
        return rows
    if len(hot_keys) > MAX_HOT_KEYS:
        return materialize(first_n(rows, [key], [order_col], n).drop("pos"), "trimmed")
    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
    hot_df, cold_df = (
        rows.join(hot_keys_df, key_hash == F.col("crowd"), how)
        for how in ("left_semi", "left_anti")
    )
    return cold_df.unionByName(
        materialize(first_n(hot_df, [key], [order_col], n).drop("pos"), "trimmed")
    )


def _sample_distinct_vectors(
    vectors_df: DataFrame, rows: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct vectors by hash. Duplicates are dropped so they do not bias the centroids."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(rows))
    sample = (
        vectors_df.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return np.unique(_to_matrix(sample["vector"]), axis=0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows. Candidates are shortlisted by matrix product, then reranked by exact distance."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    if not len(query_ids) or not len(row_ids):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": row_ids[:0], "score": np.empty(0)}
        )
    query_vectors = _to_matrix(queries["vector"])
    row_vectors = _to_matrix(rows["vector"])
    approx_sq_dists = squared_distances(query_vectors, row_vectors)
    approx_sq_dists[query_ids[:, None] == row_ids] = np.inf
    kth = min(k, len(row_ids)) - 1
    tolerance = 1e-12 * (
        (query_vectors**2).sum(axis=1) + (row_vectors**2).sum(axis=1).max()
    )
    cutoff = np.partition(approx_sq_dists, kth, axis=1)[:, kth] + tolerance
    query_idx, row_idx = np.nonzero(
        (approx_sq_dists <= cutoff[:, None]) & (approx_sq_dists < np.inf)
    )

    batches = np.array_split(
        np.arange(len(query_idx)),
        len(query_idx) * row_vectors.shape[1] // MAX_BATCH_ELEMENTS + 1,
    )
    scores = np.concatenate(
        [
            np.linalg.norm(
                query_vectors[query_idx[batch]] - row_vectors[row_idx[batch]], axis=1
            )
            for batch in batches
        ]
    )
    top_k = np.lexsort((row_ids[row_idx], scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. A replicated vector may match more than once, with the same score."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
