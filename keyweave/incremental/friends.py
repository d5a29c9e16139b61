"""Incrementally maintained results over a changing friendship graph."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.functions.sets import collect_distinct, collect_sorted, set_size
from keyweave.operators.graph.edges import (
    ARC_COLUMNS,
    PAIR_COLUMNS,
    symmetrize_pairs,
    build_friendships,
    filter_valid_changes,
)
from keyweave.operators.graph.suggestions import SUGGESTION_KEYS, suggestion_counts
from keyweave.operators.graph.triangles import (
    intersect_friend_lists,
    explode_triangle_edges,
    with_placeholder_rows,
)
from keyweave.plans.scratch import LoopState
from keyweave.plans.skew import lookup, tiled_join
from keyweave.sources.stored_table import StoredTable, upsert_by_key

INITIAL_STATE_KIND = "start"


class Friendships:
    """Current friendships, built from change events ``(change_id, user_id, friend_id, change_kind, changed_at)``.

    The latest change by event time wins for each pair, regardless of arrival order. Removals are kept
    as tombstones so that an older, late-arriving addition cannot undo them. Each pair is stored in both
    directions and bucketed by user, so a batch reads only the buckets of the users it references.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "id bigint, friend bigint, changed_at timestamp, change_id bigint, are_friends boolean"
        self._table = StoredTable(
            spark,
            path,
            schema,
            partial(_get_latest_changes, keys=ARC_COLUMNS),
            bucket_by="id",
        )

    def start(self, records: DataFrame) -> None:
        """Store the initial snapshot of friendships ``(user_id, friend_id)``, which precedes all changes."""
        snapshot_exprs = [
            "CAST(NULL AS timestamp) AS changed_at",
            "bigint(NULL) AS change_id",
            "true AS are_friends",
        ]
        self._table.merge(
            symmetrize_pairs(build_friendships(records)).selectExpr(
                *ARC_COLUMNS, *snapshot_exprs
            ),
            INITIAL_STATE_KIND,
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes, ignoring any that lack a valid pair, timestamp or kind (``add`` or ``remove``)."""
        changes = filter_valid_changes(batch).selectExpr(
            "*", "change_kind = 'add' AS are_friends"
        )
        self._table.merge(
            symmetrize_pairs(_get_latest_changes(changes, PAIR_COLUMNS)), batch_id
        )

    def read(self) -> DataFrame:
        """Return current friendships as ``(a, b, change_id)``, with the id of the latest change, if any."""
        active = self._table.read(lambda arcs: arcs.filter("id < friend")).filter(
            "are_friends"
        )
        return active.selectExpr("id AS a", "friend AS b", "change_id")

    def at_start(self) -> DataFrame:
        """Return the pairs in the initial snapshot stored by ``start``."""
        return (
            self._table.read_batch(INITIAL_STATE_KIND)
            .filter("id < friend")
            .select(*ARC_COLUMNS)
            .toDF(*PAIR_COLUMNS)
        )

    def arcs_around(self, batch_id: str) -> DataFrame:
        """Return ``(id, friend, was, now)`` for all friends, before or after a batch, of the users it references."""
        changes = self._table.read_batch(batch_id)
        previous = _filter_arcs_by_users(
            self._table.read_uncombined(before=batch_id, among=changes), changes
        )
        history = previous.withColumn("is_earlier", F.lit(True)).unionByName(
            changes, allowMissingColumns=True
        )
        were_friends = F.coalesce(
            F.max(F.when(F.col("is_earlier"), _change_sort_key()))["are_friends"],
            F.lit(False),
        )
        are_friends = F.max(_change_sort_key())["are_friends"]
        return (
            history.groupBy(*ARC_COLUMNS)
            .agg(were_friends.alias("was"), are_friends.alias("now"))
            .filter("was OR now")
        )


def _change_sort_key() -> Column:
    """Return a key that orders changes by event time, with the initial snapshot first."""
    return F.struct("changed_at", "change_id", "are_friends")


def _get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    return (
        changes.groupBy(*keys)
        .agg(F.max(_change_sort_key()).alias("last"))
        .select(*keys, "last.*")
    )


def _filter_arcs_by_users(arcs: DataFrame, users: DataFrame) -> DataFrame:
    return lookup(arcs, users.select("id").distinct(), "id", "left_semi")


class FriendSets:
    """Each user's friend set. A batch rewrites only the sets that it changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._friendships = Friendships(spark, f"{path}/friendships")
        self._sets = StoredTable(
            spark,
            f"{path}/sets",
            "id bigint, friends array<bigint>",
            _merge_friend_sets,
        )

    def start(self, records: DataFrame) -> None:
        """Initialize the friend sets from the initial snapshot of friendships."""
        self._friendships.start(records)
        arcs = symmetrize_pairs(self._friendships.at_start())
        self._sets.merge(
            arcs.groupBy("id").agg(collect_sorted("friend").alias("friends")),
            INITIAL_STATE_KIND,
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes."""
        self._friendships.apply(batch, batch_id)
        friends = collect_sorted(F.when(F.col("now"), F.col("friend"))).alias("friends")
        friend_sets = (
            self._friendships.arcs_around(batch_id)
            .groupBy("id")
            .agg(friends, F.expr("any(was != now) AS differs"))
        )
        self._sets.merge(friend_sets.filter("differs"), batch_id)

    def read(self) -> DataFrame:
        """Return ``(id, degree, friends)`` for users with at least one friend."""
        return self._sets.read().select(
            "id", set_size("friends").alias("degree"), "friends"
        )


def _merge_friend_sets(rows: DataFrame) -> DataFrame:
    return upsert_by_key(["id"])(rows).filter("size(friends) > 0")


class CommonFriends:
    """The common friends of each pair of friends in an append-only graph."""

    def __init__(self, spark: SparkSession, path: str):
        self._arcs = StoredTable(
            spark, f"{path}/arcs", "id bigint, friend bigint", bucket_by="id"
        )
        self._common = StoredTable(
            spark,
            f"{path}/common",
            "a bigint, b bigint, common array<bigint>",
            _merge_common_friends,
        )
        self._offered = LoopState("offered-arcs")
        self._nearby = LoopState("nearby-arcs")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Add friend records. Each newly closed triangle adds a common friend to each of its three pairs."""
        if self._common.has_batch(batch_id):
            return
        incoming_arcs = self._offered.save(symmetrize_pairs(build_friendships(batch)))
        existing_arcs = _filter_arcs_by_users(
            self._arcs.read(before=batch_id, among=incoming_arcs), incoming_arcs
        )
        flagged_arcs = existing_arcs.withColumn("is_new", F.lit(False)).union(
            incoming_arcs.withColumn("is_new", F.lit(True))
        )
        incident_arcs = self._nearby.save(
            flagged_arcs.groupBy(*ARC_COLUMNS).agg(F.every("is_new").alias("is_new"))
        )
        self._arcs.merge(incident_arcs.filter("is_new"), batch_id)

        new_pairs = (
            incident_arcs.filter("is_new AND id < friend")
            .select(*ARC_COLUMNS)
            .toDF(*PAIR_COLUMNS)
        )
        triangle_edges = explode_triangle_edges(
            intersect_friend_lists(new_pairs, incident_arcs.select(*ARC_COLUMNS)).toDF(
                "x", "y", "z"
            )
        )
        additions = (
            with_placeholder_rows(new_pairs, triangle_edges)
            .groupBy(*PAIR_COLUMNS)
            .agg(collect_distinct("via").alias("common"))
        )
        self._common.merge(additions, batch_id)

    def read(self) -> DataFrame:
        """Return ``(a, b, n, common)``."""
        return self._common.read().select(
            *PAIR_COLUMNS, set_size("common").alias("n"), "common"
        )


def _merge_common_friends(rows: DataFrame) -> DataFrame:
    """Concatenate each pair's common friends. A triangle closes in exactly one batch, so there are no duplicates."""
    return rows.groupBy(*PAIR_COLUMNS).agg(
        F.sort_array(F.flatten(F.collect_list("common"))).alias("common")
    )


class Suggestions:
    """Mutual friend counts for pairs of users who are not friends.

    The cost of a batch is proportional to the two-hop paths it adds or removes. Other paths are not
    recomputed, and only the buckets containing the endpoints of the changed paths are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._friendships = Friendships(spark, f"{path}/friendships")
        schema = "a bigint, b bigint, n bigint, previous_n bigint"
        self._counts = StoredTable(
            spark, f"{path}/counts", schema, _merge_suggestion_counts, bucket_by="a"
        )
        self._nearby = LoopState("nearby-arcs")
        self._shifts = LoopState("shifts")

    def start(self, records: DataFrame) -> None:
        """Initialize the suggestions from the initial snapshot of friendships."""
        self._friendships.start(records)
        self._counts.merge(
            suggestion_counts(self._friendships.at_start()).selectExpr(
                "*", "0L AS previous_n"
            ),
            INITIAL_STATE_KIND,
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes, upserting counts and deleting those that drop to 0."""
        if self._counts.has_batch(batch_id):
            return
        self._friendships.apply(batch, batch_id)
        deltas = self._shifts.save(
            _compute_count_deltas(
                self._nearby.save(self._friendships.arcs_around(batch_id))
            )
        )
        stored_counts = self._counts.read(
            lambda rows: rows.join(deltas, PAIR_COLUMNS, "left_semi"), among=deltas
        )
        updated_counts = deltas.join(
            stored_counts.selectExpr(*PAIR_COLUMNS, "n AS stored"), PAIR_COLUMNS, "left"
        ).selectExpr(
            *PAIR_COLUMNS,
            "if(are_friends, 0, nvl(stored, 0) + shift) AS n",
            "nvl(stored, 0) AS previous_n",
        )
        self._counts.merge(updated_counts.filter("n != previous_n"), batch_id)

    def read(self) -> DataFrame:
        """Return ``(id, candidate, n)``, with each pair in both directions."""
        return symmetrize_pairs(
            self._counts.read().drop("previous_n"), *SUGGESTION_KEYS
        )

    def revisions(self, batch_id: str) -> DataFrame:
        """Return ``(id, candidate, old_n, new_n)`` for the suggestions that a batch inserted, updated or deleted."""
        changes = self._counts.read_batch(batch_id).selectExpr(
            *PAIR_COLUMNS, "previous_n AS old_n", "n AS new_n"
        )
        return symmetrize_pairs(changes, *SUGGESTION_KEYS)


def _merge_suggestion_counts(rows: DataFrame) -> DataFrame:
    return upsert_by_key(PAIR_COLUMNS)(rows).filter("n > 0")


def _compute_count_deltas(arcs: DataFrame) -> DataFrame:
    """Compute deltas ``(a, b, shift, are_friends)`` for the stored counts from ``Friendships.arcs_around`` output."""
    changed_arcs = arcs.filter("was != now").toDF("id", "x", "was_x", "now_x")
    # A path with two changed edges appears twice in the join and must be counted only once.
    path_deltas = (
        tiled_join(changed_arcs, arcs.toDF("id", "y", "was_y", "now_y"), "id")
        .filter("was_y = now_y OR x < y")
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            "int(now_x AND now_y) - int(was_x AND was_y) AS shift",
        )
    )
    # Friends have no stored count, so a removed friendship starts from its previous mutual friend count.
    removed_pairs = arcs.filter("id < friend AND NOT now").selectExpr(
        "id AS a", "friend AS b"
    )
    baseline_deltas = intersect_friend_lists(
        removed_pairs, arcs.filter("was").select(*ARC_COLUMNS)
    ).selectExpr(*PAIR_COLUMNS, "1 AS shift")
    current_pairs = arcs.filter("now").selectExpr(
        "least(id, friend) AS a", "greatest(id, friend) AS b", "NOT was AS is_new"
    )
    return (
        path_deltas.union(baseline_deltas)
        .unionByName(current_pairs, allowMissingColumns=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shift").alias("shift"), F.max("is_new").alias("is_new"))
        .filter("coalesce(is_new, shift != 0)")
        .selectExpr(*PAIR_COLUMNS, "shift", "is_new IS NOT NULL AS are_friends")
    )
