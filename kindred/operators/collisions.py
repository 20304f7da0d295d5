"""Count colliding pairs under several LSH bandings, without enumerating the pairs in hot buckets.

With short bands, one popular item puts a fixed fraction of the corpus in one bucket, so its pair count
grows quadratically with corpus size. Sets in exactly the same hot buckets are therefore grouped, and
their pairs are counted by multiplying group sizes. Pairs in the other buckets are enumerated, and
counted only if no hot bucket has already counted them. The totals are exact regardless of which
buckets are classified as hot.

Only the finest banding is joined. A longer band consists of consecutive fine bands, so a bitmask of
the shared fine bands determines the bandings under which a pair collides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, expr

from kindred.operators.distinct_sets import DistinctSets, canonicalize_pairs
from kindred.operators.lsh_join import find_colliding_set_pairs
from kindred.plans.joins import (
    left_join_sparse,
    broadcast_if_small,
    key_counts,
    self_join_on_keys,
)
from kindred.plans.partitioning import with_column_computed_once
from kindred.plans.scratch import materialize, materialize_with_count
from kindred.settings import Banding

# Hot bucket threshold. Pairs in a bucket with at most this many sets are always enumerated.
CROWD_SETS = 100

# A bitmask fits at most `_MAX_BANDS` bands. Above `_MAX_ROWS_PER_BAND` rows, a hash is a more compact
# bucket key than the band's raw values.
_MAX_BANDS = 64
_MAX_ROWS_PER_BAND = 4


def _is_coarsening_of(banding: Banding, finest: Banding) -> bool:
    """Return whether each band of `banding` consists of consecutive bands of `finest`."""
    is_aligned = (
        banding.rows % finest.rows
        == (banding.first_seed - finest.first_seed) % finest.rows
        == 0
    )
    return (
        is_aligned
        and finest.first_seed <= banding.first_seed
        and banding.num_hashes <= finest.num_hashes
    )


def _collision_sql(mask: str, banding: Banding, finest: Banding) -> str:
    """Build a SQL predicate that checks whether a bitmask of the finest bands covers a whole band of `banding`."""
    band_width = banding.rows // finest.rows
    first_bit = (banding.first_seed - finest.first_seed) // finest.rows
    start_mask = sum(
        1 << (first_bit + band * band_width) for band in range(banding.bands)
    )
    full_bands_sql = " & ".join(
        f"shiftrightunsigned({mask}, {shift})" for shift in range(band_width)
    )
    return f"({full_bands_sql} & {int.from_bytes(start_mask.to_bytes(8), signed=True)}L) != 0"


def _band_mask_sql(bucket_ids_sql: str) -> str:
    """Build a SQL expression that converts an array of hot bucket IDs to a bitmask of their bands."""
    return f"coalesce(aggregate({bucket_ids_sql}, 0L, (mask, one) -> mask | shiftleft(1L, int(one % {_MAX_BANDS}))), 0L)"


def _entries(sets: DataFrame, banding: Banding) -> DataFrame:
    """Explode each `signature` into one row per `band`, packing two of the band's values per column."""
    start = f"{banding.first_seed} + band * {banding.rows}"
    values = [
        f"shiftleft(bigint(signature[{start} + {row}]), {32 * (row % 2)})"
        for row in range(banding.rows)
    ]
    packed = (
        f"{' ^ '.join(values[row : row + 2])} AS values{row}"
        for row in range(0, banding.rows, 2)
    )
    bands = sets.selectExpr("*", f"explode(sequence(0, {banding.bands - 1})) AS band")
    return bands.selectExpr("* EXCEPT (signature)", *packed)


def _count_hot_bucket_pairs(hot_sets: DataFrame) -> DataFrame:
    """Count playlist `pairs` of different sets that share hot buckets, with the bitmask of those buckets' `bands`."""
    groups = materialize(
        hot_sets.groupBy("crowds").agg(
            expr("min(set_id) AS set_id"),
            expr("sum(copies) AS playlists"),
            expr("(sum(copies) * sum(copies) - sum(copies * copies)) div 2 AS pairs"),
        )
    )
    group_pairs = self_join_on_keys(
        groups.selectExpr("set_id", "playlists", "crowds", "explode(crowds) AS here"),
        ["here"],
    )
    group_pairs = with_column_computed_once(
        group_pairs, "shared", array_intersect("crowds_a", "crowds_b")
    )
    cross_group_counts = group_pairs.filter("here = array_min(shared)").selectExpr(
        _band_mask_sql("shared"), "playlists_a * playlists_b"
    )
    return groups.selectExpr(f"{_band_mask_sql('crowds')} AS bands", "pairs").union(
        cross_group_counts
    )


def count_collisions(corpus: DistinctSets, bandings: Sequence[Banding]) -> DataFrame:
    """Return partial counts (`pairs`) that sum to the number of colliding playlist pairs per `banding_id`.

    `banding_id` is the index into `bandings`. Falls back to joining on every banding's own bands unless
    they are all coarsenings of one short-band banding in the list.
    """
    finest = min(bandings, key=lambda banding: (banding.rows, -banding.bands))
    if (
        finest.bands > _MAX_BANDS
        or finest.rows > _MAX_ROWS_PER_BAND
        or not all(_is_coarsening_of(banding, finest) for banding in bandings)
    ):
        return corpus.weigh(find_colliding_set_pairs(corpus, bandings)).select(
            "banding_id", "pairs"
        )

    sets = corpus.sets.select("set_id", "copies", "signature")
    entries = _entries(sets, finest)
    join_keys = entries.drop("set_id", "copies").columns
    hot_buckets = key_counts(entries, join_keys).filter(f"count > {CROWD_SETS}")
    hot_buckets = hot_buckets.selectExpr(
        "*", f"monotonically_increasing_id() * {_MAX_BANDS} + band AS crowd"
    )
    hot_buckets, hot_bucket_count = materialize_with_count(hot_buckets)
    hot_bucket_lookup = broadcast_if_small(hot_buckets, hot_bucket_count)
    hot_sets = entries.join(hot_bucket_lookup, join_keys).groupBy("set_id", "copies")
    hot_sets, hot_set_count = materialize_with_count(
        hot_sets.agg(expr("sort_array(collect_list(crowd)) AS crowds"))
    )

    annotated_sets = left_join_sparse(
        sets.drop("copies"), hot_sets.drop("copies"), hot_set_count, "set_id"
    )
    entry_pairs = self_join_on_keys(
        _entries(annotated_sets, finest).join(
            hot_bucket_lookup, join_keys, "left_anti"
        ),
        join_keys,
        hot_buckets,
    )
    enumerated_pairs = (
        canonicalize_pairs(entry_pairs)
        .groupBy(
            "set_a",
            "set_b",
            expr(f"{_band_mask_sql('array_intersect(crowds_a, crowds_b)')} AS counted"),
        )
        .agg(expr("bit_or(shiftleft(1L, band)) AS bands"))
        .union(corpus.self_pairs.selectExpr("*", "0L", "~0L"))
    )
    masks = corpus.weigh(enumerated_pairs).selectExpr(
        "bands | counted AS bands", "pairs", "counted"
    )
    masks = masks.union(_count_hot_bucket_pairs(hot_sets).selectExpr("*", "0L"))
    is_new_predicates = (
        f"{_collision_sql('bands', banding, finest)} AND NOT {_collision_sql('counted', banding, finest)}"
        for banding in bandings
    )
    flagged_counts = masks.selectExpr(
        f"posexplode(array({', '.join(is_new_predicates)})) AS (banding_id, is_new)",
        "pairs",
    )
    return flagged_counts.filter("is_new").drop("is_new")
