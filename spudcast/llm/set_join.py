"""Exact Jaccard self-join of token sets, based on partitioning the token universe.

Each set indexes its segment subsets and their one-deletion neighbourhoods, then probes the cheapest
posting lists that satisfy its probe budget (see ``segments``). Every candidate pair is verified
against the full sets.

A group of near duplicates would produce a quadratic number of candidates. To avoid this, each set
is first compared with a few hub sets, and then only with sets it is not yet connected to. The
resulting groups are identical to the connected components of all similar pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spudcast.llm.batches import expand_rows
from spudcast.llm.components import connected_components
from spudcast.llm.segments import SKETCH_WORDS, Scheme
from spudcast.operators.reshape import with_column_evaluated_once
from spudcast.sources.scratch import stage
from spudcast.sources.tables import create_small_dataframe

# Long posting lists are salted into buckets (lanes) of about this size, scanned by separate tasks.
LANE_MEMBERS = 256
# Use several hubs so that a group spanning two bands or a few variants is connected in one pass.
HUBS_PER_SET = 4

_SIGNATURES = (
    "node bigint, below int, spare int, segment int, deleted boolean, signature bigint"
)
_ENTRIES = "node bigint, list bigint, probing boolean, centrality double"
_SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def find_similar_groups(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component of similar sets.

    ``sets`` is a materialised table of non-empty sets with a unique ``node``, the ``size``, the
    distinct ``tokens``, their parity ``sketch`` and the ``bands`` in which the set may have a
    match. Nodes that are their own root are omitted.
    """
    entries = stage(_filter_to_probed_lists(stage(_index_and_probes(sets, scheme))))
    components = connected_components(
        _verified(_hub_pairs(entries), sets, scheme).drop("jaccard")
    )
    new_edges = _verified(
        _unconnected_candidate_pairs(entries, components, sets, scheme), sets, scheme
    )
    return connected_components(components.union(new_edges.drop("jaccard")))


def find_similar_pairs(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Return each similar pair once, as ``node``, ``other`` and their ``jaccard`` similarity.

    See ``find_similar_groups`` for the requirements on ``sets``.
    """
    entries = stage(_filter_to_probed_lists(stage(_index_and_probes(sets, scheme))))
    empty_components = create_small_dataframe(
        sets.sparkSession, [], "node bigint, root bigint"
    )
    return _verified(
        _unconnected_candidate_pairs(entries, empty_components, sets, scheme),
        sets,
        scheme,
    )


def _generate_signatures(
    scheme: Scheme, node: int, bands: list[int], tokens: list[int]
) -> Iterator[tuple]:
    """Yield a set's subset and deletion signatures for each of its bands.

    ``below`` is the band's offset below the set's own band, and ``spare`` is the number of probe
    units the set can skip.
    """
    tokens = np.array(tokens, np.int64).view(np.uint64)
    size = len(tokens)
    for band in bands:
        subsets, segment_ids = scheme.subsets(tokens, band)
        spare_units = 2 * len(subsets) - scheme.tolerance(size, min(size, band)) - 1
        n_rows = len(subsets) + size
        yield (
            np.full(n_rows, node),
            np.full(n_rows, ((size - 1) // band).bit_length(), np.int32),
            np.full(n_rows, spare_units, np.int32),
            np.concatenate([np.arange(len(subsets), dtype=np.int32), segment_ids]),
            np.arange(n_rows) >= len(subsets),
            np.concatenate([subsets, subsets[segment_ids] - tokens]).view(np.int64),
        )


def _with_list_lengths(signatures: DataFrame) -> DataFrame:
    """Keep signatures that can match another, and add their subset and deletion list lengths.

    A set is indexed only in its own band, and two deletion signatures never need to be matched.
    """
    is_own_band = F.col("below") == 0
    is_deletion = F.col("deleted")
    lengths = signatures.groupBy("signature").agg(
        F.count_if(is_own_band & ~is_deletion).alias("subsets"),
        F.count_if(is_own_band & is_deletion).alias("deletions"),
        ((F.count("*") > 1) & F.bool_or(~is_deletion)).alias("meets"),
    )
    shared_signatures = lengths.filter(
        F.col("meets") & (F.col("subsets") + F.col("deletions") > 0)
    )
    return signatures.join(stage(shared_signatures.drop("meets")), "signature")


def _index_and_probes(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Return one row per posting ``list`` that a ``node`` is indexed in or probes (``probing``)."""
    signatures = expand_rows(
        sets.select("node", "bands", "tokens"),
        partial(_generate_signatures, scheme),
        _SIGNATURES,
    )
    per_band = _with_list_lengths(signatures).groupBy("node", "below")
    return per_band.applyInArrow(_allocate_probe_budget, _ENTRIES)


def _allocate_probe_budget(signatures: pa.Table) -> pa.Table:
    """Allocate one set's probe budget for one band to the shortest posting lists.

    A segment's first unit finds equal subsets. Its second unit requires the first and finds subsets
    that differ by one token. The most expensive units are skipped.
    """
    node, band_offset, spare_units = (
        signatures[name][0].as_py() for name in ("node", "below", "spare")
    )
    is_own_band = band_offset == 0
    segment_ids, is_deletion, subset_list_ids, n_subsets, n_deletions = (
        signatures[name].to_numpy()
        for name in ("segment", "deleted", "signature", "subsets", "deletions")
    )
    own_list_ids = np.where(is_deletion, ~subset_list_ids, subset_list_ids)
    lengths = np.where(is_deletion, 0, n_subsets - is_own_band), np.where(
        is_deletion, n_subsets, n_deletions
    )
    exact_costs, deletion_costs = (
        np.bincount(segment_ids, length) for length in lengths
    )
    costs = np.stack([exact_costs, np.maximum(exact_costs, deletion_costs)])
    selected = np.ones(costs.shape, bool)
    selected.flat[np.argsort(costs, axis=None, kind="stable")[::-1][:spare_units]] = (
        False
    )
    probes = np.stack([own_list_ids, ~own_list_ids])[
        selected[:, segment_ids] & (np.stack(lengths) > 0)
    ]
    list_ids = np.concatenate([probes, own_list_ids]) if is_own_band else probes
    return pa.table(
        {
            "node": np.full(len(list_ids), node),
            "list": list_ids,
            "probing": np.arange(len(list_ids)) < len(probes),
            "centrality": np.full(len(list_ids), exact_costs.sum()),
        }
    )


def _filter_to_probed_lists(entries: DataFrame) -> DataFrame:
    """Keep the entries of probed lists, and add each list's most central member as ``hub``."""
    # Break ties consistently across lists, or a group would be split over many hubs.
    centrality = F.col("centrality") + F.xxhash64("node") / 2.0**64
    hub = F.max_by("node", F.when(~F.col("probing"), centrality)).alias("hub")
    lists = entries.groupBy("list").agg(hub, F.bool_or("probing").alias("probed"))
    return entries.drop("centrality").join(
        stage(lists.filter("probed").drop("probed")), "list"
    )


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the ``HUBS_PER_SET`` most frequent hubs of the lists it probes."""
    hub_counts = (
        entries.filter("probing AND node != hub").groupBy("node", "hub").count()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "hub")
    )
    top_hubs = hub_counts.withColumn("turn", rank).filter(F.col("turn") <= HUBS_PER_SET)
    return top_hubs.select("node", F.col("hub").alias("other"))


def _unconnected_candidate_pairs(
    entries: DataFrame, components: DataFrame, sets: DataFrame, scheme: Scheme
) -> DataFrame:
    """Return candidate pairs that are not yet connected and pass the size and sketch filters.

    The largest group in each list gets dedicated salt buckets, which its own sets never probe.
    """
    sketch_cols = [F.col("sketch")[i].alias(name) for i, name in enumerate(_SKETCH)]
    node_attributes = sets.join(components, "node", "left").select(
        "node", F.coalesce("root", "node").alias("group"), "size", *sketch_cols
    )
    lists = stage(
        _multi_group_lists(
            entries.join(node_attributes.select("node", "group"), "node")
        )
    )
    multi_group_entries = stage(
        entries.drop("hub").join(lists, "list").join(node_attributes, "node")
    )

    in_largest_group = F.col("group") == F.col("largest_group")
    n_inner = F.col("inner_lanes")
    n_outer = F.col("outer_lanes")
    node_hash = F.xxhash64("node")
    salt = F.when(in_largest_group, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_probe_buckets = F.when(in_largest_group, n_outer).otherwise(n_outer + n_inner)
    members = multi_group_entries.filter(~F.col("probing")).withColumn("lane", salt)
    probes = multi_group_entries.filter(F.col("probing") & (n_probe_buckets > 0))
    probes = probes.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_probe_buckets - 1))
    )

    hamming_distance = sum(
        F.expr(f"bit_count(probe.{name} ^ member.{name})") for name in _SKETCH
    )
    join_conditions = [
        F.expr("probe.list = member.list AND probe.lane = member.lane"),
        F.expr("probe.group != member.group"),
        F.expr(
            "member.size < probe.size OR member.size = probe.size AND member.node < probe.node"
        ),
        F.col("member.size") * scheme.total >= F.col("probe.size") * scheme.shared,
        scheme.allows(hamming_distance, F.col("probe.size"), F.col("member.size")),
    ]
    candidates = probes.alias("probe").join(members.alias("member"), join_conditions)
    return candidates.select(
        "probe.node", F.col("member.node").alias("other")
    ).distinct()


def _multi_group_lists(entries: DataFrame) -> DataFrame:
    """Return the probed lists that span multiple groups, with their salt bucket counts.

    ``inner_lanes`` counts the buckets for the largest group, and ``outer_lanes`` for all others.
    """
    per_group = entries.groupBy("list", "group").agg(
        F.count_if(~F.col("probing")).alias("members"),
        F.bool_or("probing").alias("probing"),
    )
    per_list = per_group.groupBy("list").agg(
        F.max_by("group", "members").alias("largest_group"),
        F.ceil(F.max("members") / LANE_MEMBERS).alias("inner_lanes"),
        F.ceil((F.sum("members") - F.max("members")) / LANE_MEMBERS).alias(
            "outer_lanes"
        ),
        (F.bool_or("probing") & (F.count("*") > 1)).alias("contested"),
    )
    return per_list.filter("contested").drop("contested")


def _verified(pairs: DataFrame, sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    left = sets.select("node", "size", "tokens")
    right = left.toDF("other", "other_size", "other_tokens")
    size = F.col("size")
    other_size = F.col("other_size")
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    joined = with_column_evaluated_once(
        pairs.join(left, "node").join(right, "other"), "common", overlap
    )
    union_size = size + other_size - F.col("common")
    similar_pairs = joined.filter(
        scheme.allows(union_size - F.col("common"), size, other_size)
    )
    return similar_pairs.select(
        "node", "other", (F.col("common") / union_size).alias("jaccard")
    )
