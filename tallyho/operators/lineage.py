"""Rebuild selection over manifest dependency graphs.

Selecting "everything downstream" is a breadth-first expansion expressed as
joins: each round joins the newest frontier with the parent->child edges and
keeps the children not selected yet (anti join). The number of rounds is the
longest dependency chain, not the number of nodes, and each round's frontier
is written to the shared checkpoint folder so the plan does not grow with
the rounds. Cycles end because a node is never added twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from tallyho.session import materialize

# Reasons a node is selected, strongest first.
REASONS: tuple[str, ...] = ("new", "modified", "failed", "downstream")


def dependency_edges(nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """``(group..., parent, child)`` for each ``depends_on`` entry of each node."""
    return nodes.select(*group, F.col("unique_id").alias("child"), F.explode("parents").alias("parent"))


def strongest_reason(seeds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep, per node, the first reason in :data:`REASONS` order."""
    rank = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    return (seeds.groupBy(*group, "unique_id")
            .agg(F.min(rank).alias("_rank"))
            .select(*group, "unique_id",
                    F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("_rank").cast("int"))
                    .alias("reason")))


def downstream_closure(seeds: DataFrame, edges: DataFrame, group: Sequence[str], start: Sequence[str] = ()) -> DataFrame:
    """Seeds plus every node reachable from them along parent->child edges.

    ``seeds``: ``(group..., unique_id, reason)``; ``edges``: ``(group...,
    parent, child)``. Added nodes get reason ``downstream``. Edges are only
    followed inside the same ``group`` (one manifest). ``start`` names further
    columns of ``seeds`` whose values have a selection of their own each.

    Each round writes its newly reached nodes once to the shared checkpoint
    folder; the selection so far is the union of those small tables, so no
    round recomputes an earlier one. Two jobs per round: the write and an
    emptiness check. ``edges`` are written once as well; repeated ones do no
    harm, because every round drops repeated nodes. Node ids take far less room
    in files than in memory, so the joins are merge joins: a broadcast chosen by
    file size would send the whole graph through the driver.
    """
    keys = [*group, *start, "unique_id"]
    edges = materialize(edges.select(*group, "parent", "child"), "edges")
    rounds_written = [materialize(seeds.select(*keys, "reason"), "selected")]
    frontier = rounds_written[0].select(*keys)
    while True:
        selected = reduce(DataFrame.unionByName, rounds_written)
        reached = (frontier.withColumnRenamed("unique_id", "parent")
                   .join(edges.hint("merge"), [*group, "parent"])
                   .select(*group, *start, F.col("child").alias("unique_id"))
                   .dropDuplicates(keys)
                   .join(selected.select(*keys).hint("merge"), keys, "left_anti")
                   .withColumn("reason", F.lit("downstream")))
        reached = materialize(reached, "selected")
        if reached.isEmpty():
            break
        rounds_written.append(reached)
        frontier = reached.select(*keys)
    return reduce(DataFrame.unionByName, rounds_written)


def _chain_finder():
    """Build the UDF behind :func:`longest_chains`; a closure, so that workers don't need this package."""
    import json
    import math
    from graphlib import CycleError, TopologicalSorter

    def reject_constant(name):
        raise ValueError(f"{name} is not JSON")

    def member(text, name, kind):
        try:
            value = json.loads(text or "", parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return None
        found = value.get(name) if isinstance(value, dict) else None
        return found if isinstance(found, kind) else None

    def chain(manifest, run_results):
        nodes, results = member(manifest, "nodes", dict), member(run_results, "results", list)
        if nodes is None or results is None:
            return None, None, None
        seconds = dict.fromkeys(nodes, 0.0)
        for entry in results:
            node, took = (entry.get("unique_id"), entry.get("execution_time")) if isinstance(entry, dict) else (None, None)
            if isinstance(node, str) and node in seconds and type(took) in (int, float):
                seconds[node] += took
        parents = {}
        for node, fields in nodes.items():
            listed = fields.get("depends_on") if isinstance(fields, dict) else None
            listed = listed.get("nodes") if isinstance(listed, dict) else None
            parents[node] = [p for p in listed if isinstance(p, str) and p in nodes] if isinstance(listed, list) else []
        total = math.fsum(seconds.values())
        try:
            order = list(TopologicalSorter(parents).static_order())
        except CycleError:
            return total, None, None
        longest, before = {}, {}
        for node in order:
            parent = max(parents[node], key=longest.get, default=None)
            before[node] = parent if parent is not None and longest[parent] > 0 else None
            longest[node] = seconds[node] + longest.get(before[node], 0.0)
        node, path = max(longest, key=longest.get, default=None), []
        slowest = longest.get(node, 0.0)
        while node is not None:
            path.append(node)
            node = before[node]
        return total, slowest, path[::-1]

    def find(manifests: pd.Series, results: pd.Series) -> pd.DataFrame:
        found = [chain(m, r) for m, r in zip(manifests, results)]
        return pd.DataFrame(found, columns=["total_seconds", "chain_seconds", "chain"])

    found = StructType().add("total_seconds", DoubleType()).add("chain_seconds", DoubleType())
    return F.pandas_udf(find, found.add("chain", ArrayType(StringType())))


_find_chain = _chain_finder()


def longest_chains(runs: DataFrame, keep: Sequence[str], identity: str) -> DataFrame:
    """Per run its nodes' total seconds and the chain of dependent nodes that took longest.

    ``runs`` has ``manifest`` and ``run_results``; rows with the same ``identity`` count once. One run's graph
    is one document, so each is solved where it lies and only results are exchanged. Runs without
    a readable nodes object and results array are left out; a dependency cycle gives a NULL chain.
    """
    solved = runs.select(*keep, identity, _find_chain("manifest", "run_results").alias("_found"))
    return solved.dropDuplicates([identity]).select(*keep, "_found.*").where("total_seconds is not null")
