"""Causal graph statistics of each model's current document.

The graph of a model's latest version has its individuals (IRIs under the model's
own IRI that carry an ``rdf:type``) as nodes and the relations between two of them
as edges.  Nodes and edges are selected with joins; the strongly connected
components and the longest path through their condensation are then computed per
model with a grouped pandas function.  Each group is a single document's graph,
bounded by the document's size, not by the number of saves.

Reported per model: individuals, activities (individuals on at least one edge),
edges, strongly connected components among activities, and the number of edges on
the longest path of the condensed graph (self-loops and cycles count once), next
to the catalog's published figures where the model is listed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions.expressions import BASE_IRI, RDF_TYPE

GRAPH_SCHEMA = "model_id string, n_scc bigint, longest_path bigint"


def _graph_stats(edges: pd.DataFrame) -> pd.DataFrame:
    """Strongly connected components (iterative Tarjan) and the longest condensed path of one model."""
    model = edges["model_id"].iloc[0]
    adj: dict[str, list[str]] = {}
    for s, d in zip(edges["src"], edges["dst"]):
        adj.setdefault(s, []).append(d)
        adj.setdefault(d, [])
    index, low, comp = {}, {}, {}
    stack, on_stack, counter, n_comp = [], set(), 0, 0
    for root in sorted(adj):
        if root in index:
            continue
        work = [(root, 0)]
        while work:
            v, i = work.pop()
            if i == 0:
                index[v] = low[v] = counter
                counter += 1
                stack.append(v)
                on_stack.add(v)
            nbrs = adj[v]
            if i < len(nbrs):
                work.append((v, i + 1))
                w = nbrs[i]
                if w not in index:
                    work.append((w, 0))
                elif w in on_stack:
                    low[v] = min(low[v], index[w])
                continue
            if low[v] == index[v]:
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    comp[w] = n_comp
                    if w == v:
                        break
                n_comp += 1
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    # Tarjan numbers components in reverse topological order: successors come first.
    dag: dict[int, set[int]] = {c: set() for c in range(n_comp)}
    for s, ds in adj.items():
        for d in ds:
            if comp[s] != comp[d]:
                dag[comp[s]].add(comp[d])
    longest = [0] * n_comp
    for c in range(n_comp):
        longest[c] = max((longest[d] + 1 for d in dag[c]), default=0)
    return pd.DataFrame({"model_id": [model], "n_scc": [n_comp], "longest_path": [max(longest, default=0)]})


def causal_graph_stats(history: DataFrame, versions: DataFrame, catalog: DataFrame | None = None,
                       base_iri: str = BASE_IRI, causal: Sequence[str] | None = None) -> DataFrame:
    """Graph figures per model; ``causal`` names the predicates that count as edges (default: all relations)."""
    latest = versions.groupBy("model_id").agg(F.max("ord").alias("ord"))
    cur = history.join(latest, ["model_id", "ord"], "left_semi")
    own = F.concat(F.lit(base_iri), F.col("model_id"), F.lit("/"))
    nodes = (cur.where((F.col("predicate") == RDF_TYPE) & F.col("subject").startswith(own))
             .select("model_id", F.col("subject").alias("node")).distinct())
    rel = cur.where((F.col("predicate") != RDF_TYPE) & ~F.col("obj_is_literal")).select(
        "model_id", "predicate", F.col("subject").alias("src"), F.col("object").alias("dst"))
    if causal is not None:
        rel = rel.where(F.col("predicate").isin(*causal))
    rel = rel.drop("predicate")
    edges = (rel.join(nodes.withColumnRenamed("node", "src"), ["model_id", "src"], "left_semi")
             .join(nodes.withColumnRenamed("node", "dst"), ["model_id", "dst"], "left_semi")
             .distinct())
    graph = edges.groupBy("model_id").applyInPandas(_graph_stats, GRAPH_SCHEMA)
    on_edge = edges.select("model_id", F.col("src").alias("node")).unionByName(
        edges.select("model_id", F.col("dst").alias("node"))).distinct()
    counts = (
        latest.join(nodes.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_individuals")), "model_id", "left")
        .join(on_edge.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_activities")), "model_id", "left")
        .join(edges.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_edges")), "model_id", "left")
        .join(graph, "model_id", "left")
    )
    out = counts.select(
        "model_id", F.col("ord").alias("latest_ord"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_individuals", "n_activities", "n_edges", "n_scc", "longest_path")])
    if catalog is not None:
        cat = catalog.select("model_id", F.col("n_activities").alias("catalog_n_activities"),
                             F.col("longest_path").alias("catalog_longest_path"),
                             F.col("n_scc").alias("catalog_n_scc"))
        out = out.join(cat, "model_id", "left")
    return out
