"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from watchfloor.llm.frames import save_step
from watchfloor.operators.components import connected_components
from watchfloor.shipping import distribute_package

# A batch of this many edges takes 8 MB.
MAX_EDGES_PER_BATCH = 500_000


def label_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the integer edge list (``a``, ``b``) with a representative node of its ``component``.

    The same two steps run regardless of graph size. First, each task contracts its own edges in bounded batches,
    assigning every node a local root. A distributed contraction then merges the roots of nodes that have several.
    """
    distribute_package(edges.sparkSession)
    local_roots = save_step(
        edges.mapInArrow(
            partial(_contract_partition, links_at_once), "node long, root long"
        )
    )
    min_roots = save_step(local_roots.groupBy("node").agg(F.min("root").alias("home")))
    root_edges = (
        local_roots.join(min_roots, "node")
        .filter("root != home")
        .select("root", "home")
        .distinct()
    )
    merged = min_roots.join(
        connected_components(root_edges).toDF("home", "component"), "home", "left"
    )
    return save_step(
        merged.select("node", coalesce("component", "home").alias("component"))
    )


def _contract_partition(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_at_once:
            yield _hook_and_jump(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _hook_and_jump(pa.concat_batches(buffer))


def _hook_and_jump(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
