"""Connected components for clustered edges, such as those between near-duplicates.

Edges produced by one task are stored together and mostly belong to the same components. Each task first contracts
bounded batches of edges into star graphs, so the global passes only need to resolve connections across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import coalesce_batches, union_components
from tillhouse.llm.frames import Workspace
from tillhouse.operators.components import connected_components

LINKS_AT_ONCE = 250_000


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.stack([column.to_numpy() for column in links.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, node_indices.reshape(endpoints.shape))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_to_star_edges, coalesce_batches(batches, LINKS_AT_ONCE))


def find_component_roots(work: Workspace, links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its connected component.

    ``links`` is an edge list with two columns of type long. Root nodes have no row of their own in the result.
    """
    links, edge_count = work.counted(links)
    coalesced_df = links.coalesce(max(1, math.ceil(edge_count / LINKS_AT_ONCE)))
    return connected_components(
        coalesced_df.mapInArrow(_contract_edges, "node long, root long")
    )
