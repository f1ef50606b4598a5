"""Thin the outlines of polygons for display."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def kept_vertices(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which vertices of a line stay: its ends and, between two that stay, the farthest from their segment if beyond `tolerance`."""
    kept = np.zeros(len(x), bool)
    kept[[0, -1]] = True
    spans = [(0, len(x) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        px, py, dx, dy = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a], x[b] - x[a], y[b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        distance = np.hypot(px - along * dx, py - along * dy)
        far = int(distance.argmax())
        if distance[far] > tolerance:
            kept[a + 1 + far] = True
            spans += [(a, a + 1 + far), (a + 1 + far, b)]
    return kept


def thin(layer: DataFrame, tolerance: float) -> DataFrame:
    """Thin each ring of the column `geometry`, in its own coordinates; all other columns stay.

    No dropped vertex lies farther than `tolerance` from the new outline. A ring that
    would be left with under four vertices stays whole, null geometries stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("geometry")
            geometry = batch.column(place)
            polygons = geometry.field("polygons")
            rings = polygons.values.values
            vertices, ends = rings.values, rings.offsets.to_numpy()
            x, y = (vertices.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
            kept = np.ones(len(vertices), bool)
            for a, b in zip(ends, ends[1:]):
                if b - a > 4:
                    found = kept_vertices(x[a:b], y[a:b], tolerance)
                    kept[a:b] = found if found.sum() >= 4 else True
            left = np.append(0, np.cumsum(kept))
            rings = pa.ListArray.from_arrays(pa.array(left[ends], pa.int32()), vertices.filter(pa.array(kept)), mask=rings.is_null() if rings.null_count else None)
            shells = pa.ListArray.from_arrays(polygons.values.offsets, rings, mask=polygons.values.is_null() if polygons.values.null_count else None)
            thinned = pa.ListArray.from_arrays(polygons.offsets, shells, mask=polygons.is_null() if polygons.null_count else None)
            column = pa.StructArray.from_arrays([geometry.field("srid"), thinned], ["srid", "polygons"], mask=geometry.is_null())
            yield batch.set_column(place, "geometry", column)

    return layer.mapInArrow(run, layer.schema)
