"""Python reference implementations for job logic that cannot be verified with SQL."""

import json
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows

RECORD_TYPES = {
    **dict.fromkeys(["id", "forum", "title", "selftext"], (str,)),
    **dict.fromkeys(["ups", "num_comments", "engagement"], (int,)),
    "created_utc": (int, float),
}


def tickers(row):
    text = f"{row['title'] or ''} {row['selftext'] or ''}"
    return re.findall(r"\b[A-Z]{1,5}\b", text.upper(), re.ASCII)


def decompress_lines(block):
    """Decompress a raw Snappy block into lines, or return None if it is corrupt.

    The size limit is not checked, as all test files are far below it.
    """
    header = re.match(rb"[\x80-\xff]{0,3}[\x00-\x7f]", block)
    if not header:
        return None
    size = sum((byte & 0x7F) << (7 * i) for i, byte in enumerate(header[0]))
    try:
        decompressed = pa.decompress(block, size, codec="snappy", asbytes=True)
    except OSError:
        return None
    return decompressed.decode(errors="surrogateescape").split("\n")


def parse_record(line):
    """Parse a landing file line into its fields, or return None if it is invalid."""
    try:
        parsed = json.loads(line.encode().decode(), parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    fields = {name: parsed.get(name) for name in RECORD_TYPES}
    for name, value in fields.items():
        if value is not None and type(value) not in RECORD_TYPES[name]:
            return None
        if (
            value is not None
            and RECORD_TYPES[name] == (int,)
            and not -(2**63) <= value < 2**63
        ):
            return None
    created_utc = fields.pop("created_utc")
    permalink = parsed.get("permalink")
    return fields | {
        "permalink": permalink if isinstance(permalink, str) else None,
        "created_utc": None if created_utc is None else float(created_utc),
    }


def verdict(landing_file):
    """Return a landing file's expected load status, raw rows and invalid line count."""
    lines = decompress_lines(landing_file["file_bytes"])
    if lines is None:
        return "unreadable", [], None
    records = [parse_record(line) for line in lines if line.strip()]
    if None in records:
        return "rejected", [], records.count(None)
    rows = [
        (*(r[name] for name in RECORD_TYPES), landing_file["ingest_date"])
        for r in records
    ]
    return "loaded", rows, 0


def exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 1 - damping) / len(nodes))
    return {
        node: (np.count_nonzero(weights[i]), ranks[i]) for node, i in node_index.items()
    }


def assert_page_rank(result, edges):
    expected = exact_page_rank(edges)
    actual = collect_sorted_rows(result)
    assert [row[:2] for row in sorted(actual)] == [
        (node, degree) for node, (degree, _) in expected.items()
    ]
    assert sum(abs(rank - expected[node][1]) for node, _, rank in actual) < 1e-9


def assert_local_optimum(points, clusters, distances, k):
    points, clusters = np.array(points), np.array(clusters)
    n_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(clusters) == set(range(n_clusters))
    centroids = [
        points[clusters == cluster].mean(axis=0) for cluster in range(n_clusters)
    ]
    for point, cluster, distance in zip(points, clusters, distances):
        assert distance == pytest.approx(math.dist(point, centroids[cluster]), abs=1e-8)
        assert (
            distance <= min(math.dist(point, centroid) for centroid in centroids) + 1e-8
        )
