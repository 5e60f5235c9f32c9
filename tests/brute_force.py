"""Brute-force, single-machine reference implementations for verifying the distributed ones."""

import csv
import heapq
import io
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from datetime import date, datetime

import numpy as np

from riderisk.sources.collision_export import COLUMN_HEADERS


def haversine_metres(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    lat_term = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    lng_term = math.sin(math.radians(lng2 - lng1) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * lng_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def nearest(
    lat: float, lng: float, places: Iterable[tuple], radius_metres: float
) -> Hashable | None:
    """Return the key of the nearest ``(key, lat, lng)`` within the radius, or None."""
    distance, key = min(
        (haversine_metres(lat, lng, *coords), key) for key, *coords in places
    )
    return key if distance <= radius_metres else None


def build_adjacency_list(edges: Iterable[tuple]) -> dict:
    """Map each node to its outgoing ``(dst, cost)`` pairs, given ``(src, dst, cost)`` edges."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    return adjacency


def shortest_paths(adjacency: dict, source: Hashable) -> dict:
    """Return ``(cost, hops)`` for each reachable node, using Dijkstra's algorithm."""
    settled, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (cost, hops)
            for dst, edge_cost in adjacency[node]:
                if dst not in settled:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, dst))
    return settled


def route_journeys(
    edges: list[tuple], journeys: Iterable[tuple]
) -> tuple[dict, Counter]:
    """Return the cost per ``(source, target, volume)`` journey and load per ``(id, src, dst, cost)`` edge."""
    adjacency = build_adjacency_list(edge[1:] for edge in edges)
    in_edges = defaultdict(list)
    for edge in sorted(edges):
        in_edges[edge[2]].append(edge)
    dist_by_source, costs, loads = {}, {}, Counter()
    for source, target, volume in journeys:
        if source not in dist_by_source:
            paths = shortest_paths(adjacency, source)
            dist_by_source[source] = {node: cost for node, (cost, _) in paths.items()}
        dist, current = dist_by_source[source], target
        costs[source, target] = dist.get(target)
        while dist.get(current):
            edge_id, current = next(
                e[:2]
                for e in in_edges[current]
                if dist.get(e[1]) == dist[current] - e[3]
            )
            loads[edge_id] += volume
    return costs, loads


def mutual_groups(links: Iterable[tuple]) -> set[frozenset]:
    """Return the strongly connected components of a directed graph."""
    edges = [(src, dst, 0) for src, dst in set(links)]
    adjacency = build_adjacency_list(edges)
    reachable = {
        node: shortest_paths(adjacency, node)
        for node in {endpoint for e in edges for endpoint in e[:2]}
    }
    return {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def weakly_connected_components(links: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components, ignoring edge direction."""
    component_by_node = {}
    for endpoints in links:
        merged = frozenset(endpoints).union(
            *(component_by_node.get(node, ()) for node in endpoints)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def pagerank(weights: dict[tuple, int], damping: float) -> dict:
    """Compute PageRank as the leading eigenvector of the dense transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = damping * transitions / transitions.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 1024)[0].tolist()))


def min_kmeans_cost(points: np.ndarray, k: int, starts: int = 300) -> float:
    rng, min_cost = np.random.default_rng(0), math.inf
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_cost = min(min_cost, sq_distances.min(axis=1).sum())
    return min_cost


def extract_members(
    source_file: str, content: bytes
) -> Iterator[tuple[str, str, bytes | None]]:
    """Yield ``(path, name, data)`` for each CSV member and unreadable ZIP; data is None if corrupt."""

    def unpack(
        archive_bytes: bytes | None, path: str, archive_name: str
    ) -> Iterator[tuple]:
        if not zipfile.is_zipfile(io.BytesIO(archive_bytes or b"")):
            yield path.removesuffix("/"), archive_name, None
            return
        archive = zipfile.ZipFile(io.BytesIO(archive_bytes))
        for name in archive.namelist():
            if re.search(r"__MACOSX|/\._|\.DS_Store", name):
                continue
            try:
                data = archive.read(name)
            except (zipfile.BadZipFile, zlib.error, EOFError):
                data = None
            if name.lower().endswith(".zip"):
                yield from unpack(data, f"{path}{name}/", name)
            if name.lower().endswith(".csv"):
                yield path + name, name, data

    standalone_csv = [(source_file, source_file, content)]
    members_by_extension = {
        ".zip": unpack(content, "", source_file),
        ".csv": standalone_csv,
    }
    return iter(members_by_extension.get(source_file[-4:], []))


def members(source_file: str, content: bytes) -> Iterator[tuple[str, str, bytes]]:
    """Yield ``(csv_path, table_name, data)`` for each readable member of a source file."""
    for csv_path, member_name, data in extract_members(source_file, content):
        month = (re.findall(r"20\d{4}", member_name) or ["unknown"])[0]
        if data is not None:
            yield csv_path, f"{'JC' if source_file[:2] == 'JC' else 'NYC'}_{month}", data


def parse_csv_line(line: str) -> list[str | None]:
    return [field or None for field in next(csv.reader([line])) or [""]]


def classify_lines(content: bytes) -> tuple[list[tuple], list[tuple]]:
    """Split a CSV member's lines into accepted and rejected records.

    Accepted records are ``(record_no, header, fields)``; rejected records are
    ``(line_no, reason, expected, found)``.
    """
    header_line, *lines = [line.removesuffix(b"\r") for line in content.split(b"\n")]
    header = parse_csv_line(header_line.decode("utf-8-sig"))
    accepted = []
    rejected = []
    for record_no, line in enumerate(lines, 1):
        try:
            fields = parse_csv_line(line.decode())
        except UnicodeDecodeError:
            rejected.append((record_no + 1, "encoding", len(header), None))
            continue
        if line and len(fields) == len(header):
            accepted.append((record_no, header, fields))
        elif line:
            rejected.append((record_no + 1, "field_count", len(header), len(fields)))
    return accepted, rejected


def parse_export_strict(text: str) -> list[tuple]:
    """Parse a collision export page into typed records, or return [] if any part is invalid."""

    def parse_date(value: str) -> date:
        return datetime.strptime(
            value, "%m/%d/%Y" if "/" in value else "%Y-%m-%d"
        ).date()

    def parse_second_of_day(value: str) -> int:
        time = datetime.strptime(
            value, "%H:%M:%S" if value.count(":") == 2 else "%H:%M"
        )
        return 3600 * time.hour + 60 * time.minute + time.second

    parsers = [
        int,
        parse_date,
        parse_second_of_day,
        str,
        str,
        float,
        float,
        str,
        int,
        int,
        str,
        str,
    ]
    try:
        header, *lines = csv.reader(io.StringIO(text, newline=""))
        records = [dict(zip(header, line, strict=True)) for line in lines]
        rows = [
            [record[name] for name in COLUMN_HEADERS.values()] for record in records
        ]
        return [
            tuple(parse(field) if field else None for parse, field in zip(parsers, row))
            for row in rows
        ]
    except (KeyError, ValueError):
        return []


def get_rejection_reason(text: str) -> str | None:
    """Return the rejection reason for a collision export page, or None if it is valid."""
    header, *lines = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    if not set(header) >= set(COLUMN_HEADERS.values()):
        return "missing_header"
    if any(len(line) != len(header) for line in lines):
        return "field_count"
    return "bad_value" if lines and not parse_export_strict(text) else None
