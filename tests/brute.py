"""Brute-force Python reference implementations of the library's rules, for testing on small inputs."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations


def to_signed(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def edit_distance(left, right):
    distances = {(i, 0): i for i in range(len(left) + 1)} | {
        (0, j): j for j in range(len(right) + 1)
    }
    for i, a in enumerate(left, start=1):
        for j, b in enumerate(right, start=1):
            distances[i, j] = min(
                distances[i - 1, j] + 1,
                distances[i, j - 1] + 1,
                distances[i - 1, j - 1] + (a != b),
            )
    return distances[len(left), len(right)]


def name_skeleton(name):
    return "".join(
        char
        for char in unicodedata.normalize("NFKC", name).lower()
        if char.isalpha() or char.isdecimal()
    )


def name_pairs(names):
    """Return the pairs of ``(account_id, name)`` tuples with similar names."""

    def is_short_alphanumeric(name):
        return len(name) <= 5 and all(
            char.isalpha() or char.isdecimal() for char in name
        )

    return [
        (*left, *right, distance)
        for left, right in combinations(sorted(set(names)), 2)
        if not (left[1].isdecimal() and right[1].isdecimal())
        and not (is_short_alphanumeric(left[1]) and is_short_alphanumeric(right[1]))
        and (distance := edit_distance(left[1], right[1])) <= 2
    ]


def xor_bits(left, right):
    return format((left ^ right) % 2**64, "064b")


def hamming_distance(left, right):
    return xor_bits(left, right).count("1")


def share_a_band(left, right):
    bits = xor_bits(left, right)
    return any("1" not in bits[start : start + 16] for start in range(0, 64, 16))


def article_pairs(articles, lookback_days=6, banded=True):
    """Return the near-duplicate pairs of ``(account_id, simhash, dt)`` tuples, with the newer article first."""
    latest_first = sorted(
        set(articles), key=lambda article: (-article[2].toordinal(), article)
    )
    return [
        (*left, *right, distance)
        for left, right in combinations(latest_first, 2)
        if (left[2] - right[2]).days <= lookback_days
        and (distance := hamming_distance(left[1], right[1])) <= 4
        and (not banded or share_a_band(left[1], right[1]))
    ]


def neighbours(edges):
    """Return each node's set of neighbours in an undirected graph."""
    graph = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return dict(graph)


def shortest_path_lengths(graph, source):
    """Return the hop count from ``source`` to each reachable node, using breadth-first search."""
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def core_numbers(graph):
    """Compute each node's core number by repeatedly removing a minimum-degree node."""
    remaining = {node: set(adjacent) for node, adjacent in graph.items()}
    cores = {}
    level = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = level = max(level, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].discard(node)
    return cores


def pagerank(edges, iterations):
    """Compute PageRank scores from a list of ``(src, dst)`` edges with one entry per unit of weight."""
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_degrees.keys()) / len(nodes)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def feed(arrivals, pairs):
    """Deduplicate a feed, returning each article's kept flag, representative and suppressed duplicate count."""
    graph = neighbours((pair[:3], pair[3:6]) for pair in pairs)
    representatives = {}

    def sort_key(article):
        return article[2], arrivals[article], article

    for article in sorted(arrivals, key=sort_key):
        kept_neighbours = (
            other
            for other in graph.get(article, ())
            if representatives.get(other) == other
        )
        representatives[article] = min(kept_neighbours, key=sort_key, default=article)
    n_suppressed = Counter(
        rep for article, rep in representatives.items() if rep != article
    )
    return [
        (*article, rep == article, *rep, n_suppressed[article])
        for article, rep in representatives.items()
    ]


def scorecard(account, articles, pairs):
    """Return an account's article counts (total, borrowed, same-day, lent, repeated), originality and partner count."""
    matches = [
        (pair[:3], pair[3:6]) for pair in pairs if {pair[:3], pair[3:6]} <= articles
    ]
    matches = [
        (own, other)
        for match in matches
        for own, other in (match, match[::-1])
        if own[0] == account
    ]
    cross_account = [(own, other) for own, other in matches if other[0] != account]
    borrowed = {own for own, other in cross_account if other[2] < own[2]}
    same_day = {own for own, other in cross_account if other[2] == own[2]}
    lent = {own for own, other in cross_account if other[2] > own[2]}
    repeated = {
        own for own, other in matches if other[0] == account and other[2] <= own[2]
    }
    n_articles = sum(article[0] == account for article in articles)
    originality = (
        (n_articles - len(borrowed | same_day | repeated)) / n_articles
        if n_articles
        else None
    )
    return (
        n_articles,
        *map(len, (borrowed, same_day, lent, repeated)),
        originality,
        len({o[0] for _, o in cross_account}),
    )
