"""Reference link graph stored as adjacency sets, keyed by ``(lang, wiki_title)``."""

from collections import Counter


class Graph:
    def __init__(self, articles):
        sorted_articles = sorted(articles, key=lambda row: row["article_id"])
        self.pages = {(row["lang"], row["wiki_title"]): row for row in sorted_articles}
        self.out = {
            key: ({(key[0], link["id"]) for link in get_links(row)} & self.pages.keys())
            - {key}
            for key, row in self.pages.items()
        }
        self.into = {key: set() for key in self.pages}
        for source, targets in self.out.items():
            for target in targets:
                self.into[target].add(source)
        self.near = {key: self.out[key] | self.into[key] for key in self.pages}

    def editions(self):
        """Return the page keys grouped by language."""
        return [
            [key for key in self.pages if key[0] == lang]
            for lang in sorted({lang for lang, _ in self.pages})
        ]

    def walk(self, seed_nodes, iterations):
        """Return PageRank scores after ``iterations`` steps, teleporting to ``seed_nodes``."""
        ranks = Counter({key: 1 / len(seed_nodes) for key in seed_nodes})
        for _ in range(iterations):
            next_ranks = Counter()
            for key, rank in ranks.items():
                for target in self.out[key]:
                    next_ranks[target] += 0.85 * rank / len(self.out[key])
            teleport_mass = 1 - sum(next_ranks.values())
            next_ranks.update(
                {key: teleport_mass / len(seed_nodes) for key in seed_nodes}
            )
            ranks = next_ranks
        return ranks


def get_links(row):
    return [
        link
        for paragraph_links in row["links"] or []
        for link in paragraph_links or []
        if link
    ]


def bfs_distances(start, adjacency, limit=None):
    """Return breadth-first distances from ``start``, up to ``limit`` hops if given."""
    distances, frontier, distance = {start: 0}, {start}, 0
    while frontier and distance != limit:
        distance += 1
        frontier = {
            neighbour
            for key in frontier
            for neighbour in adjacency[key]
            if neighbour not in distances
        }
        distances.update(dict.fromkeys(frontier, distance))
    return distances
