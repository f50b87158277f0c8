"""Sample lattice paths without replacement using A* search on Gumbel-perturbed scores.

Adding Gumbel noise to the log-probability of every path and taking the top k samples k paths
without replacement. The noise is drawn top-down: a set of paths gets the maximum score of its
members, which is an exact A* heuristic, and is expanded only when it tops the priority queue.
Based on Maddison, Tarlow and Minka, "A* sampling", 2014, and Kool, van Hoof and Welling,
"Stochastic beams and where to find them", 2019.
"""

import heapq
import math
import random
from typing import NamedTuple

import numpy as np

from railwait.llm.arrays import Ragged
from railwait.llm.lattice import NO_EDGE, Lattice

_EPSILON = 1e-300


class Hypothesis(NamedTuple):
    """The set of paths that match an earlier ``sample`` up to ``position``, then take ``edge``.

    With ``NO_EDGE``, the paths diverge from the sample at or after that position. ``cost`` is the
    negated perturbed score, and ``log_prefix`` is the log-probability of the shared prefix.
    """

    cost: float
    sample: int
    position: int
    edge: int
    log_prefix: float


class Samples(NamedTuple):
    """One sampled segmentation per text. ``has_one`` is false for texts with none remaining."""

    has_one: np.ndarray
    ids: Ragged
    log_probability: np.ndarray
    perturbed_score: np.ndarray


class _Search:
    """The A* search state for one text, with a priority queue of hypotheses."""

    def __init__(
        self, lattice: Lattice, paths: list[np.ndarray], text_index: int, seed: int
    ) -> None:
        self._lattice, self._paths = lattice, paths
        self.start, self.stop = lattice.text_bounds[
            text_index : text_index + 2
        ].tolist()
        self.random = random.Random(seed % 2**64)
        self._log_probabilities = []
        self._agenda = []

    def gumbel(self) -> float:
        return -math.log(self.random.expovariate() + _EPSILON)

    def best_score(self) -> float:
        return -self._agenda[0].cost if self._agenda else -math.inf

    def next_branch(self) -> Hypothesis | None:
        """Expand hypotheses best-first and return the first with a branching edge, if any."""
        while self._agenda:
            best = heapq.heappop(self._agenda)
            if best.edge != NO_EDGE:
                return best
            self._split(best)
        return None

    def add_sample(
        self, log_probability: float, score: float, position: int, log_prefix: float
    ):
        """Record a sample and enqueue one hypothesis for paths diverging at or after ``position``."""
        sample = len(self._log_probabilities)
        self._log_probabilities.append(log_probability)
        if position < self.stop:
            cost = _truncated_gumbel_cost(
                -score, self._log_mass_beside(sample, log_prefix) + self.gumbel()
            )
            heapq.heappush(
                self._agenda, Hypothesis(cost, sample, position, NO_EDGE, log_prefix)
            )

    def _log_mass_beside(self, sample: int, log_prefix: float) -> float:
        remaining_mass = -math.expm1(self._log_probabilities[sample] - log_prefix)
        return log_prefix + math.log(max(remaining_mass, _EPSILON))

    def _split(self, parent: Hypothesis) -> None:
        lattice, (cost, sample, position, _, log_prefix) = self._lattice, parent
        node = lattice.node_at(position)
        sampled_edge = int(self._paths[sample][position])
        edge_start, edge_stop = lattice.first_edge[node : node + 2].tolist()
        children = []
        for edge, edge_log_prob in enumerate(
            lattice.log_chance[edge_start:edge_stop].tolist(), edge_start
        ):
            next_log_prefix = log_prefix + edge_log_prob
            if edge != sampled_edge:
                children.append((next_log_prefix, position, edge, log_prefix))
            elif (next_position := position + int(lattice.length[edge])) < self.stop:
                children.append(
                    (
                        self._log_mass_beside(sample, next_log_prefix),
                        next_position,
                        NO_EDGE,
                        next_log_prefix,
                    )
                )
        # The child containing the best path inherits the parent's score, which bounds the others.
        best_child = max(
            children, key=lambda child: child[0] + self.gumbel(), default=None
        )
        for child in children:
            child_cost = (
                cost
                if child is best_child
                else _truncated_gumbel_cost(cost, child[0] + self.gumbel())
            )
            heapq.heappush(self._agenda, Hypothesis(child_cost, sample, *child[1:]))


def _truncated_gumbel_cost(min_cost: float, score: float) -> float:
    """Return the cost of a Gumbel score, truncated so that the cost exceeds ``min_cost``."""
    return max(min_cost, -score) + math.log1p(math.exp(-abs(min_cost + score)))


def sample_top_k(
    lattice: Lattice, seeds: list[int], k: int
) -> tuple[list[Samples], np.ndarray]:
    """Return each text's top ``k`` paths by perturbed score, and the next-best path's score."""
    paths, samples = [], []
    searches = [
        _Search(lattice, paths, text_index, seed)
        for text_index, seed in enumerate(seeds)
    ]
    starts, log_prefixes = lattice.text_bounds[:-1].copy(), np.zeros(len(seeds))
    scores = np.array([search.gumbel() for search in searches])
    branches = {}
    for sample_index in range(k):
        if sample_index:
            next_branches = {
                text_index: search.next_branch()
                for text_index, search in enumerate(searches)
            }
            branches = {
                text_index: branch
                for text_index, branch in next_branches.items()
                if branch
            }
            starts, scores = lattice.text_bounds[1:].copy(), np.full(
                len(seeds), -np.inf
            )
        for text_index, branch in branches.items():
            starts[text_index] = branch.position + int(lattice.length[branch.edge])
            log_prefixes[text_index] = (
                branch.log_prefix + lattice.log_chance[branch.edge]
            )
            scores[text_index] = -branch.cost

        # The best child always inherits its parent's score, so the search goes straight to a leaf.
        rng_keys = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        path = lattice.dive(starts, rng_keys)
        for text_index, branch in branches.items():
            prefix = slice(searches[text_index].start, branch.position)
            path[prefix], path[branch.position] = (
                paths[branch.sample][prefix],
                branch.edge,
            )
        paths.append(path)

        edges, offsets = Ragged(path, lattice.text_bounds).where(path != NO_EDGE)
        log_probabilities = Ragged(lattice.log_chance.take(edges), offsets).sums()
        piece_ids = Ragged(lattice.piece.take(edges), offsets)
        samples.append(
            Samples(np.isfinite(scores), piece_ids, log_probabilities, scores)
        )
        rollouts = zip(
            *(
                array.tolist()
                for array in (log_probabilities, scores, starts, log_prefixes)
            )
        )
        for search, rollout in zip(searches, rollouts):
            search.add_sample(*rollout)
    return samples, np.array([search.best_score() for search in searches])


def log_inclusion(log_probability: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log-probability that a path's perturbed score exceeds ``threshold``."""
    margin = log_probability - threshold
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
