"""A SentencePiece vocabulary and the lattice of all its segmentations of a batch of texts.

Nodes are byte positions and edges are pieces. Most word boundaries are not crossed by any piece,
so a text's lattice is a chain of short chunks, and identical chunks are built only once.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from railwait.llm.arrays import Ragged, splitmix64, lengths_to_offsets

NO_EDGE = -1

_SPACE_MARK = "▁"


class PieceModel:
    """The pieces of a SentencePiece model and their log-probabilities.

    Unigram models store log-probabilities directly. BPE models only rank their pieces, so the
    probabilities are estimated with Zipf's law. Out-of-vocabulary characters fall back to byte
    pieces, or to unknown pieces if the model has no byte fallback.
    """

    def __init__(self, model_proto: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)
        piece_bytes = [self._spelling(piece_id) for piece_id in ids]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.is_character = np.array(
            [len(model.id_to_piece(piece_id)) == 1 for piece_id in ids]
        )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores
        self._index_pieces({piece_bytes[piece_id]: piece_id for piece_id in normal_ids})

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()

    def _index_pieces(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a prefix trie of the pieces and a lookup table of the byte pairs they contain."""
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_of_state = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.joins_pair = np.zeros(1 << 16, bool)
        self.joins_pair[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def normalized(self, texts: list[str]) -> Ragged:
        """Return the normalized bytes of each text, with space markers replaced by plain spaces."""
        normalized_texts = [
            self._model.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        ]
        return Ragged.from_binary(pa.array(normalized_texts, pa.large_string()))

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> list[tuple[int, ...]]:
        """Find all matching pieces, grouped as ``(length, start positions, piece ids)`` tuples."""
        matches_by_length = []
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(matches_by_length) + 1
            states = (
                self._steps.get_indexer(states << 8 | data.take(starts + (length - 1)))
                + 1
            )
            piece_ids = self._piece_of_state.take(states)
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (length, starts.take(matched), piece_ids.take(matched))
            )
            active = np.flatnonzero(
                (states > 0) & (remaining_bytes.take(starts) > length)
            )
            starts = starts.take(active)
            states = states.take(active)
        needs_byte_fallback = np.ones(len(data), bool)
        for _, starts, piece_ids in matches_by_length[:4]:
            needs_byte_fallback[starts.compress(self.is_character.take(piece_ids))] = (
                False
            )
        starts = np.flatnonzero(needs_byte_fallback)
        return [(1, starts, self.byte_ids[data[starts]]), *matches_by_length]

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Invalid UTF-8 becomes the replacement character."""
        piece_bytes = Ragged.from_binary(self._spellings.take(ids.values))
        rows = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]).rows()
        texts = (row.tobytes().decode(errors="replace") for row in rows)
        return [text.removeprefix(" " * self._adds_space) for text in texts]


class Lattice:
    """A segmentation lattice that weights each path by its probability raised to ``alpha``.

    A node's outgoing edges range from ``first_edge[node]`` to ``first_edge[node + 1]``, exclusive.
    Each edge has a ``piece`` id, a ``length`` in bytes and a transition log-probability,
    ``log_chance``.
    """

    def __init__(self, model: PieceModel, texts: list[str], alpha: float) -> None:
        data, self.text_bounds = model.normalized(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.joins_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._stretches_per_text = np.diff(
            np.searchsorted(self._cuts, self.text_bounds)
        )
        chunks = Ragged(data, self._cuts).to_binary().dictionary_encode()
        unique_chunks = Ragged.from_binary(chunks.dictionary)
        self._node_at_cut = unique_chunks.offsets.take(chunks.indices.to_numpy())
        remaining_bytes = np.repeat(
            unique_chunks.offsets[1:], unique_chunks.lengths()
        ) - np.arange(len(unique_chunks.values))
        self._lay_edges(
            model.matches(unique_chunks.values, remaining_bytes), len(remaining_bytes)
        )
        self._weigh_edges(
            alpha * model.log_probabilities.take(self.piece), remaining_bytes
        )

    def _lay_edges(self, matches: list[tuple], num_nodes: int) -> None:
        degrees = np.zeros(num_nodes, np.int16)
        for _, starts, _ in matches:
            degrees[starts] += 1
        self.first_edge = lengths_to_offsets(degrees)
        self.piece = np.empty(self.first_edge[-1], np.int32)
        self.length = np.empty(self.first_edge[-1], np.int16)
        next_free_edge = self.first_edge[:-1].copy()
        for length, starts, piece_ids in reversed(matches):
            edges = next_free_edge.take(starts)
            self.piece[edges], self.length[edges] = piece_ids, length
            next_free_edge[starts] = edges + 1

    def _weigh_edges(self, weights: np.ndarray, remaining_bytes: np.ndarray) -> None:
        """Run the backward algorithm, batching nodes by distance from the end of their chunk."""
        degrees = np.diff(self.first_edge)
        source = np.repeat(np.arange(len(remaining_bytes)), degrees)
        self._ends_stretch = self.length == remaining_bytes.take(source)
        target = np.where(
            self._ends_stretch, len(remaining_bytes), source + self.length
        )
        log_beta = np.zeros(len(remaining_bytes) + 1)
        node_order = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        edge_offsets = lengths_to_offsets(degrees.take(node_order))
        edges = np.repeat(
            self.first_edge.take(node_order) - edge_offsets[:-1], np.diff(edge_offsets)
        )
        edges += np.arange(len(edges))
        ordered_weights = weights.take(edges)
        ordered_targets = target.take(edges)
        for start, stop in pairwise(np.cumsum(np.bincount(remaining_bytes)).tolist()):
            level = slice(edge_offsets[start], edge_offsets[stop])
            edge_scores = ordered_weights[level] + log_beta.take(ordered_targets[level])
            level_offsets = edge_offsets[start:stop] - level.start
            log_beta[node_order[start:stop]] = np.logaddexp.reduceat(
                edge_scores, level_offsets
            )
        self.log_chance = weights + log_beta.take(target) - log_beta.take(source)
        self._chance = np.exp(self.log_chance)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance[self.first_edge[1:] - 1] = np.inf

    def node_at(self, position: np.ndarray | int) -> np.ndarray | int:
        chunk_index = self._cuts[:-1].searchsorted(position, "right") - 1
        return self._node_at_cut[chunk_index] + position - self._cuts[chunk_index]

    def dive(self, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample a path from ``starts`` to the end of each text and return the edge at each byte.

        All chunks advance in lockstep. Each choice depends only on the text's seed and the position
        within that text, so it is independent of the other texts in the batch.
        """
        sampled_edges = np.full(self.text_bounds[-1], NO_EDGE, np.int32)
        text_indices = np.repeat(np.arange(len(starts)), self._stretches_per_text)
        later_chunks = np.flatnonzero(self._cuts[:-1] > starts.take(text_indices))
        unfinished = np.flatnonzero(starts < self.text_bounds[1:])
        positions = np.append(starts[unfinished], self._cuts.take(later_chunks))
        nodes = np.append(
            self.node_at(starts[unfinished]), self._node_at_cut.take(later_chunks)
        )
        seeds = seeds - self.text_bounds[:-1].astype(np.uint64)
        seeds = seeds.take(np.append(unfinished, text_indices.take(later_chunks)))
        while len(positions):
            edges = self._choose(nodes, splitmix64(seeds + positions.view(np.uint64)))
            sampled_edges[positions] = edges
            active = np.flatnonzero(~self._ends_stretch.take(edges))
            steps = self.length.take(edges.take(active))
            positions = positions.take(active) + steps
            nodes = nodes.take(active) + steps
            seeds = seeds.take(active)
        return sampled_edges

    def _choose(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        edges = self.first_edge.take(nodes)
        residual = (random_bits >> 11).view(np.int64) * 2.0**-53 - self._chance.take(
            edges
        )
        pending = np.flatnonzero(residual >= 0)
        residual = residual.take(pending)
        candidates = edges.take(pending)
        while len(pending):
            candidates += 1
            edges[pending] = candidates
            residual -= self._chance.take(candidates)
            active = np.flatnonzero(residual >= 0)
            pending = pending.take(active)
            residual = residual.take(active)
            candidates = candidates.take(active)
        return edges
