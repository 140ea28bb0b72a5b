"""Optimal segmentation of text into SentencePiece pieces in a single pass.

All pieces are stored in an Aho-Corasick automaton. After each character, the output links list
exactly the pieces ending at that position, and each one relaxes the position's Viterbi score.

In a unigram model, a piece's score is its log-probability. BPE scores are merge ranks, so their
sum is meaningless. However, a segmentation matches the BPE output if and only if re-running BPE on
each pair of adjacent pieces reproduces that pair (Berglund and van der Merwe, 2023). A BPE piece
therefore scores 0 if it is compatible with the previous piece and negative infinity otherwise.
"""

from collections import deque
from collections.abc import Mapping
from itertools import pairwise
from math import inf

from cellmood.llm.piece_model import BPE, BYTE, NORMAL, PieceModel

# Sentinel for the start of a text and for out-of-vocabulary characters.
_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1 << 20


class PieceAutomaton:
    """An Aho-Corasick automaton. State 0 is the root; the lists are indexed by state.

    ``piece`` is the id of the piece matched at a state, if any. ``output`` links to the state of
    the next shorter piece ending at the same position, or to the root if there is none.
    """

    def __init__(self, ids: Mapping[str, int]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.piece, self.depth = [_NO_PIECE], [0]
        for text, piece_id in ids.items():
            self.piece[self._insert(text)] = piece_id
        self.failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.children[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                is_piece = self.piece[suffix] != _NO_PIECE
                self.output[state] = suffix if is_piece else self.output[suffix]
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)

    def _insert(self, text: str) -> int:
        state = 0
        for depth, character in enumerate(text, 1):
            state = self.children[state].setdefault(character, len(self.children))
            if state == len(self.children):
                self.children.append({})
                self.piece.append(_NO_PIECE)
                self.depth.append(depth)
        return state


class Segmenter:
    """Tokenizes text into the piece ids of a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        kinds = list(enumerate(model.kinds))
        ids = {
            model.pieces[piece_id]: piece_id
            for piece_id, kind in kinds
            if kind == NORMAL
        }
        surfaces = model.surfaces()
        self._automaton = PieceAutomaton(ids)
        self._score_of = {
            text: model.scores[piece_id] for text, piece_id in ids.items()
        }
        self._byte_ids = {
            surfaces[piece_id][0]: piece_id for piece_id, kind in kinds if kind == BYTE
        }
        self._is_bpe = model.model_type == BPE
        min_score = 0.0 if self._is_bpe else min(self._score_of.values(), default=0.0)
        self._unknown_score = min_score - _UNKNOWN_PENALTY
        self._pair_scores: dict[int, float] = {}

    def segment(self, text: str) -> list[int]:
        """Return the piece ids on the Viterbi path.

        Ties favour the longer piece, and unknown characters use byte fallback.
        """
        automaton = self._automaton
        scores = self._model.scores
        is_bpe = self._is_bpe
        state_to_piece = automaton.piece
        depth = automaton.depth
        output = automaton.output
        path_scores = [0.0]
        backpointers = [_NO_PIECE]
        state = 0
        for end, character in enumerate(text, 1):
            state = automaton.step(state, character)
            best_score, best_id = -inf, _NO_PIECE
            match = output[state] if state_to_piece[state] == _NO_PIECE else state
            while match:
                piece_id = state_to_piece[match]
                start = end - depth[match]
                score = (
                    self._pair_score(backpointers[start], piece_id)
                    if is_bpe
                    else scores[piece_id]
                )
                if path_scores[start] + score > best_score:
                    best_score = path_scores[start] + score
                    best_id = piece_id
                    if is_bpe:
                        break  # The BPE segmentation is unique, so no other piece can end here.
                match = output[match]
            if (
                character not in self._score_of
                and path_scores[-1] + self._unknown_score > best_score
            ):
                best_score = path_scores[-1] + self._unknown_score
                best_id = _NO_PIECE
            path_scores.append(best_score)
            backpointers.append(best_id)
        return self._trace_back(text, backpointers)

    def _trace_back(self, text: str, backpointers: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if backpointers[end] == _NO_PIECE:
                end -= 1
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                ids.append(backpointers[end])
                end -= len(self._model.pieces[backpointers[end]])
        return ids[::-1]

    def _pair_score(self, previous_id: int, piece_id: int) -> float:
        key = previous_id << 32 | piece_id
        score = self._pair_scores.get(key)
        if score is None:
            if len(self._pair_scores) >= _MAX_CACHED_PAIRS:
                self._pair_scores.clear()
            texts = [
                self._model.pieces[i] for i in (previous_id, piece_id) if i != _NO_PIECE
            ]
            score = self._pair_scores[key] = (
                0.0 if self._merged("".join(texts)) == texts else -inf
            )
        return score

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges in rank order until none apply, taking the leftmost pair on ties."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self._score_of.get(left + right, -inf)
                for left, right in pairwise(parts)
            ]
            index = ranks.index(max(ranks))
            if ranks[index] == -inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts
