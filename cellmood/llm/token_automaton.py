"""Compile templates with optional and replaceable regions into a single word-level automaton.

The markup is similar to that of the SPDX licence list:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region. Regions can be nested.
- ``<<var;name=holder;words=1-12>>`` matches any 1 to 12 words.
- ``<<var;name=verb;choices=licensed|made available>>`` matches one of the alternatives.

All other words are mandatory. Matching ignores ASCII case, ASCII punctuation and whitespace.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmood.llm.hashing import HASH_DTYPE, HashIndex, window_hashes
from cellmood.llm.words import NOT_PUNCTUATION, Words

# Prefix length in words. A match is only attempted where the text contains a template's prefix.
OPENING_WORDS = 3

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)


def tokenize_for_templates(texts: pa.StringArray) -> Words:
    """Split texts into the words that templates are matched against."""
    return Words.split(pc.ascii_lower(texts), NOT_PUNCTUATION)


@dataclass
class _State:
    """An NFA state with its word, wildcard and epsilon transitions."""

    on_word: list[tuple[int, int]] = field(default_factory=list)
    on_any: list[int] = field(default_factory=list)
    on_nothing: list[int] = field(default_factory=list)


class TokenAutomaton:
    """An acyclic NFA with one start state and one accepting state per template."""

    def __init__(self, templates: Sequence[str]) -> None:
        self._states: list[_State] = []
        self._starts, self._accepting = [], []
        self.n_mandatory: list[int] = []
        prefixes = []
        for template_id, markup in enumerate(templates):
            self._compile(markup)
            prefix_hashes = set(self._openings(self._starts[template_id], ()))
            prefixes += [(template_id, prefix) for prefix in sorted(prefix_hashes)]
        self._template_of = np.array(
            [template_id for template_id, _ in prefixes], np.int64
        )
        self._openings_index = HashIndex(
            np.array([prefix for _, prefix in prefixes], HASH_DTYPE)
        )

    def matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, template_id, length)`` for the longest match per word and template."""
        starts, prefix_ids = self._openings_index.join(
            window_hashes(words.hashes, OPENING_WORDS)
        )
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        for start, template_id, end in zip(
            starts, self._template_of[prefix_ids].tolist(), text_ends
        ):
            if length := self._longest(template_id, words.hashes[start:end]):
                yield int(start), template_id, length

    def _longest(self, template_id: int, hashes: np.ndarray) -> int:
        longest, active = 0, self._closure([self._starts[template_id]])
        for length, word in enumerate(map(int, hashes), 1):
            states = [self._states[state] for state in active]
            matched = [
                dst for state in states for label, dst in state.on_word if label == word
            ]
            active = self._closure(
                matched + [dst for state in states for dst in state.on_any]
            )
            if not active:
                break
            if self._accepting[template_id] in active:
                longest = length
        return longest

    def _closure(self, states: Iterable[int]) -> set[int]:
        visited, stack = set(), list(states)
        while stack:
            state = stack.pop()
            if state not in visited:
                visited.add(state)
                stack += self._states[state].on_nothing
        return visited

    def _openings(self, state: int, prefix: tuple[int, ...]) -> Iterator[int]:
        if len(prefix) == OPENING_WORDS:
            yield int(window_hashes(np.array(prefix, HASH_DTYPE), OPENING_WORDS)[0])
            return
        for src in self._closure([state]):
            if self._states[src].on_any or src == self._accepting[-1]:
                raise ValueError(
                    f"A template must open with {OPENING_WORDS} words that it names"
                )
            for word, dst in self._states[src].on_word:
                yield from self._openings(dst, (*prefix, word))

    def _compile(self, markup: str) -> None:
        start = tail = self._new_state()
        open_regions, n_mandatory = [], 0
        for index, part in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                tail, n_words = self._wording(tail, part)
                n_mandatory += 0 if open_regions else n_words
            elif part == "beginOptional":
                open_regions.append(tail)
            elif part == "endOptional" and open_regions:
                tail = self._merge([open_regions.pop(), tail])
            else:
                tail = self._replaceable(tail, part)
        if open_regions:
            raise ValueError("An optional region is never closed")
        self._starts.append(start)
        self._accepting.append(tail)
        self.n_mandatory.append(n_mandatory)

    def _replaceable(self, state: int, tag: str) -> int:
        if choices := re.fullmatch(r"var;name=\w+;choices=(.+)", tag, re.DOTALL):
            return self._merge(
                [self._wording(state, text)[0] for text in choices[1].split("|")]
            )
        word_range = re.fullmatch(r"var;name=\w+;words=(\d+)-(\d+)", tag)
        if not word_range or int(word_range[1]) > int(word_range[2]):
            raise ValueError(f"Unexpected markup <<{tag}>>")
        chain = [state]
        for _ in range(int(word_range[2])):
            chain.append(self._new_state())
            self._states[chain[-2]].on_any.append(chain[-1])
        return self._merge(chain[int(word_range[1]) :])

    def _wording(self, state: int, text: str) -> tuple[int, int]:
        """Add a chain of states matching ``text`` and return its last state and word count."""
        hashes = tokenize_for_templates(pa.array([text])).hashes.tolist()
        for word in hashes:
            next_state = self._new_state()
            self._states[state].on_word.append((word, next_state))
            state = next_state
        return state, len(hashes)

    def _merge(self, states: Iterable[int]) -> int:
        merged = self._new_state()
        for state in states:
            self._states[state].on_nothing.append(merged)
        return merged

    def _new_state(self) -> int:
        self._states.append(_State())
        return len(self._states) - 1
