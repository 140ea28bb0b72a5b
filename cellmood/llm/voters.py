"""Cheap, noisy labelling functions for toxicity. Each one either flags a text or abstains."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow.compute as pc

from cellmood.llm.terms import Terms, Vocabulary, word_entries

# Common abusive English terms, by category.
LEXICONS = MappingProxyType(
    {
        "stupidity": "idiot idiots idiotic moron morons stupid imbecile cretin dimwit dumbass",
        "contempt": "loser losers pathetic worthless clown clowns jerk creep lowlife",
        "disgust": "scum scumbag trash disgusting vermin filth subhuman degenerate",
        "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead",
    }
)

# Regexes for phrasing and typography that often indicate abuse.
PATTERNS = MappingProxyType(
    {
        "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total))\b",
        "threat": r"(?i)\b(?:(?:kill|hurt|strangle) (?:you|yourself)|go die|drop dead)\b",
        "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b",
        "masked_swearing": r"(?i)\b(?:f[*#@]{1,3}(?:ck|k|ing)|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole)\b",
        "shouting": r"(?:[A-Z]{3,}!* ){3}[A-Z]{3,}!",
    }
)

# Minimum count and fraction of a text's words that must match a lexicon for sustained abuse.
_MIN_SUSTAINED_WORDS = 2
_MIN_SUSTAINED_SHARE = 0.01


class LabellingFunctions:
    """Labelling functions for built-in and mined lexicons, regex patterns and sustained abuse."""

    def __init__(
        self,
        mined_lexicons: Sequence[np.ndarray] = (),
        lexicons: Mapping[str, str] = LEXICONS,
    ) -> None:
        all_lexicons = [
            word_entries(words.split()) for words in lexicons.values()
        ] + list(mined_lexicons)
        self._n_lists = len(all_lexicons)
        self._vocabulary = Vocabulary(np.concatenate([word_entries([]), *all_lexicons]))
        self._list_of = np.repeat(
            np.arange(len(all_lexicons)), [len(terms) for terms in all_lexicons]
        )
        mined_names = (f"mined_{i}" for i in range(1, len(mined_lexicons) + 1))
        self.names = (*lexicons, *mined_names, "sustained", *PATTERNS)

    def hits(self, terms: Terms) -> np.ndarray:
        """Count each text's words in each lexicon and in any lexicon, plus a 0/1 flag per regex."""
        word_indices, entry_indices, is_match = self._vocabulary.find(terms)
        lexicon_ids = np.where(is_match, self._list_of[entry_indices], -1)
        groups = [
            *(word_indices[lexicon_ids == i] for i in range(self._n_lists)),
            word_indices,
        ]
        counts = [
            terms.words.total(terms.words.text_of[np.unique(group)]) for group in groups
        ]
        matches = [
            pc.match_substring_regex(terms.texts, pattern)
            for pattern in PATTERNS.values()
        ]
        return np.column_stack(
            [*counts, *(m.to_numpy(zero_copy_only=False) for m in matches)]
        )

    def votes(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per labelling function."""
        votes = hits > 0
        sustained_threshold = np.maximum(
            _MIN_SUSTAINED_WORDS, _MIN_SUSTAINED_SHARE * n_words
        )
        votes[:, self._n_lists] = hits[:, self._n_lists] >= sustained_threshold
        return votes


def cover_positives(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    is_positive: np.ndarray,
    n_lexicons: int,
) -> list[list[int]]:
    """Build disjoint lexicons that each aim to cover all positive rows and no negative rows.

    Row ``row_indices[i]`` contains term ``term_indices[i]``. Terms are selected by greedy weighted
    set cover, so a term that only co-occurs with a better one is skipped.
    """
    n_terms = int(term_indices.max(initial=0)) + 1
    costs = np.bincount(term_indices, ~is_positive[row_indices], n_terms) + 1.0
    row_indices, term_indices = (
        row_indices[is_positive[row_indices]],
        term_indices[is_positive[row_indices]],
    )
    lexicons = []
    for _ in range(n_lexicons):
        is_uncovered, selected = is_positive.copy(), []
        while (
            gains := np.bincount(term_indices, is_uncovered[row_indices], n_terms)
            / costs
        ).max() >= 2:
            selected.append(int(gains.argmax()))
            is_uncovered[row_indices[term_indices == selected[-1]]] = False
            costs[selected[-1]] = np.inf
        lexicons += [selected] if selected else []
    return lexicons
