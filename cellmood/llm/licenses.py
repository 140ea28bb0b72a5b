"""Detect licence notices by matching templates against tokenized text."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.license_templates import TEMPLATES, LicenseTemplate
from cellmood.llm.token_automaton import TokenAutomaton, tokenize_for_templates

SCHEMA = """
    n_words long,
    matches array<struct<label: string, form: string, first_word: long, n_words: long>>,
    score double"""

# Number of additional mandatory words that halves the gap between the score and 1.
_HALF_LIFE_WORDS = 3


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches`` and a ``score`` for each document.

    All of a template's mandatory words must match exactly, so a changed or inserted "not" breaks
    the match. All matches are returned, including overlapping ones, ordered by ``first_word``
    (zero-based) and then by position in ``templates``. The score is 0 without a match, and
    approaches 1 as the number of mandatory words in the longest matched template grows.

    A null or empty text has no words and no matches. Texts are never truncated.
    Each input row yields one output row, including duplicates and rows with a null id.
    """
    automaton = TokenAutomaton([template.markup for template in templates])
    return map_texts(docs, partial(_scan_licenses, tuple(templates), automaton), SCHEMA)


def _scan_licenses(
    templates: Sequence[LicenseTemplate],
    automaton: TokenAutomaton,
    texts: pa.StringArray,
) -> Columns:
    words = tokenize_for_templates(texts)
    matches = [[] for _ in range(words.n_texts)]
    max_mandatory_words = [0] * words.n_texts
    for start, template_idx, length in automaton.matches(words):
        text_idx = words.text_of[start]
        label, form, _ = templates[template_idx]
        matches[text_idx].append(
            (label, form, start - int(words.bounds[text_idx]), length)
        )
        max_mandatory_words[text_idx] = max(
            max_mandatory_words[text_idx], automaton.n_mandatory[template_idx], 1
        )
    scores = [
        1 - 0.5 ** (n_words / _HALF_LIFE_WORDS) for n_words in max_mandatory_words
    ]
    return {"n_words": words.counts, "matches": matches, "score": scores}
