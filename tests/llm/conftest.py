"""Model fixtures shared across test modules."""

import pytest

from cellmood.llm.corpus import read_corpus_table
from cellmood.llm.pii import Tagger
from cellmood.llm.pii_examples import generate_labelled_snippets
from cellmood.llm.tokenization import load_model


@pytest.fixture(scope="session")
def tagger(spark, small_dir):
    return Tagger.fit(
        generate_labelled_snippets(read_corpus_table(spark, small_dir, "documents"))
    )


@pytest.fixture(scope="session")
def piece_model(spark):
    return load_model(spark)
