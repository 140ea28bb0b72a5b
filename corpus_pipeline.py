"""From raw documents to training tokens.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages but
the last return only the five columns of ``documents``. Every column is nullable. Null and empty
texts pass through all stages and produce no tokens, texts are never truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from cellmood.llm.decontamination import find_contamination
from cellmood.llm.near_duplicates import drop_near_duplicates
from cellmood.llm.queries import TOXICITY_THRESHOLD, training_labels
from cellmood.llm.secret_scan import redact_secrets
from cellmood.llm.tokenization import encode_documents, load_model
from cellmood.llm.toxicity import fit_toxicity, score_toxicity
from cellmood.session import build_session
from cellmood.sources.storage import materialize, output_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and keep only those scoring below the threshold."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    scored = score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).drop("score")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(docs, benchmark, keep=DOCUMENT_COLUMNS)
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.expr("if(text <=> original, n_chars, length(text))")
    return redacted.withColumn("n_chars", n_chars).drop("original")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with the default SentencePiece model and verify the round trip."""
    return encode_documents(docs, load_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Results are saved per stage under ``output_dir``. If unset, they are deleted when Spark exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if output_dir:
            docs = write_table(result, output_path(spark, output_dir, name))
        else:
            docs = materialize(result)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for each stage's result")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
