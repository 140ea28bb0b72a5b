"""Queries that run each operator on a corpus directory and return one summary row per input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmood.functions.expressions import literal
from cellmood.llm import pii_patterns, secret_scan
from cellmood.llm.corpus import read_corpus_table
from cellmood.llm.decontamination import find_contamination
from cellmood.llm.license_templates import PHRASE
from cellmood.llm.licenses import scan_licenses
from cellmood.llm.near_duplicates import group_near_duplicates
from cellmood.llm.pii import Tagger, find_pii
from cellmood.llm.pii_examples import generate_labelled_snippets
from cellmood.llm.repetition import THRESHOLDS, measure_repetition
from cellmood.llm.sharding import shuffle_into_shards, write_shards
from cellmood.llm.sketches import SimilarityParams
from cellmood.llm.tokenization import encode_documents, load_model
from cellmood.llm.toxicity import fit_toxicity, score_toxicity
from cellmood.llm.warc import Archive, write_archive
from cellmood.operators.frames import project
from cellmood.sources.storage import output_path

TOXICITY_THRESHOLD = 0.3
N_SHARDS = 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Hold out the labels of 25% of the documents for evaluating the toxicity model.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def pii_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count PII pattern matches and list them with the predictions of a newly trained tagger."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    findings = find_pii(docs, Tagger.fit(generate_labelled_snippets(docs)))
    return _build_span_report(
        findings, "pattern_spans", "spans", pii_patterns.PATTERN_KINDS
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityParams(shingle_words=3, min_percent=85)
    )


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they meet the minimum length and pass all repetition filters."""
    metrics = measure_repetition(read_corpus_table(spark, sf_dir, "documents"))
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_flags = {
        "base_failed": base_failed,
        "kept": f"NOT ({base_failed} OR repetitive)",
    }
    return project(
        metrics, columns, quality_flags | {name: name for name in THRESHOLDS}
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, sf_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))
    predicted = f"int(score >= {literal(TOXICITY_THRESHOLD)})"
    output_columns = {"held_out": IS_HELD_OUT, "score": "score", "predicted": predicted}
    return project(scores, ["doc_id"], output_columns)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count secrets matched by patterns and list them with the high-entropy tokens."""
    findings = secret_scan.scan_secrets(read_corpus_table(spark, sf_dir, "documents"))
    pattern_matches = (
        f"filter(secrets, span -> span.kind != {literal(secret_scan.RANDOM)})"
    )
    return _build_span_report(
        findings, pattern_matches, "secrets", secret_scan.PATTERN_KINDS
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, items = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each one in the index and return its WARC record metadata."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archive_dir = output_path(spark, output_dir, "archive")
    write_archive(pages, archive_dir)
    records = Archive.open(spark, archive_dir).find_pages(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label documents by license. The ``base`` columns cover short phrase matches only."""
    scan_results = scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    phrase_matches = f"filter(matches, match -> match.form = {literal(PHRASE)})"
    format_labels = "array_join(sort_array(array_distinct({}.label)), ',')".format
    output_columns = {
        "n_base": f"bigint(size({phrase_matches}))",
        "first_word": f"array_min({phrase_matches}.first_word)",
        "last_word": f"array_max({phrase_matches}.first_word)",
        "base_labels": format_labels(phrase_matches),
        "labels": format_labels("matches"),
        "score": "score",
    }
    return project(scan_results, ["doc_id", "n_words"], output_columns)


def shuffled_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest."""
    sharded_docs = shuffle_into_shards(
        read_corpus_table(spark, sf_dir, "documents"), N_SHARDS
    )
    written_docs = write_shards(sharded_docs, output_path(spark, output_dir, "shards"))
    text_bytes = "encode(coalesce(text, ''), 'UTF-8')"
    output_columns = {
        "size": f"bigint(length({text_bytes})) + 1",
        "text_crc32": f"crc32({text_bytes})",
        "law": "'rows'",
        "shard": "shard",
        "slot": "slot",
        "grown_shard": "int(NULL)",
    }
    return project(written_docs, ["doc_id"], output_columns)


def piece_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check that its token ids decode to the original text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return encode_documents(docs, load_model(spark, model_path))


def _build_span_report(
    findings: DataFrame, base_spans: str, all_spans: str, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a SHA-256 digest of ``base_spans``, plus ``all_spans`` as text."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_columns = {
        f"n_{kind}": f"bigint(size(filter({base_spans}, s -> s.kind = {literal(kind)})))"
        for kind in kinds
    }
    span_columns = {
        "base_sha256": f"sha2({format_spans(base_spans)}, 256)",
        "spans": format_spans(all_spans),
    }
    return project(findings, ["doc_id"], count_columns | span_columns)
