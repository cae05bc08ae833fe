"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.llm.decontamination import find_leaks
from namepoll.llm.html_extraction import extract_main_text
from namepoll.llm.jaccard_join import cluster_near_duplicates
from namepoll.llm.knn_join import quantise_embedding, top_inner_products
from namepoll.llm.language_id import fit_language_profiles, identify_languages
from namepoll.llm.line_dedup import drop_duplicate_lines
from namepoll.llm.lm_scoring import fit_language_model, score_texts
from namepoll.llm.packing import split_documents, pack_pieces
from namepoll.llm.rows import in_fold
from namepoll.llm.secret_scan import DETECTORS, scan_secrets, with_spans
from namepoll.llm.warc import read_archives, resolve_revisits, write_archives
from namepoll.sources.scratch import new_scratch_path, store, store_and_clean_up

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the consensus content path for its host."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mix, with a fifth `held_out` of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, count_column="n_removed_lines")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with a seventh `held_out` of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC and return record metadata. Set `out_dir` to keep the files."""

    def round_trip() -> DataFrame:
        archive_dir = out_dir or new_scratch_path(spark)
        write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
        payload_stats = {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
        records = store(
            read_archives(spark, archive_dir)
            .withColumns(payload_stats)
            .drop("payload", "url")
        )
        return resolve_revisits(records, *payload_stats).select(
            "page_id",
            *payload_stats,
            "record_type",
            F.col("original_page_id").alias("refers_to"),
        )

    return store_and_clean_up(spark, round_trip)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Pack documents with the byte-level tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = split_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, keep_ids
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, matched benchmark items and maximum `overlap`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        _document_ids(docs)
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document, using `source` as the owner and `doc_id` as the repository."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = scan_secrets(docs, owner=F.col("source"), repository=F.col("doc_id"))

    def count_spans(field: str, value: str) -> Column:
        matching = F.filter("found", lambda span: span[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return with_spans(_document_ids(docs), findings, "found").select(
        "doc_id",
        *(
            count_spans("kind", detector.kind)
            for detector in DETECTORS
            if detector.certain
        ),
        F.sha2(format_spans(F.filter("found", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
        count_spans("verdict", "shared"),
    )


def _document_ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()
