"""Predefined queries, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from gameform.llm import bpe
from gameform.llm.batches import TEXT_BYTES
from gameform.llm.collision_search import nearest_neighbours
from gameform.llm.corpus import (
    BENCHMARK,
    BYTE_TOKENIZER,
    DOCUMENTS,
    EMBEDDINGS,
    HELD_OUT,
    PAGES,
    RECIPE,
    WORD_TOKENIZER,
    read,
    tokenizer_path,
    load_training_labels,
)
from gameform.llm.jaccard import jaccard_join
from gameform.llm.language import identify_languages, train_text_model
from gameform.llm.lexical_search import Bm25Params, rank_documents
from gameform.llm.mixing import mix_sources
from gameform.llm.pivot_search import exact_top_k, quantize_embeddings
from gameform.llm.quality import THRESHOLD, train_quality
from gameform.llm.sharding import assign_shards
from gameform.llm.simhash import find_near_duplicates
from gameform.llm.token_counts import count_tokens
from gameform.llm.token_store import write_tokens
from gameform.llm.vector_codes import quantize_vectors, train_codebooks
from gameform.llm.web import parse_pages
from gameform.operators.frames import aggregate, union_all
from gameform.operators.joins import skew_join
from gameform.sources.scratch import materialize, materialized, scratch_folder

CONTEXT_TOKENS = 1024


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read(spark, sf_dir, DOCUMENTS), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read(spark, sf_dir, EMBEDDINGS)
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, floor-quantized to steps of 1/256."""
    embeddings = quantize_embeddings(read(spark, sf_dir, EMBEDDINGS), scale=256)
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return mix_sources(read(spark, sf_dir, DOCUMENTS), RECIPE).usage()


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Rows have a `doc_id` or a `page_id`.

    The text model is trained on the documents that are not `held_out`. Pages also use their markup
    and URL as signals, and a document's source is used as its host.
    """
    docs = read(spark, sf_dir, DOCUMENTS)
    model = train_text_model(docs.filter(f"NOT {HELD_OUT}"))
    texts = union_all(
        [
            docs.selectExpr(
                "doc_id", f"{HELD_OUT} AS held_out", "text", "source AS host"
            ),
            parse_pages(read(spark, sf_dir, PAGES), "page_id", "true AS held_out"),
        ]
    )
    passthrough_cols = ["doc_id", "page_id", "held_out", "host", "declared"]
    return identify_languages(texts, model, "host", "declared", passthrough_cols)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to a temporary store, then read back and summarise them."""
    docs = read(spark, sf_dir, DOCUMENTS)
    folder = f"{scratch_folder(spark, 'tokens')}/store"
    store = write_tokens(docs, folder, tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return find_near_duplicates(read(spark, sf_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because adding a ninth shard would move
    every boundary.
    """
    assignments = assign_shards(
        read(spark, sf_dir, DOCUMENTS),
        shards=8,
        group=f"unhex(md5({TEXT_BYTES}))",
        size=f"length({TEXT_BYTES}) + 1",
        carry=("doc_id", f"crc32({TEXT_BYTES}) AS text_crc32"),
    )
    metric_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", metric_expr, "shard", "slot", grown_shard_expr
    )


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read(spark, sf_dir, DOCUMENTS), tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` labels."""
    docs = read(spark, sf_dir, DOCUMENTS)
    scored = train_quality(docs, load_training_labels(spark, sf_dir)).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode embeddings as eight codebook indexes, with quantization error per vector and label."""
    passthrough_cols = ("vec_id", "label")
    embeddings = quantize_vectors(
        read(spark, sf_dir, EMBEDDINGS), scale=4096, carry=passthrough_cols
    )
    with materialized(embeddings, "vectors") as vectors:
        codebooks = train_codebooks(vectors, parts=8, entries=16, iterations=6)
        codes = materialize(codebooks.encode(vectors, passthrough_cols), "codes")
    # Wrap the label in a struct to make the join null-safe.
    codes = codes.selectExpr("*", "struct(label) AS group")
    label_errors = aggregate(codes, ["group"], "try_sum(error) AS label_error")
    return skew_join(codes, label_errors, ["group"], spread_by="vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component (min id) at 85% similarity."""
    return jaccard_join(
        read(spark, sf_dir, DOCUMENTS), shingle_words=4, percent=85
    ).components()


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs = read(spark, sf_dir, DOCUMENTS)
    items = read(spark, sf_dir, BENCHMARK)
    return rank_documents(
        docs, items, k=10, scoring=Bm25Params(k1_tenths=8, b_percent=90)
    )
