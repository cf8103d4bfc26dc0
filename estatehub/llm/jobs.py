"""Jobs that run the corpus operators on an input directory's tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.llm import (
    decontamination,
    fingerprints,
    layouts,
    lines,
    packing,
    secrets,
    sharding,
    simhash,
    spelling,
)
from estatehub.llm.corpus import held_out, read_table
from estatehub.llm.extraction import ExtractionModel
from estatehub.llm.language import LanguageModel
from estatehub.llm.quality import QualityModel
from estatehub.llm.staging import staged_steps
from estatehub.llm.tokens import TokenizerDefinition
from estatehub.llm.toxicity import ToxicityChain
from estatehub.llm.whitening import Whitening, quantise

MIN_QUALITY_SCORE = 0.7
TOXICITY_THRESHOLD = 0.5
NUM_TOXICITY_CATEGORIES = 3
NUM_SHARDS = 40
NUM_COMPONENTS = 4


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, input_dir, "documents")
    model = QualityModel.fit(
        documents, read_table(spark, input_dir, "labels").filter(~held_out())
    )
    return documents.select(
        "doc_id", held_out(), model.assess("text").alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        f"int(found.score >= {MIN_QUALITY_SCORE}D) AS predicted",
        "size(found.line_scores) AS n_lines",
        "size(filter(found.line_scores, good -> good < 0.5)) AS n_bad_lines",
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, input_dir, "pages")
    model = ExtractionModel.fit(layouts.generate_labelled_pages(pages))
    return pages.select(
        "page_id", "url", model.extract("html").alias("found")
    ).selectExpr(
        "page_id",
        "url",
        "found.text",
        "bigint(length(found.text)) AS n_chars",
        "found.blocks_kept",
        "found.blocks_dropped",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities.

    The categories in ``kinds`` are learned from the toxic training documents, and each is named
    after its top word.
    """
    documents = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels").filter(~held_out())
    chain = ToxicityChain.fit(documents, labels, ["toxic"], NUM_TOXICITY_CATEGORIES)
    *category_exprs, _ = (
        f"struct('{name}' AS kind, found.`{name}` AS score)" for name in chain.links
    )
    return documents.select(
        "doc_id", held_out(), chain.predict("text").alias("found")
    ).selectExpr(
        "doc_id",
        f"found.toxic > {TOXICITY_THRESHOLD}D AS toxic",
        "found.toxic AS score",
        f"CAST(array({', '.join(category_exprs)}) AS array<struct<kind string, score double>>) AS kinds",
        "held_out",
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash and near-duplicate component."""
    components_df = simhash.near_duplicates(read_table(spark, input_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    return lines.dedup_lines(read_table(spark, input_dir, "documents"))


def secret_spans(
    spark: SparkSession, input_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and locate each document's secrets. Set `ledger_dir` to reuse scans in later runs."""
    documents = read_table(spark, input_dir, "documents")
    secrets_df = secrets.find_secrets(
        documents, ["doc_id"], secrets.BlobLedger(spark, ledger_dir)
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def edit_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's edit-distance fingerprint and near-duplicate component."""
    return fingerprints.find_near_duplicates(read_table(spark, input_dir, "documents"))


def build_packing_plan(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum replacing its ids."""
    pieces = packing.split_into_pieces(
        documents, TokenizerDefinition.load(tokenizer_file)
    )
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read_table(spark, input_dir, "documents"), tokenizer_file)


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, listing the items and their overlap."""
    items = decontamination.split_question_answer(
        read_table(spark, input_dir, "benchmark")
    )
    return decontamination.find_leaks(
        read_table(spark, input_dir, "documents"), items
    ).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_items", "leaks"
    )


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, input_dir, "documents")
    model = LanguageModel.fit(documents.filter(~held_out()))
    predictions_df = documents.select(
        "doc_id", held_out(), model.identify("text").alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def document_shards(
    spark: SparkSession, input_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates together.

    ``law`` names the metric that is balanced. ``grown_shard`` is always null, because adding a
    shard would redistribute rows across all shards. Null text is treated as empty, including for
    its checksum.
    """
    metadata_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.stored_size_bytes().alias("size"),
        sharding.copies().alias("digest"),
    )
    return sharding.assign_shards(
        metadata_df, shards, "size", "digest", "doc_id"
    ).selectExpr(
        "row.doc_id",
        "size",
        "row.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of, if any."""
    words = spelling.extract_word_occurrences(read_table(spark, input_dir, "documents"))
    return spelling.group_variants(spelling.vocabulary(words))


def compute_whitened_components(
    embeddings: DataFrame, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return one row per ``vec_id`` with a finite ``embedding`` and leading component (1-based).

    Vectors are quantised and deduplicated before fitting, so that duplicates do not bias the
    principal axes. ``n`` is the number of distinct vectors.
    """
    vectors_df = embeddings.select("vec_id", quantise("embedding").alias("x")).filter(
        "x IS NOT NULL"
    )
    with staged_steps(embeddings) as steps:
        distinct_df = steps.keep(vectors_df.select("x").distinct())
        model = Whitening.fit(distinct_df, "x", components)
        error = model.identity_error(distinct_df, "x")
    whitened_df = vectors_df.select(
        "vec_id", model.moments.deviation("x"), model.apply("x")
    )
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitened_df.toDF("vec_id", "deviation", "coordinates")
        .select("*", F.posexplode(explained_ratios).alias("axis", "explained"))
        .select(
            "vec_id",
            F.expr("axis + 1 AS component"),
            F.lit(model.moments.count).cast("bigint").alias("n"),
            "deviation",
            F.expr("coordinates[axis] AS whitened"),
            "explained",
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whiten the embeddings and measure how far their covariance is from the identity matrix."""
    return compute_whitened_components(read_table(spark, input_dir, "embeddings"))
