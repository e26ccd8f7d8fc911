"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallymill.llm import (
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from tallymill.llm.columns import text_or_empty
from tallymill.llm.encoding import get_tokenizer_path
from tallymill.llm.lexicon import Lexicon
from tallymill.llm.line_dedup import remove_duplicate_runs
from tallymill.llm.neighbours import find_nearest_neighbours
from tallymill.llm.token_counts import compute_length_histogram
from tallymill.sources.tables import load_with_file_schema
from tallymill.storage import new_staging_path

MIX_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_repeats": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing sources to their target weights."""
    plan = mixing.plan_mix(
        load_with_file_schema(spark, data_dir, "documents"), **MIX_PARAMS
    )
    plan_rows = mixing.expand_plan_to_rows(plan)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_rows.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of generic rule findings.

    Runs that share a `ledger` directory are incremental: only previously unseen texts are scanned.
    """

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    ledger = ledger or new_staging_path(spark, "secret-ledger")
    scanned = secret_scan.scan_secrets(_load_texts(spark, data_dir), ledger)
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_findings(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from each document."""
    deduplicated = remove_duplicate_runs(_load_texts(spark, data_dir))
    return deduplicated.withColumn(
        "n_deleted_lines", size("deleted_lines").cast("long")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = _load_texts(spark, data_dir)
    # The base rules can be evaluated from the metrics, so the cascade only needs the prose rules.
    evaluated = quality.apply_cascade(
        docs, quality.plan_cascade(docs, quality.PROSE_RULES)
    )
    metrics = evaluated.select(
        "doc_id", "kept", inline(array(quality.compute_text_metrics(text_or_empty())))
    )
    word_count = col("n_words")
    repeated_count = col("n_repeat_words")
    base_failed = (word_count < quality.MIN_WORDS) | (
        100 * repeated_count > quality.MAX_REPEAT_PERCENT * word_count
    )
    return metrics.select(
        *metrics.drop("kept").columns,
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(_load_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = load_with_file_schema(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return result.neighbours.withColumns(
        {
            "window_rows": lit(result.window).cast("long"),
            "sample_recall": lit(result.recall),
            "held_out_recall": lit(result.held_out_recall).cast("double"),
        }
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        _load_texts(spark, data_dir), **SIMHASH_PARAMS
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with totals, quantile and truncated total per length."""
    return compute_length_histogram(_load_texts(spark, data_dir), get_tokenizer_path())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a lexicon trained without the held-out labels."""
    scored = toxicity.score_toxicity(
        _load_texts(spark, data_dir), get_trained_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rule-labelled URLs."""
    pages = load_with_file_schema(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def get_trained_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in `data_dir`, excluding the 20% held-out split."""
    labels = load_with_file_schema(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_lexicon(_load_texts(spark, data_dir), labels)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(), SEQUENCE_TOKENS, EOD_TOKEN_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_file_schema(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
