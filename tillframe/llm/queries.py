"""Queries that run each corpus operator with its production parameters on a full table in a source directory.

Every query takes ``(spark, sf_dir)``. Where the result can be expressed in SQL, a constant next to the query
holds a DuckDB reference implementation that the tests compare against.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm import (
    html_text,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    pii,
    quality,
    tokenizer,
    url_filter,
    vector_dedup,
)
from tillframe.llm.domains import DomainClassifier, fit_domain_classifier
from tillframe.llm.pii_examples import generate_synthetic_examples
from tillframe.llm.vocabulary import Vocabulary
from tillframe.sources.inputs import source_path

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Target fraction of the mix's tokens for each labelled domain.
MIX_WEIGHTS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the tables ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(source_path(source_dir, name))


def fit_label_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for the domains in ``MIX_WEIGHTS`` from binary ``toxic`` and ``quality`` labels."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    return fit_domain_classifier(docs, labels.select("doc_id", domain.alias("domain")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a hash of the ``certain`` spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    with_spans = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(spark))
    )
    return with_spans.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top four segmentations, and whether the best one decodes to the original text."""
    return tokenizer.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), Vocabulary()
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked ``held_out``.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    docs = read_table(spark, sf_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(fold != 2))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they have at least 50 words, at most 50% repetition, and a passing quality score."""
    scored = quality.assess_quality(read_table(spark, sf_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("is_good")).alias("kept"),
        "p_good",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on four-word shingles."""
    config = jaccard_join.SimilarityConfig(words=4, similarity=Fraction("0.85"))
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), config
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sampling rates for the documents of every source so that the mix matches ``MIX_WEIGHTS``."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = fit_label_classifier(docs, read_table(spark, sf_dir, "labels"))
    rates_df = mixing.compute_mixing_rates(
        docs, classifier, MIX_WEIGHTS, columns=["doc_id", "source"]
    )
    posteriors = (
        F.coalesce(F.col("posteriors")[domain], F.lit(0.0)).alias(f"p_{domain}")
        for domain in MIX_WEIGHTS
    )
    return rates_df.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings, linking pairs with a cosine similarity of at least 0.95."""
    return vector_dedup.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and return line counts and a hash of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}), urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(r.host || r.path) DESC) = 1
"""
