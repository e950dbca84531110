"""Five-stage pipeline that converts raw documents to token ids using the ``tillframe.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. In every stage, empty input yields empty output, extra columns are dropped,
text is never truncated, and rows are not dropped for having a null id, source or length.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm import jaccard_join, language, line_dedup, mixing, tokenizer
from tillframe.llm.queries import MIX_WEIGHTS, fit_label_classifier, read_table
from tillframe.llm.vocabulary import Vocabulary
from tillframe.runtime import checkpoint_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose predicted language has a probability below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the input's ``lang`` column. Documents with null text or no letters are dropped, as
    are all documents if none has a ``lang``. A null ``lang`` is filled with the prediction. Duplicate rows
    are kept or dropped together.
    """
    predictions_df = language.identify_language(docs, language.fit_language_model(docs))
    accepted_df = predictions_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents.

    Documents that are null or end up blank are dropped. Duplicate rows count as one document and are all kept.
    """
    cleaned_df = line_dedup.drop_common_lines(docs).where(F.col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Documents with null or empty text match no other document and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to match ``MIX_WEIGHTS``. No row is sampled more than once.

    All rows are kept if there are no labels. Null or empty text gets a sampling rate like any other text, and
    duplicate rows are kept or dropped together.
    """
    classifier = fit_label_classifier(docs, read_table(spark, sf_dir, "labels"))
    rates_df = mixing.compute_mixing_rates(
        docs, classifier, MIX_WEIGHTS, max_rate=1.0, columns=DOCUMENT_COLUMNS
    )
    return mixing.replicate_rows(rates_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and next-best segmentations, and verify that the ids round-trip.

    Null or empty text produces no tokens. Duplicate rows are all kept.
    """
    return tokenizer.encode(docs.select(*DOCUMENT_COLUMNS), Vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in the session that ``spark-submit`` configures."""
    parser = ArgumentParser(
        description="Turn raw documents into deduplicated, mixed token ids."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.source
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
