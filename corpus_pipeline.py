"""Build a tokenised training mix from raw documents: filter toxic text, deduplicate, mix sources and tokenise.

Every stage takes the Spark session, the previous stage's output and the input table directory. All stages but
the last return rows of their input with the schema unchanged. Throughout, null text is treated as empty, a null
source is treated as a separate source, duplicate rows are deduplicated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pixelmill.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.session import build_session
from pixelmill.sources.storage import new_folder
from pixelmill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop the documents it classifies as toxic."""
    model = toxicity.fit_toxicity_model(
        queries.sample_training_examples(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash cluster."""
    return simhash.drop_near_duplicates(
        repartition_if_needed(docs, "doc_id"),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their doc_id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.BUDGET_RATIO, queries.MAX_EPOCHS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, token count, and digests of the ids and their decoded bytes."""
    encoded_df = bpe.encode(
        repartition_if_needed(docs, "doc_id"),
        bpe.read_ranks(queries.VOCABULARY_FILE),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", *queries.token_digests()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    checkpoint_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
