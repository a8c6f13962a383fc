"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the documents that the one before it kept and returns documents with the
same columns (doc_id, text, lang, source, n_chars); the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import language_mixture, mixing, personal_data, piece_codec, shingle_join
from larder.session import checkpoint_root, limit_python_batches, new_run_id
from larder.sources.tables import read_table

SAME_PERCENT = 80
SHINGLE_WORDS = 5


def identify_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Set lang to the language most of the text is in, however mixed it is; documents without a letter go."""
    limit_python_batches(spark)
    model = language_mixture.train_language_model(documents)
    found = language_mixture.identify_languages(documents, model)
    kept = found.where(F.col("lang_pred") != language_mixture.UNKNOWN)
    return kept.withColumn("lang", F.col("lang_pred")).select(documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    limit_python_batches(spark)
    return shingle_join.drop_near_copies(documents, SAME_PERCENT, SHINGLE_WORDS)


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    limit_python_batches(spark)
    tagger = personal_data.train_personal_data_tagger(documents)
    return personal_data.mask_personal_data(documents, tagger).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that the sources reach their target weights; a document drawn twice is two rows."""
    mix = mixing.mix_sources(documents, columns=tuple(documents.columns)).where("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(documents.columns)


def encode_pieces(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts to SentencePiece ids."""
    limit_python_batches(spark)
    return piece_codec.encode_documents(documents)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each one's result is a Parquet table in the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
