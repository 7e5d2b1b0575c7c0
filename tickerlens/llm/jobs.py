"""The text jobs over a folder of input tables: each reads whole tables and returns one table."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import byte_bpe, exact_dedup, hidden_markov, line_dedup, middle_fill, packing, quality, simhash
from tickerlens.llm import target_likeness, topk_search, toxicity, vector_codes
from tickerlens.llm.common import keep, read, slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Languages with a toxicity category of their own, most frequent first.
TOXIC_LANGUAGES = ("en", "fr", "de", "es")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a hidden Markov model and by word counts, trained on four fifths of them."""
    held_out = quality.held_out(F.col("doc_id"), 1)
    scores = hidden_markov.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from the labels of its lines; a fifth of the documents is never learnt from."""
    docs, held_out = read(spark, data_dir, "documents"), quality.held_out(F.col("doc_id"), 0)
    scores = quality.score(docs, quality.train(docs, read(spark, data_dir, "labels"), ~held_out))
    predicted = (F.col("score") >= quality.LEAST_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """A chain with a category for toxic texts in each language, and a last one for all toxic texts."""
    toxic = F.col("toxic") == 1
    own = {f"toxic_{lang}": toxic & (F.col("lang") == lang) for lang in TOXIC_LANGUAGES}
    return toxicity.train(docs.select("doc_id", "lang", "text"), labels, own | {"toxic": toxic})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of each toxicity category, and whether it counts as toxic."""
    docs = read(spark, data_dir, "documents")
    scores = toxicity.score(docs, toxicity_model(docs, read(spark, data_dir, "labels")))
    return scores.withColumn("predicted", (F.col("toxic") >= toxicity.LEAST_PROBABILITY).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus, exactly or but for one word in ten."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def byte_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and the digest of the bytes decoded from them."""
    ranks = tokenizer_file(RANKS_FILE, tokenizer_dir)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read(spark, data_dir, "documents"), ranks), ranks)

    def digest(batches):
        for batch in slices(batches):
            ids, texts = (batch.column(c).to_pylist() for c in ("ids", "decoded"))
            columns = [
                batch.column("doc_id"),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([byte_bpe.hex_digest(i) for i in ids]),
                pa.array([byte_bpe.hex_digest(t) for t in texts]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return decoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every 50th vector with all others, in integers."""
    vectors = topk_search.integer_vectors(read(spark, data_dir, "embeddings"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's 4-byte code, how far it is from the vector, and the sum of that over all vectors of its label."""
    vectors = vector_codes.integer_vectors(read(spark, data_dir, "embeddings"))
    books = vector_codes.learn_codebooks(vectors)
    coded = keep(vector_codes.encode(vectors, books), "vector-codes")
    total = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("sum"))
    errors = coded.join(keep(total, "label-errors"), F.col("label").eqNullSafe(F.col("own_label")))
    digest = F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    return errors.select("vec_id", "code", "error", F.col("sum").cast("long").alias("label_error"), digest)


def middle_fill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-middle training, with digests of the example and of the text restored from it."""
    examples = middle_fill.fill_in_middle(read(spark, data_dir, "documents"))
    text = middle_fill.restored(F.col("output"), F.col("form"))
    return examples.select("*", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256")).drop("output")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it stays, with the documents labelled as good for trusted ones."""
    trusted = read(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return target_likeness.judge(read(spark, data_dir, "documents"), trusted)
