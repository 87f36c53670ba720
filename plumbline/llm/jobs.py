"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``. A ``*_SQL`` constant next to a job is the DuckDB reference query for its result,
or for the part that SQL can express; the tests compare the job's output against it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    crc32,
    length,
    lit,
    octet_length,
    sort_array,
    when,
    xxhash64,
)

from plumbline.llm.batches import select_texts_with_id, configure_arrow_batch_size
from plumbline.llm.bpe import Tokenizer, digest_tokens, encode_text
from plumbline.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from plumbline.llm.decontamination import flag_contaminated
from plumbline.llm.embeddings import find_similar_vectors
from plumbline.llm.extraction import extract_main_text
from plumbline.llm.license_templates import BASE_PHRASES
from plumbline.llm.licenses import count_words, find_licenses
from plumbline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from plumbline.llm.quality import (
    MIN_SCORE,
    QualityModel,
    fit_quality,
    profile_documents,
)
from plumbline.llm.sharding import HashRing, assign_shards
from plumbline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from plumbline.sources.scratch import as_table
from plumbline.sources.warehouse import Warehouse

N_SHARDS = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table and configure the session's Arrow batch size for rows of any length."""
    configure_arrow_batch_size(spark)
    return Warehouse(spark, data_dir).table(name)


def load_tokenizer(vocab_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the training split of the labels."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _load_training_labels(spark, data_dir))


def train_quality(spark: SparkSession, data_dir: str) -> tuple[QualityModel, DataFrame]:
    """Train the quality model on positive training labels; return it with all document profiles."""
    profiles = profile_documents(load_corpus_table(spark, data_dir, "documents"))
    return (
        fit_quality(
            profiles, _load_training_labels(spark, data_dir).filter("quality = 1")
        ),
        profiles,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return _predictions(
        docs, train_toxicity(spark, data_dir).score(), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for text quality."""
    model, profiles = train_quality(spark, data_dir)
    return _predictions(profiles, model.score_profile(), MIN_SCORE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts when balance allows."""
    manifest = select_texts_with_id(
        load_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("key"),
    )
    return assign_shards(as_table(manifest), HashRing(N_SHARDS), "key").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    docs = load_corpus_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer()
    digests = digest_tokens(encode_text("text", tokenizer), tokenizer)
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the word offsets of its first and last base phrases."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_base = col("template") < len(BASE_PHRASES)

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    doc_matches = find_licenses(docs).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    word_counts = select_texts_with_id(docs).select(
        "doc_id", count_words(col("text")).alias("n_words")
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(doc_matches, "doc_id", "left").fillna(defaults)


LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) || ' ' AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), found AS (
    SELECT doc_id, place, CASE
        WHEN run = 'under the mit license ' THEN 'mit'
        WHEN run = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(run, 'cc by nc ') THEN 'cc-by-nc'
    END AS label
    FROM runs
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning counts and digests of the parsed result."""
    return digest_conversations(parse_conversations(format_conversations(turns)))


CHAT_DIGESTS_SQL = r"""
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || E'\n' || text || E'\n', '' ORDER BY turn NULLS FIRST, role, text)
            AS turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS FIRST, text) AS loss
    FROM (SELECT conv_id, turn, concat(role) AS role, concat(text) AS text FROM conversations)
    GROUP BY conv_id
)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
    QUALIFY place <= greatest(n - 4, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_similar_vectors(load_corpus_table(spark, data_dir, "embeddings"))


SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector)
        THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
"""


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout of documents whose labels are used only for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
