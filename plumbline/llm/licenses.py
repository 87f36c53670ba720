"""License notice detection by diagonal voting, using only built-in Spark functions.

Every word trigram is hashed and joined with the template trigrams. Each hit votes for a diagonal:
its offset in the text minus its offset in the template. An exact copy puts all votes on one
diagonal, while inserted or deleted words shift later votes to a nearby one. Diagonals are chained
when their distance is within the template's maximum number of edits. Candidate spans between the
hits of a chain are then verified by their word-level edit distance to the template.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    flatten,
    floor,
    get,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from plumbline.llm.batches import select_texts_with_id
from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.sources.local import create_local_table

GRAM_WORDS = 3
# Templates are broadcast, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 2**22

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# First code point used to encode each template word as one character for the edit distance.
_FIRST_SYMBOL = 0x10000


def count_words(text: Column) -> Column:
    """Count the words in a text, using the same tokenization as ``find_licenses``."""
    return F.size(_split_words(text)).cast("long")


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Find every span in ``docs`` that matches one of the templates.

    Returns ``doc_id``, ``template`` (its index), ``label``, ``first_word`` (0-based), ``n_words``
    and ``similarity``. Matching ignores ASCII punctuation and case, and texts of any length are
    scanned in full. Null or empty texts, rows with a null id and empty tables produce no spans.
    Duplicate rows count once. Templates shorter than three words never match.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters together"
        )
    template_df = _build_template_df(docs.sparkSession, templates)
    next_word = get("words", col("at") + GRAM_WORDS)
    template_ngrams = _explode_ngrams(template_df).select(
        "gram",
        "template",
        "max_edits",
        col("at").alias("template_at"),
        F.size("words").alias("size"),
        next_word.alias("expected"),
    )
    texts = select_texts_with_id(docs).select(
        "doc_id", _split_words(col("text")).alias("words")
    )
    # Each hit stores its words, so spans are verified without shuffling full texts. An edit breaks
    # up to GRAM_WORDS n-grams, so the last hit before it stores enough words to reach the next hit.
    edits_ahead = when(next_word != col("expected"), col("max_edits")).otherwise(0)
    context_words = F.slice("words", col("at") + 1, GRAM_WORDS * (edits_ahead + 1))
    hit = struct("at", "template_at", context_words.alias("words")).alias("hit")
    diagonal = (col("at") - col("template_at")).alias("diagonal")
    votes = (
        _explode_ngrams(texts)
        .join(broadcast(template_ngrams), "gram")
        .select("doc_id", "template", "size", "max_edits", diagonal, hit)
    )
    return _verify_spans(
        _find_candidate_spans(votes).join(broadcast(template_df), "template")
    )


def _split_words(text: Column) -> Column:
    """Split text into words. Splitting on one character is much faster than regex extraction."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(text, string.ascii_uppercase + _SEPARATORS, replacements)
    return array_remove(split(normalized, " "), "")


def _build_template_df(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    rows = [
        {
            **asdict(template),
            "template": index,
            "symbols": "".join(
                chr(_FIRST_SYMBOL + n) for n in range(len(template.text) // 2 + 1)
            ),
        }
        for index, template in enumerate(templates)
    ]
    schema = (
        "template int, label string, min_similarity double, symbols string, text string"
    )
    template_df = create_local_table(spark, schema, rows).withColumn(
        "words", _split_words(col("text"))
    )
    # Add an epsilon because in floating point (1 - 0.8) * 40 is slightly less than 8.
    max_edits = floor((1 - col("min_similarity")) * F.size("words") + 1e-9).cast("int")
    return template_df.withColumn("max_edits", max_edits).drop("text")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its start offset ``at`` and its hash."""
    # posexplode_outer stops the optimizer from adding an emptiness filter that re-splits each text.
    exploded = df.select("*", posexplode_outer("words").alias("at", "word"))
    next_words = [get("words", col("at") + offset) for offset in range(1, GRAM_WORDS)]
    ngram_starts = exploded.filter(col("at") + GRAM_WORDS <= F.size("words"))
    return ngram_starts.withColumn("gram", xxhash64("word", *next_words))


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Chain nearby diagonals, collecting their ``hits`` and boundaries (``firsts``, ``ends``).

    An exact-match diagonal forms its own chain. Chains with too few votes to match are dropped.
    """
    n_grams = col("size") - GRAM_WORDS + 1
    max_edits = col("max_edits")
    diagonals = (
        votes.repartition("doc_id")
        .groupBy("doc_id", "template", "size", "max_edits", "diagonal")
        .agg(collect_set("hit").alias("hits"))
        .withColumn("is_whole", F.size("hits") == n_grams)
    )
    window = Window.partitionBy("doc_id", "template", "is_whole").orderBy("diagonal")
    diagonal_gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("opens_span", col("is_whole") | (diagonal_gap > max_edits))
        .withColumn("span", count_if("opens_span").over(window))
        .groupBy("doc_id", "template", "size", "max_edits", "is_whole", "span")
        .agg(
            flatten(collect_list("hits")).alias("hits"),
            collect_set(array_min("hits.at").cast("long")).alias("firsts"),
            collect_set(array_max("hits.at").cast("long") + GRAM_WORDS).alias("ends"),
        )
        .filter(
            F.size(array_distinct("hits.template_at"))
            >= n_grams - GRAM_WORDS * max_edits
        )
        .drop("max_edits")
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    def encode_word(word: Column) -> Column:
        position = array_position("words", word).cast("int")
        return when(position > 0, substr("symbols", position, lit(1))).otherwise("?")

    def enumerate_words(hit: Column) -> Column:
        return transform(
            hit["words"],
            lambda word, offset: struct(
                (hit["at"] + offset).alias("at"), word.alias("word")
            ),
        )

    def score_span(start: Column, end: Column) -> Column:
        span_words = F.filter("seen", lambda word: word["at"].between(start, end - 1))
        edits = levenshtein(
            array_join(transform(span_words["word"], encode_word), ""),
            array_join(transform("words", encode_word), ""),
        )
        # A word that no hit covers lies in a gap too long for a match.
        edits = when(F.size(span_words) == end - start, edits)
        return struct(edits.alias("edits"), start.alias("first_word"), end.alias("end"))

    def find_matches_at(start: Column) -> Column:
        ends = F.filter("ends", lambda end: F.abs(end - start - size) <= max_edits)
        candidates = transform(ends, lambda end: score_span(start, end))
        return F.filter(candidates, lambda match: match["edits"] <= max_edits)

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        start, end = match["first_word"], match["end"]
        overlaps = exists(
            acc, lambda other: (other["first_word"] < end) & (start < other["end"])
        )
        return when(overlaps, acc).otherwise(array_append(acc, match))

    size = col("size")
    max_edits = col("max_edits")
    spans = spans.withColumn(
        "carried", sort_array(flatten(transform("hits", enumerate_words)))
    )
    deduplicated_words = F.filter(
        "carried",
        lambda word, index: ~word["at"].eqNullSafe(get("carried", index - 1)["at"]),
    )
    # Spurious hits can extend a chain or link two copies, so greedily pick the best disjoint spans.
    ranked_matches = sort_array(flatten(transform("firsts", find_matches_at)))
    empty_matches = array().cast(
        "array<struct<edits: int, first_word: long, end: long>>"
    )
    matches = inline(aggregate(ranked_matches, empty_matches, append_if_disjoint))
    return (
        spans.withColumn("seen", deduplicated_words)
        .select("doc_id", "template", "label", "size", matches)
        .withColumn("n_words", col("end") - col("first_word"))
        .withColumn("similarity", 1 - col("edits") / size)
        .select("doc_id", "template", "label", "first_word", "n_words", "similarity")
    )
