import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import xxhash64

from plumbline.llm.arrays import HashTable, lengths_to_offsets, unique_per_row
from plumbline.llm.batches import apply_to_texts
from plumbline.llm.bloom import BloomFilter
from plumbline.llm.bpe import Tokenizer
from plumbline.llm.chat_template import ChatTemplate
from plumbline.llm.dom import parse_page
from plumbline.llm.embeddings import SignHasher
from plumbline.llm.near_duplicates import SimilarityConfig
from plumbline.llm.quality import QualityModel
from plumbline.llm.sampling import sample_texts
from plumbline.llm.toxicity import ToxicityModel, fit_on_texts
from plumbline.llm.words import split_at_spaces, split_normalized
from plumbline.llm.wrappers import Wrapper
from tests.support.results import as_multiset, column


def word_bytes(words):
    return [
        words.data[start : start + length].tobytes()
        for start, length in zip(words.starts, words.lengths)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \n\u00a0", max_size=40)))
def test_split_matches_bytes_split_and_hashes_match_iff_words_are_equal(texts):
    words = split_at_spaces(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert word_bytes(words) == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len({*zip(expected, words.hashes())})
        == len({*expected})
        == len({*words.hashes()})
    )


def test_split_normalized_lowercases_and_strips_punctuation():
    words = split_normalized(pa.array(["It’s\u00a0«ÜBER»—5€, 好。x"]))
    assert [word.decode() for word in word_bytes(words)] == [
        "it",
        "s",
        "über",
        "5€",
        "好",
        "x",
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3))))
def test_unique_per_row_returns_sorted_distinct_values(rows):
    flat = np.array([value for row in rows for value in row], np.int64)
    values, offsets = unique_per_row(
        flat, lengths_to_offsets([len(row) for row in rows])
    )
    actual = [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [sorted(set(row)) for row in rows]


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 2**63), st.integers(0, 99)))
def test_hash_table_lookup_matches_dict(entries):
    table = HashTable(
        np.array([*entries], np.uint64), np.array([*entries.values()], int), -1
    )
    lookup_keys = [*entries, *range(50)]
    assert table[np.array(lookup_keys, np.uint64)].tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = xxhash64("id")
    hashes = np.array(column(spark.range(50_000), key))
    matches = set(BloomFilter.of(spark.range(1_000), key).select(hashes))
    assert matches >= set(range(1_000))
    assert len(matches) < 1_020


def test_sample_respects_row_and_size_limits_without_truncating_texts(documents):
    docs_df = documents(["x" * 500, *[f"text {i}" for i in range(10, 40)]])
    assert sample_texts(docs_df, docs_df, 5, 10_000).count() == 5
    sample = as_multiset(sample_texts(docs_df, docs_df, 100, 100))
    assert [len(text) for _, text in sample] == [7] * 12
    assert (
        as_multiset(sample_texts(docs_df.repartition(3), docs_df, 100, 100)) == sample
    )


def test_apply_to_texts_handles_invalid_utf8(spark):
    df = spark.sql("SELECT CAST(X'61FF20C3' AS STRING) AS text")
    word_count = apply_to_texts(
        lambda texts: pa.array(split_normalized(texts).counts), "text", "long"
    )
    assert column(df, word_count) == [2]


def test_executor_code_unpickles_without_package_installed():
    executor_objects = [
        BloomFilter,
        ChatTemplate,
        SimilarityConfig,
        QualityModel,
        SignHasher,
        Tokenizer,
    ]
    executor_objects += [ToxicityModel, Wrapper, fit_on_texts, parse_page]
    script = "import pickle, sys; sys.modules['plumbline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
