import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.bpe import (
    MAX_ROW_BYTES,
    Tokenizer,
    decode_tokens,
    digest_tokens,
    encode_text,
)
from plumbline.llm.jobs import VOCABULARY_FILE, load_tokenizer
from plumbline.llm.splitting import GPT2_PATTERN, Gpt2Splitter, PatternSplitter
from tests.llm.corpus import prose
from tests.support.results import column

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
SPLITTERS = Gpt2Splitter(), PatternSplitter(GPT2_PATTERN)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": GPT2_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x52F) | st.sampled_from(" \n's1好😀\u2003")
        )
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text(st.sampled_from("'''  strevmldS\n\u00a0\x1c1½.é😀")), max_size=6)
)
def test_gpt2_splitter_matches_regex_splitter(texts):
    actual, expected = (
        splitter(pa.array(texts, pa.string())) for splitter in SPLITTERS
    )
    assert actual.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("length", [2, 9, 64, MAX_ROW_BYTES, MAX_ROW_BYTES + 1, 5_001])
def test_tied_pairs_merge_leftmost_first_at_any_length(tokenizer, expected_ids, length):
    alphabets = ["a", " ", "=", "ab", "the", "é好x", "01"]
    texts = [
        "".join(random.Random(length).choices(alphabet, k=length))
        for alphabet in alphabets
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_pretoken_in_vocabulary_is_encoded_without_merges():
    ids = Tokenizer(BYTE_VOCAB | {b"abc": 300}).encode(pa.array(["abc", "abcd"]))
    assert ids.to_pylist() == [[300], [*b"abcd"]]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_encode_verified_detects_token_id_collision():
    ambiguous = Tokenizer(BYTE_VOCAB | {b"a": ord("b")})
    assert ambiguous.encode_verified(pa.array(["", "né"])).to_pylist() == [
        [],
        [*"né".encode()],
    ]
    with pytest.raises(ValueError):
        ambiguous.encode_verified(pa.array(["", "ab"]))


def test_encodes_edge_case_and_very_long_documents(tokenizer, expected_ids, documents):
    texts = [None, "", "<|endoftext|>", prose(1, 400) * 1_000]
    docs_df = documents(texts, [(1, ""), (None, "no id")])
    encoded_df = docs_df.select(encode_text("text", tokenizer).alias("ids"))
    assert encoded_df.select("ids", decode_tokens("ids", tokenizer)).collect() == [
        (expected_ids(text or ""), (text or "").encode())
        for text in [*texts, "", "no id"]
    ]
    assert column(documents(), encode_text("text", tokenizer)) == []


def test_invalid_token_ids_decode_to_null(tokenizer, frame):
    df = frame("ids array<int>", [None, [None], [-1], [10**6], []])
    assert column(df, decode_tokens("ids", tokenizer)) == [None, None, None, None, b""]


def test_digest_tokens_hashes_little_endian_ids_and_decoded_bytes(
    tokenizer, expected_ids, frame
):
    def compute_digests(text):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *[hashlib.sha256(payload).hexdigest() for payload in payloads]

    df = frame("ids array<int>", [expected_ids("où ça?"), None, [-1], []]).coalesce(1)
    expected = [compute_digests("où ça?"), None, None, compute_digests("")]
    assert column(df, digest_tokens("ids", tokenizer)) == expected
