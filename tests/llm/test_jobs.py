"""Integration tests for the corpus jobs and pipeline on the provided tables."""

import html
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from plumbline.llm import jobs
from plumbline.llm.bpe import decode_tokens
from plumbline.sources.scratch import as_table
from tests.support.results import as_multiset, column, connect_duckdb


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def find_contaminated_docs(data_dir):
    """Return the IDs of documents that contain a complete benchmark item."""
    items, docs = (
        {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text, *_ in query(data_dir, sql)
        }
        for sql in ("FROM benchmark", "FROM documents")
    )
    return {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(jobs.license_report, jobs.LICENSE_PHRASES_SQL, id="licenses"),
        pytest.param(
            jobs.near_duplicate_groups, jobs.NEAR_DUPLICATE_GROUPS_SQL, id="texts"
        ),
        pytest.param(
            jobs.similar_vector_groups, jobs.SIMILAR_VECTOR_GROUPS_SQL, id="vectors"
        ),
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    expected = connect_duckdb(medium_dir).sql(statement)
    assert as_multiset(job(spark, medium_dir).select(*expected.columns)) == as_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_classifier_predicts_held_out_labels(spark, medium_dir, job, label):
    labels = dict(query(medium_dir, f"SELECT doc_id, {label} FROM labels"))
    rows = job(spark, medium_dir).collect()
    assert as_multiset(row[:1] for row in rows) == as_multiset(
        query(medium_dir, "SELECT doc_id FROM documents")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    for true_label in (0, 1):
        assert (
            confusion_matrix[true_label, true_label]
            >= 4 * confusion_matrix[true_label, 1 - true_label]
        )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 19 * (
        confusion_matrix[0, 1] + confusion_matrix[1, 0]
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    flagged_df = jobs.benchmark_contamination(spark, medium_dir).filter("contaminated")
    assert (
        set(column(flagged_df, "doc_id")) == find_contaminated_docs(medium_dir) != set()
    )


def test_shards_are_balanced_with_contiguous_slots(spark, small_dir):
    texts = {
        doc_id: text.encode() for doc_id, text, *_ in query(small_dir, "FROM documents")
    }
    rows = jobs.shard_assignment(spark, small_dir).collect()
    manifest = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert as_multiset(row[:3] for row in rows) == as_multiset(manifest)
    expected_assignments = [divmod(i, jobs.N_SHARDS) for i in range(len(texts))]
    assert sorted((row.slot, row.shard) for row in rows) == expected_assignments


def test_tokens_decode_to_original_text(spark, small_dir):
    result_df = jobs.token_round_trip(spark, small_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert as_multiset(result_df) == as_multiset(
        query(small_dir, "SELECT doc_id, sha256(text) FROM documents")
    )


def test_conversations_round_trip(spark, small_dir):
    result_df = jobs.chat_round_trip(
        jobs.load_corpus_table(spark, small_dir, "conversations")
    )
    assert as_multiset(result_df.drop("formatted_chars")) == as_multiset(
        query(small_dir, jobs.CHAT_DIGESTS_SQL)
    )


def test_page_texts_extracts_article_text(spark, medium_dir):
    def extract_article(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = [
        (*page, extract_article(page_html))
        for *page, page_html in query(medium_dir, "FROM pages")
    ]
    assert as_multiset(jobs.page_texts(spark, medium_dir)) == as_multiset(
        (*page, len(page[-1])) for page in pages
    )


def test_each_pipeline_stage_drops_expected_documents(spark, medium_dir, monkeypatch):
    stage_outputs = []

    def spy_as_table(df):
        stage_outputs.append(as_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "as_table", spy_as_table)
    tokens_df = corpus_pipeline.run(spark, medium_dir)
    docs_df = jobs.load_corpus_table(spark, medium_dir, "documents")
    assert [stage_df.dtypes for stage_df in stage_outputs[:-1]] == [docs_df.dtypes] * 4
    all_ids, high_quality_ids, non_toxic_ids, deduplicated_ids, clean_ids = (
        set(column(stage_df, "doc_id")) for stage_df in [docs_df, *stage_outputs[:-1]]
    )
    assert all_ids > high_quality_ids > non_toxic_ids > deduplicated_ids > clean_ids

    labels = query(medium_dir, "FROM labels")
    misclassified = [
        (doc_id in non_toxic_ids) != (quality and not toxic)
        for doc_id, quality, toxic in labels
    ]
    assert sum(misclassified) < 0.03 * len(labels)
    texts = dict(query(medium_dir, "SELECT doc_id, text FROM documents"))
    assert (
        len({texts[doc_id] for doc_id in deduplicated_ids})
        == len(deduplicated_ids)
        > 0.85 * len(non_toxic_ids)
    )
    assert clean_ids == deduplicated_ids - find_contaminated_docs(medium_dir)
    decoded_df = tokens_df.select(
        "doc_id", decode_tokens("token_ids", jobs.load_tokenizer())
    )
    assert as_multiset(decoded_df) == as_multiset(
        (doc_id, texts[doc_id].encode()) for doc_id in clean_ids
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [2, 3, 3, None]),
        ("toxicity", [0, 1, 2, 3, 3, None]),
        ("near_duplicates", [0, 1, 2, 3]),
        ("decontamination", [0, 1, 2, 3, 3]),
        ("tokenization", [0, 1, 2, 3, 3, None]),
    ],
)
def test_each_pipeline_stage_handles_edge_case_rows(
    spark, medium_dir, documents, name, kept
):
    sql = """SELECT doc_id, text FROM documents JOIN labels USING (doc_id)
        WHERE quality = 1 AND toxic = 0 AND lang = 'en' ORDER BY doc_id"""
    contaminated_ids = find_contaminated_docs(medium_dir)
    clean_texts = [
        text
        for doc_id, text in query(medium_dir, sql)
        if doc_id not in contaminated_ids
    ]
    docs_df = documents(
        [None, "", "\n".join(clean_texts), clean_texts[0]],
        [(3, clean_texts[0]), (None, clean_texts[1])],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, medium_dir)
    assert Counter(column(result_df, "doc_id")) == Counter(kept)
    assert name == "tokenization" or result_df.columns == docs_df.columns


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        connect_duckdb(small_dir).table(name).limit(0).to_parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
