"""Exact copies against a plain grouping; all texts are made up here."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from gridloom.llm.exact_copies import document_copies, document_copies_sql, exact_copies
from gridloom.testing import diff, duck_rows, duckdb_over, spark_rows


def plain_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return groups


@pytest.mark.parametrize("share", [0.3, 0.001])
def test_groups_equal_a_plain_grouping(docs, share):
    rng = random.Random(4)
    texts = [None, "", " ", "É", "é", "word " * 5000] + ["the most frequent page"] * 300 + [f"text {rng.randrange(60)}" for _ in range(400)]
    rng.shuffle(texts)
    groups = plain_groups(enumerate(texts))
    got = exact_copies(docs(texts), share=share).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        group = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.digest == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_repeated_and_missing_ids_keep_one_row_a_group(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x"), (None, "b", "x"), (2, "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, digest string").withColumn("row", F.lit("clash"))
    got = exact_copies(table).collect()
    assert len(got) == 6
    kept = sorted((r.keep_id is None, r.keep_id or 0, r.group_size) for r in got if r.kept)
    assert kept == [(False, 1, 3), (False, 2, 1), (True, 0, 2)]


def test_texts_can_be_compared_in_another_form(docs):
    got = exact_copies(docs(["A  b", "a b", "c"]), F.lower(F.regexp_replace("text", r"\s+", " ")))
    assert {(r.doc_id, r.keep_id, r.kept) for r in got.collect()} == {(0, 1, False), (1, 1, True), (2, 2, True)}


def test_an_empty_table_gives_no_rows(docs):
    assert exact_copies(docs(["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_the_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    columns, got = spark_rows(document_copies(spark, root))
    expected = duck_rows(duckdb_over(root), document_copies_sql(), columns)
    assert got == expected, diff(got, expected)
