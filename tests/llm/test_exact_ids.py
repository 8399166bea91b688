"""Ids above 2**53 beside missing ones, in every operator that reads texts in Python.  All texts are made up."""

import pytest

from barsmith.llm import decontamination, main_text, mixing, pseudo_likelihood, similar_documents
from barsmith.llm import token_store, toxicity, warc

LARGE = (1 << 60) + 1, (1 << 60) + 3
PASSAGE = "seven wizards watch the quick brown fox from afar while the lazy dog sleeps on"
ROWS = [(None, PASSAGE), (LARGE[0], PASSAGE), (LARGE[1], PASSAGE), (5, None)]
IDS = sorted([5, *LARGE]) + [None]


def _likelihoods(docs):
    vocabulary = pseudo_likelihood.Vocabulary(pseudo_likelihood.frequent_words(docs))
    return pseudo_likelihood.score(docs, vocabulary, pseudo_likelihood.train(docs, vocabulary))


@pytest.mark.parametrize("operator", [
    similar_documents.similar_groups, _likelihoods, mixing.mixed_sizes,
    lambda docs: toxicity.score(docs, toxicity.fit([], [])),
    lambda docs: toxicity.without_toxic(docs, toxicity.fit([], [])),
    lambda docs: main_text.extract(docs, "text"),
    lambda docs: token_store.token_digests(docs.sparkSession, docs)],
    ids=["similar", "likelihood", "mix", "score", "filter", "main_text", "tokens"])
def test_ids_come_back_as_they_were(spark, operator):
    docs = spark.createDataFrame([(i, t, "a") for i, t in ROWS], "doc_id long, text string, source string").coalesce(1)
    got = [r.doc_id for r in operator(docs).collect()]
    assert sorted(got, key=lambda i: (i is None, i or 0)) == IDS


def test_ids_of_found_passages(spark, documents):
    items = spark.createDataFrame([(LARGE[0], PASSAGE), (None, PASSAGE[20:])], "item_id long, text string")
    docs = documents(ROWS).coalesce(1)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(d, i) for d in (None, *LARGE) for i in (LARGE[0], None)}
    assert [r.doc_id for r in decontamination.without_passages(docs, items).collect()] == [5]


def test_a_revisit_names_its_response(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", t) for i, t in ROWS], "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "w"))
    got = {r.page_id: r.refers_to for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert got == {None: LARGE[0], LARGE[0]: None, LARGE[1]: LARGE[0], 5: None}
