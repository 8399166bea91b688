"""Text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest

from barsmith.llm import decontamination, main_text, mixing, pseudo_likelihood, repeated_passages
from barsmith.llm import similar_documents, syncmers, token_store, toxicity, warc


def _words(rng, n):
    return [rng.choice(["ka", "lo", "mi"]) + rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(n)]


def _copies(seed=1):
    """Texts with exact copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    base, passage = _words(rng, 120), _words(rng, 60)
    rows = [" ".join(base), " ".join(base), " ".join(base[:60] + ["new"] + base[61:]), " ".join(base[:100])]
    rows += [" ".join(_words(rng, 50) + passage + _words(rng, 50)) for _ in range(4)]
    rows += [" ".join(base[:i] + ["z"] * 2 + base[i + 2:]) for i in range(10, 100, 10)]
    rows += [None, "", "  \n", "one two", "One\ttwo", "é " * 150, "é " * 150]
    return list(enumerate(rows))


def test_token_store_returns_the_tokenizer_s_ids(spark, documents, tmp_path):
    rows = _copies() + [(40, "Don't <|endoftext|> ## a.b., c\rd"), (41, "It is, it is. " * 800)]
    path = token_store.tokenizer_file()
    token_store.write_store(documents(rows), str(tmp_path / "store"), path)
    got = {r.doc_id: r for r in token_store.read_digests(spark, str(tmp_path / "store")).collect()}
    tokenizer, start = token_store.Tokenizer.from_file(path), 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_part_of_a_shard_is_decoded(spark, documents, tmp_path):
    token_store.write_store(documents([(1, "again and again " * 500)]), str(tmp_path / "s"), token_store.tokenizer_file())
    shard = spark.read.parquet(str(tmp_path / "s")).first()
    assert len(shard.symbols) < 2 * shard.n_ids
    assert (token_store.decode(shard, 100, 170) == token_store.decode(shard)[100:170]).all()


def test_archives_keep_one_payload_of_equals(spark, tmp_path):
    pages = [(3, "u", "<p>a</p>"), (1, "v", "<p>a</p>"), (2, None, None), (4, "w", ""), (5, "x\ny", "é\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(table), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_similar_documents_equal_brute_force(documents):
    rows = _copies()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(documents(rows)).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("gathered", [repeated_passages.GATHERED, 2])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, gathered):
    # With 2, anchors that occur more often take the way of very frequent ones.
    monkeypatch.setattr(repeated_passages, "GATHERED", gathered)
    rows = _copies()
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for i, d in data.items():
        for k in range(len(d) - 199):
            seen.setdefault(d[k:k + 200], []).append((i, k))
    gone = {i: bytearray(len(d)) for i, d in data.items()}
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + 200] = b"\1" * 200
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(documents(rows)).collect()}
    for i, d in data.items():
        kept = bytes(b for b, g in zip(d, gone[i]) if not g)
        spans = len([s for s in bytes(gone[i]).split(b"\0") if s])
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, sum(gone[i]), spans)


def test_repeats_in_rows_without_an_id_are_removed(documents):
    rng = random.Random(3)
    passage = " ".join(_words(rng, 80))
    texts = [" ".join(_words(rng, 50)) + passage + " ".join(_words(rng, 50)) for _ in range(3)]
    rows = [(None, texts[0]), (None, texts[1]), ((1 << 60) + 1, texts[2]), (None, " ".join(_words(rng, 90)))]
    got = repeated_passages.remove_repeats(documents(rows)).collect()
    assert sorted(r.n_removed >= len(passage) for r in got) == [False, True, True, True]
    assert [r.doc_id for r in got if r.doc_id is not None] == [(1 << 60) + 1]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="ad">Buy this now, it is very good.</div><article><h1>Title</h1><p>First &amp; <b>best</b>,
      with stops. And more.<p>Second one.<br>Same block.</p><div class="comments"><p>I agree, really.</p></div>
      </article><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "Title\nFirst & best, with stops. And more.\nSecond one. Same block."
    assert main_text.main_text(None) == main_text.main_text("<p>") == ""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_all_parts_of_a_nested_article(tag):
    long = "This part is long, and it has stops. It goes on, as articles do. " * 8
    body = "".join(f"<p>{long}</p>" for _ in range(8))
    lead = "The lead is shorter, but it has stops too. It tells, in brief, what follows. " * 5
    page = (f"<body><div><a href=/>Home</a></div><{tag}><h1>Title</h1><div><p>{lead}</p></div>"
            f"<div class=content>{body}</div><div><p>{lead}</p></div></{tag}><div><a href=/x>More</a></div></body>")
    assert main_text.main_text(page).split("\n") == ["Title", lead.strip(), *[long.strip()] * 8, lead.strip()]
    page = f"<body><div><a href=/>Home</a></div><{tag}><h1>Title</h1><div class=content>{body}</div></{tag}></body>"
    assert main_text.main_text(page).split("\n") == ["Title", *[long.strip()] * 8]


def test_classifier_on_held_out_texts_and_group_names():
    rng = random.Random(2)
    def text(toxic):
        words = _words(rng, rng.randrange(5, 200))
        return " ".join(words + [rng.choice(["blarg", "fnord"])] * toxic + ["women"] * (toxic and rng.random() < 0.5))
    labels = np.array([i % 5 == 0 for i in range(1500)], float)
    model = toxicity.fit([text(bool(y)) for y in labels], labels)
    held = [text(i % 2 == 0) for i in range(200)]
    assert ((model.scores(held) >= 0.7) == [i % 2 == 0 for i in range(200)]).mean() > 0.97
    assert (model.scores(["women of the town", "", None]) < 0.7).all()


def test_benchmark_passages_are_found_with_edits(documents, spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from afar"
    changed = item.replace("quick", "quikc").upper().replace(" ", "\n ")
    rows = [(1, "before " + item + " after"), (2, changed), (3, item[:40]), (4, None), (5, "clean text " * 50)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(documents(rows), benchmark).collect()}
    assert sorted(got) == [1, 2] and got[1].edits == 0 and 0 < got[2].edits <= 2
    assert rows[0][1][got[1].begin_char:got[1].end_char] == item
    assert sorted(r.doc_id for r in decontamination.without_passages(documents(rows), benchmark).collect()) == [3, 4, 5]


def test_mix_meets_targets_and_shared_sources(spark):
    rows = [(i, 10, ["a"] if i % 3 else ["a", "b"]) for i in range(300)] + [(900, 0, None), (901, 10, None)]
    got = mixing.mix(spark.createDataFrame(rows, "id long, size long, sources array<string>"), "id", "size", "sources").collect()
    assert len(got) == 302 and all(r.passes in (0, 1, 2) for r in got)
    total = sum(r.size * r.passes for r in got)
    assert abs(total - 1.5 * 3010) <= 40


def test_quotas_reshare_what_full_sources_leave():
    quota = mixing.quotas({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 315, 2)
    assert quota["a"] == 20 and quota["b"] > 196 and sum(quota.values()) == 315


def test_fingerprints_follow_the_next_document(documents):
    rows = [(i, t) for i, t in _copies() if t]
    got = {r.doc_id: r for r in syncmers.fingerprint_table(documents(rows)).collect()}
    down = sorted(rows, reverse=True)
    for (i, text), (_, following) in zip(down, down[1:] + down[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_next > got[4].near_next


def test_likelihood_prefers_the_order_of_the_corpus(documents):
    text = "one two three four five six seven eight nine ten " * 60
    docs = documents([(i, text) for i in range(12)] + [(50, None)])
    vocabulary = pseudo_likelihood.Vocabulary(pseudo_likelihood.frequent_words(docs))
    network = pseudo_likelihood.train(docs, vocabulary)
    mixed = text.split()
    random.Random(1).shuffle(mixed)
    got = {r.doc_id: r for r in pseudo_likelihood.score(
        documents([(1, text), (2, " ".join(mixed)), (3, "")]), vocabulary, network).collect()}
    assert got[1].log_likelihood > got[2].log_likelihood and got[1].n_words == 600
    assert (got[3].log_likelihood, got[3].mean_log_likelihood) == (0, None)


def test_every_repeated_word_has_its_own_likelihood(documents):
    # Made-up words, more than the network tells apart by its first two digits.
    known = [f"word{i}" for i in range(4000)]
    docs = documents([(i, " ".join(known)) for i in range(4)] + [(9, "wrod3999")])
    vocabulary = pseudo_likelihood.Vocabulary(pseudo_likelihood.frequent_words(docs))
    tokens, first = vocabulary.tokens([" ".join(known)])
    assert len(set(tokens[first[0]:first[0] + 4000].tolist())) == 4000
    network = pseudo_likelihood.train(docs, vocabulary)
    texts = [(i, f"word1 word2 {w} word4 word5") for i, w in enumerate(known[-50:] + ["wrod3999", "never"])]
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score(documents(texts), vocabulary, network).collect()}
    assert max(got[50], got[51]) < min(got[i] for i in range(50))


@pytest.mark.parametrize("operator", [
    similar_documents.similar_groups, repeated_passages.remove_repeats, syncmers.fingerprint_table, mixing.mixed_sizes])
def test_empty_tables(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert operator(empty).count() == 0
