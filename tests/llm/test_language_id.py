import random

import numpy as np
import pytest

from barsmith.llm import language_id

# Syllables of three made-up languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["né", "oû", "ille", "ka"]}


def made_up_text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, lang, rng.randint(3, 200)), lang, 0.5)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=400))]
    rows += [(1000 + i, rows[0][1], rows[0][2], 0.5) for i in range(200)]
    rows += [(5000, None, "aa", 0.5), (5001, "123 !", "bb", 0.5), (5002, "ka to", None, 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train(labelled.where("doc_id % 2 = 0"), per_language=60, landmarks=10)


def test_held_out_texts_get_their_language(labelled, model):
    rows = labelled.where("doc_id % 2 = 1 AND doc_id < 5000")
    truth = {r["doc_id"]: r["lang"] for r in rows.collect()}
    found = language_id.predict(rows, model).collect()
    assert len(found) == len(truth)
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in found) >= 0.98 * len(truth)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_the_product_equals_the_kernel_of_presences(model):
    texts = [b"Kato miru", b"einung", b"x"]
    rows = language_id.Presences(model.dictionary)(texts)
    known = set(model.dictionary.tolist())

    def plain(text):
        low = text.lower()
        grams = {low[i:i + n] for n in (1, 2, 3) for i in range(len(low) - n + 1)}
        start = {1: 0, 2: 1 << 8, 3: (1 << 8) + (1 << 16)}
        return {start[len(g)] + int.from_bytes(g, "big") for g in grams} & known

    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            size = max(len(plain(a)) * len(plain(b)), 1) ** 0.5
            assert np.isclose(rows[i] @ rows[j], len(plain(a) & plain(b)) / size, atol=1e-5)


def test_long_texts_are_read_in_pieces_without_loss(monkeypatch):
    text = made_up_text(random.Random(1), "cc", 300).encode()
    whole = language_id.distinct_ngrams(text)
    monkeypatch.setattr(language_id, "PIECE_BYTES", 7)
    assert language_id.distinct_ngrams(text).tolist() == whole.tolist()


def test_the_order_and_split_of_rows_do_not_matter(labelled, model):
    again = language_id.train(labelled.where("doc_id % 2 = 0").repartition(7), per_language=60, landmarks=10)
    assert np.allclose(again.weights, model.weights) and again.languages == model.languages


def test_rows_without_a_language(documents, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 ½!"), (2**60 + 1, "ver")]
    found = sorted(tuple(r)[:2] for r in language_id.predict(documents(rows), model).collect() if r["doc_id"])
    assert found == [(1, "und"), (1, "und"), (2, "und"), (2**60 + 1, "bb")]


def test_nothing_to_learn_from(labelled, documents):
    empty = language_id.train(labelled.where("lang IS NULL"))
    assert [tuple(r) for r in language_id.predict(documents([(1, "a")]), empty).collect()] == [(1, "und", 0.0)]
    assert language_id.predict(documents([]), empty).collect() == []
