"""Toxicity, page text, benchmark passages, personal data, token counts and mixing on built rows."""

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from sensorlake.llm import decontamination, gated_network, sequence_labeller, token_counts
from sensorlake.llm.decontamination import benchmark_leaks
from sensorlake.llm.html_text import compose_page, extract_main_text, page_blocks, train_block_labeller
from sensorlake.llm.mixing import mix_to_targets, train_domains
from sensorlake.llm.personal_data import find_personal_data, redact
from sensorlake.llm.token_counts import section_bounds, section_token_counts, token_sections, token_spans
from sensorlake.llm.toxicity import score_toxicity, train_toxicity


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("network", [gated_network, sequence_labeller])
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    params = {k: v.astype(float) for k, v in network.new_params(4, 3, 1).items()}
    x, mask = rng.normal(size=(5, 6, 4)), np.arange(5)[:, None] < rng.integers(1, 6, 6)
    target = rng.integers(0, 2, 6 if network is gated_network else (5, 6))
    grads = network.gradients(x, mask, target, params)[1]
    for name, value in params.items():
        moved = [{k: v.copy() for k, v in params.items()} for _ in range(2)]
        for side, sign in zip(moved, (1, -1)):
            side[name].flat[-1] += sign * 1e-2
        up, down = (network.gradients(x, mask, target, m)[0] for m in moved)
        assert np.ravel(grads[name])[-1] == pytest.approx((up - down) / 2e-2, abs=1e-4), (name, value.shape)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    # Invented insults, made up for the test.
    bad = ["zzgrub", "zzmuck", "zzslop"]

    def text(toxic):
        w = sentence(rng, rng.choice([20, 300])).split()
        for _ in range(4 * toxic):
            w[rng.randrange(len(w) - 19, len(w))] = rng.choice(bad)
        return " ".join(w)

    train = spark.createDataFrame([(text(k % 2), k % 2) for k in range(500)] + [(None, 1), ("x", None)], "text string, toxic int")
    model = train_toxicity(train)
    test = spark.createDataFrame([(k, text(k % 2), "old") for k in range(100)] + [(100, None, ""), (101, "", ""), (102, "?!", "")], "k long, text string, score string")
    score = {r.k: r.score for r in score_toxicity(test, model).collect()}
    assert sum((score[k] >= 0.7) == (k % 2) for k in range(100)) >= 95
    assert score[100] == score[101] == score[102] == 0
    assert train_toxicity(train.limit(0)) is None and score_toxicity(test, None).count() == 103


def test_main_text_of_unseen_layouts(spark):
    params, rng = train_block_labeller(pages=800), np.random.default_rng(77)
    pages = [compose_page(rng) for _ in range(40)]
    rows = [(k, html, "old") for k, (html, _) in enumerate(pages)] + [(40, None, ""), (41, "", ""), (42, "<p>&lt;", "")]
    text = {r.k: r.text for r in extract_main_text(spark.createDataFrame(rows, "k long, html string, text string"), params).collect()}
    wanted = ["\n".join(b[2] for b, y in zip(page_blocks(html), label) if y) for html, label in pages]
    assert sum(text[k] == w for k, w in enumerate(wanted)) >= 30
    assert text[40] == text[41] == ""
    assert [b[2] for b in page_blocks("<p>a &amp;\n b<script>x</script><p>c<b>d</b><br>e")] == ["a & b", "cd e"]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=x>", ""])
def test_pages_without_the_end_of_their_head(start):
    head = "<html><head><meta charset=utf-8><title>x</title><noscript><img src=y>z</noscript><style>p{}</style>\n"
    assert [b[2] for b in page_blocks(f"{head}{start}one two<p>three")] == ["one two", "three"]
    assert page_blocks(f"{head}{start}one")[0] == page_blocks(f"{head}</head>{start}one")[0]


def test_benchmark_passages_and_reworded_ones(spark):
    rng = random.Random(4)
    items = [(k, sentence(rng, 30) + ". " + sentence(rng, 5) + ".") for k in range(8)] + [(8, None), (9, "")]
    reworded = items[2][1].split()
    reworded[4] = reworded[15] = "other"
    around = lambda t: sentence(rng, 200) + " " + t + " " + sentence(rng, 90)
    docs = [(1, around(items[0][1].upper())), (2, around(" ".join(reworded))), (3, sentence(rng, 5000)), (4, None), (5, ""), (None, items[0][1]), (1, "again")]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (5000, 3):
        assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items, items_per_block=per_block).collect()} == {(1, 0), (2, 2)}
    assert benchmark_leaks(docs, items.limit(0)).count() == benchmark_leaks(docs.limit(0), items).count() == 0


def test_benchmark_copies_without_their_last_sentence(spark):
    rng = random.Random(14)
    items = [(k, sentence(rng, 30) + ". " + sentence(rng, 2) + ".", "answer " + sentence(rng, 4)) for k in range(4)]
    docs = [(k, sentence(rng, 60) + " " + text.split(".")[0] + " " + sentence(rng, 60)) for k, text, _ in items]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string")
    found = benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.answer_share) for r in found} == {(k, k, None) for k in range(4)}
    assert benchmark_leaks(docs, items, answer_col="answer").count() == 0


def test_scattered_words_are_no_benchmark_copy(spark):
    rng = random.Random(15)
    question = sentence(rng, 16).split()
    scattered = question[:8] + [w for q in question[8:] for w in (sentence(rng, 40), q)]
    docs = [(1, " ".join([sentence(rng, 50), *scattered, sentence(rng, 50)])), (2, " ".join([sentence(rng, 50), *question, sentence(rng, 50)]))]
    items = [(1, " ".join(question)), (2, sentence(rng, 2000))]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1)}


def test_benchmark_of_more_than_a_million_terms():
    words = " ".join(map(str, range(700_000)))
    items = decontamination._items(pd.DataFrame({"item": [1], "text": [words], "answer": [None]}))
    assert len(items.terms) > 1_200_000
    assert (decontamination._find(items.terms, items) == np.arange(len(items.terms))).all()


def test_passages_list_each_term_once_in_order():
    items = decontamination._items(pd.DataFrame({"item": [1], "text": ["d c b a"], "answer": [None]}))
    (_, _, _, owner, _, passage, term), = decontamination._passages(pa.array(["a b a b a", None, "b b " * 30]), items)
    assert owner.tolist() == [0, 2, 2, 2] and set(passage) == {0, 1, 2, 3}
    listed = list(zip(passage.tolist(), term.tolist()))
    assert listed == sorted(set(listed))


def test_long_benchmark_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_PER_BLOCK", 500)
    rng = random.Random(16)
    items = [(k, sentence(rng, 300)) for k in range(4)]
    docs = [(k, sentence(rng, 50) + " " + text + " " + sentence(rng, 50)) for k, text in items]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(4)}


def test_personal_data_by_format_and_by_context(spark):
    # Invented addresses and numbers, made up for the test.
    rows = [(k, f"word account: user{k}@mail.example.org then") for k in range(30)]
    rows += [(50, "their account: kx77-holder now"), (51, "room kx77-holder"), (52, "é😀 +1 (212) 555-0100, 10.0.0.256 10.0.0.1"), (53, None), (54, "4111 1111 1111 1111 and 12345678901234")]
    found = find_personal_data(spark.createDataFrame([(*r, "x") for r in rows], "k long, text string, spans string"))
    got = {r.k: ([(s.kind, s.start, s.end) for s in r.spans], r.clean) for r in found.withColumn("clean", redact(found["text"], found["spans"])).collect()}
    assert got[0] == ([("email", 14, 36)], "word account: [EMAIL] then")
    assert got[50] == ([("identifier", 15, 26)], "their account: [IDENTIFIER] now") and got[51][0] == [("identifier", 5, 16)]
    assert got[52][0] == [("phone", 3, 20), ("ip", 33, 41)]
    assert got[53] == ([], None) and got[54][0] == [("card", 0, 19)]


def test_common_numbers_are_identifiers_only_in_trusted_contexts(spark):
    # Invented addresses and numbers, made up for the test.
    rows = [(k, f"write to account: user{k}@mail.example.org then") for k in range(30)]
    rows += [(30 + k, f"page 24 of (a{k}@mail.example.org) and ( 7 )") for k in range(30)] + [(60, "an account: 24 here")]
    found = find_personal_data(spark.createDataFrame(rows, "k long, text string"))
    identifiers = {(r.k, s.start, s.end) for r in found.collect() for s in r.spans if s.kind == "identifier"}
    assert identifiers == {(60, 12, 14)}


def test_token_counts_add_up(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one two\nthree\n\nfour é😀", None, "", "\n", "x" * 5000]
    rows = section_token_counts(spark.createDataFrame(list(enumerate(texts)), "k long, text string"), file).orderBy("k").collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    for row, text in zip(rows, texts):
        assert sum(s.n_tokens for s in row.section_tokens) == len(tokenizer.encode(text or "").ids)
    # A token over a boundary goes where most of it lies, on a tie to the earlier section.
    assert token_sections(np.array([[0, 3], [3, 7], [4, 6], [7, 7]]), np.array([0, 5, 9])).tolist() == [0, 0, 0, 1]
    assert section_bounds("a\nb").tolist() == [0, 2, 3]


def test_token_spans_from_bytes_equal_those_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer, n_bytes = token_counts._tokenizer(file.read())
    assert n_bytes is not None
    texts = ["", "\n", "two  words\r\n and\ttabs ", "é漢字🙂🙂 a\n\nb", "x<|endoftext|> y", "🏳️‍🌈 \u0301"]
    for quick, tracked in zip(token_spans(tokenizer, n_bytes, texts), token_spans(tokenizer, None, texts), strict=True):
        assert quick.tolist() == tracked.tolist()


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    rows = [(k, sentence(rng, 50, "abcdef" if k % 10 else "uvwxyz"), "ab" if k % 10 else "uv") for k in range(400)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + [(400, None, None), (401, "", "ab")]], "doc_id long, text string, lang string, rate double")
    mixed = mix_to_targets(docs, train_domains(docs), {"ab": 1, "uv": 3}).toPandas()
    total = (mixed.rate * mixed.n_tokens).groupby(mixed.domain).sum()
    assert total["uv"] / total.sum() == pytest.approx(0.75, abs=0.01) and total.sum() == pytest.approx(mixed.n_tokens.sum(), rel=0.01)
    assert (mixed.rate >= 0).all() and len(mixed) == 402 and (mixed.copies - mixed.rate).abs().max() <= 1
    assert mix_to_targets(docs, train_domains(docs.limit(0))).count() == 402


def test_pipeline_runs_and_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001).toPandas()
    assert set(docs.columns) < set(out.columns) and out.doc_id.is_unique and 700 < len(out) < docs.count()
