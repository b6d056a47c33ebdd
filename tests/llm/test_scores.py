"""Language model, toxicity, quality, weak labels and token counts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from varzea.llm import language_model, quality_rules, token_counts, toxicity, weak_labels
from varzea.llm.corpus import read_table


def held_out(doc_id, folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def test_word_baseline_equals_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)  # the others go through the join
    tokens = {n: [*(t or "").encode().lower().split(), b""] for n, t in enumerate(texts)}
    counts = Counter(w for n, own in tokens.items() if not held_out(n, 10, 0) for w in own)
    total = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    for r in language_model.score_texts(docs).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(r.doc_id, 10, 0), len(own), counts.total())
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(sum(math.log10(counts.get(w, 0) + 0.1) - total for w in own))


def tree_probability(training: list[bytes], context: bytes, byte: int) -> float:
    """Context-tree weighting by its recursive definition, for a string that was seen in training."""
    seen = defaultdict(lambda: defaultdict(lambda: [0, 0]))  # (context, first bits) -> counts
    for text in training:
        x = language_model.START + text.lower() + language_model.END
        for i in range(5, len(x)):
            for bit in range(8):
                for depth in range(6):
                    seen[bit][x[i - depth : i], x[i] >> (8 - bit)][x[i] >> (7 - bit) & 1] += 1

    def estimate(a: int, b: int) -> float:
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def coded(nodes, node) -> float:
        own = estimate(*nodes[node])
        if len(node[0]) == 5:
            return own
        children = sum(coded(nodes, n) for n in list(nodes) if len(n[0]) == len(node[0]) + 1 and n[0].endswith(node[0]) and n[1] == node[1])
        return np.logaddexp(own, children) - math.log(2)

    def predict(nodes, first: int, depth: int) -> float:
        node = context[len(context) - depth :], first
        own = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
        if depth == 5:
            return own
        stop = math.exp(estimate(*nodes[node]) - math.log(2) - coded(nodes, node))
        return stop * own + (1 - stop) * predict(nodes, first, depth + 1)

    out = 1.0
    for bit in range(8):
        one = predict(seen[bit], byte >> (8 - bit), 0)
        out *= one if byte >> (7 - bit) & 1 else 1 - one
    return out


def test_model_is_context_tree_weighting(spark):
    training = [b"abracadabra", b"A barn", b"abra"]
    rows = spark.createDataFrame([(bytearray(t),) for t in training], "text binary")
    model = language_model.Model(*language_model.train(language_model.corpus_counts(rows)))
    text = language_model.START + b"abra" + language_model.END
    got = model.score(language_model.strings([text]))
    want = [math.log10(tree_probability(training, text[i - 5 : i], text[i])) for i in range(5, len(text))]
    assert got == pytest.approx(want, abs=1e-4)
    for context in (b"\0\0\0ab", b"zzzzz", b"zzzab", b"abrac", b"\0\0\0\0\0", b"zabra"):
        total = (10 ** model.score(language_model.strings([context + bytes([b]) for b in range(256)]))).sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_what_is_sent(docs, monkeypatch):
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "MODEL_STRINGS", 200)  # the others go through the join
    assert {r.doc_id: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(whole, rel=1e-6)


def test_likelihood_of_odd_rows(odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert language_model.score_texts(no_docs).count() == 0


@pytest.fixture(scope="module")
def toxicity_rows(spark, small_dir):
    labels = read_table(spark, small_dir, "labels")
    return toxicity.document_toxicity(spark, small_dir).join(labels, "doc_id").collect()


def test_held_out_toxicity(toxicity_rows):
    own = [r for r in toxicity_rows if r.held_out]
    found = [r.toxic for r in own if r.predicted]
    assert sum(found) >= 0.95 * len(found) and sum(found) >= 0.6 * sum(r.toxic for r in own)


def test_disguised_words_are_restored():
    # Made-up texts with mild insults.
    rows = [(f"the town {a}{b} idiot {b} river", 1) for a in "abcdefghij" for b in "klmnop"]
    rows += [(f"the {a} town {a}{b} green river tea", 0) for a in "abcdefghijklmnopq" for b in "klmnopqrstuv"]
    scorer = toxicity.Scorer(*toxicity.learn(rows))
    for word in ("idiot", "IDIOT!", "1d10t", "idiooooot", "i d i o t", "i.d.i.o.t", "id!ot"):
        assert scorer.text(f"the {word} town") > 0.7, word
    for text in ("", " ", "the green river", "t o w n", "12345 $$$ ***"):
        assert scorer.text(text) < 0.2, text


def test_marks_do_not_depend_on_row_order():
    # Made-up texts with mild insults; each insult follows few different words.
    rows = [(f"you {a} {insult} what {b}", 1) for a in "abcd" for b in "klmnop" for insult in ("idiot", "stupid", "git")]
    rows += [(f"the {a} town {a}{b} green river", 0) for a in "abcdefghijklm" for b in "klmnopqrstuv"]
    assert toxicity.learn(rows) == toxicity.learn(rows[::-1]) == toxicity.learn(rows[1::2] + rows[::2])


def test_spaced_words_are_told_apart():
    # Made-up texts with mild insults.
    rows = [(f"you {a}{b} {insult} {b} what a river", 1) for a in "abcdefghij" for b in "klmnop" for insult in ("idiot", "stupid", "git")]
    rows += [(f"what a {a} town you {a}{b} green river tea idea", 0) for a in "abcdefghijklmnopq" for b in "klmnopqrstuv"]
    scorer = toxicity.Scorer(*toxicity.learn(rows))
    for text in ("what a s t u p i d idea", "y o u i d i o t", "y o u  s t u p 1 d  t o w n", "the g i t town"):
        assert scorer.text(text) > 0.7, text
    for text in ("w h a t a t o w n", "y o u", "a 1 2 3", "g r e e n t e a"):
        assert scorer.text(text) < 0.2, text


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    kept = toxicity.without_toxic(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert toxicity.without_toxic(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_only_labelled_texts_are_shuffled(spark):
    docs, known = spark.range(20_000).withColumnRenamed("id", "doc_id"), spark.range(0, 40_000, 10).withColumnRenamed("id", "doc_id")
    left = toxicity.likely_in(docs, known, "doc_id")
    assert left.join(known, "doc_id").count() == 2_000
    assert left.count() < 2_100
    labels = known.selectExpr("doc_id", "0 as toxic")
    texts = docs.selectExpr("doc_id", "cast(doc_id as string) as text")
    assert toxicity.parts_of(toxicity.fit(texts, labels))[2] == 0.5 / 2_010


def test_toxicity_is_learned_from_every_label(spark):
    docs = spark.range(7_000).selectExpr("id as doc_id", "concat('the river ', id) as text")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "0 as toxic"))
    assert toxicity.parts_of(model)[2] == 0.5 / 7_010


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(docs, texts, no_docs):
    measures = quality_rules.with_measures(docs.select("doc_id", "text"), "m").select("doc_id", "m.*")
    rows = quality_rules.verdicts(measures).collect()
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.base_failed and r.kept)
    assert len(rows) == len(texts)
    assert quality_rules.verdicts(quality_rules.with_measures(no_docs.select("doc_id"), "m", "doc_id").select("doc_id", "m.*")).count() == 0


def test_quality_rules_keep_good_text(spark, small_dir):
    rows = quality_rules.document_quality(spark, small_dir).join(read_table(spark, small_dir, "labels"), "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.7


def test_weak_labels_find_reliable_heuristics():
    rng = np.random.default_rng(4)
    truth = rng.random(5000) < 0.8
    rates = (0.95, 0.9, 0.85, 0.6)
    votes = np.stack([np.where(rng.random(5000) < r, truth, ~truth) * 2 - 1 for r in rates], axis=1)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = weak_labels.agree(patterns, counts.astype(float))[of.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.93


def test_quality_score_on_labels(spark, small_dir, odd_docs, no_docs):
    rows = weak_labels.document_scores(spark, small_dir).join(read_table(spark, small_dir, "labels"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.85 and np.mean([g >= 0.5 for g in good]) > 0.95
    kept = weak_labels.of_good_quality(odd_docs)
    assert kept.columns == odd_docs.columns
    assert weak_labels.of_good_quality(no_docs).count() == 0


def plain_pieces(pieces: dict[str, float], word: str) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        ways = [(best[end - 1][0] + size * token_counts.BYTE_SCORE, best[end - 1][1] + size)]
        ways += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
        best.append(max(ways, key=lambda w: w[0]))
    return best[-1][1]


def test_token_counts_equal_single_words(docs, texts, no_docs):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = token_counts.with_token_count(docs, pieces, "t").select("doc_id", "t.*").collect()
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        count = {w: plain_pieces(pieces, token_counts.SPACE + w) for w in set(words)}
        assert (r.n_words, r.n_tokens) == (len(words), sum(count[w] for w in words))
    assert token_counts.with_token_count(no_docs, pieces, "t").count() == 0
