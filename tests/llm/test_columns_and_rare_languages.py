"""Input columns named like results are replaced, and rare languages are learned."""

import random

from cadenza.llm import language, language_model, line_duplicates, quotations


def test_columns_named_like_results(spark):
    docs = spark.createDataFrame([(1, "a b\nc"), (2, None)], "doc_id long, text string")
    for name in ("n_lines", "n_dropped", "score", "n_tokens", "base_score"):
        docs = docs.withColumn(name, docs.doc_id * 1000)
    stripped = line_duplicates.LineIndex.empty(spark).add(docs).strip(docs)
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.score) for r in stripped.collect()} == {(1, 2, 0, 1000), (2, 1, 0, 2000)}
    scored = {r.doc_id: r for r in language_model.log_likelihoods(docs, docs).collect()}
    assert (scored[1].n_tokens, scored[2].n_tokens, scored[1].n_lines) == (4, 1, 1000) and scored[1].score < 0


def test_replies_with_columns_named_like_results(spark):
    # Made-up mail for the test.
    mails = spark.createDataFrame([(1, "The plan.", 7, 7), (2, "> The plan.\nFine.", 7, 7)], "message_id long, text string, parent_id long, levels long")
    found = {r.message_id: (r.parent_id, r.levels, r.text) for r in quotations.reply_chains(mails).collect()}
    assert found == {1: (None, 0, "The plan."), 2: (1, 1, "Fine.")}


def test_rare_languages_are_learned(spark):
    rng = random.Random(4)
    letters = {f"l{i}": "abcdefghijklmnopqrstuvwx"[3 * i : 3 * i + 3] for i in range(8)}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12))
    rows = [(text("l0"), "l0") for _ in range(9000)] + [(text(lang), lang) for lang in list(letters)[1:] for _ in range(4)]
    rows += [(rows[-1][0], "l7")] * 2000
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), sample=500)
    assert model.languages == sorted(letters)
    assert sum(model.predict(text(lang))[0] == lang for lang in letters for _ in range(20)) >= 150
