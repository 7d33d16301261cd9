"""Classifiers on held-out documents, mixing sums, chat round trips, and the pipeline on odd tables."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F
from talentlake.llm import chat, language, mixing, toxicity
from talentlake.session import table


def test_languages_of_held_out_documents(spark, sf, docs, no_docs):
    known = table(spark, sf, "documents").select("doc_id", "lang")
    held = language.languages_job(spark, sf).join(known, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held) > 100
    training = table(spark, sf, "documents").selectExpr("lang as label", "text as content")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, training).collect()}
    assert len(found) == 12 and {found[i] for i in (4, 5, 6)} == {"und"} and found[10] != "und"
    assert {r.lang_pred for r in language.identify_language(docs, training.limit(0)).collect()} == {"und"}
    assert language.identify_language(no_docs, training).count() == 0


def test_codewords_differ_in_many_bits():
    for classes in (2, 4, 7, 20):
        codes = language.codewords(classes)
        apart = min((codes[a] != codes[b]).sum() for a in range(classes) for b in range(a))
        assert apart >= codes.shape[1] / 4


def test_toxicity_learns_folded_terms(spark, docs, no_docs):
    # Mild insults stand for toxic texts here; the sentences are made up.
    rude = [("1", f"you are a {word} and number {'x' * i}") for i in range(20) for word in ("numbskull", "blockhead")]
    training = spark.createDataFrame(rude + [("0", f"a fine day number {'y' * i} in town") for i in range(200)], "label string, content string")
    rows = [(1, "What a NUMB5KULL!"), (2, "what a fine day"), (3, None), (4, ""), (5, "а blосkhеаd")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(texts, training).collect()}
    assert [found[i].predicted for i in range(1, 6)] == [1, 0, 0, 0, 1] and all(0 <= r.score <= 1 for r in found.values())
    kept = toxicity.score_toxicity(docs, training, keep_columns=True)
    assert kept.columns == [*docs.columns, "score", "predicted"] and kept.count() == docs.count()
    assert {r.score for r in toxicity.score_toxicity(texts, training.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, training).count() == 0


def test_exception_phrases_excuse_a_term():
    terms = toxicity.automaton({"tras": 5.0})
    assert toxicity.density("the trash can is full", terms) == 0 < toxicity.density("you are trash", terms)


def test_mixed_tokens_reach_their_targets(spark, sf, docs, no_docs):
    mixed = mixing.quality_mix_job(spark, sf).collect()
    tokens = {name: sum(r.mix_tokens * r.mix_rate * r.mix_domains[name] for r in mixed) for name in ("0", "1")}
    assert abs(tokens["1"] / sum(tokens.values()) - mixing.QUALITY_WEIGHTS["1"]) < 0.002
    assert all(r.mix_rate >= 0 and abs(r.mix_copies - r.mix_rate) <= 1 for r in mixed)
    nothing = spark.createDataFrame([], "label string, content string")
    assert {r.mix_rate for r in mixing.mix_domains(docs, nothing, {"1": 1.0}).collect()} == {1.0}
    assert mixing.mix_domains(no_docs, nothing, {"1": 1.0}).count() == 0


def test_chat_texts_survive_the_template(spark):
    # Made-up turns that hold the template's own control strings, escaped and not.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|x <| y", "", None, "a\nb"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(texts)]
    messages = chat.linear_messages(spark.createDataFrame([*rows, (2, None, None, "x")], "conv_id long, turn int, role string, text string"))
    out = {r.leaf.conv_id: r for r in chat.format_branches(messages).withColumn("turns", chat.read_turns("formatted")).collect()}
    assert [(t.role, t.text) for t in out[1].turns] == [(role, text or "") for _, _, role, text in rows]
    assert len(out[1].loss_spans) == 3 and [(t.role, t.text) for t in out[2].turns] == [("", "x")]
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_branches_are_ranked_by_score(spark):
    tree = [("a", None, 1.0), ("b", "a", 0.0), ("c", "a", 3.0), ("d", "c", 2.0), ("e", "c", 9.0), ("lost", "gone", 0.0), ("x", "y", 0.0), ("y", "x", 0.0)]
    messages = spark.createDataFrame([(*row, "user", row[0]) for row in tree], "message_id string, parent_id string, score double, role string, text string")
    texts = lambda n: {(r["rank"], "".join(t.text for t in r.turns)) for r in chat.format_branches(messages, n).withColumn("turns", chat.read_turns("formatted")).collect()}
    assert texts(2) == {(1, "ace"), (2, "acd"), (1, "lost")}
    assert {t for _, t in texts(None)} == {"ab", "acd", "ace", "lost"}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        assert 0.85 * docs.count() < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), root).count() == 0, name
    mixed = corpus_pipeline.run(spark, root)
    assert set(docs.columns) < set(mixed.columns) and mixed.count() > 0


def test_pipeline_stages_take_columns_with_the_names_of_results(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name in ("score", "predicted", "density", "id", "content", "component", "digest", "mix_rate", "copy"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and kept.where("score = 'score' and digest = 'digest'").count() == kept.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).columns[-2:] == ["mix_rate", "copy"]
