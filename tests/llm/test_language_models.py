"""Language identification and context-tree scores on made-up texts."""

import math

import numpy as np
from pyspark.sql import functions as F

from voltext.llm import language_id, lm_scoring

RNG = np.random.default_rng(2)
STEMS = {"xx": ["lorem", "dolor", "amet", "sit"], "yy": ["wuzzy", "knopf", "schrank", "jagd"]}


def labelled(spark, n=120):
    rows = [(i, " ".join(RNG.choice(STEMS[lang], 12)), lang) for i in range(n) for lang in [["xx", "yy"][i % 2]]]
    rows += [(1000, None, "xx"), (1001, "12 !? \u00bd \u00b2 \u2167", "yy"), (1002, "amet dolor", None), (None, "knopf jagd", None), (1003, "", "xx")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages_are_found(spark):
    docs = labelled(spark)
    found = language_id.identify_languages(docs, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True))).collect()
    assert len(found) == docs.count()
    by_id = {row.doc_id: row for row in found}
    assert all(by_id[i].lang_pred == ["xx", "yy"][i % 2] and 0.9 < by_id[i].score <= 1 for i in range(120))
    assert by_id[1000].lang_pred == by_id[1001].lang_pred == by_id[1003].lang_pred == "und"
    assert (by_id[1002].lang_pred, by_id[None].lang_pred) == ("xx", "yy")


def test_nothing_to_learn_from(spark):
    docs = labelled(spark)
    assert {row.lang_pred for row in language_id.identify_languages(docs, F.lit(True)).collect()} == {"und"}


def test_decision_tree_of_a_node_is_the_plain_estimate():
    """Without deeper contexts, CTW is the Krichevsky-Trofimov estimate."""
    zeros, ones = np.array([3.0]), np.array([2.0])
    sequence, p, n = [0, 0, 0, 1, 1], 0.0, [0, 0]
    for bit in sequence:
        p += math.log((n[bit] + 0.5) / (sum(n) + 1))
        n[bit] += 1
    assert abs(lm_scoring.kt_block(zeros, ones)[0] - p) < 1e-9


def test_scores_match_word_counts_and_prefer_known_text(spark):
    rows = [(i, " ".join(RNG.choice(STEMS["xx"], 30))) for i in range(60)]
    rows += [(100, "Lorem  dolor\namet"), (101, "qqqqq zzzzz wwww"), (102, None), (103, ""), (104, "new lorem"), (104, "new lorem")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = lm_scoring.score_texts(docs, lambda doc_id: doc_id >= 100).collect()
    counts = {}
    for _, text in rows[:60]:
        for word in [*text.split(), "\n"]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert len(result) == len(rows)
    texts = dict(rows)
    for row in result:
        tokens = [*(texts[row.doc_id] or "").lower().split(), "\n"]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert abs(row.base_score - base) < 1e-6 and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert row.score < 0 and row.held_out == (row.doc_id >= 100)
    score = {row.doc_id: row.score for row in result}
    assert score[100] > score[101] + 5


def code_lengths(gram, n):
    top = lm_scoring.top_of_tree([nodes for _, nodes in lm_scoring.short_contexts(gram, n)])
    return lm_scoring.code_lengths(gram, n, top)


def test_next_byte_probabilities_sum_to_one():
    seen, n = np.unique(lm_scoring._grams(lm_scoring.modelled(b"abracadabra abracadabra")), return_counts=True)
    contexts = np.unique([*(seen >> 8), int.from_bytes(b"xxabra", "big"), int.from_bytes(b"zzzzzz", "big")])
    every = (contexts[:, None] << 8 | np.arange(256)).reshape(-1)
    times = np.zeros(len(every))
    times[np.searchsorted(every, seen)] = n
    assert np.allclose(np.exp2(-code_lengths(every, times)).reshape(-1, 256).sum(axis=1), 1)


def test_rare_contexts_keep_their_statistics_in_a_large_corpus():
    """A context seen 50 times predicts its next byte, however much else there is."""
    gram = np.array([int.from_bytes(text, "big") for text in (b"quartzy", b"common ", b"commons")])
    assert code_lengths(gram, np.array([50.0, 1e9, 1e9]))[0] < 0.5


def test_code_lengths_are_the_same_from_the_table_and_by_join(spark, monkeypatch):
    rows = [(i, " ".join(RNG.choice(STEMS["xx"], 30))) for i in range(40)] + [(100, "new lorem")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for common in (lm_scoring.COMMON, 20, 0):
        monkeypatch.setattr(lm_scoring, "COMMON", common)
        scores.append([row.score for row in lm_scoring.score_texts(docs, lambda doc_id: doc_id >= 100).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1], atol=1e-3) and np.allclose(scores[0], scores[2], atol=1e-3)
