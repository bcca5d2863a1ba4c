"""Corpus functions against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fleetlens.llm import chat, fingerprints, language, mixing, near_duplicates, perplexity, sharding, similar_vectors, subwords, toxicity
from tests.llm.corpus import ODD_TEXTS, documents, edited, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(1)
    base = sentence(draw, 120)
    texts = [*ODD_TEXTS, "Two Words", base, base.upper(), *(edited(draw, base, n) for n in range(1, 16) for _ in range(3)), *(sentence(draw, 60) for _ in range(20))]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    linked = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), linked)
    got = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}


def mirrored_words():
    """Two long words of ``a`` and ``b``, one the other's mirror, that sums of powers modulo a power of two can't tell apart."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(8192))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_of_two_letters_are_told_apart(spark):
    one, other = mirrored_words()
    got = near_duplicates.near_duplicates(documents(spark, [one, other, one])).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 0}


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centre = draw.standard_normal(16)
    rows = [(centre + 0.25 * draw.standard_normal(16)).tolist() for _ in range(700)] + draw.standard_normal((300, 16)).tolist()
    rows += [rows[0], [2 * x for x in rows[1]], None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    usable = [i for i, v in enumerate(rows) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([rows[i] for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.argwhere(np.triu(units @ units.T >= 0.9, 1))
    linked = [(usable[a], usable[b]) for a, b in near]
    want, n = smallest_reachable(range(len(rows)), linked), np.bincount(np.array(linked).ravel(), minlength=len(rows))
    got = similar_vectors.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (n[i], want[i], want[i] == i) for i in range(len(rows))}


def test_links_between_groups_of_near_copies_are_found(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "AUDITED", 1)  # the search must find them, not a lucky draw of the audit
    draw = np.random.default_rng(12)
    one, two = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
    centres = np.repeat([one, 0.93 * one + np.sqrt(1 - 0.93**2) * two], 20, axis=0)
    rows = np.concatenate([centres + 0.01 * draw.standard_normal((40, 64)), draw.standard_normal((4000, 64))])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert (units[:20] @ units[20:40].T >= 0.9).all() and (units @ units.T >= 0.9).sum() == 40 * 40 + 4000
    got = similar_vectors.link_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (39, 0) if i < 40 else (0, i) for i in range(4040)}


def test_audit_counts_a_large_component_once(spark):
    draw = np.random.default_rng(13)
    hot, pairs = draw.standard_normal(64) + 0.01 * draw.standard_normal((300, 64)), np.repeat(draw.standard_normal((10, 64)), 2, axis=0)
    rows = [(i, v, 64, 0 if i < 300 else i) for i, v in enumerate([*hot.tolist(), *(pairs + 0.01 * draw.standard_normal((20, 64))).tolist()])]
    missed, share = similar_vectors.audit(spark.createDataFrame(rows, "id long, embedding array<double>, dim int, component long"), 0.9, 0)
    assert {(r.a, r.b) for r in missed.collect()} == {(i, i ^ 1) for i in range(300, 320)} and share == 1 / 21


def test_vector_search_grows_with_the_table_and_says_when_it_falls_short(spark):
    assert similar_vectors.tables_for(100) < similar_vectors.tables_for(10**5) < similar_vectors.tables_for(10**6)
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<double>")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        similar_vectors.link_vectors(vectors, recall=1.1, most_rounds=1)  # a recall that no search reaches


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(3)
    kinds = {"aa": "ka lo mi tu re", "bb": "sch ein ung ver ten", "cc": "ção nh ões ar qu"}
    langs = [k for k in kinds for _ in range(80)]
    model = language.fit_languages(documents(spark, [sentence(draw, 30, kinds[k]) for k in langs], langs))
    fresh = [sentence(draw, 12, kinds[k]) for k in langs]
    got = {r.doc_id: r for r in language.identify_languages(documents(spark, [*fresh, *ODD_TEXTS], [None] * 300), model).collect()}
    assert sum(got[i].lang_pred == k for i, k in enumerate(langs)) >= 0.97 * len(langs)
    for i, text in enumerate(ODD_TEXTS, len(fresh)):
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= got[i].score <= 1
    assert language.fit_languages(documents(spark, ["no label"])).predict("text") == ("und", 0.0)


def test_toxic_passages_are_found_on_unseen_texts(spark):
    draw = random.Random(4)
    bad = ["grumbug", "grumbugs", "zorkface"]  # invented insults

    def texts(n):
        for i in range(n):
            words = sentence(draw, 80).split(" ")
            if i % 4 == 0:
                words[20:20] = draw.choices(bad, k=4)
            yield " ".join(words), int(i % 4 == 0)

    labelled = spark.createDataFrame([*texts(400), (None, 1), ("unlabelled", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    fresh = list(texts(200))
    got = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [*(t for t, _ in fresh), *ODD_TEXTS]), model).collect()}
    assert sum(got[i].predicted == y for i, (_, y) in enumerate(fresh)) >= 195
    assert all(got[i].score == 0 for i in range(len(fresh), len(got)))
    assert [p for p, _ in model.passages(fresh[0][0])][0].split(" ")[0] in bad


def test_segments_match_the_recursive_definition():
    draw = random.Random(5)

    def best_parts(scores, start):
        spans = [(sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, _, i, j = max(spans, default=(0, 0, 0, 0))
        return [] if total <= 1e-12 else [*best_parts(scores[:i], start), (start + i, start + j - 1), *best_parts(scores[j:], start + j)]

    for _ in range(200):
        scores = [draw.choice([-toxicity.SKIPPED] * 4 + [0.05 + draw.random() / 9]) for _ in range(14)]
        hits = [i for i, s in enumerate(scores) if s > 0]
        assert [x[:2] for x in toxicity.segments(hits, [scores[i] for i in hits])] == best_parts(scores, 0)


def test_junk_is_more_surprising_than_fluent_text(spark):
    draw = random.Random(6)
    good, junk = [sentence(draw, 60) for _ in range(150)], ["".join(draw.choices("#$%&*{}QXZ ", k=300)) for _ in range(20)]
    docs = documents(spark, [*good, *junk, None, ""], ["aa"] * 100 + [None] * 72)
    got = {r.doc_id: r for r in perplexity.judge_quality(docs, docs.where("doc_id < 120")).collect()}
    assert len(got) == 172 and sum(got[i].kept for i in range(150)) >= 148
    assert not any(got[i].kept for i in range(150, 172)) and got[171].perplexity is None


def test_probabilities_of_the_next_byte_add_up(spark):
    texts = [sentence(random.Random(7), 200)]
    counts = perplexity.count_grams(spark.createDataFrame([(texts[0], True)], "text string, trusted boolean"))
    model = perplexity.kneser_ney(counts).toPandas()
    share = np.exp(model["log_p"]).groupby(model["gram"] // 256).sum()
    assert share.max() <= 1 + 1e-9 and (model["log_p"] < 0).all()


@pytest.mark.parametrize("piece", [1, 3, 7, 1 << 20])
def test_packed_bytes_are_the_same_in_pieces_of_any_size(monkeypatch, piece):
    monkeypatch.setattr(perplexity, "PIECE", piece)
    texts = ["", "a", None, "é🎈xyz", "", "bc", "one text longer than a piece " * 3, ""]
    padded = [b"\0" * (perplexity.ORDER - 1) + (t or "").encode() for t in texts]
    want = [int.from_bytes(t[i - perplexity.ORDER + 1 : i + 1], "big") for t in padded for i in range(perplexity.ORDER - 1, len(t))]
    assert [int(g) for grams in perplexity.packed_grams(pa.array(texts)) for g in grams] == want


def plain_kneser_ney(texts):
    """Probability of each n-gram of ``texts`` after its context, interpolated order by order with plain dictionaries."""
    order = perplexity.ORDER
    padded = [b"\0" * (order - 1) + t.encode() for t in texts]
    counts = Counter(t[i - order + 1 : i + 1] for t in padded for i in range(order - 1, len(t)))
    levels = [counts]
    for _ in range(order - 1):
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    below = {b"": 1 / 256}
    for level in reversed(levels):
        n1, n2, n3, n4 = (sum(n == i for n in level.values()) + 0.5 for i in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        less = [0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
        less = [0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(less[1:], 1))]
        total, freed = Counter(), Counter()
        for gram, n in level.items():
            total[gram[:-1]] += n
            freed[gram[:-1]] += less[min(n, 3)]
        below = {g: (n - less[min(n, 3)] + freed[g[:-1]] * below[g[1:]]) / total[g[:-1]] for g, n in level.items()}
    return below


def test_the_model_equals_one_worked_out_with_plain_dictionaries(spark):
    draw = random.Random(7)
    texts = [sentence(draw, 60) for _ in range(5)] + ["", "a", "é🎈"]
    counts = perplexity.count_grams(spark.createDataFrame([(t, True) for t in texts], "text string, trusted boolean"))
    got = {int(r.gram).to_bytes(perplexity.ORDER, "big"): np.exp(r.log_p) for r in perplexity.kneser_ney(counts).collect()}
    assert got == pytest.approx(plain_kneser_ney(texts), rel=1e-9)


def test_repeated_and_null_ids_keep_their_own_verdicts(spark):
    draw = random.Random(15)
    texts = [sentence(draw, 40) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x"), (1, None, None), (None, texts[2], "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = perplexity.judge_quality(docs, docs.where("doc_id < 50")).collect()
    assert len(got) == len(rows) and sorted(r.kept for r in got if r.doc_id == 1) == [False, True, True]
    assert sorted(r.n_bytes for r in got if r.doc_id is None) == [0, len(texts[2])]


def test_grouped_texts_move_compressed_and_whole(spark):
    # Words made up for the test; some rows repeat, are empty or have no id, language or text.
    words = ["river", "stone", "lamp", "über", "green", "seven", "窓", "walk"]
    rows = [(i % 900 or None, " ".join(words[(i * k + k * k) % 8] for k in range(1, 60)), "en" if i % 3 else None) for i in range(1000)]
    rows += [(2000, "", "en"), (2001, None, "en"), (2001, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    packed = perplexity.packed_texts(docs, 3).collect()
    assert {r.part for r in packed} == {0, 1, 2}
    got = [tuple(row.values()) for r in packed for row in perplexity.unpacked(pa.scalar(bytes(r.texts), pa.binary())).to_pylist()]
    assert sorted(got, key=repr) == sorted(((i, lang, text) for i, text, lang in rows), key=repr)
    assert 3 * sum(len(r.texts) for r in packed) < sum(len((text or "").encode()) for _, text, _ in rows)


def test_adding_up_ngrams_leaves_no_memory_held():
    def resident() -> int:
        with open("/proc/self/statm") as figures:
            return int(figures.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def counts(parts: int):
        rng = np.random.default_rng(0)
        for _ in range(parts):  # made-up n-grams
            found = pc.value_counts(pa.array(rng.integers(0, 1 << 21, 1 << 18)))
            yield found.field("values"), found.field("counts")

    for _ in perplexity.add_up_grams(counts(2)):
        pass
    pa.default_memory_pool().release_unused()
    before = resident()
    assert sum(pc.sum(b["n"]).as_py() for b in perplexity.add_up_grams(counts(40))) == 40 << 18
    assert resident() - before < 100


def test_pieces_equal_the_librarys_and_decode_exactly(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the piece model")
    draw = random.Random(8)
    parts = ["the", "ing", " ", "   ", "tion", "ä", "漢", "\n", "!!", "for", "1", "a", "aa", "_", "🎈", "\0"]
    texts = [*ODD_TEXTS, *mirrored_words(), *("".join(draw.choices(parts, k=30)) for _ in range(500))]
    model, library = subwords.SubwordModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in subwords.decode_texts(subwords.encode_texts(documents(spark, texts), model), model).collect()}
    for i, text in enumerate(texts):
        assert got[i].pieces == (None if text is None else library.encode(text)) and got[i].decoded == text


def test_mix_meets_its_targets_and_repeats_no_text_too_often(spark):
    draw = random.Random(9)
    texts = [*ODD_TEXTS, *(sentence(draw, draw.randint(1, 90)) for _ in range(400))]
    docs = documents(spark, texts, None, [None if i % 50 == 0 else "abcd"[i % 16 // 5] for i in range(len(texts))])
    rows = mixing.mix_sources(docs).toPandas()
    assert rows.set_index("doc_id")["size"].to_dict() == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    per = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "max"})
    assert (per["taken"] - per["target"]).abs().max() <= 2 and rows["copies"].max() <= 3
    assert mixing.mixed_documents(docs).count() == rows["copies"].sum()


def test_budgets_are_met_as_nearly_as_any_choice_can():
    draw = random.Random(14)
    for _ in range(300):
        lengths = np.array(sorted(draw.sample(range(1, 60), draw.randint(1, 4))))
        counts = np.array([draw.randint(1, 3) for _ in lengths])
        budget = draw.randint(0, int((lengths * counts).sum()) + 5)
        taken = mixing.fit_budget(lengths, counts, budget)
        best = min(abs(budget - int(np.dot(lengths, pick))) for pick in itertools.product(*(range(n + 1) for n in counts)))
        assert (taken <= counts).all() and (taken >= 0).all() and abs(budget - int(taken @ lengths)) == best


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(spark):
    docs = documents(spark, [*ODD_TEXTS, *(str(i) for i in range(500))])
    one, more = (sharding.shuffle_into_shards(docs, n, bucket_bytes=4096).toPandas().set_index("doc_id") for n in (4, 5))
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in one.groupby("shard"))
    moved = one["shard"] != more["shard"].reindex(one.index)
    assert moved.any() and (more["shard"].reindex(one.index)[moved] == 4).all()


def test_shards_are_reported_as_stored(spark, tmp_path):
    documents(spark, [*ODD_TEXTS, *(str(i) for i in range(100))]).write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.shuffle_into_shards_from_tables(spark, str(tmp_path), 4)
    files = got.inputFiles()
    assert files and all("/shard=" in f for f in files)
    assert sorted(r.doc_id for r in got.collect()) == list(range(109))
    for shard in range(4):
        stored = [r.slot for f in sorted(f for f in files if f"/shard={shard}/" in f) for r in spark.read.parquet(f).collect()]
        assert stored == list(range(len(stored))) and stored


def test_formatted_chats_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template's own markers.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> é 漢"), (2, 0, None, None), (None, 3, "a\nb", "x")]
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t) for c, _, r, t in turns if c == 1] and got[1].loss_text == turns[1][3]
    assert [tuple(t) for t in got[2].turns] == [("", "")] and [tuple(t) for t in got[None].turns] == [("a\nb", "x")]


def test_fingerprints_follow_shared_phrases(spark):
    draw = random.Random(10)
    text = sentence(draw, 400)
    rows = fingerprints.add_signature(documents(spark, [text, text, edited(draw, text, 8), sentence(draw, 400, "ver ten ung"), *ODD_TEXTS]))
    first = rows.where("doc_id = 0").selectExpr("signature AS x")
    near = {r.doc_id: r.n for r in rows.crossJoin(first).select("doc_id", fingerprints.likeness("signature", "x").alias("n")).collect()}
    assert near[0] == near[1] == 1 and near[2] > 0.5 > near[3]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert perplexity.judge_quality(docs, docs).count() == 0
    assert language.identify_languages(docs, language.fit_languages(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.selectExpr("text", "1 AS toxic"))).count() == 0
    assert mixing.mix_sources(docs).count() == 0 and sharding.shuffle_into_shards(docs).count() == 0
    assert similar_vectors.link_vectors(docs.selectExpr("doc_id AS vec_id", "array(score) AS embedding")).count() == 0
