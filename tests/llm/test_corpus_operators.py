"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkanalytics.llm import (bpe, chat, hash_forest, language_id, near_duplicates, packing, quality_classifier,
                                quality_rules, queries, repeated_text, url_filter)
from sparkanalytics.llm.cutting_stock import cut_patterns
from sparkanalytics.llm.tokens import word_encoder
from sparkanalytics.llm.suffixes import common_prefixes, suffix_array

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"
ODD_TEXTS = [None, "", " \n\t ", "a", "naïve é ́x ½ ² 一 12", "<|endoftext|>x <|ENDOFTEXT|>", "a" * 500, "'s We'll DON'T",
             "end*** <b>&amp;</b>!!! __x__ 😀", "a\x1fb \x1c c\x00 \x85 d"]


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def frame(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture
def odd_documents(spark):
    """Null and repeated ids, odd texts, and a column whose name an operator adds."""
    rows = [(i, t, "en", "s", "own") for i, t in enumerate(ODD_TEXTS)]
    return frame(spark, [*rows, rows[3], (None, "no id here", None, None, None)])


def test_bpe_matches_the_tokenizers_library(spark, odd_documents, sf0001):
    text = tokenizer("byte_bpe_50k.json")
    reference = Tokenizer.from_str(text)
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    for documents in (odd_documents, stored):
        decoded = bpe.decode_ids(bpe.encode_texts(documents, text), text)
        given = sorted(((r.doc_id or -1, r.text or "") for r in documents.select("doc_id", "text").collect()))
        found = sorted(((r.doc_id or -1, r.text, np.frombuffer(r.ids, "<u4").tolist()) for r in decoded.collect()))
        assert found == [(i, t, reference.encode(t, add_special_tokens=False).ids) for i, t in given]


def test_packing_keeps_every_id_once(spark, odd_documents, sf0001):
    text = tokenizer("word_bpe_49k.json")
    reference = Tokenizer.from_str(text)
    documents = odd_documents.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text"))
    pieces = packing.pack_documents(documents, text, 2, 256).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    wanted = []
    for r in documents.collect():
        ids = np.array([*reference.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        wanted += [(r.doc_id, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes()), len(ids)) for k in range(0, len(ids), 256)]
    assert sorted(map(str, wanted)) == sorted(str(tuple(p)[:5]) for p in pieces)
    assert sum(p.length for p in pieces) > 0.95 * 256 * len(sequences)


def test_patterns_hold_all_items_with_little_waste():
    widths, counts = np.array([900, 700, 400, 130, 60]), np.array([301, 207, 555, 1201, 803])
    patterns = cut_patterns(widths, counts, 1000)
    assert (sum(p * n for p, n in patterns) == counts).all()
    assert all(p @ widths <= 1000 for p, _ in patterns)
    assert sum(n for _, n in patterns) < 1.06 * (widths @ counts) / 1000 + len(widths)


def test_suffix_arrays_and_prefixes_match_sorting():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 60, 90):
        symbols = rng.integers(0, 2, size)
        text = symbols.tolist()
        order = suffix_array(symbols, size)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(symbols, order, 12).tolist() == [min(12, s) for s in shared]


def test_repeats_are_removed_byte_by_byte(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 3000)  # many shards meet in one anchor
    rng = np.random.default_rng(4)
    word = lambda n: "".join(rng.choice(list("abcdé "), n))
    passage = word(150)
    texts = [*(word(int(n)) + passage[int(a):] + word(40) for n, a in zip(rng.integers(0, 90, 40), rng.integers(0, 60, 40))),
             "xy" * 200, word(300), None, ""]
    texts += texts[-3:]
    found = repeated_text.remove_repeats(frame(spark, [(i, t, None, None, "own") for i, t in enumerate(texts)]), 60).collect()
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for k in range(len(d) - 59):
            seen[d[k:k + 60]] = seen.get(d[k:k + 60], 0) + 1
    for row in found:
        d, gone = data[row.doc_id], np.zeros(len(data[row.doc_id]), dtype=bool)
        for k in range(len(d) - 59):
            if seen[d[k:k + 60]] > 1:
                gone[k:k + 60] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (row.kept, row.n_removed, row.kept_sha256) == (kept, int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert len(found) == len(texts)


def test_near_duplicates_share_a_class(spark, odd_documents):
    rng = np.random.default_rng(3)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    base = fresh(300)
    edited = []
    for k in range(30):
        copy = list(base)
        copy[int(rng.integers(0, 300))] = f"new{k}"
        edited.append(" ".join(copy))
    texts = [*edited, " ".join(base), " ".join(base), *(" ".join(fresh(100)) for _ in range(20)), "one two", "one two", "", None]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])).collect()}
    assert {classes[i] for i in range(32)} == {0}
    assert all(classes[i] == i for i in range(32, 52))
    assert classes[53] == 52 and classes[55] == 54
    kept = near_duplicates.one_of_each_class(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 10


def test_chains_beside_many_edited_copies_stay_whole(spark):
    rng = np.random.default_rng(5)
    base = [f"w{x}" for x in rng.integers(0, 10**6, 304)]
    # the shortest texts are similar only to the middle ones, and those to the base
    texts = [base, base[:274], base[:224], base[30:], base[80:]]
    for k in range(3000):
        copy = list(base)
        for at in rng.integers(0, 304, 3):
            copy[at] = f"new{k}"
        texts.append(copy)
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate(texts)]
    classes = near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()
    assert len(classes) == len(texts) and {r.class_id for r in classes} == {0}


def test_blocks_merge_all_similar_texts():
    rng = np.random.default_rng(6)
    base = np.arange(100, dtype=np.uint32)
    sets = [np.sort(rng.permutation(base + 1000 * (k % 3))[:rng.integers(70, 101)]) for k in range(200)]
    alike = np.array([[len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for b in sets] for a in sets])
    wanted = np.arange(200)
    for _ in range(200):
        wanted = np.where(alike, wanted, 200).min(axis=1)
    # every text once on each side
    links = near_duplicates.merging_links(np.tile(np.arange(200), 2), np.arange(400) < 200, np.tile(np.arange(200), 2), sets * 2, 0.8)
    found = np.arange(200)
    for a, b in links:
        assert alike[a % 200, b % 200]
        found[found == found[a % 200]] = found[b % 200]
    assert len(links) == 200 - len(set(wanted)) == 200 - len(set(found))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**63, 60, dtype=np.uint64)
    a, b = rng.uniform(0.1, 9, 60), rng.uniform(0.1, 9, 60)
    x, y = near_duplicates.dart_signatures([elements, elements], 4000, [a, b])
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24)]
    found = {}
    for r in hash_forest.nearest_vectors(frame(spark, rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        assert sorted(found[q]) == list(range(1, 11))
        hits += len(set(best.tolist()) & {v for v, _ in found[q].values()})
        assert all(abs(s - scores[v]) < 1e-9 for v, s in found[q].values())
    assert len(found) == 150 and hits / 1500 >= 0.9


def test_equal_scores_keep_the_least_ids(spark):
    schema = "tree int, block int, asking boolean, low long, high long, id long, embedding array<double>"
    order = np.random.default_rng(4).permutation(100).tolist()
    rows = [(0, 0, False, k, k, i, [float(i == c) for c in range(100)]) for k, i in enumerate(order)]
    placed = frame(spark, [*rows, (0, 0, True, 0, 99, 500, [1.0] * 100)], schema)
    found = sorted((-r.score, r.id) for r in hash_forest._search(placed, 100, 10).collect())
    assert found[:11] == [(-1.0, i) for i in range(11)]


def test_only_the_longest_conversations_are_rendered(spark):
    talk = ["hi", "hello", "more", "sure"]  # made-up chat turns
    rows = [(c, k, "user" if k % 2 == 0 else "assistant", talk[k]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (6, None, None, None)]
    found = {r.conv_id: r for r in chat.render_conversations(frame(spark, rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(found) == [2, 5, 6] and found[2].n_copies == 2 and found[5].n_turns == 2
    assert found[5].text == "<|user|>\nhi<|end|>\n<|assistant|>\nother<|end|>\n" and found[6].text == "<|>\n<|end|>\n".replace("<|>", "<||>")


def test_url_rules_and_learned_verdicts(spark):
    urls = ["https://A.Example.org/es/1?q", "http://example.org/en/12", "x.org", None, "http://example.com/fr/", "http://example.com",
            "ftp://notexample.org/es/", "http://b.example.net/de/3#x"]
    found = {r.page_id: r for r in url_filter.filter_urls(frame(spark, list(enumerate(urls)), "page_id long, url string"), queries.URL_RULES).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", None, None, "com/fr/", None, "org/", None]
    assert (found[0].host, found[0].path, found[5].path, found[2].host) == ("a.example.org", "/es/1", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"} and found[6].verdict == "allow"


def test_word_counts():
    assert quality_rules.word_counts("a b c a b c\nx\nx\n\n")[0] == 8
    assert quality_rules.word_counts("a a a a") == (4, 4, 0, 0, 4)
    assert quality_rules.word_counts("a b c d a b c # x\n \n \nq\nq")[2:] == (1, 1, 6)


def test_sources_with_other_habits_get_other_fences(spark):
    rows = [("en", "prose", 100, 500, 0, 0, 0) for _ in range(300)]
    rows += [("en", "lists", 100, 500, 0, 0, 10 + k % 21) for k in range(300)]
    counts = frame(spark, rows, "lang string, source string, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS))
    highest = {r.of_source: r.repeat_share_high for r in quality_rules.source_fences(counts, 4.0, 200).collect()}
    assert highest["prose"] < 0.35 < highest["lists"]


def test_held_out_documents_are_judged_well(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    languages = queries.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = queries.document_quality(spark, sf001).join(labels, "doc_id").filter("held_out")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    kept = queries.documents_by_adaptive_rules(spark, sf001).join(labels, "doc_id").filter("not base_failed")
    assert kept.agg(F.avg((F.col("quality") == F.col("kept").cast("int")).cast("int"))).first()[0] > 0.95


def test_mixed_text_gets_spans():
    scores = np.array([[0.0, -9.0]] * 6 + [[-9.0, 0.0]] * 6)
    model = language_id.LanguageModel(["a", "b"], np.zeros((1, 2)), np.ones((1, 2), dtype=bool), 12.0)
    assert model.label(scores).tolist() == [0] * 6 + [1] * 6
    assert model.label(scores[5:8]).tolist() == [1, 1, 1]


def test_clean_texts_in_several_known_languages_stay(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    parts = {r.lang: r.text for r in documents.filter("n_chars > 1000 and lang in ('en', 'de', 'fr')").groupBy("lang").agg(
        F.min_by("text", "doc_id").alias("text")).collect()}
    mixed = parts["en"][:450] + "\n" + parts["de"][:300] + "\n" + parts["fr"][:250]
    added = documents.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.lit(mixed)).withColumn(
        "lang", F.lit(None).cast("string")).select(*documents.columns)
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(added), sf001)
    assert kept.filter("doc_id = -1").count() == 1


def test_empty_tables_and_odd_rows(spark, odd_documents):
    empty = odd_documents.limit(0)
    for documents in (odd_documents, empty):
        n = documents.count()
        model = language_id.learn_languages(documents)
        found = language_id.identify_languages(documents, model)
        assert found.filter("lang_pred = 'und' and score = 0").count() == min(n, 3) and found.count() == n
        machine = quality_classifier.learn_quality(documents.withColumn("label", F.lit(1)))
        assert quality_classifier.score_quality(documents, machine).filter("score between 0 and 1").count() == n
        assert quality_rules.judge_documents(documents).filter("not kept").count() == n
        assert near_duplicates.near_duplicate_classes(documents).count() == n
        assert repeated_text.remove_repeats(documents).count() == n
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json"), 2).count() == 0
    assert url_filter.filter_urls(frame(spark, [], "page_id long, url string"), queries.URL_RULES).count() == 0
    assert chat.render_conversations(frame(spark, [], "conv_id long, turn long, role string, text string")).count() == 0
    assert hash_forest.nearest_vectors(frame(spark, [], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_word_ids_before_closing_punctuation_match_the_library():
    """Every letter, also those that end in a combining mark once normalised or lower-cased."""
    text = tokenizer("word_bpe_49k.json")
    reference, encoder = Tokenizer.from_str(text), word_encoder(text)
    words = [f"a{chr(c)}." for c in range(0x80, 0x30000) if chr(c).isalnum() and not 0x3400 <= c < 0xD7A4 and c < 0x1FFFF]
    for word, wanted in zip(words, reference.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == wanted.ids, ascii(word)


def test_passages_of_over_fifty_words_are_cut_across_documents(spark, sf0001):
    """Made-up passages of 51 to 80 short words, each in two otherwise different documents."""
    chance = np.random.default_rng(4)
    prose = lambda n: " ".join("".join(chance.choice(list("abdeilnorstu"), int(k))) for k in chance.integers(3, 9, n))
    passages = [prose(n) for n in (51, 60, 80)]
    texts = [f"{prose(70)} {passage} {prose(70)}" for passage in passages for _ in range(2)] + [prose(200), None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, documents, sf0001).collect()}
    assert all(passages[i // 2][5:-5] not in left[i] and len(left[i]) > 500 for i in range(6))
    assert left[6] == texts[6]


def test_documents_keep_their_own_columns_in_all_stages(spark, sf0001):
    """Made-up columns named like the results of the stages."""
    names = ["score", "spans", "certainty", "lang_pred", "text_key", "kept", "n_bytes", "n_removed", "own name"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    wide = documents.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for label, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, wide, sf0001)
        assert left.dtypes == wide.dtypes, label
        rows = left.collect()
        assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names), label
        assert {r.doc_id for r in rows} == {r.doc_id for r in stage(spark, documents, sf0001).select("doc_id").collect()}
