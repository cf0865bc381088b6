"""Ranked search, spelling variants and token counts against plain Python. All texts are made up."""

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from sparkanalytics.llm import ranked_search, spelling, token_counts

CAPITALS = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
ODD_TEXTS = [None, "", " \n\t ", "a", "naïve É É ́x ½ ² 一 12", "<|endoftext|>x <|ENDOFTEXT|>", "ab" * 5000, "'s We'll DON'T",
             "end*** <b>&amp;</b>!!! __x__ 😀", "a\x1fb \x1c c\x00 \x85 d", "   two  spaces \n\n "]


def best_documents(documents, queries, k):
    """Scores by the definition, for every pair of a query and a document."""
    find = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    terms = [(i, Counter(find((t or "").translate(CAPITALS)))) for i, t in documents]
    held = [(i, c, sum(c.values())) for i, c in terms if c]
    total = sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(find((text or "").translate(CAPITALS)))
    rows = []
    for item, words in wanted.items():
        scored = []
        for i, c, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("segment", [300, ranked_search.SEGMENT_POSTINGS])
def test_search_ranks_as_defined(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    chance = random.Random(5)
    words = [f"w{int(chance.paretovariate(0.7))}" for _ in range(400)] + ["Ünï", "ÜNÏ", "x", "X-y", "1"]
    texts = [" ".join(chance.choices(words, k=chance.choice([3, 30, 200]))) for _ in range(300)]
    documents = list(enumerate(texts + texts[:40] * 3 + ODD_TEXTS))
    queries = [(q, " ".join(chance.choices(words, k=12))) for q in range(12)] + [(3, "Ünï extra"), (98, None), (99, "nowhere")]
    found = ranked_search.search_documents(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), k=25)
    assert sorted(map(tuple, found.collect())) == best_documents(documents, queries, 25)


def test_search_in_query_blocks_and_empty_tables(spark, monkeypatch):
    documents = spark.createDataFrame([(None, "red fish"), (1, "red"), (1, "red")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "Red"), ("b", "fish fish")], "item_id string, text string")
    both = ranked_search.search_documents(documents, queries).collect()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 5)
    assert sorted(map(str, ranked_search.search_documents(documents, queries).collect())) == sorted(map(str, both))
    assert sorted((r.item_id, r.rank, r.doc_id or 0) for r in both) == [("a", 1, 1), ("a", 2, 1), ("a", 3, 0), ("b", 1, 0)]
    assert ranked_search.search_documents(documents.limit(0), queries).count() == 0
    assert ranked_search.search_documents(documents, queries.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    chance = random.Random(3)
    stems = ["".join(chance.choices("abcéñ", k=chance.randint(6, 9))) for _ in range(60)]
    words = Counter()
    for stem in stems:
        words[stem] += chance.choice([5, 60, 900])
        for _ in range(6):
            at = chance.randrange(len(stem))
            words[stem[:at] + chance.choice(["", "x", stem[at] + "y", stem[at] * 2]) + stem[at + 1:]] += chance.choice([1, 5, 30])
    words |= {"wanderer": 900, "wandrer": 60, "wandrr": 7}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",), ("short",)] * 9
    kept = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 5 * kept[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    wanted = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    found = spelling.group_variants(spark.createDataFrame(rows, "word string").repartition(4)).collect()
    assert len(found) == len(kept) and set(map(tuple, found)) == wanted
    assert any(form.get(f) for f in form.values())  # some forms lead further


def test_variants_of_no_words(spark):
    documents = spark.createDataFrame([(1, "AÀ b1c")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(documents).collect()] == ["aÀ", "b", "c"]
    assert spelling.group_variants(spelling.letter_runs(documents).select("word")).count() == 0


def test_token_counts_match_the_library(spark, sf0001, monkeypatch):
    text = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    reference = Tokenizer.from_str(text)
    stored = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    rows = [(i, t, "own") for i, t in [*stored, *((None, t) for t in ODD_TEXTS), stored[0]]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, N_tokens string").repartition(3)
    wanted = sorted((i or -1, len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    for frequent in (token_counts.FREQUENT, 3):
        monkeypatch.setattr(token_counts, "FREQUENT", frequent)
        found = token_counts.count_tokens(documents.drop("N_tokens"), text).collect()
        assert sorted((r.doc_id or -1, r.n_tokens) for r in found) == wanted
    assert token_counts.count_tokens(documents.drop("N_tokens").limit(0), text).count() == 0
