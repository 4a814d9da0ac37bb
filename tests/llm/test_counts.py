"""Token counts and collocations, against the vocabulary's library and brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import docs, words

from shoplens.llm import phrases
from shoplens.llm.phrases import PhraseTrie, collocations, phrase_keys
from shoplens.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_are_those_of_the_library(vocabulary):
    from tokenizers import Tokenizer

    library, counter, draw = Tokenizer.from_file(vocabulary), TokenCounter(vocabulary), random.Random(2)
    parts = [" ", "  ", "\n", "\t", "　", "don't", "Straße", "naïve", "数据", "x1y22", "<|endoftext|>", "🙂", "́", "...", "a" * 60]
    texts = ["", "x" * 20_000, "ab " * 9_000] + ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(500)]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_count_tokens(spark, vocabulary):
    table = docs(spark, ["one two", None, "", "é " * 1025, "one two"], n_tokens="clash")
    table = table.unionAll(table.where("doc_id = 1"))
    expected = [(1, 7, 2, False)] * 2 + [(2, 0, 0, False), (3, 0, 0, False), (4, 3075, 1026, True), (5, 7, 2, False)]
    result = count_tokens(table, vocabulary)
    assert sorted(tuple(r) for r in result.collect()) == expected
    assert count_tokens(table.limit(0), vocabulary).count() == 0


def brute_force(rows, least, top):
    """Every phrase counted and scored in plain Python."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            parts = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(parts)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(parts[k:] for k in range(size)), strict=False))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def invented_texts():
    draw = random.Random(4)
    ends = [" ", " ", " ", " ", "\t", ", ", ".", "\n", " ! "]
    for seed in range(60):
        text = "".join(word + draw.choice(ends) for word in words(seed, 120, 25))
        yield draw.choice(["en", "fr", None]), text.replace("w1 ", "New York ").replace("w2 ", "new york city É ")
    yield from [("en", None), ("de", ""), ("de", " ,.\n"), ("en", "new york " * 5000)]


def test_collocations_are_those_of_brute_force(spark):
    rows = list(invented_texts())
    rows += rows[:5]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    for top in (7, 2000):
        result = collocations(table.repartition(5), top=top)
        assert sorted(tuple(r) for r in result.collect()) == brute_force(rows, 10, top)
    assert collocations(table.limit(0)).count() == 0


def test_phrases_keep_their_counts_when_tables_burst_and_spill(monkeypatch):
    monkeypatch.setattr(phrases, "_BURST", 40)
    monkeypatch.setattr(phrases, "_TOGETHER", 300)
    draw, trie, spilled, expected = np.random.default_rng(1), PhraseTrie(), Counter(), Counter()
    for _ in range(50):
        text = draw.zipf(1.5, 200) % 30
        expected.update(phrase_keys(text).tolist())
        if trie.add(text):
            for keys, counts in trie.spill(leave=500):
                assert (np.diff(keys) > 0).all()
                spilled.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
            assert len(trie) <= 500 and len(trie.tables) > 3
    for keys, counts in trie.spill():
        spilled.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert spilled == expected and not len(trie)
