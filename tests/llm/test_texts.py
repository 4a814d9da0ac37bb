"""Operators that read or change single texts, with invented documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest
from rows import docs, words
from tokenizers import Tokenizer

from shoplens.llm import language, leaks, packing, repeats, toxicity


def test_repeats_keep_the_first_occurrence_and_its_offsets(spark):
    shared = "This long sentence is in several of the documents. "
    texts = [f"First words of one. {shared}The end of the first one.", f"{shared}Another text goes on here, it seems.", None, ""]
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs(spark, texts, removed="clash")).collect()}
    assert rows[1].text == texts[0] and rows[3].text is None and rows[4].text == ""
    assert rows[2].text == "Another text goes on here, it seems."
    (span,) = rows[2].removed
    assert texts[1][span.start : span.end] == shared
    assert repeats.remove_repeats(docs(spark, [])).count() == 0


def test_repeats_of_short_lines_and_sentences(spark):
    verse = "Red kite\nblue sky above\nslow\nwind over hills\n"
    calls = "Stop there. Wait. Look left. Now run. "
    chinese = "今天的天气非常好。"
    texts = [
        f"The first document begins with these words.\n{verse}All rights reserved",
        f"{verse}Another one\nhas its own lines.\nAll rights reserved",
        f"A unique sentence stands before the calls. {calls}Then another unique sentence follows here.",
        f"Something else is said before them. {calls}And something else is said after them.",
        f"我们昨天去了公园。{chinese}",
        f"{chinese}他们明天要去学校。",
    ]
    found = [r.text for r in repeats.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()]
    assert found[::2] == texts[::2]
    assert found[1::2] == [
        "Another one\nhas its own lines.\n",
        "Something else is said before them. And something else is said after them.",
        "他们明天要去学校。",
    ]


def test_only_what_repeats_is_removed(spark):
    long = ["This is the first of the long sentences. ", "Another long sentence is found right here. "]
    texts = ["".join(long), f"{long[0]}Call Bob. {long[1]}", f"Paris. {long[0]}", f"{long[0]}Call Bob. {long[1]}"]
    found = [r.text for r in repeats.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], "Call Bob. ", "Paris. ", ""]

    # Random texts: what occurs once stays, and a long sentence stays exactly once.
    draw = random.Random(6)
    short, long = ([f"{' '.join(words(k, size, 9999))}. " for k in range(40)] for size in (2, 8))
    texts = [draw.choices(short + long, k=draw.randrange(12)) for _ in range(60)]
    texts = [[part + ("\n" if draw.random() < 0.2 else "") for part in parts] for parts in texts]
    before = Counter(part.strip() for parts in texts for part in parts)
    rows = repeats.remove_repeats(docs(spark, ["".join(parts) for parts in texts])).collect()
    after = Counter(f"{part.strip()}." for r in rows for part in r.text.split(".") if part.strip())
    assert all(after[part] == 1 for part, n in before.items() if n == 1 or part + " " in long)
    assert not after - before


def test_samples_count_copies_once_and_hold_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 40)
    vocabulary = {"xx": "zuk", "yy": "bel"}
    rows = [("xx", "the same text in every row")] * 3000
    rows += [("xx", " ".join(f"{vocabulary['xx']}{w}" for w in words(k, 20))) for k in range(2000)]
    rows += [("yy", " ".join(f"{vocabulary['yy']}{w}" for w in words(k, 20))) for k in range(5)]
    model = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["xx", "yy"]
    found = language.identify(docs(spark, ["belw1 belw2 belw3", "zukw1 zukw2 zukw3"]), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["yy", "xx"]


def test_leaks_find_full_and_edited_copies(spark):
    items = [" ".join(words(seed, 30, 5000)) for seed in range(20)]
    edited = items[1].split()
    edited[7], edited[20:21] = "changed", ["two", "more"]
    texts = [f"before {items[0]} after, {items[0]}", "Ünd " + " ".join(edited), " ".join(words(77, 20_000, 5000)), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = leaks.find_leaks(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (1, 0), (2, 1)]
    assert all(texts[r.doc_id - 1][r.start : r.end] == r.passage for r in found)
    clean = [r.text for r in leaks.without_leaks(docs(spark, texts), benchmark).orderBy("doc_id").collect()]
    assert clean[0] == "before  after, " and clean[1] == "Ünd " and clean[2:] == texts[2:]
    assert leaks.find_leaks(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_find_copies_with_every_fifth_word_changed(spark):
    items = [" ".join(words(seed, 40, 5000)) for seed in range(10)]
    # The edits are made up for the test; the items' other n-grams are in no document.
    edited = [" ".join("changed" if k % 5 == 2 else w for k, w in enumerate(item.split())) for item in items]
    texts = [f"before {a} between {b} after" for a, b in zip(edited, items[1:] + items[:1], strict=True)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    for some in (edited, texts):
        found = leaks.find_leaks(docs(spark, some), benchmark).collect()
        expected = [(k + 1, k) for k in range(10)]
        if some is texts:
            expected += [(k + 1, (k + 1) % 10) for k in range(10)]
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)


def test_leaks_of_items_that_share_most_words(spark):
    # Invented questions of one form; each text has an edited copy of one of them.
    names = [words(seed, 3, 3000) for seed in range(300)]
    items = ["what is the name of the {} that the {} found in the {} of the town".format(*some) for some in names]
    texts = [f"one may ask {items[k].replace('the town', 'a town')} today" for k in range(0, 300, 30)]
    again = [(k + 1000, item) for k, item in enumerate(items[:31])]  # repeated items are found too
    benchmark = spark.createDataFrame([*enumerate(items), *again], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert found >= {(k + 1, 30 * k) for k in range(10)} | {(1, 1000), (2, 1030)}
    assert len(found) < 40


def test_leaks_in_scripts_without_spaces(spark):
    item = "长江是亚洲最长的河流它从高原流向东海"
    texts = [f"我们知道{item}所以很多人住在那里。", "今天天气很好我们去公园看花然后回家吃饭。"]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    (found,) = leaks.find_leaks(docs(spark, texts), benchmark).collect()
    assert (found.doc_id, found.item_id, found.passage, found.score) == (1, 7, item, 1.0)


def test_toxicity_of_held_out_texts(spark):
    # The insults are invented words; each has endings, as in an inflected language.
    draw = random.Random(2)
    insults = [stem + end for stem in ("grumbol", "zwackit") for end in ("", "s", "en", "ish")]

    def text(toxic):
        found = words(draw.random(), 40)
        return " ".join([*found, *draw.sample(insults, 2)] if toxic else found)

    labels = [k % 5 == 0 for k in range(400)]
    rows = [(text(label), int(label)) for label in labels] + [(None, 0), ("", 1), ("unlabelled", None)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    new = [text(k % 2 == 0) for k in range(100)] + [None, "", "you g r u m b o l !", "x" * 100_000]
    result = toxicity.score(docs(spark, new, score="clash"), model).orderBy("doc_id").collect()
    right = sum(r.predicted == (k % 2 == 0) for k, r in enumerate(result[:100]))
    assert right >= 95 and [r.predicted for r in result[100:]] == [0, 0, 1, 0]
    assert all(0 <= r.score <= 1 for r in result)
    # Insults with a letter put in, which no labelled text has.
    disguised = [" ".join([*words(k, 40), f"{w[:at]}q{w[at:]}"]) for k, w in enumerate(("grumbol", "zwackit")) for at in range(1, 7)]
    assert toxicity.score(docs(spark, disguised), model).where("predicted = 1").count() >= 10
    nothing = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score(docs(spark, new), nothing).where("predicted = 1").count() == 0


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ber", "ung"], "cc": ["éa", "çoi", "ère"]}
    draw = random.Random(4)

    def text(name):
        return " ".join("".join(draw.choices(syllables[name], k=3)) for _ in range(20))

    rows = [(text(name), name) for name in syllables for _ in range(60)] + [(None, "aa"), ("", "bb"), (text("aa"), None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    names = sorted(syllables) * 10
    result = language.identify(docs(spark, [*map(text, names), None, "", "12 !", "xyzzy qqq"], lang_pred="clash"), model)
    result = result.orderBy("doc_id").collect()
    assert [r.lang_pred for r in result[:30]] == names
    assert [r.lang_pred for r in result[30:33]] == ["und"] * 3 and result[33].rejected
    unlearned = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(docs(spark, ["a"]), unlearned).first().lang_pred == "und"


def test_packed_pieces_hold_every_token_once(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [None, "", "A  short\ntext’s end.  ", *(" ".join(words(k, 10 * k)) for k in range(1, 60)), "x y " * 20_000]
    # Made up for the test: texts that hold the vocabulary's own end mark.
    texts += ["one <|endoftext|> two", "<|endoftext|><|endoftext|>  a"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack(docs(spark, texts), folder).collect()
    taken, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(taken.get(p.doc_id, b"")) // 4 and p.ids_crc32 == zlib.crc32(p.tokens)
        taken[p.doc_id] = taken.get(p.doc_id, b"") + p.tokens
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for k, text in enumerate(texts, 1):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert taken[k] == b"".join(i.to_bytes(4, "little") for i in ids)
    for parts in used.values():
        assert all(sum(n for _, n in sorted(parts)[:k]) == at for k, (at, _) in enumerate(sorted(parts)))
        assert sum(n for _, n in parts) <= 1024
