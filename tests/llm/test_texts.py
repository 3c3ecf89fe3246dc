"""Language, toxicity, quality, page text, mixing, packing and preference operators on small rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapreport.llm import html_text, language_id, mixing, packing, quality, toxicity
from snapreport.llm.chat import format_preferences
from snapreport.llm.html_text import main_text

# Invented sentences; the words only need to look like their language.
SAMPLES = {
    "en": "the house and the garden with this water they were under that thing which".split(),
    "de": "das haus und der garten mit diesem wasser waren nicht unter jenem ding welches".split(),
    "fr": "la maison et le jardin avec cette eau ils étaient sous cette chose laquelle".split(),
}


def labelled(spark, per_class=120):
    rng = random.Random(1)
    rows = [
        (i * 3 + k, " ".join(rng.choices(words, k=20)), lang)
        for i in range(per_class)
        for k, (lang, words) in enumerate(SAMPLES.items())
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_on_held_out_texts_and_odd_rows(spark):
    docs = labelled(spark)
    model = language_id.train_language_model(language_id.labelled_passages(docs.where("doc_id % 4 > 0"), "lang"))
    found = docs.where("doc_id % 4 = 0").select("lang", language_id.language_of(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["p"]["lang"] == r["lang"] for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the house",)], "text string")
    got = [r[0] for r in odd.select(language_id.language_of(F.col("text"), model)).collect()]
    assert [tuple(g) for g in got[:3]] == [("und", 0.0, False)] * 3
    assert got[3]["lang"] == "en" and 0 <= got[3]["score"] <= 1
    assert language_id.train_language_model([]) is None


def test_toxicity_orders_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = rng.choices(SAMPLES["en"], k=30)
        # "grobnik" and "flurpel" stand for abusive words; they are made up for the test.
        rows.append((i, " ".join(words + (["grobnik"] + ["flurpel"] * (i % 8 == 0) if i % 4 == 0 else [])), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = [toxicity.features(t) for _, t, _ in rows]
    toxic = np.array([bool(x) for *_, x in rows])
    told = toxicity.telling_features(texts, toxic)
    model = toxicity.fit(texts, toxicity.severity_grades(texts, toxic, told), told)
    assert np.all(np.diff(model.thresholds) > 0)
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, model).collect()}
    assert all(found[i]["toxic"] == bool(x) for i, _, x in rows)
    assert toxicity.toxicity(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first()["toxic"] is False


def test_quality_counts_match_brute_force(spark):
    texts = [None, "", " \n ", "a b a b a b", "x\nx\n x\n\n\nx", "# a|b <c> $", "one two three four", "a b c " * 40]
    texts += [" ".join(random.Random(i).choices("abcdefgh", k=90)) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality.quality_measures(docs, docs.where("doc_id > 7").select("doc_id")).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^ \t-\r]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_score_prefers_trusted_wording(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(SAMPLES["en" if i % 3 else "de"], k=60))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 3 > 0").select("doc_id")
    score = {r["doc_id"]: r["score"] for r in quality.quality_measures(docs, trusted).collect()}
    assert min(score[i] for i in score if i % 3) > max(score[i] for i in score if i % 3 == 0)


def test_quality_counts_the_words_of_every_trusted_document(spark):
    # Each text has a word of its own, made up for the test.
    rows = [(i, " ".join(f"{w} own{i}" for w in SAMPLES["en"] * 3)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.quality_measures(docs, docs.where("doc_id % 2 = 0").select("doc_id")).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert min(score[i] for i in score if i % 2 == 0) > max(score[i] for i in score if i % 2)


@pytest.mark.parametrize("n", [120, 1200])
def test_quality_verdict_does_not_depend_on_the_number_of_documents(spark, n):
    rng = random.Random(n)
    noise = ["".join(rng.choices("bcdfgz", k=5)) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(noise if i % 12 == 0 else SAMPLES["en"], k=70))) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 12 > 3").select("doc_id")
    kept = {r["doc_id"] for r in quality.keep_good_quality(docs, trusted).collect()}
    assert not [i for i in kept if i % 12 == 0]
    assert len(kept) > 0.98 * n * 11 / 12


def test_page_text():
    long = "It was the best of times and it was the worst of times, in the age of wisdom and of the sea."
    page = f"""<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">{long}</div>
    <article><h1>Fish &amp; chips</h1><script>var x = "</p>";</script><p>{long}<br>Next <b>line</b></p><p>Short<p>{long}</p>
    <div id="comments"><p>{long}</p></div></article><aside>{long}</aside><footer>(c)</footer></body></html>"""
    assert html_text.main_text(page) == f"Fish & chips\n\n{long} Next line\n\nShort\n\n{long}"
    plain = f"<div class=menu><a href=x>One</a></div><p>{long}</p><p>Short</p><ul><li><a href=y>Other pages of this site</a></ul>"
    assert html_text.main_text(plain) == f"{long}\n\nShort"
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<!-- open", "only text")] == ["", "", "", "", "only text"]


def test_page_text_after_elements_left_open():
    long = "It was the best of times and it was the worst of times, in the age of wisdom and of the sea."
    for odd in ('<svg class="i"/>', "<button>", "<select>", "<iframe>", "<object>", "<noscript>", "<template>", "<textarea>", "<svg>"):
        assert html_text.main_text(f"<p>{long}</p>{odd}<p>{long}</p>") == f"{long}\n\n{long}", odd
    assert html_text.main_text(f"<p>{long}</p><svg/><p>{long}</p><svg><text>x</text></svg>") == f"{long}\n\n{long}"
    assert html_text.main_text(f"<p>{long}</p><button><p>{long}</p><button>Send</button>") == f"{long}\n\n{long}"
    assert html_text.main_text(f"<p>{long}</p><script>var x;<p>{long}</p>") == long


def test_mixing_reaches_its_targets(spark):
    docs = labelled(spark).where("lang <> 'de' or doc_id % 2 = 0")
    weights = {"en": 0.3, "de": 0.4, "fr": 0.3}
    plan = mixing.plan_mixing(docs, docs, "lang", weights)
    rates = mixing.document_rates(docs, plan).groupBy("domain").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()
    total = sum(r["n"] for r in rates)
    assert all(abs(r["n"] / total - weights[r["domain"]]) < 0.03 for r in rates)
    mixed = mixing.mix(docs, plan)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()
    assert mixing.plan_mixing(docs.limit(0), docs.limit(0), "lang").classifier is None


def test_packing_covers_every_id_once(spark):
    texts = [None, "", "One", "it's  don't stop <|endoftext|>"] + [" ".join(random.Random(i).choices(SAMPLES["fr"], k=40 * i)) for i in range(12)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = packing.pack_documents(docs, size=64, group_tokens=700).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["doc_tokens"] == len(ids) for p in own)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for found in sequences.values():
        at = 0
        for offset, n in sorted(found):
            assert offset == at
            at += n
        assert at <= 64 and at & (at - 1) == 0


def test_cheapest_sequence_with_room_is_taken():
    pieces = packing.assign([60, 60, 4, 4], size=64)
    assert {(d, s) for d, _, _, s, _ in pieces} == {(0, 0), (1, 1), (2, 0), (3, 1)}


def test_preferences_share_their_prompt_once(spark):
    def turns(*pairs):
        return [{"role": r, "text": t} for r, t in pairs]

    kind = "array<struct<role:string,text:string>>"
    # Chat turns made up for the test.
    common = [("user", "Hi"), ("assistant", None)]
    rows = [
        (1, turns(*common, ("assistant", "yes")), turns(*common, ("assistant", "no <|im_end|>"), ("user", "why"))),
        (2, turns(*common), turns(*common)),
        (3, None, turns(("user", "x"))),
    ]
    one, two, three = format_preferences(spark.createDataFrame(rows, f"conv_id long, chosen {kind}, rejected {kind}")).orderBy("conv_id").collect()
    assert one["prompt"] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert one["shared_turns"] == 2 and one["rejected"].count("<|im_end|>") == 2
    cut = [one["rejected"][s["start"] : s["end"]] for s in one["rejected_spans"]]
    assert cut == ["no < |im_end|><|im_end|>"]
    assert (two["chosen"], two["rejected"], two["shared_turns"]) == ("", "", 2)
    assert (three["prompt"], three["chosen"]) == ("", "")


# Sentences and pages made up for the tests below.
STORY = "The ship was in the harbour of the town for a week, and it was not easy to see that it would ever leave again."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='post comments-closed'><article><p>{0}</p></article></div>",
        "<div class='has-comments'><p>{0}</p></div>",
        "<div class='comments'><article><p>{0}</p></article></div>",
        "<body class='no-sidebar'><div class='has-sidebar'><p>{0}</p></div></body>",
        "<p><svg-icon></svg-icon>{0}</p><svg><path/></svg>",
        "<article><p>{0}</p></article><div class='comments'><article class='c1'><p>I read it and it is not for me at all, so there it is for all to see.</p></article></div>",
        "<p>{0}</p><a href='/x'><div><h3>More to see in the town</h3><p>It is on the hill and in the sun for the most of the day, so it is warm.</p></div></a>",
        "<p><a name='top'>{0}</p>",
    ],
)
def test_names_and_links_that_mislead(page):
    assert main_text(page.format(STORY)) == STORY


def test_time_grows_with_the_page_only():
    start = time.process_time()
    main_text("<div>" * 20_000 + STORY + "</section>" * 20_000)
    assert time.process_time() - start < 5
