"""Text operators on small rows with known answers. All names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from subledger.llm import (decontamination, html_extraction, near_duplicates, packing, quality_classifier, quality_rules,
                           surrogates, token_files, tokenizing, toxicity)

PROSE = "The river ran past the old mill, and the miller watched it go. " * 2
WORDS = [f"word{i}" for i in range(400)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_line_rules_keep_prose_and_drop_furniture():
    assert quality_rules.line_failure(PROSE.strip()) is None
    assert quality_rules.line_failure("Home | News | Sport | Weather") == "navigation"
    assert quality_rules.line_failure("BUY NOW WHILE STOCKS LAST") == "shouting"
    assert quality_rules.line_failure("one%%% two$$$ three### four&&&") == "symbols"
    assert quality_rules.clean("Good line here.\nHome | News | Sport\nGood line here.")[0] == "Good line here."


def test_measures_count_every_window():
    assert quality_rules.measures("a b c a b c\n\na b c a b c x") == (13, 13, 0, 0, 12)
    assert quality_rules.measures("") == (0, 0, 0, 0, 0)


def test_rules_on_null_and_clashing_columns(spark):
    rows = documents(spark, [None, "", " ".join(WORDS[:60]) + "."]).selectExpr("*", "'own' AS quality", "5L AS n_chars")
    kept = quality_rules.keep_clean(rows).collect()
    assert [(r.doc_id, r.quality, r.n_chars == len(r.text)) for r in kept] == [(2, "own", True)]


def test_surrogates_keep_format_identity_and_other_text(spark):
    text = ("Frau Anna Schmidt called +1 (017) 555-7713 and +1 (017) 555-7714. Schmidt paid with 4111 1111 1111 1111 "
            "from 10.2.3.4, wrote to a.b@mail.example and A.B@mail.example.")
    rows = surrogates.with_surrogates(documents(spark, [text, text, None, "", "In 2024 it cost 12,000."]), "key").orderBy("doc_id").collect()
    new = rows[0].text
    assert new == rows[1].text and rows[2].text is None and rows[3].text == "" and rows[4].n_replaced == 0
    for private in ("Anna", "Schmidt", "555-7713", "555-7714", "4111", "10.2.3.4", "a.b@"):
        assert private not in new
    words = new.split()
    assert words[0] == "Frau" and words[2] == words[11] and words[3] == "called"
    assert words[4] == words[8] == "+1" and words[5:7] != words[9:11]
    assert new.count("@") == 2 and new.split("wrote to ")[1].split(" and ")[0] == new.rstrip(".").split(" and ")[-1]


def test_number_permutation_has_no_collisions(spark):
    calls = documents(spark, [f"555-123-{i:04d}" for i in range(2000)])
    assert surrogates.with_surrogates(calls, "key").select("text").distinct().count() == 2000


@pytest.mark.parametrize("before", ["“", "«", "—", "\u00a0", "："])
def test_entities_are_found_after_any_punctuation_or_space(spark, before):
    private = ["jan@mail.example", "+49 30 5550 1234", "4111 1111 1111 1111", "10.2.3.4", "AKIA" + "Q7" * 8]
    rows = surrogates.with_surrogates(documents(spark, [f"Here{before}{p}" for p in private]), "key").orderBy("doc_id").collect()
    assert [(r.n_replaced, r.text.startswith(f"Here{before}"), p in r.text) for r, p in zip(rows, private)] == [(1, True, False)] * 5


def test_hexadecimal_secrets_keep_their_case(spark):
    secrets = ["9233A8EC" * 5, "AB12" * 8, "9233a8ec" * 5]
    rows = surrogates.with_surrogates(documents(spark, [f'TOKEN = "{s}"' for s in secrets]), "key").orderBy("doc_id").collect()
    upper, short, lower = (r.text.split('"')[1] for r in rows)
    assert upper == lower.upper() and lower == lower.lower() and short == short.upper()
    assert [len(upper), len(short)] == [40, 32] and not {upper, short, lower} & set(secrets)
    assert not set(upper + short) - set("0123456789ABCDEF")


def test_surrogate_names_are_not_those_of_others_in_the_text(spark):
    others = surrogates.GIVEN["f", "latin"].replace(" ", ", ")
    row = surrogates.with_surrogates(documents(spark, [f"Mrs Anna Schmidt met {others}."]), "key").first()
    assert row.text.endswith(f" met {others}.") and row.n_replaced == 2
    assert row.text.split()[1] not in ["Anna", *others.split(", ")]


def test_months_are_names_only_after_a_title(spark):
    rows = surrogates.with_surrogates(documents(spark, ["Mr May arrived in May. May I? Mr. Tom May and Tom left on Monday."]), "key").collect()
    words = rows[0].text.split()
    assert rows[0].text.count("May") == 2 and words[2:7] == ["arrived", "in", "May.", "May", "I?"]
    assert words[1] == words[9] and words[8] == words[11] != "Tom" and words[-1] == "Monday."


def test_account_numbers_keep_valid_check_digits(spark):
    # Published example account numbers, none of them real.
    given = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606"]
    rows = surrogates.with_surrogates(documents(spark, given), "key").orderBy("doc_id").collect()
    for old, r in zip(given, rows):
        plain = r.text.replace(" ", "")
        assert r.text != old and r.text[:2] == old[:2] and [c == " " for c in r.text] == [c == " " for c in old]
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_without_a_set_key_every_run_draws_its_own(spark):
    assert surrogates.release_key(spark) != surrogates.release_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "made up for the test")
    try:
        assert surrogates.release_key(spark) == "made up for the test"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_near_duplicates_group_chains_and_copies(spark):
    base = " ".join(WORDS)
    close, closer = base.replace("word5 ", "other "), base.replace("word5 ", "other ").replace("word300 ", "next ")
    texts = [None, "", base, close, closer, base, "completely different words stand here", "short", "SHORT"]
    rows = near_duplicates.group_near_duplicates(documents(spark, texts), 3, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 1, 2, 2, 2, 2, 6, 7, 7]
    assert [r.n_shingles for r in rows] == [0, 0, 398, 398, 398, 398, 3, 1, 1]
    assert near_duplicates.without_near_duplicates(documents(spark, texts)).count() == 5
    assert near_duplicates.without_near_duplicates(documents(spark, [])).count() == 0


def test_large_families_are_split_and_still_connected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    copies = [" ".join(WORDS).replace(f"word{i} ", f"new{i} ") for i in range(60)]
    found = near_duplicates.group_near_duplicates(documents(spark, copies), 3, 85).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("edit", [lambda p: p, lambda p: p[:50] + "X" + p[51:], lambda p: p[:30] + p[32:], lambda p: p[:70] + "zz" + p[70:]])
def test_passages_are_found_with_edits(spark, edit):
    passage = "A quick brown fox jumps over the lazy dog while seven wizards box quietly behind the castle walls."
    texts = [f"{PROSE} {edit(passage)} {PROSE}", PROSE, None, ""]
    items = spark.createDataFrame([(9, passage), (10, None), (11, "tiny")], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 9)]
    assert decontamination.without_passages(documents(spark, texts), items).count() == 3


def test_truncated_passage_belongs_to_the_text_that_it_begins(spark):
    passage = "A quick brown fox jumps over the lazy dog while seven wizards box quietly behind the castle walls."
    rows = documents(spark, [PROSE, f"{passage[3:]} {PROSE}", PROSE]).coalesce(1)
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    found = decontamination.find_passages(rows, items).collect()
    assert [(r.doc_id, r.start_byte, r.end_byte, r.edits) for r in found] == [(1, 0, len(passage) - 3, 3)]
    assert {r.doc_id for r in decontamination.without_passages(rows, items).collect()} == {0, 2}


def test_bounds_minimise_padding():
    rng = random.Random(3)
    histogram = {n: rng.randint(1, 9) for n in (2, 3, 7, 8, 20, 21)}

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in histogram.items())
    best = min(padding([a, b, 21]) for a in histogram for b in histogram)
    assert padding(packing.bucket_bounds(histogram, 3)) == best
    assert packing.bucket_bounds({}) == []


def test_packing_places_every_token_once(spark):
    rows = packing.pack(documents(spark, ["x" * n for n in (0, 5, 100, 300)] + [None]), max_length=128, batch_tokens=256).collect()
    total = {i: sum(r.length for r in rows if r.doc_id == i) for i in range(5)}
    assert total == {0: 1, 1: 6, 2: 101, 3: 301, 4: 1}
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.length <= r.bucket and (r.slot + 1) * r.bucket <= 256 for r in rows)


def test_packing_counts_token_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [PROSE, "Привет, мир! " * 9, "", None]
    rows = packing.pack_tokens(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.length for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for size, top in ((0, 2), (1, 9), (7, 2 ** 40), (5000, 3), (5000, 40_000)):
        ranks = rng.integers(0, top, size).astype(np.uint64)
        assert (token_files.unpack(token_files.pack(ranks)[0]) == ranks).all()


def test_pieces_give_the_ids_of_the_whole_text():
    coder = tokenizing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("don't  stop\n\n it's '90s (a_b) ½ 1½ ñ̃o ", "a\t b\r\n c", "x  y", " ", "a<|endoftext|>b"):
        assert coder.encode([text]) == [coder._ask(text)]


def test_main_text_leaves_furniture_out():
    page = ("<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld,\n text.<p>Second."
            "<div class='ad-box'>Buy this</div><section class=comments><h2>Comments</h2><p>I disagree.</p></section></article><footer>Legal</footer>")
    texts = html_extraction.extract([page, None, "", "<script>var a = '<p>x</p>'</script>"], html_extraction.train())
    assert texts == ["Title & more First bold, text. Second.", "", "", ""]


@pytest.mark.parametrize("begin", ["<body>", "", "<body><img src=a.png>", "</head><body>"])
def test_head_without_end_tag_hides_no_text(begin):
    page = (f"<html><head><meta charset=utf-8><title>Tab</title><script>var a = 1</script>{begin}"
            "<article><h1>Title</h1><p>First, text.<p>Second.</article></html>")
    bare = "<head><title>Tab</title>Only words, no elements."
    assert html_extraction.extract([page], html_extraction.train()) == ["Title First, text. Second."]
    assert "".join(p for p in html_extraction.parse(bare).parts if isinstance(p, str)).split() == "Only words, no elements.".split()


def test_classifiers_learn_and_respect_held_out(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=80)) + "." for _ in range(60)]
    bad = [" | ".join(w.upper() for w in rng.choices(WORDS, k=80)) for _ in range(60)]
    toxic = [t.replace(" ", " you idiot ", 1) for t in good]
    rows = documents(spark, good + bad + toxic)
    labels = spark.range(180).selectExpr("id AS doc_id", "int(id < 60 OR id >= 120) AS quality", "int(id >= 120) AS toxic")
    quality = quality_classifier.score(rows, quality_classifier.train(rows, labels)).collect()
    assert np.mean([(r.score >= 0.3) == (not 60 <= r.doc_id < 120) for r in quality]) > 0.95
    scored = toxicity.score(rows, toxicity.train(rows, labels)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id >= 120) for r in scored]) > 0.95
    empty = labels.limit(0)
    assert 0 < quality_classifier.score(documents(spark, [None]), quality_classifier.train(rows, empty)).first().score < 1
    assert toxicity.score(documents(spark, [""]), toxicity.train(rows, empty)).first().score < 0.5


@pytest.mark.parametrize("shift", range(0, 200, 7))
def test_edited_copy_right_after_an_exact_one_is_found(shift):
    passage = " ".join(WORDS[:14])
    edited = passage[:20] + passage[21:50] + passage[51:80] + passage[81:]
    data = np.frombuffer(("x" * shift + passage + edited + " end").encode(), dtype=np.uint8)
    padded = decontamination.FOLD[np.concatenate([data, np.frombuffer(decontamination.GAP, dtype=np.uint8)])]
    found = decontamination.PassageIndex([(1, passage)]).find(padded, np.array([0]))
    assert [(f[1], f[3]) for f in found] == [(shift, 0), (shift + len(passage), 3)]
