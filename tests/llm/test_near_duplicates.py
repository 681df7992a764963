"""Near duplicates against a comparison of all pairs, and their growth on documents that share a template."""

from __future__ import annotations

import random

from subledger.llm import near_duplicates


def shingle_sets(texts, words):
    split = [text.split() for text in texts]
    return [{tuple(s[i:i + words]) for i in range(max(1, len(s) - words + 1))} if s else set() for s in split]


def all_pairs_components(texts, words, percent):
    sets, root = shingle_sets(texts, words), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def on_template(rng, count, filled=35):
    """Letters made up for the test: one template, each with its own paragraph, about 0.6 similar."""
    template = [f"clause{i}" for i in range(100)]
    return [" ".join(template + [f"w{rng.randrange(300)}" for _ in range(filled)]) for _ in range(count)]


def compared_rows(monkeypatch):
    rows, plain = [], near_duplicates._links_within

    def counted(members, *rest):
        rows.append(members.count())
        return plain(members, *rest)

    monkeypatch.setattr(near_duplicates, "_links_within", counted)
    return rows


def groups(spark, texts, words=3, percent=85):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return [r.component_id for r in near_duplicates.group_near_duplicates(rows, words, percent).orderBy("doc_id").collect()]


def test_template_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    rng = random.Random(5)
    texts = on_template(rng, 150)
    for base in rng.sample(texts, 25):
        for _ in range(rng.choice([1, 2, 12])):
            changed = base.split()
            for _ in range(rng.choice([1, 2, 3])):
                changed[rng.randrange(len(changed))] = f"edit{rng.randrange(50)}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    assert groups(spark, texts) == all_pairs_components(texts, 3, 85)


def test_comparisons_grow_with_template_documents_not_with_their_pairs(spark, monkeypatch):
    rows, totals = compared_rows(monkeypatch), []
    for count in (2000, 4000):
        rows.clear()
        assert groups(spark, on_template(random.Random(count), count)) == list(range(count))
        totals.append(sum(rows))
    assert totals[1] < 2.5 * totals[0], totals
