"""Near-duplicate groups against all pairs, on copies edited to different degrees."""

import random

from helpers import documents, made_up_text

from tickloom.llm.components import connected_components
from tickloom.llm.near_duplicates import keep_one_per_group, near_duplicates


def edited(text, edits, seed):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(40)}"
    return " ".join(words)


def all_pairs_groups(texts, words_each):
    """The smallest id reachable from each, comparing every pair."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + words_each]) for i in range(max(1, len(words) - words_each + 1))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i in texts}


def test_groups_equal_those_from_all_pairs(spark):
    base, other = made_up_text(150, 1), made_up_text(90, 2)
    texts = [base] + [edited(base, n % 9, n) for n in range(150)]
    texts += [other] * 5 + [edited(other, n % 4, n) for n in range(30)]
    texts += [base + " " + made_up_text(100, n) for n in range(40)]
    texts += [made_up_text(n, n) for n in range(1, 60)] + ["a b", "A B", "a b c"]
    random.Random(5).shuffle(texts)
    found = near_duplicates(documents(spark, [(i, text, *[None] * 6) for i, text in enumerate(texts)]),
                            percent=80, words_each=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == all_pairs_groups(dict(enumerate(texts)), 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    stays = keep_one_per_group(docs)
    assert stays.columns == docs.columns
    ids = sorted((r["doc_id"] or 0, (r["text"] or "")[:7]) for r in stays.collect())
    # 8 repeats 7, and 1 comes twice; empty texts are nobody's copies.
    assert [i for i, _ in ids] == [0, 0, 1, 2, 3, 4, 5, 6, 7, 9, 9, 12]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (9, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 60)}}
