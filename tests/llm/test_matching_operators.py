"""SimHash groups, spelling variants and token alignment on small made-up texts, against plain restatements."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from flightline.llm import alignment, queries, simhash, spelling

SCHEMA = "doc_id long, text string, word string, n long, row long"
ODD = [None, "", " \n ", "one two", "One  two", "ein Wort über\nalles", "a" * 300, "  x  y ", "<|endoftext|> ▁ 日本語🙂", "word " * 30_000]


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, x, "own", 1, 2) for k, x in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(5, 8))) for _ in range(60)]
    base = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(60)]
    return [*base, *[x + " end" for x in base[:20]], *base[:5], *[x.replace("a", "A", 3) for x in base[5:9]], *ODD]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = Counter(shingles)
    codes = {x: xxhash.xxh64_intdigest(x.encode(), 42) for x in hashes}
    return sum(1 << bit for bit in range(64) if 2 * sum(n for x, n in hashes.items() if codes[x] >> bit & 1) > len(shingles))


def reachable(count, linked):
    group = list(range(count))
    for a, b in combinations(range(count), 2):
        if linked(a, b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    return group


@pytest.mark.parametrize("block", [2000, 3])
def test_fingerprint_groups_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    prints = [plain_fingerprint(x) for x in texts]
    found = {x.doc_id: x for x in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert [found[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == reachable(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_any_four_equal_bytes_share_a_list():
    assert all(any(set(x) <= set(four) for x in simhash.LIST_POSITIONS) for four in combinations(range(8), 4))


@pytest.mark.parametrize("shared", [10_000, 2])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, shared):
    monkeypatch.setattr(spelling, "LIST_WORDS", shared)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([4, 5, 6, 30, 200]) for _ in range(400)}
    docs = documents(spark, [*(f"{word.upper() if k % 2 and word.isascii() else word}, " * n for k, (word, n) in enumerate(counts.items())), *ODD[:6], "tiny " * 9])
    counts = {word: n for word, n in counts.items() if n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    expected, forms = {}, {}
    for word, n in counts.items():
        others = sorted((x for x in counts if near(word, x)), key=lambda x: (-counts[x], x))
        if others and counts[others[0]] >= 5 * n:
            forms[word] = others[0]
        expected[word] = (n, len(others))
    found = spelling.spelling_variants(docs).collect()
    assert {x.word: (x.n, x.n_near) for x in found} == expected and len(found) == len(expected)
    for row in found:
        root = row.word
        while root in forms:
            root = forms[root]
        assert (row.form, row.root, row.form_n) == (forms.get(row.word), root, counts.get(forms.get(row.word)))
    assert len(forms) > 20


def test_galloping_finds_the_first_place_not_before():
    rng = np.random.default_rng(1)
    for _ in range(300):
        longer = np.unique(rng.integers(0, 200, rng.integers(1, 80)))
        ends = np.sort(rng.integers(0, longer[-1] + 1, rng.integers(1, 60)))
        assert np.array_equal(alignment.gallop(ends, longer, rng.integers(0, len(longer), len(ends))), np.searchsorted(longer, ends))


@pytest.mark.parametrize("sent", [1_000_000, 40])
def test_alignment_matches_byte_ranges(spark, texts, monkeypatch, sent):
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", sent)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{queries.TOKENIZER_FILE}", encoding="utf-8") as file, open(f"{folder}/{queries.PIECE_FILE}", "rb") as pieces:
        definition, model = file.read(), pieces.read()
    words = alignment.WordTokens(definition, model)
    texts = [x and x[:5000] for x in texts]
    tokenized = []
    for text in texts:
        first = words.first.encode(" " + text, add_special_tokens=False).ids if text else []
        second = words.second.encode(text) if text else []
        tables = (first, words.first_bytes), (second, words.second_bytes)
        whole = text and all(b"".join(table[x] for x in ids) == (" " + text).encode() for ids, table in tables)
        ends = [np.cumsum([len(table[x]) for x in ids]).astype(int).tolist() for ids, table in tables]
        tokenized.append((first, second, *ends) if whole else ([], [], [], []))
    links, groups = [], []
    for first, second, ends_a, ends_b in tokenized:
        links.append(Counter())
        for a, start, end in zip(first, [0, *ends_a], ends_a, strict=False):
            for b, other, other_end in zip(second, [0, *ends_b], ends_b, strict=False):
                if other >= end:
                    break
                links[-1][a, b] += other_end > start
        common = sorted(set(ends_a) & set(ends_b))
        own = []
        for start, end in zip([0, *common], common, strict=False):
            own.append("|".join(",".join(str(x) for x, at in zip(ids, ends, strict=True) if start < at <= end) for ids, ends in ((first, ends_a), (second, ends_b))))
        groups.append(";".join(own))
    links = [Counter({k: n for k, n in x.items() if n}) for x in links]
    documents_of = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (a, _), n in documents_of.items():
        highest[a] = max(highest[a], n)
    found = {x.doc_id: x for x in alignment.with_link_counts(alignment.align_tokens(documents(spark, texts), definition, model)).collect()}
    for k, own in enumerate(links):
        assert (found[k].n_a, found[k].n_b, found[k].n_links) == (len(tokenized[k][0]), len(tokenized[k][1]), own.total())
        assert found[k].n_best == sum(n for pair, n in own.items() if documents_of[pair] == highest[pair[0]])
        assert found[k].count_sum == sum(n * documents_of[pair] for pair, n in own.items())
        assert found[k].groups == groups[k] and found[k].n_groups == groups[k].count("|")


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert simhash.simhash_groups(none).isEmpty() and spelling.spelling_variants(none).isEmpty()
