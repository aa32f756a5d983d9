"""Text operators on small made-up tables, against plain restatements of what they compute."""

import os
import random
import re
import sys
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightline.llm import decontamination, line_dedup, mixing, quality_outliers, queries, token_counts, url_filter
from flightline.llm import near_duplicates as near_duplicates_module
from flightline.llm.labelled import labelled_sample
from flightline.llm.near_duplicates import near_duplicates, without_near_duplicates
from flightline.llm.quality_classifier import fit_quality, quality
from flightline.llm.repeated_passages import later_by_digits, remove_repeated_passages
from flightline.llm.token_counts import PairMerger, TokenCounter
from flightline.llm.toxicity import fit_toxicity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, score double"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Documents with ids in order, and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, x, "en", None, len(x or ""), "own", 1.0) for k, x in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with exact copies, edited copies, shared passages, nulls and one very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(40, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=25))
    edited = [x.replace(" ", " new ", 1) for x in base[:10]]
    shared = [f"{x}\n{passage} {y}" for x, y in zip(base[10:20], base[20:30], strict=True)]
    return [*base, *base[:5], *edited, *shared, None, "", " \n ", "one two", "One two", "aaaa" * 40, " ".join(rng.choices(words, k=30_000))]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {x.doc_id: x for x in near_duplicates(documents(spark, texts), 85).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(x) for x in sets]
    assert without_near_duplicates(documents(spark, texts), 85).count() == len(set(group))


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Chains and near-copies, in nodes that are all too large for one comparison."""
    monkeypatch.setattr(near_duplicates_module, "LEAF_SETS", 20)
    monkeypatch.setattr(near_duplicates_module, "last_depth", lambda percent: near_duplicates_module.FIRST_DEPTH)
    rng = random.Random(2)
    chain = [f"c{k}" for k in range(1000)]
    texts = [" ".join(chain[k : k + 200]) for k in range(0, 400, 8)]
    base = [f"n{k}" for k in range(150)]
    for _ in range(300):
        copy = base.copy()
        copy[rng.randrange(150)] = "new"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    found = {x.doc_id: x.component_id for x in near_duplicates(documents(spark, texts), 85).collect()}
    assert [found[k] for k in range(len(texts))] == group and len(set(group)) < 60


def test_repeated_passages_match_every_window(spark, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = True
        seen.update(windows)
        expected[k] = bytes(x for x, out in zip(data, gone, strict=True) if not out)
    found = remove_repeated_passages(documents(spark, texts)).collect()
    assert {x.doc_id: bytes(x.rest) for x in found} == expected


@pytest.mark.parametrize("length", [20, 24, 50])
def test_digit_passes_leave_the_repeated_windows(length):
    rng = random.Random(length)
    parts = [bytes(rng.choices(b"ab\xc3\xff", k=rng.randint(5, 40))) for _ in range(12)]
    data = b"".join(rng.choices(parts, k=300))
    at = [x for x in range(len(data) - length + 1) if rng.random() < 0.8]
    ids = [rng.choice([-5, 0, 3, 3 << 40]) for _ in at]
    least = {}
    for place, own in zip(at, ids, strict=True):
        window = data[place : place + length]
        least[window] = min(own, least.get(window, own))
    expected = [k for k, place in enumerate(at) if ids[k] > least[data[place : place + length]]]
    found = later_by_digits(np.frombuffer(data, np.uint8), np.array(at), np.array(ids), length)
    assert sorted(found.tolist()) == expected and 0 < len(expected) < len(at)
    assert not len(later_by_digits(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), length))


def test_token_counts_match_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    odd = ["", "  a  b ", "=" * 3000, "don't\n\n x", "<|endoftext|>a <|endoftext|>", "日本語 🙂", "a" * 999]
    odd += ["".join(rng.choices("ab tion\n.'é1", k=rng.randint(1, 80))) for _ in range(500)]
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(PairMerger(file.read()))
    expected = [len(library.encode(x, add_special_tokens=False).ids) for x in odd]
    assert counter.count(pa.array([*odd, None])).tolist() == [*expected, 0]


def test_remembered_chunks_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_BYTES", 200_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE), encoding="utf-8") as file:
        counter = TokenCounter(PairMerger(file.read()))
    rng = random.Random(4)
    for _ in range(20):
        unspaced = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(3000)) for _ in range(5)]
        words = [" ".join("".join(rng.choices("abcdef", k=6)) for _ in range(100)) for _ in range(5)]
        again = counter.count(pa.array([*unspaced, *words])), counter.count(pa.array([*unspaced, *words]))
        assert (again[0] == again[1]).all()
        kept = [*counter.spaced, *counter.plain]
        assert counter.size == sum(sys.getsizeof(x) + token_counts.ENTRY_BYTES for x in kept) <= 200_000
        assert max(map(len, kept), default=0) < token_counts.LONG_CHUNK


def test_lines_go_after_their_first_copy(spark):
    block = [f"shared line {k}" for k in range(6)]
    texts = ["\n".join(["first", *block]), "\n".join(["own", *block, "", "end"]), "\n".join(block[:2]), None, ""]
    found = {x.doc_id: x.text for x in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "own\n\nend", 2: texts[2], 3: None, 4: ""}


def test_single_lines_and_pairs_go_by_their_words(spark):
    long, pair = " ".join(f"w{k}" for k in range(12)), "six words are in this line\nand six more are in this"
    texts = [f"{long}\na\n{pair}", long, f"b\n{long}\nc", f"{pair}\nd", f"a\ne\n{long}\na", f"x {long}\nsix words are in this line"]
    found = {x.doc_id: x.text for x in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "", 2: "b\nc", 3: "d", 4: "a\ne", 5: texts[5]}


def test_every_line_of_a_repeated_run_goes(spark):
    rng = random.Random(7)
    texts = ["\n".join(" ".join(rng.choices("ab", k=rng.choice([1, 2, 9, 11]))) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    texts += ["\n".join(rng.choice(texts).split("\n")[:4] + rng.choice(texts).split("\n")[-3:]) for _ in range(50)]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = tuple(lines[start:end])
                if run in seen and (len(run) >= 3 or len(" ".join(run).split()) >= 10):
                    gone.update(range(start, end))
        seen.update(tuple(lines[a:b]) for b in range(1, len(lines) + 1) for a in range(b))
        expected[k] = gone
    own_repeats = {k for k, text in enumerate(texts) if len(set(text.split("\n"))) < text.count("\n") + 1}
    found = {x.doc_id: x.text for x in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        if k not in own_repeats:
            assert found[k] == "\n".join(x for at, x in enumerate(text.split("\n")) if at not in expected[k])
    assert len(own_repeats) < 150 and any(expected.values())


def test_only_the_least_line_of_a_window_is_looked_up():
    text = "\n".join(f"line {k}" for k in range(300))
    batch = pa.record_batch([pa.array([7]), pa.array([1]), pa.array([text])], ["doc_id", "version", "text"])
    looked_up = {x for part in line_dedup._fingerprints(iter([batch])) for x in part.column("fingerprint").to_pylist()}
    windows = pa.Table.from_batches(line_dedup._windows(iter([batch])))
    assert windows.num_rows == 298 and looked_up == set(windows.column("fingerprint").to_pylist())
    assert len(looked_up) < 200


def test_edited_benchmark_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix potent jugs of ink"
    edited = item.replace("lazy", "sleepy").replace("seven wizards", "seven old wizards")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    docs = documents(spark, [f"before {item} after", f"x {edited} y", "the quick brown cat sat over there all day", None, ""])
    assert {(x.doc_id, x.item_id) for x in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 7), (1, 7)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert {x.doc_id for x in kept.collect()} == {2, 3, 4} and kept.columns == docs.columns
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == 5


def test_shared_prompts_are_no_leak_but_long_quotes_are(spark):
    rng = random.Random(6)
    prompt = "read the question below and choose the one best answer"
    questions = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(2000)]
    long = " ".join(f"l{k}" for k in range(300))
    benchmark = spark.createDataFrame([*enumerate(f"{prompt} {x}" for x in questions), (5000, long)], "item_id long, text string")
    quote = " ".join(long.split()[90:190])
    docs = documents(spark, [prompt, f"x {prompt} y", f"see {questions[7]} there", f"{prompt} {questions[8]}", f"as {quote} says", " ".join(long.split()[:30]), "w " * 50_000 + questions[9]])
    assert {(x.doc_id, x.item_id) for x in decontamination.find_leaks(docs, benchmark).collect()} == {(2, 7), (3, 8), (4, 5000), (6, 9)}


def test_url_rules_and_terms(spark):
    urls = ["http://a.com/x", "http://Example.com/en/1", "http://www.example.com/en/1", "http://notexample.org/casino-x",
            "http://x.org/casinos", "http://x.org/free/free", "http://x.org/free/win", "x", None]
    pages = spark.createDataFrame([(k, x, "old") for k, x in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages, queries.ALLOWED_PAGES, queries.BLOCKED_PAGES).orderBy("page_id").collect()
    assert [x.verdict for x in found] == ["allow", "block", "allow", "block", "allow", "allow", "block", "allow", "allow"]
    assert [x.rule for x in found[:4]] == ["com/", "example.com/en/", "www.example.com/en/", None]
    assert (found[7].host, found[8].path) == ("", "")


def test_url_terms_match_a_search_for_each_term(spark):
    rng = random.Random(12)
    terms = [("Casino", 2.0), ("win", 1.0), ("free", 0.5), ("free-win", 0.5), ("é1", 1.5), ("win", 0.2), (None, 9.0), ("", 9.0), ("x", None)]
    vocabulary = url_filter.read_vocabulary(spark.createDataFrame(terms, "term string, weight double"))
    assert vocabulary == {"casino": 2, "win": 1, "free": 0.5, "free-win": 0.5, "é1": 1.5}
    parts = ["casino", "CASINO", "%63asino", "win", "free", "é1", "%C3%A91", "s", "-", "/", ".", "%2F", "_", "%", "%zz"]
    urls = ["http://a.org/" + "".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(400)] + ["http://a.org/" + "free/" * 50_000 + "win", "", None]
    pages = spark.createDataFrame([(k, x) for k, x in enumerate(urls)], "page_id long, url string")
    expected = {}
    for k, url in enumerate(urls):
        text = unquote(url or "").lower()
        held = [w for term, w in vocabulary.items() if re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", text)]
        expected[k] = "block" if sum(held) >= 2 else "allow"
    found = url_filter.filter_urls(pages, vocabulary=vocabulary)
    assert {x.page_id: x.verdict for x in found.collect()} == expected
    assert len(set(expected.values())) == 2 and url_filter.filter_urls(pages.limit(0)).isEmpty()
    assert {x.verdict for x in url_filter.filter_urls(pages, vocabulary={}).collect()} == {"allow"}


def test_text_statistics_and_outliers(spark, texts):
    plain = [f"{x} tail" for x in texts[:40]] * 2
    rows = quality_outliers.judge_quality(documents(spark, [*plain, "#$% " * 10 + " ".join(f"w{k}###$$$%%%" for k in range(80)), None, "a b c a b c"]))
    found = {x.doc_id: x for x in rows.collect()}
    assert not found[80].kept and not found[80].base_failed
    assert found[81].n_words == 0 and found[81].base_failed
    assert (found[82].n_words, found[82].word_chars, found[82].n_repeat_words) == (6, 6, 6)
    assert all(found[k].kept or found[k].base_failed for k in range(80))


def test_core_has_the_least_determinant(spark):
    rng = np.random.default_rng(9)
    data = {"x": rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 200), "y": rng.normal(0, 1, (120, 2))}
    data["y"][:28] = [6, -6] + rng.normal(0, 0.05, (28, 2))
    rows = spark.createDataFrame([(g, *map(float, x)) for g, own in data.items() for x in own], "_group string, a double, b double")
    found = {x._group: x._determinant for x in quality_outliers.least_determinant(rows, ["a", "b"]).collect()}
    spread = np.eye(2) * quality_outliers.LEAST_SPREAD**2
    for group, own in data.items():
        least = np.inf
        for _ in range(200):
            core = own[rng.choice(len(own), 3, replace=False)]
            for _ in range(15):
                away = own - core.mean(0)
                distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(core.T, ddof=0) + spread), away)
                core = own[np.argsort(distance)[: int(0.75 * len(own))]]
            least = min(least, np.linalg.slogdet(np.cov(core.T, ddof=0) + spread)[1])
        assert found[group] == pytest.approx(least, abs=0.1)


def test_small_groups_are_judged_by_larger_ones(spark, texts):
    # Made-up junk in a source and in a language with few documents.
    junk = " ".join(f"w{k}###$$$%%%" for k in range(80))
    rows = [(k, f"{x} tail", "en", "large") for k, x in enumerate(texts[:40] * 2)]
    rows += [(100, texts[0], "en", "small"), (101, junk, "en", "small"), (102, texts[1], "fr", None), (103, junk, "fr", None)]
    for least in (0, 60):  # with all documents, and where no group is large
        docs = spark.createDataFrame([x for x in rows if x[0] >= least], "doc_id long, text string, lang string, source string")
        found = {x.doc_id: x.kept for x in quality_outliers.judge_quality(docs).collect()}
        assert {k: found[k] for k in range(100, 104)} == {100: True, 101: False, 102: True, 103: False}


def test_mix_meets_its_targets(spark):
    docs = documents(spark, ["uno dos tres " * 10] * 5 + ["one two three " * 10] * 20 + ["", None])
    labelled = spark.createDataFrame([("uno dos tres", "es"), ("one two three", "en")], "text string, domain string")
    found = mixing.mix_to_targets(docs, labelled, {"en": 0.5, "es": 0.5}).collect()
    words = [sum(x.rate * x.n_words * x.memberships[k] for x in found) for k in (0, 1)]
    assert words == pytest.approx([600, 600], rel=0.02)
    assert all(x.copies >= 1 for x in found) and len(found) == 27


def test_mix_of_overlapping_domains(spark, caplog):
    rng = random.Random(8)
    words = {"a": "one two three four five six".split(), "b": "four five six seven eight nine".split(), "c": "nine ten one zero".split()}
    labelled = spark.createDataFrame([(" ".join(x), k) for k, x in words.items()], "text string, domain string")
    texts = [" ".join(rng.choices(words[k], k=rng.randint(1, 40))) for k in "abbbbbcccccccccccc" * 20] + [None, "", "one " * 20_000]
    targets = {"a": 0.3, "b": 0.5, "c": 0.2}
    docs = documents(spark, texts).withColumns({"_buckets": F.lit(1), "n_words": F.lit("own"), "rate": F.lit(None)})
    for floor in (0.0, 1.0):
        mixed = mixing.mix_to_targets(docs, labelled, targets, floor)
        assert len(set(mixed.columns)) == len(mixed.columns)
        found = mixed.collect()
        total = np.array([sum(x.rate * x.n_words * x.memberships[k] for x in found) for k in range(3)])
        assert total / total.sum() == pytest.approx([0.3, 0.5, 0.2], rel=0.003)
        assert {x.rate for x in found if x.n_words == 0} == {1.0} and min(x.rate for x in found) >= floor
    assert not caplog.records
    mixing.mix_to_targets(docs, labelled, {"a": 0.5, "d": 0.5}).collect()
    mixing.mix_to_targets(docs.limit(0), labelled, targets).collect()
    mixing.mix_to_targets(documents(spark, ["one four five"] * 9), labelled, {"a": 0.5, "b": 0.5}).collect()
    assert "gets" in caplog.text


def test_the_mix_holds_the_texts(spark, tmp_path):
    docs = documents(spark, ["uno dos tres", "one two three", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_languages(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "rate", "copies"]
    assert sorted(mixed.select(*docs.columns).collect()) == sorted(docs.collect())


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_held_out_texts(spark, label):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("alpha beta gamma delta omega sigma".split(), k=20)) for _ in range(400)]
    # Made-up insults and shouting, for every second text.
    texts = [x + " dolt oaf dolt" if k % 2 else x.upper() if label == "quality" else x for k, x in enumerate(texts)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], f"doc_id long, {label} int")
    sample = labelled_sample(docs, labels, label, 1000, F.lit(1).cast("long"))
    fit, score = (fit_toxicity, toxicity) if label == "toxic" else (fit_quality, quality)
    found = {x.doc_id: x.s for x in docs.select("doc_id", score(fit(sample)).alias("s")).collect()}
    assert np.mean([(found[k] >= 0.5) == k % 2 for k in range(300, 400)]) > 0.95
    assert 0 <= found[400] <= 1
    untrained = docs.select(score(fit(sample.limit(0))).alias("s")).first().s
    assert untrained == pytest.approx(0.5, abs=0.05)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert near_duplicates(none).isEmpty() and remove_repeated_passages(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty() and quality_outliers.judge_quality(none).isEmpty()
