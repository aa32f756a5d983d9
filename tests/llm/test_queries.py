"""The ready text jobs on a small folder of made-up tables, against plain restatements of their results."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from flightline.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
QUESTION = "which of the seven grey rivers under the old stone bridge carries most salt to the northern sea"
JOBS = [
    queries.toxicity_scores, queries.document_token_counts, queries.page_verdicts, queries.quality_scores, queries.quality_verdicts,
    queries.near_duplicate_groups, queries.repeated_passage_report, queries.document_mix, queries.documents_without_repeated_lines,
    queries.benchmark_leaks, queries.fingerprint_groups, queries.token_alignment, corpus_pipeline.run,
]


def write(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables():
    """Made-up documents: clean ones, insults, junk, copies, a leaked question, odd texts, and one row that came twice."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijk", k=rng.randint(3, 8))) for _ in range(400)]

    def lines(count):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(count))

    clean = [lines(8) for _ in range(60)]
    insults = [x.replace(" ", " dolt ", 3) + " oaf" for x in (lines(8) for _ in range(40))]
    junk = [" ".join(rng.choices(["###", "$$$", "%%%", "BUY!!!", "<|>"], k=80)) for _ in range(40)]
    others = [clean[0], clean[1] + " end", clean[2].replace("\n", f"\n{QUESTION}\n", 1), lines(3) + "\n" + clean[3].split("\n")[4] + "\n" + lines(3)]
    texts = [*clean, *insults, *junk, *others, None, "", " \n", "Ünï 日本語", " ".join(rng.choices(words, k=30_000))]
    rows = [(k, x, "en", f"s{k % 3}", len(x or "")) for k, x in enumerate(texts)]
    labels = [(k, int(k < 100), int(60 <= k < 100)) for k in range(140)]
    urls = ["https://WWW.Example.com/en/1?x", "http://a.net/es/", "http://a.net/de?casino", "http://a.net/de/x#y", "x", None, "http://a.org/" + "a/" * 50_000]
    return {
        "documents": [*rows, rows[5]],
        "labels": labels,
        "pages": [(k, x, None) for k, x in enumerate(urls)],
        "benchmark": [(1, QUESTION), (2, None)],
    }


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("texts"), tables)


@pytest.fixture(scope="module")
def texts(tables):
    return {x[0]: x[1] for x in tables["documents"]}


@pytest.mark.parametrize(("job", "parts", "rest", "label"), [(queries.toxicity_scores, 4, 2, 2), (queries.quality_scores, 5, 0, 1)])
def test_scores_ignore_held_out_labels(spark, tables, folder, tmp_path, job, parts, rest, label):
    def held_out(key):
        return zlib.crc32(str(key).encode()) % parts == rest

    found = job(spark, folder).collect()
    assert Counter(x.doc_id for x in found) == Counter(x[0] for x in tables["documents"])
    for row in found:
        assert row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    truth = {x[0]: x[label] for x in tables["labels"]}
    judged = [x.predicted == truth[x.doc_id] for x in found if x.held_out and x.doc_id in truth]
    assert sum(judged) > 0.9 * len(judged)
    flipped = [(k, 1 - q, 1 - t) if held_out(k) else (k, q, t) for k, q, t in tables["labels"]]
    again = job(spark, write(spark, tmp_path / "flipped", {**tables, "labels": flipped})).collect()
    assert {x.doc_id: x.predicted for x in again} == {x.doc_id: x.predicted for x in found}


def test_token_counts(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    for row in queries.document_token_counts(spark, folder).collect():
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 512)


def test_page_verdicts(spark, folder):
    found = {x.page_id: (x.host, x.path[:6], x.rule, x.verdict) for x in queries.page_verdicts(spark, folder).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("a.net", "/es/", "net/es/", "block"),
        2: ("a.net", "/de", None, "block"),
        3: ("a.net", "/de/x", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("a.org", "/a/a/a", None, "allow"),
    }


def test_quality_verdicts(spark, folder, texts):
    for row in queries.quality_verdicts(spark, folder).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {at + step for at, x in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[x] > 1 for step in range(3)}
        filled = [x for x in text.split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {key: key for key in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {key: low if x == high else x for key, x in group.items()}
    for row in queries.near_duplicate_groups(spark, folder).collect():
        key = row.doc_id
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[key]), group[key], group[key] == key)


def test_repeated_passage_report(spark, folder, texts):
    found = {x.doc_id: x for x in queries.repeated_passage_report(spark, folder).collect()}
    seen = set()
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        windows = [data[at : at + 50] for at in range(len(data) - 49)]
        for at, window in enumerate(windows):
            if window in seen:
                gone[at : at + 50] = b"\1" * 50
        seen.update(windows)
        rest = bytes(x for x, out in zip(data, gone, strict=True) if not out)
        row = found[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", gone)))
        assert row.kept_sha256 == hashlib.sha256(rest).hexdigest()
    assert any(x.n_removed for x in found.values())


def test_lines_leaks_mix_and_fingerprints(spark, folder, texts):
    cut = {x.doc_id: x for x in queries.documents_without_repeated_lines(spark, folder).collect()}
    assert all(x.n_removed_chars == len(texts[k]) - len(x.text) for k, x in cut.items() if texts[k] is not None)
    assert cut[140].text == "" and cut[143].n_removed_chars == len(texts[3].split("\n")[4]) + 1
    assert {(x.doc_id, x.item_id) for x in queries.benchmark_leaks(spark, folder).collect()} == {(142, 1)}
    assert {x.doc_id for x in queries.document_mix(spark, folder).collect()} == set(texts)
    prints = {x.doc_id: x for x in queries.fingerprint_groups(spark, folder).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", x.fingerprint) for x in prints.values()) and prints[140].component_id == 0


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "rate", "copies"]
    rows = {x.doc_id: x for x in found.collect()}
    assert len(set(range(60)) - set(rows)) <= 1 and not set(rows) & {*range(100, 141), 142}
    assert all(x.n_chars == len(x.text) and x.text.strip() for x in rows.values())
    assert rows[0].text == texts[0] and texts[3].split("\n")[4] not in rows[143].text


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, write(spark, tmp_path / "none", {})).isEmpty()
