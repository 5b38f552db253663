"""The training-data operators against plain versions, exact round trips and held-out labels.

All texts, vectors and credentials here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parklens.llm import contamination, embeddings, language, licenses, quality, secrets, simhash, tokens, toxicity, urls

# Empty, blank, very long, repeated and non-Latin texts.
ODD = [None, "", " \n", "a", "a", "word " * 30_000, "Ünï çødé Σ 東京 😀 ½", "<|endoftext|> x", "x\x00y\x1f", "!!! ???"]


def sentences(seed, count, words):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 9)))
                     for _ in range(words)) for _ in range(count)]


def frame(spark, texts):
    """Documents with an extra column whose name clashes with results of the operators."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def root_of(groups, x):
    while groups[x] != x:
        x = groups[x]
    return x


def grouped(ids, links):
    groups = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((root_of(groups, a), root_of(groups, b)))
        groups[high] = low
    return {i: root_of(groups, i) for i in ids}


def test_tokens_match_the_tokenizers_library(spark):
    vocabulary = tokens.default_vocabulary()
    library = Tokenizer.from_file(vocabulary)
    texts = ODD + ["It's THE-end of 1234 worlds; they'll café", "a" * 50, "abab" * 9] + sentences(1, 60, 20)
    coded = tokens.decode(tokens.encode(frame(spark, texts), vocabulary), vocabulary)
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.score == "extra"
    at_once = tokens.round_trip(frame(spark, texts), vocabulary)
    assert at_once.columns == coded.columns
    assert sorted(at_once.collect()) == sorted(coded.collect())


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []


def test_simhash_fingerprints_and_groups(spark):
    import xxhash
    texts = ODD + sentences(2, 12, 200)
    texts += [t + " end" for t in texts[-12:]] + [texts[-1].upper()]
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = {}
    for i, text in enumerate(texts):
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in plain_simhash(text)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint % 2 ** 64 == prints[i]
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in rows.items()} == grouped(prints, links)
    assert simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_threshold_allocation_loses_no_pair():
    rng = np.random.default_rng(4)
    for rows in (10, 10 ** 6, 10 ** 12):
        bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
        plan = simhash.plan_search(rows, bits.T @ bits * rows / 500, 3)
        for _ in range(300):
            differing = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(differing & mask % 2 ** 64 in {f % 2 ** 64 for f in flips} for mask, flips in plan)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    vectors = [(centre + rng.normal(size=8) * s).tolist() for s in (0.02, 0.15, 0.3) for _ in range(40)]
    vectors += rng.normal(size=(60, 8)).tolist() + [vectors[0]] * 5
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [None, 1.0], [1.0, 2.0], [1e300, 2e300]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    rows += [(2000, vectors[0], None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}

    def linked(a, b):
        if a[2] != b[2] or a[2] is None or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v[1]) / np.abs(v[1]).max() for v in (a, b))
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    fit = [r for r in rows if r[0] < 1000 or r[0] in (1005, 1006)]
    links = [(a[0], b[0]) for a in fit for b in fit if a[0] < b[0] and linked(a, b)]
    groups = grouped([r[0] for r in rows], links)
    assert got == {i: (sum(i in link for link in links), groups[i]) for i in groups}


@pytest.mark.parametrize("common", [0.0, 0.7, 0.85])
def test_embedding_pairs_are_found_in_crowded_labels(spark, common):
    """Pairs just above the threshold, among vectors whose mean cosine is ``common``."""
    rng = np.random.default_rng(5)

    def units(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    centre = units(rng.normal(size=(1, 64)))
    vectors = units(math.sqrt(common) * centre + math.sqrt(1 - common) * units(rng.normal(size=(6_000, 64))))
    first = vectors[:500]
    aside = rng.normal(size=first.shape)
    aside = units(aside - (aside * first).sum(1, keepdims=True) * first)
    vectors = np.r_[vectors, 0.932 * first + math.sqrt(1 - 0.932 ** 2) * aside]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    component = {r.vec_id: r.component_id for r in found.collect()}
    assert sum(component[i] == component[6_000 + i] for i in range(500)) >= 0.99 * 500


def test_embedding_links_across_tasks(spark, monkeypatch):
    """Labels of three similar vectors each, some of them on the edges of tasks."""
    monkeypatch.setattr(embeddings, "ROWS_PER_TASK", 40)
    rng = np.random.default_rng(6)
    rows = [(3 * i + j, (v + 0.01 * rng.normal(size=8)).tolist(), i)
            for i, v in enumerate(rng.normal(size=(200, 8))) for j in range(3)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: r.component_id for r in found.collect()} == {i: i - i % 3 for i in range(600)}


def test_contamination_matches_window_by_window_search(spark):
    items = sentences(5, 6, 30) + ["only four words here", "", None, "one"]
    items.append(items[0])
    texts = ODD + [items[0], f"Before {items[1].upper()} after", " ".join(items[2].split()[:12]),
                   "x " + items[2][:-30] + " y " + items[3], "Only, four; WORDS here! and one", items[4] * 2] + sentences(6, 5, 50)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in contamination.find_benchmark_words(frame(spark, texts), benchmark).collect():
        have, hit, named = words(texts[row.doc_id]), set(), set()
        for number, item in enumerate(items):
            w = words(item)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k:k + 13]
                for at in (i for i, first in enumerate(have) if first == window[0] and have[i:i + len(window)] == window):
                    hit.update(range(at, at + len(window)))
                    named.add(str(number))
        assert (row.n_words, row.n_hit, row["items"]) == (len(have), len(hit), sorted(named))
    nothing = contamination.find_benchmark_words(frame(spark, texts), benchmark.limit(0))
    assert nothing.where("n_hit > 0").count() == 0 and nothing.count() == len(texts)


def test_secret_ledger_scans_new_contents_only(spark, scratch):
    ledger = os.path.join(scratch, "ledger")
    # Invented credentials.
    texts = ODD + ['api_key = "abcdef123456"', "😀 token: ab secret=xyz123456", "AKIA" + "Z9" * 10, "f" * 24 + " " + "a" * 23]
    first = {r.doc_id: r for r in secrets.scan(frame(spark, texts), ledger).collect()}
    spans = {i: [(f.kind, texts[i][f.start:f.end]) for f in r.findings] for i, r in first.items() if r.findings}
    n = len(ODD)
    assert spans == {n: [("assign", 'api_key = "abcdef123456')], n + 1: [("assign", "secret=xyz123456")],
                     n + 2: [("access", texts[n + 2])], n + 3: [("hex", "f" * 24)]}
    before = secrets.read_ledger(spark, ledger).count()
    assert before == len({t or "" for t in texts})
    again = secrets.scan(frame(spark, [*texts, "password=hunter22"]), ledger)
    assert secrets.read_ledger(spark, ledger).count() == before + 1
    clean = {r.doc_id: r.text for r in secrets.redact(
        frame(spark, [*texts, "password=hunter22"]).join(again.select("doc_id", "findings"), "doc_id")).collect()}
    assert clean[n + 1] == "😀 token: ab [secret]" and clean[n + 4] == "[secret]" and clean[0] is None


def test_secrets_of_rows_with_missing_or_repeated_keys(spark, scratch):
    # Invented credentials.
    rows = [(1, "token=abcdef1"), (1, "nothing here"), (1, "token=abcdef1"), (None, "secret=abcdef2"), (None, "clean"), (None, "secret=abcdef2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.scan(docs, os.path.join(scratch, "repeats")).collect()
    assert sorted((r.doc_id or 0, len(r.findings)) for r in found) == [(0, 0), (0, 1), (0, 1), (1, 0), (1, 1), (1, 1)]


def test_url_verdicts_reach_aliases(spark):
    pages = [(1, "http://a.example.com/de/x", ""), (2, "http://other.test/1", '<LINK rel="canonical" href="http://spam.net/q">'),
             (3, "http://third.test/", '<meta http-equiv=refresh content="0; url=http://other.test/1?utm_source=f">'),
             (4, "http://fine.test/a", '<link href="//www.example.org/fr/" rel=canonical>'),
             (5, "http://fourth.test", '<link rel="canonical" href="http://fine.test/a"><meta http-equiv="refresh" content="1;URL=http://spam.net/">'),
             (6, None, None), (7, "no scheme", ""), (8, "HTTP://Sub.Example.NET/en/1?x#y", ""), (9, "http://net", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(table, urls.page_links(table)).collect()}
    assert got[1] == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert got[8] == ("sub.example.net", "/en/1", "example.net/en/", "allow")
    assert got[6] == got[7] == ("", "", None, "allow") and got[9] == ("net", "", None, "allow")
    # 2 and 3 lead to a blocked address; 4 and 5 share their group with an allowed one.
    assert [got[i][3] for i in (4, 5)] == ["allow", "allow"] and got[2][2] is None


def test_url_blocks_without_an_allowed_alias(spark):
    pages = [(2, "http://other.test/1", '<link rel="canonical" href="http://spam.net/q">'),
             (3, "http://third.test/", '<meta http-equiv=refresh content="0; url=http://other.test/1?utm_source=f">')]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in urls.judge(table, urls.page_links(table)).collect()} == {"block"}


def test_url_targets_are_resolved_against_the_page(spark):
    own = "http://a.test/x/y/page?q=1"
    stated = {"p.html": "a.test/x/y/p.html", "./p": "a.test/x/y/p", "../p": "a.test/x/p", "../../../../p": "a.test/p", "..": "a.test/x",
              "?id=3": "a.test/x/y/page?id=3", "#top": "a.test/x/y/page?q=1", "/p/../r?s=/../t": "a.test/r?s=/../t",
              "//b.test/p": "b.test/p", "https://b.test/p": "b.test/p", "mailto:someone": None}
    pages = [(own, f'<link rel="canonical" href="{s}">') for s in stated] + [("http://c.test", '<link rel=canonical href="p">')]
    links = urls.page_links(spark.createDataFrame(pages, "url string, html string"))
    assert [r[0] for r in links.select(urls.address_of(links.target)).collect()] == [*stated.values(), "c.test/p"]


def test_url_verdicts_follow_relative_targets(spark):
    pages = [(1, "http://a.test/x/one", '<link rel="canonical" href="two">'),
             (2, "http://a.test/x/two", '<link rel="canonical" href="http://spam.net/">')]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in urls.judge(table, urls.page_links(table)).collect()} == {"block"}


def test_licenses_quoted_in_part(spark):
    warranty = ("The software is provided as is, without warranty of any kind, express or implied, including but not "
                "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
                "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, "
                "whether in an action of contract, tort or otherwise, arising from, out of or in connection with the "
                "software or the use or other dealings in the software.")
    waiver = ("No trademark or patent rights held by Affirmer are waived, abandoned, surrendered, licensed or otherwise "
              "affected by this document.")
    docs = frame(spark, ["Before. " + warranty, waiver, "own words of a house license"])
    assert [{s.label for s in r.scan.licenses} for r in licenses.scan(docs).collect()] == [{"mit"}, {"cc0"}, set()]
    own = licenses.scan(docs, templates=[("house", "words of a house license")]).collect()
    assert [[s.label for s in r.scan.licenses] for r in own] == [[], [], ["house"]]


def test_license_phrases_and_spans(spark):
    mit = licenses.TEMPLATES["mit"]
    texts = ODD + ["All rights reserved. All Rights Reserved", "GNU General Public License; cc-by 4.0", mit.upper(),
                   mit.replace("free of charge", "gratis"), "all rights all rights reserved", mit[:60]]
    rows = {r.doc_id: r.scan for r in licenses.scan(frame(spark, texts)).collect()}
    n = len(ODD)
    assert [tuple(p) for p in rows[n].phrases] == [("reserved", 0), ("reserved", 3)]
    assert {p.label for p in rows[n + 1].phrases} == {"gpl", "cc-by"}
    assert [(s.label, s.first, s.coverage) for s in rows[n + 2].licenses] == [("mit", 0, 1.0)]
    assert [s.label for s in rows[n + 3].licenses] == ["mit"] and rows[n + 3].licenses[0].coverage < 1
    assert [tuple(p) for p in rows[n + 4].phrases] == [("reserved", 2)] and not rows[n + 5].licenses
    assert rows[0].n_words == 0 and rows[5].n_words == 30_000


@pytest.mark.parametrize("job,label,least", [(quality.run_quality, "quality", 0.97), (toxicity.run_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, data_root, job, label, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{data_root}/labels.parquet").collect()}
    rows = [r for r in job(spark, data_root).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) >= least


def test_toxicity_learns_from_all_words(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: (texts, labels))
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(7_000)))], "doc_id long, text string")
    texts, labels = toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert len(texts[0]) == 7_000 and labels == [1]


def test_languages_on_held_out_rows(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.run_language_identification(spark, data_root).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.98


@pytest.fixture()
def data_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_scores_of_odd_texts(spark):
    docs = frame(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score(docs, quality.train(docs, none)).collect()} == {0.5}
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, toxicity.train(docs, none)).collect())
    learnt = language.learn_prototypes(spark.createDataFrame(
        [(1, "the cat", "en"), (2, None, "fr"), (3, "x", None)], "doc_id long, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, learnt).collect()}
    assert list(learnt) == ["en"] and [found[i] for i in (0, 1, 2, 3, 9)] == ["und", "und", "und", "en", "und"]


def test_pipeline_stages_with_missing_and_repeated_ids(spark, scratch):
    passage, *clean = sentences(10, 5, 40)
    rows = [(1, clean[0]), (1, clean[0]), (None, clean[1]), (None, clean[1]), (None, clean[2]), (3, clean[2] + " end"),
            (None, passage), (None, clean[3] + " password=hunter22x")]  # an invented credential
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    root = os.path.join(scratch, "missing-ids")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    once = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    texts = [r.text for r in once.collect()]
    assert once.columns == docs.columns and len(texts) == len(set(texts)) and {clean[0], clean[1], passage} <= set(texts)
    assert passage not in {r.text for r in corpus_pipeline.drop_contaminated(spark, docs, root).collect()}
    assert corpus_pipeline.drop_contaminated(spark, docs, root).count() == len(rows) - 1
    safe = [r.text for r in corpus_pipeline.redact_secrets(spark, docs, root).collect()]
    assert len(safe) == len(rows) and clean[3] + " [secret]" in safe


def test_pipeline_stages_with_clashing_ids(spark, scratch):
    passage, *clean = sentences(11, 4, 40)
    rows = [(7, clean[0]), (7, clean[1]), (7, passage), (7, clean[1]), (9, clean[2]), (8, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = os.path.join(scratch, "clashing-ids")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert sorted(map(tuple, once.collect())) == sorted([*rows[:3], rows[5]])
    left = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert sorted(map(tuple, left.collect())) == sorted(r for r in rows if r[1] != passage)


def test_pipeline_stages_without_languages_and_with_clashing_names(spark, scratch):
    passage, *clean = sentences(12, 4, 40)
    texts = [clean[0], clean[0], passage, clean[1] + " token=made-up-value", None, "12 !"]
    names = ["key", "_key", "doc", "blob", "score", "findings", "stays"]
    docs = spark.createDataFrame([(i, t, None, None, 1, *[70 + n for n in range(len(names))]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} int" for n in names))
    root = os.path.join(scratch, "clashing-names")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    left = {corpus_pipeline.keep_known_languages: [0, 1, 2, 3], corpus_pipeline.drop_near_duplicates: [0, 2, 3, 4, 5],
            corpus_pipeline.drop_contaminated: [0, 1, 3, 4, 5], corpus_pipeline.redact_secrets: [0, 1, 2, 3, 4, 5]}
    for stage, kept in left.items():
        rows = stage(spark, docs, root)
        assert rows.schema.simpleString() == docs.schema.simpleString()
        assert sorted(r.doc_id for r in rows.collect()) == kept
        assert {tuple(r)[5:] for r in rows.collect()} == {tuple(range(70, 77))}
    assert corpus_pipeline.tokenize(spark, docs, root).count() == 6


def test_pipeline_keeps_clean_documents(spark, scratch):
    benchmark = sentences(8, 2, 20)
    clean = sentences(9, 12, 40)
    texts = [*clean, clean[0], benchmark[0], None, "123 !!", clean[1] + " password=hunter22x"]
    root = os.path.join(scratch, "corpus")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(enumerate(benchmark)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(range(12)) <= set(rows) and not {12, 13, 14, 15} & set(rows)
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in rows.values())
    assert hashlib.sha256(bytes(rows[2].token_ids)).digest() == hashlib.sha256(
        tokens.automaton(open(tokens.default_vocabulary()).read()).encode(clean[2])).digest()
