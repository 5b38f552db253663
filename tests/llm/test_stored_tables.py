"""Jobs over stored tables, all columns with a fixed meaning, against plain versions of what they state."""

import hashlib
import os
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from parklens.llm import contamination, embeddings, licenses, packing, secrets, simhash, tokens, urls
from tests.conftest import DATA_DIR
from tests.llm.test_corpus_search import VOCABULARY, check_packing
from tests.llm.test_training_data import grouped, plain_simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

pytestmark = pytest.mark.parametrize("root", [os.path.join(DATA_DIR, s) for s in ("sf0.001", "odd")
                                              if os.path.isdir(os.path.join(DATA_DIR, s))], ids=os.path.basename)


def read(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()  # only A-Z


def same_rows(found, columns, expected):
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == Counter(expected)


def test_token_digests(spark, root):
    library = Tokenizer.from_file(tokens.default_vocabulary())
    expected = []
    for row in read(root, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append((row["doc_id"], len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)),
                         sha(library.decode(ids, skip_special_tokens=False))))
    same_rows(tokens.run_token_digests(spark, root), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_benchmark_contamination(spark, root):
    windows = defaultdict(set)
    for item in read(root, "benchmark"):
        words = WORD.findall(lower(item["text"]))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    expected = []
    for row in read(root, "documents"):
        words = WORD.findall(lower(row["text"]))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(words[i:i + size])]
        expected.append((row["doc_id"], len(words), len(hit), len(items), sha(",".join(sorted(items))),
                         bool(hit) and 20 * len(hit) >= len(words)))
    same_rows(contamination.run_benchmark_contamination(spark, root),
              ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_simhash_duplicates(spark, root):
    prints = {}
    for row in read(root, "documents"):
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in plain_simhash(row["text"])]
        prints[row["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    groups = grouped(ids, [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3])
    same_rows(simhash.run_simhash_duplicates(spark, root), ["doc_id", "fingerprint", "component_id"],
              [(i, f"{prints[i]:016x}", groups[i]) for i in ids])


def test_embedding_duplicates(spark, root):
    by_label, links = defaultdict(list), Counter()
    rows = read(root, "embeddings")
    for row in rows:
        vector = row["embedding"]
        if row["label"] is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            unit = np.array(vector, float)
            by_label[row["label"], len(vector)].append((row["vec_id"], unit / np.linalg.norm(unit)))
    pairs = []
    for members in by_label.values():
        names, units = [i for i, _ in members], np.array([u for _, u in members])
        pairs += [(names[a], names[b]) for a, b in zip(*np.nonzero(units @ units.T >= 0.93), strict=True) if a < b]
    for a, b in pairs:
        links.update([a, b])
    groups = grouped([r["vec_id"] for r in rows], pairs)
    same_rows(embeddings.run_embedding_duplicates(spark, root), ["vec_id", "n_links", "component_id", "kept"],
              [(r["vec_id"], links[r["vec_id"]], groups[r["vec_id"]], groups[r["vec_id"]] == r["vec_id"]) for r in rows])


def test_secret_scan(spark, root):
    rules = [("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    expected, spans = [], {}
    for row in read(root, "documents"):
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, flags, group, least) in enumerate(rules)
                 for m in re.finditer(pattern, row["text"] or "", flags) if len(m[group]) >= least]
        texts = [text for _, _, text in sorted(found)]
        counts = Counter(order for _, order, _ in found)
        expected.append((row["doc_id"], counts[0], counts[1], counts[2], sha(",".join(texts))))
        spans[row["doc_id"]] = set(texts)
    scanned = secrets.run_secret_scan(spark, root)
    same_rows(scanned, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)
    assert all(spans[r.doc_id] <= set(r.spans.split(",")) for r in scanned.collect() if spans[r.doc_id])


def test_url_filter(spark, root):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    expected, decided = [], {}
    for row in read(root, "pages"):
        _, mark, rest = (row["url"] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if mark else ""
        path = re.split("[?#]", rest[len(host):])[0] if mark else ""
        host = lower(host)
        fitting = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fitting, key=len, default=None)
        expected.append((row["page_id"], host, path, rule))
        if rule:
            decided[row["page_id"]] = next(v for (h, p), v in rules.items() if h + p == rule)
    judged = urls.run_url_filter(spark, root)
    same_rows(judged, ["page_id", "host", "path", "rule"], expected)
    verdicts = {r.page_id: r.verdict for r in judged.collect()}
    assert set(verdicts.values()) <= {"allow", "block"} and decided.items() <= verdicts.items()


def test_license_scan(spark, root):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected, base = [], {}
    for row in read(root, "documents"):
        words = WORD.findall(lower(row["text"]))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places, labels = [i for i, _ in found], ",".join(sorted({label for _, label in found}))
        expected.append((row["doc_id"], len(words), len(found), min(places, default=None), max(places, default=None), labels))
        base[row["doc_id"]] = set(filter(None, labels.split(",")))
    scanned = licenses.run_license_scan(spark, root)
    same_rows(scanned, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    for row in scanned.collect():
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted(set(labels)) and base[row.doc_id] <= set(labels) and 0 <= row.score <= 1


def test_packed_sequences(spark, root):
    import zlib
    library = Tokenizer.from_file(VOCABULARY)
    expected = []
    for row in read(root, "documents"):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        stops = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        parts = [ids[max(0, stop - 1024):stop] for stop in stops]
        expected += [(row["doc_id"], n, max(0, stop - 1024), len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
                     for n, (stop, part) in enumerate(zip(stops, parts, strict=True))]
    packed = packing.run_packed_sequences(spark, root)
    same_rows(packed, ["doc_id", "piece", "start", "length", "ids_crc32"], expected)
    assert check_packing(packed.collect(), 1024) <= -(-sum(e[3] for e in expected) // 1024) * 1.03 + 2
