"""Repeated lines, phrases and spelling variants against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from sightline.llm import line_dedup, phrases, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, places string, n long, word string"


def documents(spark, rows):
    """Documents from (id, text, lang), with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, "extra", 7, "extra") for i, t, lang in rows], DOCS)


def kept_texts(rows, least_chars, least_documents):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    where = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                where[key(line)].add((i, text))
    last = {k: max(i for i, _ in v) for k, v in where.items() if len(v) >= least_documents}
    return [(i, "\n".join(x for x in (t or "").split("\n") if last.get(key(x), i) == i)) for i, t, _ in rows]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(1)
    lines = [f"line {i} " + "é" * (i % 9) for i in range(60)] + ["", "\t", "LINE 3 ", "  line 3", " line 3"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9))), "en") for i in range(150)]
    rows += [(200, None, None), (201, "", "en"), (202, "line 5 ééééé\n" * 20_000, "en"), rows[3], (3, "line 1 é", "en")]
    docs = documents(spark, rows).repartition(5)
    kept = line_dedup.drop_repeated_lines(docs, least_chars=6, least_documents=3)
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"], r["text"] or "") for r in kept.collect())
    assert got == sorted(kept_texts(rows, 6, 3))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_shard_asked_often_is_copied(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LOOKUPS", 7)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 3)
    rows = [(i, f"the same line\nline of pair {i // 2}\nline {i}", "en") for i in range(40)]
    kept = line_dedup.drop_repeated_lines(documents(spark, rows), least_chars=5, least_documents=2)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == kept_texts(rows, 5, 2)


def test_the_hash_of_line_keys_is_minimal_and_perfect():
    for size in (1, 2, 50_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64))
        found = line_dedup.slots(keys, *line_dedup.perfect_hash(keys))
        assert sorted(found.tolist()) == list(range(len(keys)))


def best_phrases(rows, least):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    often, inside = {k: n for k, n in counts.items() if n >= least}, set()
    for (lang, *words), n in often.items():
        for size in range(2, len(words)):
            parts = ((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
            inside.update(p for p in parts if 100 * n >= 80 * counts[p])
    found = defaultdict(list)
    for (lang, *words), a in often.items():
        if len(words) > 1 and (lang, *words) not in inside:
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, x in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(x), 1)
    )


def test_phrases_match_brute_force(spark):
    rng = random.Random(2)
    words = ["New", "york", "city", "the", "of", "straße", " ", "x" * 3000, "a.b", "end\n", "x\x00y"]
    rows = [(i, " ".join(rng.choices(words, range(11, 0, -1), k=60)), rng.choice(["en", "fr", None])) for i in range(80)]
    rows += [(100, None, "en"), (101, "", None), (102, " \t ", "xx"), (103, "new york " * 5000, "en"), rows[0]]
    got = phrases.collocations(documents(spark, rows).repartition(4), least=8)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 8)
    assert phrases.collocations(documents(spark, []), least=8).count() == 0


def variants(rows, errors):
    counts = Counter()
    for i, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            check = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            at = check % len(word)
            counts[word[:at] + word[at + 1 :] if check % errors == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(x, key=lambda b: (-counts[b], b)) for a, x in near.items() if x}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), counts[form[w]] if w in form else 0) for w, n in counts.items())


def test_spellings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 40)
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(120)] + ["zz" * 700, "zz" * 700 + "a"]
    rows = [(i, " ".join(rng.choices(stems, range(122, 0, -1), k=70)).upper().replace("É", "é"), "en") for i in range(60)]
    rows += [(i, "Colour colour-COLOR ÿÿÿÿÿ ÿÿÿÿa " * (1 + i % 3) + stems[-1] + " " + stems[-2], None) for i in range(100, 110)]
    rows += [(None, "colour " * 9, "en"), (300, None, "en"), (301, "", "en"), rows[0]]
    got = spelling.spelling_groups(spelling.word_counts(documents(spark, rows).repartition(4), errors=7))
    found = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in got.collect())
    assert found == variants(rows, 7)
    assert sum(r[4] for r in found) > 100
    assert spelling.spelling_groups(spelling.word_counts(documents(spark, []))).count() == 0


def test_digests_of_the_reports(spark, sf001):
    """The columns that the reports derive from the operators' results."""
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    want = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in kept_texts(rows, 40, 5)}
    got = line_dedup.documents_without_repeated_lines(spark, sf001).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in got} == want
    assert all(r["n_lines"] >= r["n_dropped"] >= 0 for r in got)
    assert sorted(map(tuple, phrases.document_collocations(spark, sf001).collect())) == best_phrases(rows, 30)
