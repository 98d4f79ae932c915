"""Collocations, resampling and the shingle join against plain versions of the same rules."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from meterflow.llm import queries
from meterflow.llm.collocations import collocations
from meterflow.llm.importance import resample
from meterflow.llm.jaccard_join import similar_documents

SCHEMA = "doc_id bigint, text string, lang string, rank string, bits int"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
FOLDERS = ["sf0.001", "odd"]


def rows_of(spark, folder):
    return [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]


def plain_collocations(docs, most=4, least=30, top=2000, share=80):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {
            p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= share * found[p[i:j]]
        }
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, _, left, right = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_collocations_equal_those_counted_one_by_one(spark, root, folder):
    found = queries.phrase_collocations(spark, f"{root}/{folder}")
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows_of(spark, f"{root}/{folder}"))


def test_collocations_of_odd_rows(spark):
    texts = ["a b a b, A\tB c\nd", "a\x00 b\x01 a\x00 b\x01", "", None, "x y " * 3000, "one", "a b a b, A\tB c\nd", " . ; "]
    docs = [(i, text, lang, "old", 1) for i, text in enumerate(texts) for lang in ("en", None, "d\x00e")]
    found = collocations(spark.createDataFrame(docs, SCHEMA), least=2, top=5)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(docs, least=2, top=5)
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def plain_resample(docs, target, longest=1, least_words=20, drawn=10):
    def read(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    corpus, aim = (Counter(b for text in texts for b in read(text)[1]) for texts in ([d[1] for d in docs], target))
    whole, part = sum(corpus.values()) + 10000, sum(aim.values()) + 10000
    gain = [math.floor(1000 * math.log((aim[b] + 1) * whole / ((corpus[b] + 1) * part))) for b in range(10000)]
    out, fit = [], []
    for doc, text, *_ in docs:
        words, found = read(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), None])
        if words >= least_words:
            fit.append(out[-1])
    fit.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(fit[: drawn * len(fit) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("folder", FOLDERS)
def test_drawn_documents_equal_a_plain_draw(spark, root, folder):
    found = queries.benchmark_like_documents(spark, f"{root}/{folder}")
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    target = [r.text for r in spark.read.parquet(f"{root}/{folder}/benchmark.parquet").collect()]
    assert Counter(map(tuple, found.collect())) == plain_resample(rows_of(spark, f"{root}/{folder}"), target)


def test_runs_across_lines_and_odd_rows_count_once(spark):
    texts = ["same line\nsame line\nSame Line", "a\nb\nc d", None, "", "Überall\x7fé 12", "w " * 5000, "a\nb\nc d"]
    docs = [(i if i != 5 else None, text, "en", "old", 1) for i, text in enumerate(texts * 3)]
    target = spark.createDataFrame([("same line a b",), (None,)], "text string")
    found = resample(spark.createDataFrame(docs, SCHEMA), target, longest=3, least_words=2, drawn=50)
    assert Counter(map(tuple, found.collect())) == plain_resample(docs, ["same line a b", None], 3, 2, 50)
    assert resample(spark.createDataFrame([], SCHEMA), target).collect() == []


def plain_groups(docs, length=5, similarity=80):
    sets = {}
    for doc, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))} if words else set()
    group = {doc: doc for doc in sets}
    near = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) > 0]
    while True:
        before = dict(group)
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return sorted((doc, len(found), group[doc]) for doc, found in sets.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_groups_equal_those_of_all_pairs(spark, root, folder):
    found = queries.similar_documents(spark, f"{root}/{folder}")
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(rows_of(spark, f"{root}/{folder}"))


def test_groups_of_small_sets_chains_and_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[i : i + size]) for size in (1, 3, 5, 9, 10, 11, 13, 16, 40) for i in range(4)]
    texts += [" ".join([*words[:50], *(f"{i}x{j}" for j in range(i % 7))]) for i in range(40)]  # near copies of one text
    texts += [None, "", " \n\t", "W1", "w1", texts[0], "long " * 20000 + "end", "long " * 20000]
    docs = [(i, text, "en", "old", 1) for i, text in enumerate(texts)]
    found = similar_documents(spark.createDataFrame(docs, SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(docs)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    unnamed = similar_documents(spark.createDataFrame([(None, "a b", "en", "", 1), (4, "a b", "en", "", 1), (None, "c", "en", "", 1)], SCHEMA))
    assert Counter(map(tuple, unnamed.collect())) == Counter([(None, 1, 4), (4, 1, 4), (None, 1, None)])
