"""The corpus operators against plain versions on small rows. All texts, names, numbers and
web pages here are made up for the tests."""

import base64
import datetime as dt
import hashlib
import io
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from meterflow.llm import decontamination, edit_fingerprints, language_id, line_dedup, mixing, pseudonyms
from meterflow.llm import simhash, toxicity, url_filter, warc
from meterflow.llm.components import connected_components
from meterflow.llm.texts import sampled_rows, utf8

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {"en": "the of and house water under night seven".split(), "de": "der und über Haus Wasser sieben Nacht nicht".split()}


def prose(lang: str, n: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages with odd rows: nulls, an empty, a repeated and a long one."""
    rows = [(i, prose("en" if i % 2 else "de", 40 + i, i), "en" if i % 2 else "de", f"s{i % 3}", 1) for i in range(30)]
    rows += [rows[3], (40, None, None, None, None), (41, "", "en", "s0", 0), (None, prose("en", 50, 7), "en", None, 5)]
    rows += [(42, prose("de", 20_000, 9), "de", "s1", 9), (43, "12 34 !!", "en", "s0", 8)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("mine")).cache()


def test_code_lengths_equal_those_of_a_plain_context_tree(spark):
    texts = {"en": prose("en", 60, 1), "de": prose("de", 60, 2)}
    model = language_id.train_language_model(spark.createDataFrame(list(texts.items()), "lang string, text string"))
    probes = [prose("en", 30, 5), prose("de", 30, 6), "Ω?", ""]
    bits = model.code_lengths(*utf8(pa.array(probes)))
    order = language_id.ORDER
    for i, lang in enumerate(model.languages):
        seen = defaultdict(Counter)
        known = bytes(order) + texts[lang].encode()
        for end in range(order, len(known)):
            for k in range(order + 1):
                seen[known[end - k : end]][known[end]] += 1
        for j, probe in enumerate(probes):
            line, total = bytes(order) + probe.encode(), 0.0
            for end in range(order, len(line)):
                for k in range(order, -1, -1):
                    after = seen.get(line[end - k : end])
                    if after and line[end] in after:
                        total -= np.log2(after[line[end]] / (after.total() + len(after)))
                        break
                    total -= np.log2(len(after) / (after.total() + len(after))) if after else 0
                else:
                    total += 8
            assert bits[i, j] == pytest.approx(total, rel=1e-4, abs=1e-3)


def test_languages_of_unseen_and_odd_texts(spark, docs):
    model = language_id.train_language_model(docs.where("doc_id < 15"))
    found = language_id.identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.lang_pred == ("und" if row.doc_id in (40, 41, 43) else row.lang) and 0 <= row.score <= 1
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert language_id.identify_languages(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="no labelled text"):
        language_id.train_language_model(docs.limit(0))


def test_edited_text_and_likeness(spark, docs):
    ids = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in edit_fingerprints.fingerprint_with_edits(ids).collect()}
    rows = sorted((r.doc_id, r.text or "") for r in ids.collect())
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert found[doc].n_chars == len(text)
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc].near_edited > 0.45 and len(found[doc].fingerprint) == edit_fingerprints.BITS // 4
    assert edit_fingerprints.fingerprint_with_edits(docs).count() == docs.count()
    same = edit_fingerprints.walk(pa.array(["häuser am see", None, "häuser am see", ""]))
    assert (same[0] == same[2]).all() and not same[1].any() and not same[3].any()


def test_near_texts_are_those_of_all_pairs(spark, monkeypatch):
    texts = {i: prose("en", 300, i) for i in range(0, 60, 3)}
    for i in list(texts):  # a copy, and a text with another last word, far from it by id
        texts |= {1001 + i: texts[i], 2002 + i: texts[i].rsplit(" ", 1)[0] + " harbour"}
    ids = sorted(texts)
    prints = edit_fingerprints.walk(pa.array([texts[i] for i in ids])).view(np.uint64)
    least = {}
    for i, bits in zip(ids, map(tuple, prints.tolist()), strict=True):
        least.setdefault(bits, i)
    expected = {(i, least[tuple(b)]) for i, b in zip(ids, prints.tolist(), strict=True)} - {(i, i) for i in ids}
    for a, i in least.items():
        expected |= {(i, j) for b, j in least.items() if i > j and sum((x ^ y).bit_count() for x, y in zip(a, b, strict=True)) <= 8}
    df = spark.createDataFrame([*texts.items(), (None, texts[0])], "doc_id bigint, text string")
    for together in (1000, 1):
        monkeypatch.setattr(edit_fingerprints, "_TOGETHER", together)
        found = [(r.doc_id, r.near_id) for r in edit_fingerprints.near_texts(df).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert {(1001 + i, i) for i in range(0, 60, 3)} <= expected and any(i > 2000 for i, _ in expected)


def plain_simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups_equal_those_of_all_pairs(spark, docs):
    draw = random.Random(3)
    prints = {plain_simhash(prose("en", 9, i)) for i in range(40)}
    for _ in range(200):  # chains of fingerprints some bits apart
        flipped = sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
        prints.add(draw.choice(sorted(prints)) ^ flipped)
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                root[max(find(a), find(b))] = min(find(a), find(b))
    edges = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits bigint"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: find(p) for p in prints}
    groups = simhash.near_duplicates(docs).collect()
    texts = {(r.doc_id, plain_simhash(r.text)) for r in docs.collect()}
    assert {(r.doc_id, r.bits & (2**64 - 1)) for r in groups} == texts and len(groups) == docs.count()
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r.component_id for r in groups} | {None})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_links_at_an_odd_distance(spark):
    prints = spark.createDataFrame([(4,), (10,), (12,), (14,)], "bits bigint")
    found = connected_components(simhash.linked_fingerprints(prints, 1)).collect()
    assert {(r.node, r.component) for r in found} == {(10, 4), (12, 4), (14, 4)}


def test_pseudonyms_keep_format_and_links(spark):
    permuter = pseudonyms.Permuter(b"test")
    assert len({permuter.permute(i, 1000, "t") for i in range(1000)}) == 1000
    text = "Card 4539578763621486, born 1980-02-29 or 25/12/1990, +1 (444) 555-4984, kim.7@mail.example.com, 21.17.22.10."
    rows = [(1, text), (2, f"Again {text}"), (3, None), (4, "Room 1234567, 4539578763621487, 31/02/2000, 999.1.1.1"), (5, "")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    assert found[2].text == f"Again {found[1].text}" and found[3].text is None
    assert found[4].text == rows[3][1] and not found[4].replaced and found[5].text == ""
    assert dict(found[1].replaced) == {"card": 1, "date": 2, "phone": 1, "email": 1, "ip": 1}
    assert re.sub("[a-z]", "a", re.sub("[0-9]", "9", found[1].text)).count("9") >= 50
    for value in re.findall(r"[\w.@+-]*\d[\w.@-]*\d", text):
        assert len(value) < 6 or value not in found[1].text
    card = re.search(r"Card (\d+)", found[1].text)[1]
    assert pseudonyms._luhn(card[:-1]) == int(card[-1])


def test_a_date_has_one_pseudonym_in_all_notations():
    permuter = pseudonyms.Permuter(b"test")
    for day in (dt.date(2020, 12, 25), dt.date(2020, 3, 7)):
        forms = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y" if day.day > 12 else "%m/%d/%Y", "%m/%d/%Y"]
        new = {dt.datetime.strptime(pseudonyms.pseudonym("date", day.strftime(f), permuter), f).date() for f in forms}
        assert len(new) == 1 and new != {day}


@pytest.mark.parametrize("unit", ["在九月的7日我们去了河边的老房子看望他们的家人和朋友并且一起吃了午饭。", "iVBORw0KGgo7AAANSUhEUg", "a.1.", "1@"])
def test_long_texts_without_spaces_take_linear_time(unit):
    permuter = pseudonyms.Permuter(b"test")
    hide = lambda text: pseudonyms.hide_personal_data(text, lambda kind, found: pseudonyms.pseudonym(kind, found, permuter))
    started = time.process_time()
    text, kinds = hide(unit * (1_000_000 // len(unit)) + " to kim.7@mail.example.com")
    assert time.process_time() - started < 20
    assert kinds["email"] == 1 and "kim.7@" not in text


def test_mix_meets_the_target_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id < 5000, 'big', if(id < 5900, 'mid', null)) as source", "1 as copy")
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(1500, rel=0.1) and counts["mid"] == pytest.approx(1500, rel=0.1)
    assert counts[None] == pytest.approx(3000, rel=0.1)
    assert mixed.groupBy("doc_id").agg((F.max("copy") == F.count("*")).alias("whole")).where("not whole").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    low, steps = mixing.poisson_steps(400.0)
    assert low + sum(1 - np.array(steps)) == pytest.approx(400, abs=1e-6)


def test_repeated_passages_go_but_the_first(spark):
    passage = ("Quiet rivers carry old stones down. " * 1 + "Many small boats wait near the harbour wall at dawn. "
               "Nobody counts the gulls that follow them out to the open sea. Later the fog comes back and hides all of it from view.")
    rows = [(3, f"Third text goes on {passage} and ends here."), (1, f"First. {passage} Last."), (2, passage), (4, None), (5, ""),
            (6, "Short line.\nShort line.\n"), (7, f"{passage}\nOwn words.\n{passage}"), (None, passage)]
    df = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars int")
    found = {r.doc_id: r for r in line_dedup.delete_repeated_lines(df).collect()}
    assert found[1].text == rows[1][1] and found[3].text == "Third text goes on and ends here."
    assert (found[2].text, found[4].text, found[5].text, found[None].text) == ("", None, "", "")
    assert found[6].text == rows[5][1] and found[7].text.strip() == "Own words." and found[7].n_chars == len(found[7].text)
    assert df.where(line_dedup.join_lines(line_dedup.cut_lines(F.col("text"))) != F.col("text")).count() == 0
    assert line_dedup.delete_repeated_lines(df.limit(0)).count() == 0


def test_a_passage_taken_from_mid_sentence_goes(spark):
    first = ("Before dawn, when the last lamps went out, the old ferry left the quay with nine people and a dog on board, "
             "slowly at first, then faster as the tide took hold, past the grey walls of the fort, past the empty market, "
             "and out to where the water turned from brown to green, which nobody on board had ever seen before.")
    words = first.split()
    rows = [(1, first), (2, f"some other text has here {' '.join(words[2:-3])} nothing more to say")]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert found[0].text == first and len(found[1].text) < len(first) / 3
    assert found[1].text.startswith("some other text has here") and found[1].text.endswith("nothing more to say")


def test_lines_that_repeat_without_a_break_go_but_the_first(spark):
    block = "Read more\n" * 500
    rows = [(1, f"Top of the page\n{block}End of the page"), (2, f"Another page\n{block}"), (3, "Read more\n" * 10)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == [
        "Top of the page Read more End of the page".split(), ["Another", "page"], ["Read", "more"] * 10
    ]


def test_a_passage_goes_though_its_sentences_occur_apart_before(spark):
    a = "The old ferry crosses the wide bay each morning with nine people and a dog on board. "
    b = "Nobody on the far shore has ever asked where all of them go after the market closes. "
    rows = [(1, f"One. {a}Two."), (2, f"Three. {b}Four."), (3, f"Five. {a}{b}Six."), (4, f"Seven. {a}{b}Eight.")]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0][1], rows[1][1], rows[2][1], "Seven. Eight."]


def test_deleted_lines_equal_those_of_all_runs(spark):
    draw = random.Random(5)
    lines = [f"{c}{'x' * draw.choice([3, 20, 50, 90, 170])}" for c in "abcdefgh"]
    texts = [[draw.choice(lines) for _ in range(draw.randint(1, 14))] for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        gone = set()
        for end in range(1, len(text) + 1):
            for start in range(end):
                run = tuple(text[start:end])
                if sum(len(x) + 1 for x in run) >= line_dedup.LEAST_BYTES:
                    if run in seen or any(tuple(text[i : i + len(run)]) == run for i in range(start)):
                        gone |= set(range(start, end))
        seen |= {tuple(text[i:j]) for j in range(len(text) + 1) for i in range(j)}
        expected.append([x for i, x in enumerate(text) if i not in gone])
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = line_dedup.delete_repeated_lines(df).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == expected and 0 < sum(map(len, expected)) < sum(map(len, texts))


def test_benchmark_items_are_found_with_edits(spark):
    draw = random.Random(1)
    for _ in range(200):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.closest(item, text)[0] == min(row)
    item = "How many boats left the old harbour before the storm came in?"
    rows = [(1, f"x {item} y"), (2, f"a {item.upper().replace('BOATS', 'BOAT')}"), (3, item[:30]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, item), (8, None), (7, "how"), (6, "")], "item_id bigint, text string")
    found = decontamination.find_benchmark_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 9, 0), (2, 9, 1), (1, 7, 0), (2, 7, 0), (3, 7, 0)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 4, 5]
    assert decontamination.find_benchmark_items(docs, bench.limit(0)).count() == 0
    assert {r.passage for r in found if r.item_id == 9} == {item.lower(), item.lower().replace("boats", "boat")}


def test_short_benchmark_items_match_whole_words_only(spark):
    rows = [(1, "So what is 7 * 8? Tell me."), (2, "somewhat is 7 * 8?"), (3, "What is 7 * 8?"), (4, "what is 7 * 9?"), (5, "a 17 * 8")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "What is 7 * 8?"), (2, "7 * 8")], "item_id bigint, text string")
    found = decontamination.find_benchmark_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 1), (1, 2), (2, 2), (3, 2)}
    assert decontamination.drop_contaminated(docs, bench).count() == 5


def test_no_value_is_lost_to_long_texts(spark):
    rows = [("de", prose("de", 3000, 1)), ("fr", ""), ("fr", None)] + [("en", prose("en", 20, i)) for i in range(300)]
    for salt in range(5):
        df = spark.createDataFrame([(lang, text and f"{salt} {text}") for lang, text in rows], "lang string, text string")
        sample = sampled_rows(df, 1000, "lang").groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()
        sizes = {r.lang: r.chars for r in sample}
        assert sizes["de"] == 1000 and 300 < sizes["en"] < 3000


def test_toxic_sentences_are_located(spark, docs):
    rows = [(i, ". ".join([prose("en", 8, i), prose("en", 8, i + 900) + (" you rotten fool" if i % 3 == 0 else ""), prose("en", 8, i + 500)])) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = made.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic")
    model = toxicity.train_toxicity_model(made.where("doc_id < 200"), labels)
    found = toxicity.score_toxicity(made.where("doc_id >= 200"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in found]) > 0.97
    assert all("rotten" in s for r in found if r.doc_id % 3 == 0 for s in r.toxic_sentences)
    odd = toxicity.score_toxicity(docs, model)
    assert odd.count() == docs.count() and odd.where("text is null or text = ''").agg(F.max("score")).first()[0] == 0
    with pytest.raises(ValueError, match="both"):
        toxicity.train_toxicity_model(made, labels.where("toxic = 0"))


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/x?y", "https://b.com", "https://b.com/", "x://notcom/",
            "http://shop.net/es/", "http://shop.net/es?x", None, "no address", "http://example.com#/en/", "a://b://c.com/"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id int, url string")
    for row in url_filter.judge_urls(df, rules).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert url_filter.judge_urls(df, rules).count() == len(urls) + 1


def test_archives_hold_every_page(spark, scratch):
    rows = [(i, f"http://example.com/{i}", f"<p>page {i % 40} é</p>" * (i % 40)) for i in range(400)] + [(500, None, None), (None, "u", "<i>"), (501, "v\r\nw", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = warc.read_pages(warc.write_pages(pages, f"{scratch}/w"), f"{scratch}/w").collect()
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    expected = Counter()
    for page, _, html in rows:
        payload, first = (html or "").encode(), last[html or ""]
        revisit = first >= 0 and first != page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page, len(payload), digest, None if revisit else html or "", first if revisit else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.html, r.refers_to) for r in found) == expected
    with pytest.raises(ValueError, match="dictionary"):
        next(warc.read_archive(io.BytesIO(b"other")))
