"""Results against brute force, round trips and held-out rows; all texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import boilerplate_lines, decontamination, language, near_duplicates, packing, pii, quality, url_rules, warc
from demandcast.llm.components import connected_components
from demandcast.llm.token_ids import BatchEncoder
from demandcast.session import run_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ta") for b in ("ba", "den", "fo", "gil", "hu", "jor", "nu")]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Texts with near-copies around a few originals, each copy changed in its own places."""
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(60)]
    for original in texts[:4]:
        for _ in range(25):
            copy = list(original)
            for _ in range(rng.choice((2, 4, 6))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(copy)
    return texts


@pytest.mark.parametrize("block", [16, 512])
def test_near_duplicates_equal_brute_force(spark, copies, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = [{tuple(t[i : i + 2]) for i in range(len(t) - 1)} for t in copies]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(copies)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, words=2, threshold=0.8).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert len(set(group)) < len(group)


def test_large_cluster_with_few_links_is_compared_completely(spark, monkeypatch):
    """All texts share a long passage, which puts them into one cluster, but only the last ten have a near-copy."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    shared = sentence(rng, 60)
    texts = [" ".join(shared + [f"w{rng.randrange(10**9)}" for _ in range(15)]) for _ in range(110)]
    texts += [text + " end" for text in texts[100:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, words=2, threshold=0.8).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [*range(110), *range(100, 110)]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False) if 77 not in (a, b)] + [(5, 5), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    cut = order.index(77)
    for part in (order[:cut], order[cut + 1 :]):
        assert len(part) < 2 or {found[i] for i in part} == {min(part)}


def test_longest_rule_wins():
    trie = url_rules.RuleTrie([("block", "b.com", "/x/"), ("allow", "com", "/"), ("allow", "a.b.com", "/x/y"), ("block", "b.com", "/x/")])
    assert trie.find("b.com", "/x/1") == ("b.com/x/", "block")
    assert trie.find("c.b.com", "/x") == ("com/", "allow")
    assert trie.find("a.b.com", "/x/yz") == ("a.b.com/x/y", "allow")
    assert trie.find("b.org", "/x/") is None
    assert url_rules.split_url("HTTP://User@ÄB.com:80?q=/a") == ("user@Äb.com:80", "")


def test_site_boilerplate_goes(spark):
    pages = [(i, f"menu\ntext {i}\nfooter {i % 2}", "big" if i < 40 else f"small{i}") for i in range(60)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in boilerplate_lines.drop_boilerplate_lines(docs).collect()}
    assert texts[0] == "text 0" and texts[59] == "menu\ntext 59\nfooter 1"


def test_lines_on_few_of_many_pages_go_unless_short(spark):
    rng = random.Random(6)
    notice = "\nread more about this in our archive\nby the editor"
    texts = [" ".join(sentence(rng, 20)) for _ in range(300)]
    docs = [(i, t + notice * (i < 10), "site") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == [t + "\nby the editor" * (i < 10) for i, t in enumerate(texts)]


def test_copies_of_a_page_keep_their_lines(spark):
    """A third of the site's pages are exact or near copies of one page; the footer is on all pages."""
    rng = random.Random(4)
    footer = "all rights reserved by the owner"
    pages = [[" ".join(sentence(rng, 20)) for _ in range(5)] for _ in range(121)]
    for i in range(60):
        copy = list(pages[0])
        if i % 2:
            copy[i % 5] += f" edit{i}"
        pages.append(copy)
    texts = ["\n".join(p) for p in pages]
    docs = spark.createDataFrame([(i, f"{t}\n{footer}", "site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs)
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == texts
    # One of the copies is left, with its content.
    left = near_duplicates.keep_one_of_each_group(cleaned).orderBy("doc_id").collect()
    assert [r.text for r in left] == texts[:121]


@pytest.mark.parametrize("frame", [0.7, 0.81])
def test_large_frames_go(spark, frame):
    """Each page has 30 lines that are on all pages, and some of its own."""
    rng = random.Random(14)
    lines = [" ".join(sentence(rng, 8)) for _ in range(30)]
    own = round(240 * (1 - frame) / frame / 8)
    texts = ["\n".join(" ".join(sentence(rng, 8)) for _ in range(own)) for _ in range(300)]
    docs = [(i, "\n".join(lines[:15] + [t] + lines[15:]), "site") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == texts


def test_edited_passages_are_found():
    rng = random.Random(2)
    item = " ".join(sentence(rng, 40))
    index = decontamination.PassageIndex([(7, item)])
    text = " ".join(sentence(rng, 200))
    assert index.search(text) == []
    # One character in 35 is changed, so every passage has two edits at least.
    edited = "".join("q" if i % 35 == 30 else c for i, c in enumerate(item))
    assert [(i, edits) for i, _, edits in index.search(text + " " + edited.upper() + " " + text)] == [(7, 2)]
    # A character changed and two left out.
    short = item[:80]
    edited = short[:30] + "#" + short[31:50] + short[52:]
    found = decontamination.PassageIndex([(7, short)]).search(text + edited + text)
    assert found == [(7, len(text + edited), 3)]


def test_quotes_are_found_wherever_they_begin_and_however_they_are_spaced():
    rng = random.Random(12)
    item, text = " ".join(sentence(rng, 90)), " ".join(sentence(rng, 50)) + " "
    index = decontamination.PassageIndex([(7, item), (8, "tiny one"), (9, "tiny")])
    for start in range(0, len(item) - 120, 7):
        assert [i for i, *_ in index.search(text + item[start : start + 120] + text)] == [7]
    for space in ("  ", "\u00a0", "\n    ", " \u2003\t", "\r\n\r\n"):
        spaced = text + item.replace(" ", space)
        found = index.search(spaced + text)
        assert [(i, edits) for i, _, edits in found] == [(7, 0)]
        # The passage ends where the same characters end in the item.
        end = "".join(spaced[: found[0][1]].split())
        assert (text + item).replace(" ", "").startswith(end)
    assert index.search(text + "Tiny  One, " + text) == [(8, len(text) + 9, 0)]


def test_personal_data_spans():
    text = "Mail ann.lee@mail.example.org or +1 (555) 555-0199. Card 4111 1111 1111 1111, host 10.0.0.1, not 300.1.1.1"
    spans = pii.pattern_spans(text)
    assert [pii.KINDS[k] for _, k, _ in spans] == ["email", "phone", "card", "ip"]
    assert text[spans[0][0] : spans[0][2]] == "ann.lee@mail.example.org"
    # The second number fails its checksum; it is labelled as a card because other cards look the same.
    cards = [f"pay {n} now" for n in ("4111111111111111", "4012888888881881", "5555555555554444")]
    base, spans = pii.all_spans("pay 4111111111111112 now", pii.fit(cards))
    assert base == [] and spans == [(4, 2, 20)]


PLAIN_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def test_pattern_search_equals_the_plain_patterns():
    """Random characters, cut to look like each kind now and then."""

    def fits(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return (
            True,
            all(int(part) <= 255 for part in found.split(".")) if kind == 1 else True,
            12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            9 <= len(digits) <= 15,
        )[kind]

    rng = random.Random(3)
    found = set()
    for i in range(12_000):
        text = "".join(rng.choice(("ab.@_ -", "12.3 ", "0123456789 -", "+12 ().-")[i % 4]) for _ in range(rng.choice((18, 40))))
        plain = sorted(
            (m.start(), kind, m.end())
            for kind, pattern in enumerate(PLAIN_PATTERNS)
            for m in re.finditer(pattern, text)
            if fits(kind, m[0])
        )
        assert pii.pattern_spans(text) == plain
        found |= {kind for _, kind, _ in plain}
    assert found == {0, 1, 2, 3}


def test_only_whole_numbers_are_added():
    """Phone numbers have short groups of digits, which other numbers have too; all of them are made up."""
    model = pii.fit([f"call +1 (555) 555-{i:04} or see section 2.{i % 9} of version 3.{i % 7}, in 20{i % 30:02}" for i in range(300)])
    assert pii.all_spans("under the Licence, Version 2.0, 2004-01, section 555-01", model)[1] == []
    text = "call +1 (555) 555-0123 today, or 555 555-0123 again"
    assert [text[a:b] for a, _, b in pii.all_spans(text, model)[1]] == ["+1 (555) 555-0123", "555 555-0123"]


def test_long_runs_are_read_once():
    for text in ("1" * 1_000_000, "a" * 1_000_000 + " @", "1." * 300_000, "+1 " * 300_000):
        start = time.process_time()
        pii.pattern_spans(text), pii.candidates(text)
        assert time.process_time() - start < 3


def test_language_and_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    alphabets = {"xx": "abcde", "yy": "cdefg", "zz": "éèàüö"}
    rows = []
    for i in range(600):
        lang = rng.choice(sorted(alphabets))
        words = ["".join(rng.choice(alphabets[lang]) for _ in range(5)) for _ in range(30)]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), lang, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    truth = {r[0]: r for r in rows}
    languages = language.identify_languages(docs, language.train_language_model(docs)).where("held_out").collect()
    assert np.mean([truth[r.doc_id][2] == r.lang_pred for r in languages]) > 0.95
    statistics = quality.document_statistics(docs)
    scores = quality.score_quality(statistics, quality.train_quality_model(statistics, docs)).where("held_out").collect()
    assert np.mean([truth[r.doc_id][3] == r.predicted for r in scores]) > 0.95


def test_packing_is_full_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rng = random.Random(6)
    marks = ["", ".", ",", "...", "'s", "!?", ".5", "É", "<|endoftext|>"]
    texts = [" ".join(w + rng.choice(marks) for w in sentence(rng, rng.randrange(1, 90))) for _ in range(120)]
    texts += ["", "  ", "İstanbul ŞEHİR", None]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    encoder = BatchEncoder(path, limit=50)
    for first in range(0, len(texts), 40):
        ids, starts = encoder.batch(pa.array(texts[first : first + 40]))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)] == expected[first : first + 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, path, sequence=256).toPandas()
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 256) + 1


def test_archives_are_read_whole_whatever_the_number_of_tasks(spark):
    """The number of cores changes between reading and using the records."""
    rng = random.Random(9)
    fake = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 4\r\n\r\nmade\r\n\r\n"
    payloads = {i: " ".join(sentence(rng, rng.randrange(200))) + fake * (i % 7 == 0) + str(i) for i in range(400)}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in payloads.items()], "page_id long, url string, html string")
    folder = run_dir(spark, "archives")
    warc.write_archives(pages.repartition(3), folder)
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        records = warc.read_archives(spark, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "16")
        found = {int(r.record_id[len(warc.ID_PREFIX) + 1 : -1]): bytes(r.payload).decode() for r in records.collect()}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found == payloads
    digests = {r.page_id: r.payload_digest for r in warc.page_records(records).collect()}
    assert digests == {i: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode() for i, p in payloads.items()}
