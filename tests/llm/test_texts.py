"""Document operators against plain Python, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from civicqa.llm import byte_bpe, decontamination, license_rules, license_scan, near_duplicates, personal_data, repeats, suffix_arrays, suffix_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, rows):
    """Documents with a column whose name clashes with ones that operators use."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, id string").repartition(3)


def corpus() -> list[tuple[int, str | None]]:
    """Made-up word salad with copies, near copies, shared passages, one very long text and odd ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    salad = lambda n: " ".join(word() for _ in range(n))
    passage = salad(70)
    rows: list[tuple[int, str | None]] = [(i, salad(rng.randint(1, 120))) for i in range(20)]
    rows += [(20 + i, f"{salad(12)}\n{passage} {salad(9)}") for i in range(15)]
    whole = salad(100).split(" ")
    for i in range(12):
        near = list(whole)
        near[rng.randrange(100)] = word()
        rows.append((40 + i, " ".join(near)))
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, None), (63, ""), (64, " \t\n"), (65, "a"), (66, "the " * 150), (67, "the " * 90),
             (68, salad(8000) + " " + passage)]
    return rows


def test_plain_identifiers_match_the_patterns_on_random_strings():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def expected(t):
        found = [("email", *m.span()) for m in email.finditer(t)]
        found += [("ip", *m.span()) for m in ip.finditer(t) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in card.finditer(t) if 13 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
        return found + [("phone", *m.span()) for m in phone.finditer(t) if 9 <= len(digits(m)) <= 15]

    rng = random.Random(1)
    for _ in range(20_000):
        t = "".join(rng.choice("a1@.-+ 2(_0") for _ in range(rng.randint(0, 40)))
        assert personal_data.plain_spans(t) == expected(t), t


@pytest.mark.parametrize(("text", "found"), [  # made-up identifiers
    ("mail jane [at] example [dot] org now", "jane [at] example [dot] org"),
    ("mail jane at example dot org now", "jane at example dot org"),
    ("call plus one nine eight eight five five five two four eight five", "plus one nine eight eight five five five two four eight five"),
    ("write to jоhn@exаmple.com", "jоhn@exаmple.com"),
    ("we met at noon in one of two places", None),
])
def test_disguised_identifiers_are_found_where_they_were_written(text, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[a:z] for _, a, z in spans] == ([found] if found else [])


def test_texts_around_a_large_group_of_near_copies_join_only_over_real_links(spark):
    """Made-up copies of one text with one to thirty words changed: some are too far from the rest."""
    rng = random.Random(11)
    whole = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(whole))]
    for i in range(1, 160):
        near = list(whole)
        for at in rng.sample(range(150), rng.randint(1, 12) if i % 2 else rng.randint(4, 30)):
            near[at] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(near)))
    shingles = {i: {tuple(t.split()[k:k + 5]) for k in range(146)} for i, t in rows}
    group = {i: i for i, _ in rows}
    for i in shingles:
        for j in range(i):
            if 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert len(set(group.values())) > 20
    found = near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_spans_and_masking_keep_rows_and_columns(spark):
    docs = texts(spark, [(1, "a@b.co and 10.0.0.1"), (2, None), (3, ""), (None, "c@d.org")])
    report = {r["doc_id"]: r for r in personal_data.digest_spans(personal_data.personal_data_spans(docs)).collect()}
    assert (report[1]["n_email"], report[1]["n_ip"], report[1]["spans"]) == (1, 1, "email:0:6,ip:11:19")
    assert report[1]["base_sha256"] == hashlib.sha256(b"email:0:6,ip:11:19").hexdigest()
    assert report[2]["spans"] == "" and report[None]["n_email"] == 1
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["text"] for r in masked.collect()} == {"<EMAIL> and <IP>", None, "", "<EMAIL>"}


def test_byte_bpe_agrees_with_a_reference_encoder_and_decodes_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pieces = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    rng = random.Random(3)
    rows = corpus() + [(100 + i, "".join(rng.choice("ab é日²\x1c\n  't1!_") for _ in range(60)) + "x" * rng.randint(0, 400)) for i in range(200)]
    bpe = byte_bpe.ByteBpe(spark, path)
    found = bpe.decode(bpe.encode(texts(spark, rows))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_byte_bpe_replaces_columns_of_its_name_and_takes_an_empty_table(spark):
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = spark.createDataFrame([("a b", 1, "x"), (None, None, None)], "text string, Token_IDs int, DECODED string")
    found = bpe.decode(bpe.encode(table))
    assert found.columns == ["text", "token_ids", "decoded"] and [bytes(r["decoded"]) for r in found.collect()] == [b"a b", b""]
    assert bpe.decode(bpe.encode(table.where("false"))).collect() == []


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    sets = {}
    for i, t in rows:
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(texts(spark, rows)).count() == len(set(group.values()))


def test_near_copies_among_thousands_of_short_texts_are_linked(spark):
    """Made-up pairs that differ in their last word, read by one task, with an empty text among them."""
    rows = [(i, " ".join(f"{i // 2}x{k}" for k in range(20)) + f" {i}") for i in range(4300)]
    rows[4095] = (4095, "")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (17, i - i % 2) for i, _ in rows} | {4095: (0, 4095)}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_passages_and_strings_equal_a_search_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = corpus()
    seen: dict = {}
    words, strings = {}, {}
    for i, t in sorted(rows):
        own = [w.encode() for w in WORD.findall(t or "")]
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if seen.setdefault(tuple(own[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        words[i] = (len(own), sum(gone), b" ".join(w for w, g in zip(own, gone, strict=True) if not g))
    known = set()
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in known:
                gone[k:k + 100] = b"\1" * 100
            known.add(data[k:k + 100])
        strings[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = suffix_trees.remove_repeated_passages(texts(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in found} == words
    found = suffix_arrays.remove_earlier_strings(texts(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == strings


def test_license_labels_places_and_containment(spark):
    rows = [(1, "Intro. Released under the MIT License."), (2, "Licensed under the Apache License, Version 2.0; CC-BY-NC 4.0, under the mit license"),
            (3, "GNU General Public License, version 3 applies"), (4, None), (5, "no words of law"), (6, "SPDX-License-Identifier: BSD-3-Clause")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(texts(spark, rows)).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (6, 1, 2, 2)
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"], found[2]["base_labels"]) == (3, 3, 13, "apache-2,cc-by-nc,mit")
    assert found[3]["labels"] == "gpl-3" and found[3]["first_word"] is None and 0 < found[3]["score"] < 1
    assert (found[4]["n_words"], found[4]["labels"], found[4]["score"]) == (0, "", 0)
    assert found[5]["labels"] == "" and found[6]["labels"] == "bsd-3-clause"


def test_license_labels_equal_a_search_with_every_rule(spark):
    """Made-up statements, one or more from each rule's pattern with its optional parts left out or kept."""
    rng = random.Random(5)

    def example(pattern):
        for group in (r"\(\?:([^()]*)\)\?", r"\(\?:([^()]*)\)"):
            while re.search(group, pattern):
                pattern = re.sub(group, lambda m: rng.choice(m[1].split("|") + [""] * m[0].endswith("?")), pattern, count=1)
        pattern = re.sub(r"\[([^]])[^]]*\]", r"\1", rng.choice(pattern.split("|")))
        return re.sub(r"\\w\+", "oo", re.sub(r"(.)\?", lambda m: rng.choice([m[1], ""]), pattern))

    statements = [example(p) for _, _, p in license_rules.RULES for _ in range(3)]
    rows = [(i, " and ".join(rng.sample(statements, 3))) for i in range(300)] + [(300 + i, s) for i, s in enumerate(statements)]

    def searched(text):
        words = f" {' '.join(re.findall('[a-z0-9]+', text.lower()))} "
        hits = [(m.start(), -m.end(), i) for i, (_, _, p) in enumerate(license_rules.RULES) for m in re.finditer(f"(?<= )(?:{p})(?= )", words)]
        labels, reached = {label for phrase, label in license_scan.PHRASES.items() if f" {phrase} " in words}, -1
        for _, end, rule in sorted(hits):
            if -end > reached:
                labels.add(license_rules.RULES[rule][0])
                reached = -end
        return ",".join(sorted(labels))

    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(texts(spark, rows)).collect()}
    assert found == {i: searched(text) for i, text in rows}
    assert sum(label != "" for label in found.values()) > 0.95 * len(rows)


def test_reparameterised_questions_are_found_and_inconsistent_ones_are_not(spark):
    item = "A farmer called Tom sells 12 apples for 3 dollars each while his brother Tom keeps 12 pears in the old barn behind the house"
    other = item.replace("Tom", "Ann").replace("12", "40").replace(" 3 ", " 7 ")
    mixed = other.replace("brother Ann", "brother Bob").replace("keeps 40", "keeps 41")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id bigint, text string")
    docs = texts(spark, [(1, f"before. {item} after"), (2, f"Before it. {other}"), (3, f"before. {mixed}"), (4, None), (5, "other words " * 20), (6, item.upper())])
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, benchmark).collect()} == {(1, 5), (2, 5)}
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_questions_with_a_word_more_or_less_or_longer_values_are_found(spark):
    """Made-up questions; each change alone lies near the middle."""
    item = ("a farmer sells apples at the weekly market and keeps the money in a wooden box under his bed until he has saved 1,000 coins which "
            "he then takes to the old bank near the river where a clerk called Tom Smith counts them twice")
    benchmark = spark.createDataFrame([(5, item)], "item_id bigint, text string")
    changed = [item.replace("1,000", "500"), item.replace("has saved", "has finally saved"), item.replace("has saved", "saved"),
               item.replace("Tom Smith", "Ann").replace("1,000", "3.5"), item.replace("under his bed", "right under his bed").replace("old bank", "bank")]
    docs = texts(spark, [(i, f"some words before. {t} and some after") for i, t in enumerate(changed)] + [(9, item[:60] + " other words" * 30)])
    assert {r["doc_id"] for r in decontamination.leaked_items(docs, benchmark).collect()} == set(range(len(changed)))


def test_questions_whose_sentences_open_with_another_name_are_found(spark):
    """Made-up questions; the words around the name stay."""
    item = "Tom has 12 apples in a box. Tom gives 5 of them to his sister. Tom then buys 7 more at the shop."
    benchmark = spark.createDataFrame([(5, item), (6, "Tom has left his home")], "item_id bigint, text string")
    docs = texts(spark, [(1, item), (2, item.replace("Tom", "Ann")), (3, "So it goes. " + item.replace("Tom", "Ann Lee").replace("12", "1,400")),
                         (4, "Nobody has left his home"), (5, "Tom has left his home"), (6, "Tom has 12 pears. Tom gives 5 of them to his aunt.")])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 5), (2, 5), (3, 5), (5, 6)}


def test_empty_tables_give_empty_results(spark):
    none = texts(spark, [(1, "x")]).where("doc_id > 1")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (personal_data.personal_data_spans(none), near_duplicates.near_duplicate_groups(none), license_scan.scan_licenses(none),
                   decontamination.leaked_items(none, benchmark), suffix_trees.remove_repeated_passages(none), suffix_arrays.remove_earlier_strings(none)):
        assert result.collect() == []
