"""Operators for training text against plain versions, on small invented rows
that include nulls, empty texts, repeats and clashing column names."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import decontaminate, licenses, line_dedup, packing, perplexity, pseudonyms, secrets, simhash, toxicity, warc
from pitchside.llm.batches import map_texts

DOCS = "doc_id bigint, text string, score double, set string, anchor int"


def table(spark, texts):
    return spark.createDataFrame([(k, t, 0.5, "x", 1) for k, t in enumerate(texts)], DOCS)


def sentences(n, size=40, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=size)) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "\n\n", "a" * 50_000, "x  y \n z ", "same line here again now", "same line here again now"]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1), (7, 0), (None, 1)], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(0, None), (1, "")], "item_id bigint, text string")
    for texts in (ODD, []):
        docs, n = table(spark, texts), len(texts)
        assert simhash.simhash_groups(docs).count() == n
        assert decontaminate.find_items(docs, items).count() == 0
        assert secrets.scan_secrets(docs).count() == n
        assert licenses.scan_licenses(docs).count() == n
        assert pseudonyms.pseudonymise(docs, b"k").count() == n
        assert perplexity.score_quality(docs, lang_col="set").count() == n
        assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).count() == n
        assert line_dedup.drop_repeated_lines(docs).count() == n


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1 in a page</p>" * 60
    pages = spark.createDataFrame([(1, "u\n1", long), (2, None, None), (5, "u", long), (7, "v", "short"), (8, "v", "short")], "page_id bigint, url string, html string")
    path = f"file://{tmp_path}/archives"
    warc.write_pages(pages, path)
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {1: "revisit", 2: "response", 5: "response", 7: "response", 8: "response"}
    assert got[1]["refers_to"] == "5" and got[1]["payload_bytes"] == len(long.encode())
    assert got[5]["payload"].decode() == long and got[2]["payload"] == b""
    only = warc.read_archives(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert [r["record_id"] for r in only.collect()] == ["1"]


def test_archives_of_no_pages_are_read(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    warc.write_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_anchors_miss_no_link_within_four_bits(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(-(2**63), 2**63, 300)
    near = [int(p) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False)) for p in prints]
    keys, values = simhash.anchors(np.unique(np.concatenate([prints, near])))
    at = {}
    for k, v in zip(keys.tolist(), values.tolist()):
        at.setdefault(v, set()).add(k)
    assert all(at[int(p)] & at[q] for p, q in zip(prints, near))


def test_groups_equal_those_of_all_pairs(spark):
    texts = sentences(30)
    texts += [t.replace(t.split()[k % 9], "zz", 1) for k, t in enumerate(texts)] + texts[:5] + [None, ""]
    rows = simhash.simhash_groups(table(spark, texts)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    group = {k: k for k in prints}
    for _ in range(len(group)):
        for a, b in combinations(sorted(group), 2):
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_distance_equals_the_plain_one():
    def plain(item, text):
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for k, x in enumerate(item, 1):
                new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        return best

    rng = random.Random(5)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 12), rng.randint(0, 30)))
        assert decontaminate.nearest(item, text)[0] == plain(item, text)


def test_edited_items_are_found_and_others_not(spark):
    item, *others = sentences(20, 30, 2)
    docs = table(spark, [f"{others[0]} {item.upper()} {others[1]}", item[:50] + "#" + item[52:], *others])
    found = decontaminate.find_items(docs, spark.createDataFrame([(9, item)], "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["distance"]) for r in found} == {(0, 0), (1, 2)}
    assert found[0]["start"] == len(others[0]) + 1 and found[0]["end"] - found[0]["start"] == len(item)


def test_short_items_are_found_as_whole_words_and_marked(spark):
    docs = table(spark, ["Who won the cupboard: who  won the cup?", "nobody knew who won the cups", None])
    items = spark.createDataFrame([(1, "Who won the cup"), (2, " ")], "item_id bigint, text string")
    found = decontaminate.find_items(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["distance"], r["start"], r["end"], r["short"]) for r in found] == [(0, 1, 0, 22, 37, True)]


def test_documents_left_with_one_line_of_an_item_go(spark, tmp_path):
    first, second, other = sentences(3, 12, 8)
    spark.createDataFrame([(1, f"{first}\n{second}\nyes")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [f"{other} {second}", f"{other}\nyes", f"{first}\n{second}\nyes", None])
    assert {r["doc_id"] for r in decontaminate.drop_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_guess_cost_tells_placeholders_from_secrets():
    # Invented values, none of them a real credential.
    assert max(map(secrets.guess_bits, ("password123", "qwertyuiop", "aaaaaaaaaaaa", "admin2019"))) < 35
    assert min(map(secrets.guess_bits, ("x9$kQ!v2Lr@8", "b7db7aa4a5fcc78305"))) > 45
    text = "passphrase: x9$kQ!v2Lr@8 and PassWord = \"b7db7aa4a5fcc783\" or pwd=password123"
    assert [f[0] for f in secrets.find_secrets(text)] == ["guess", "assign", "hex"]


def test_ordinary_words_are_no_secrets_but_copied_secrets_are(spark):
    # Invented values, none of them a real credential.
    prose = [f"it is required for everybody and optional {k}" for k in range(12)]
    values = ["password: required", "token: optional", "secret: everybody", *["token: qzxvkwpj"] * 12]
    found = secrets.scan_secrets(table(spark, prose + values)).where("size(found) > 0").collect()
    assert {r["doc_id"] for r in found} == set(range(15, 27))


def test_packed_ids_equal_the_tokenizer_s(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, *sentences(5, 700), "it's  two \n spaces", "a\n b c <|endoftext|> d", "'s é ß 12,5 !!"]
    rows, plain = packing.pack(table(spark, texts), path).orderBy("doc_id", "start").collect(), Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == k]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] in {1 << b for b in range(11)} and 4 * r["length"] == len(r["ids"]) for r in own)


def test_tokenizer_gets_few_strings_at_a_time(monkeypatch):
    path, sizes = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, strings, **options):
            sizes.append(len(strings))
            return self.tokenizer.encode_batch_fast(strings, **options)

    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_file=lambda file: Counted(Tokenizer.from_file(file))))
    texts = [f"text{k} of its own words{k}" for k in range(1000)]
    got = packing.encoder.__wrapped__(path)(texts)
    plain = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(sizes) <= 100


def test_commoner_words_come_later_in_a_line(spark):
    docs = table(spark, ["often seldom once", *["often seldom"] * 30, *["often"] * 3000])
    rarity = line_dedup._rarity(docs)
    first = docs.where("doc_id = 0").select(line_dedup._codes("text", rarity).alias("codes")).first()["codes"]
    hashes = {r["h"] % 2**64 >> 8: r["w"] for r in spark.createDataFrame([(w,) for w in ("often", "seldom", "once")], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    assert [(hashes[c % 2**56], c >> 56) for c in first] == [("once", 0), ("seldom", 19), ("often", 46)]


def test_functions_over_texts_get_few_at_a_time(spark):
    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    sizes = map_texts(docs, "n int", lambda: lambda ids, texts: iter([(len(ids),)])).collect()
    assert sum(r["n"] for r in sizes) == 5000 and max(r["n"] for r in sizes) <= 2000


def test_batches_hold_sequences_of_one_length(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    batches = {}
    for r in packing.pack(table(spark, sentences(60, 300)), path, longest=64, batch_size=7).collect():
        batches.setdefault(r["batch_id"], []).append(r["length"])
    assert all(len(set(b)) == 1 and len(b) <= 7 for b in batches.values())
    assert sum(len(b) == 7 for b in batches.values()) > len(batches) / 2
    assert packing.pack(table(spark, []), path).count() == 0


def test_misspelt_notices_are_found(spark):
    docs = table(spark, ["x y Licensed under the Apache Licence, version 2.0. z", "MIT license or mit-license", "no license at all"])
    first, second, third = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(n["label"], n["first"], n["edits"]) for n in first["notices"]] == [("apache", 2, 1)] and not first["phrases"]
    assert [p["first"] for p in second["phrases"]] == [0, 3]
    assert not third["phrases"] and not third["notices"]


def test_notices_get_their_own_license_and_many_take_linear_time(spark):
    cases = {
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "licensed under CC BY-ND 4.0": "cc-by-nd",
        "CC BY-NC-SA 3.0": "cc-by-nc-sa", "the GNU Affero General Public License": "agpl", "Creative Commons Attribution 4.0": "cc-by",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    }
    rows = licenses.scan_licenses(table(spark, [*cases, "é MIT License, CC BY 4.0. " * 40_000])).orderBy("doc_id").collect()
    assert [[n["label"] for n in r["notices"]] for r in rows[:-1]] == [[label] for label in cases.values()]
    assert [p["first"] for p in rows[-1]["phrases"]] == list(range(1, 280_000, 7))
    assert [n["first"] for n in rows[-1]["notices"]] == list(range(3, 280_000, 7))


def test_removed_lines_are_those_of_all_pairs(spark):
    rng, lines = random.Random(4), sentences(60, 12, 6)
    lines += [" ".join(w for w in line.split() if rng.random() > 0.08) for line in lines * 3] + ["a b", "a b"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[k : k + 7]) for k in range(0, len(lines), 7)]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            s = set(line.split())
            if not s or all(len(s & o) < 0.8 * len(s | o) for o in seen):
                kept.append(line)
            if s:
                seen.append(s)
        expected.append("\n".join(kept))
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == expected


def test_long_lines_with_common_rare_words_do_not_meet(spark):
    rng, vocabulary = random.Random(5), sentences(1, 4000, 4000)[0].split()
    base = [rng.sample(vocabulary, n) for n in range(60, 130, 2)]
    near = [[w for w in words if rng.random() > share] for words in base for share in (0.05, 0.15, 0.2)]
    other = [["shared", *(f"own{k}of{n}" for n in range(110))] for k in range(40)]
    lines = [" ".join(words) for words in base + near + other]
    kept = [k for k, line in enumerate(lines) if not any(alike(line, earlier) for earlier in lines[:k])]
    docs = table(spark, lines)
    got = line_dedup.drop_repeated_lines(docs).where("removed_lines = 0").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == kept

    coded = docs.select("doc_id", line_dedup._codes("text", F.lit(bytes(line_dedup.SLOTS))).alias("codes"))
    points = coded.where(F.col("doc_id") >= len(base + near)).select(F.explode(line_dedup._meeting_points(0.8)[0]).alias("point"))
    assert points.groupBy("point").count().where("count > 1").count() == 0


def test_marks_tell_long_lines_apart(spark):
    words = sentences(1, 600, 600)[0].split()
    lines = [[f"{w}{k}" for k, w in enumerate(words[:150])], [f"{w}{k}" for k, w in enumerate(words[:149])], [f"other{k}" for k in range(150)]]
    coded = table(spark, [" ".join(line) for line in lines]).select("doc_id", line_dedup._codes("text", F.lit(bytes(line_dedup.SLOTS))).alias("codes"))
    marks = [r[1:] for r in coded.select("doc_id", line_dedup._marks("codes", 0), line_dedup._marks("codes", 1)).orderBy("doc_id").collect()]
    near, far = (sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(marks[0], other)) for other in marks[1:])
    assert near == 1 and far > 300 / 9


def alike(one: str, other: str) -> bool:
    a, b = set(one.split()), set(other.split())
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


def test_lines_go_whatever_the_other_columns_are_called(spark):
    names = ["doc_id", "text", "doc", "gone", "parts", "cuts", "row", "removed_lines"]
    docs = spark.createDataFrame([(k, "one line here\nand more", *"abcdef") for k in range(2)], names)
    got = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.asDict() for r in got] == [
        dict(zip(names, (k, text, *"abcde", n))) for k, text, n in ((0, "one line here\nand more", 0), (1, "", 2))
    ]


def test_short_repeats_go_and_whole_copies_leave_nothing(spark):
    text = "Summary\n\nwe met on monday and agreed on the plan\nTo do:\n\nbuy new nets"
    docs = table(spark, [text, text, "Summary\nnew nets\nTo do: now", None, "\n"])
    got = line_dedup.line_stage(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"]) for r in got] == [(0, text), (2, "new nets\nTo do: now"), (3, None), (4, "\n")]


def plain_trigram_logs(texts):
    """Modified Kneser-Ney log-probability of each trigram, straight from its definition."""
    grams = Counter()
    for text in texts:
        s = "\0\0" + " ".join(text.split()) + "\0"
        grams.update(s[k : k + 3] for k in range(len(s) - 2))
    pairs = Counter(g[1:] for g in grams)
    singles = {c: n + 0.1 for c, n in Counter(p[1] for p in pairs).items()}

    def smoothed(counts, lower):
        n = [max(1, sum(c == j for c in counts.values())) for j in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cut = [min(0.9 * j, max(0.1, j - (j + 1) * y * n[j] / n[j - 1])) for j in (1, 2, 3)]
        out = {}
        for g, c in counts.items():
            same = [m for h, m in counts.items() if h[:-1] == g[:-1]]
            out[g] = (c - cut[min(c, 3) - 1] + sum(cut[min(m, 3) - 1] for m in same) * lower(g[1:])) / sum(same)
        return out

    two = smoothed(pairs, lambda g: singles[g] / sum(singles.values()))
    return {g: np.log(p) for g, p in smoothed(grams, two.__getitem__).items()}


def test_perplexity_equals_the_plain_model_however_much_of_it_is_sent(spark):
    texts = [*sentences(6, 12), "日本語 と ÄÖ", "a\t b\n\nc"]
    docs = spark.createDataFrame([(k, t, "xy"[k % 2]) for k, t in enumerate(texts)] + [(99, None, None)], "doc_id int, text string, lang string")
    logs = [plain_trigram_logs(texts[k::2]) for k in (0, 1)]
    for most in (1, 40, 10**6):
        got = {r["doc_id"]: r["nats"] for r in perplexity.score_quality(docs, most_sent=most).collect()}
        assert got.pop(99) is None
        for k, text in enumerate(texts):
            s = "\0\0" + " ".join(text.split()) + "\0"
            assert got[k] == pytest.approx(-np.mean([logs[k % 2][s[j : j + 3]] for j in range(len(s) - 2)]))


def test_texts_unlike_their_language_are_outside_its_band(spark):
    texts = sentences(80, 60)
    rng = random.Random(2)
    marked = ["".join(rng.choices("ijklmnopqrstuvwxyz#% ", k=400)) for _ in range(4)]  # made up as corrupted text
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + marked)], "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in perplexity.score_quality(docs).where("not in_band").collect()} == set(range(80, 84))


def test_base_rules_equal_plain_ones():
    def plain(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        repeats = sum(x in lines[:k] for k, x in enumerate(lines) if x.strip(" \t\n\v\f\r"))
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(again)

    rng = random.Random(7)
    for text in ["a b c a b c\nx y\nx y\n\n# a b", "", *("".join(rng.choices("ab# \n\u00a0", k=rng.randint(1, 80))) for _ in range(200))]:
        assert perplexity.base_rules(text) == plain(text)


def test_pseudonyms_keep_formats_and_turn_back():
    # Invented personal data.
    text = "on 2024-02-29 call +1 (988) 555-2485, pay 4539 1488 0343 6467, see 10.0.0.255 or ab.12@mail.example.com"
    new, found = pseudonyms.replace(text, b"key")
    assert len(found) == 5 and len(new.split()) == len(text.split()) and new != text
    card = re.sub(r"\D", "", re.search(r"(?:\d{4} ){3}\d{4}", new)[0])
    assert pseudonyms.luhn(card[:-1]) == int(card[-1])
    assert pseudonyms.replace(new, b"key", back=True)[0] == text


def test_personal_data_in_many_formats_turns_back_and_invalid_numbers_stay():
    # Invented personal data.
    kinds = {
        "tel.345-678-9012": "phone", "id-123-45-6789": "ssn", "+44 20 7946 0958": "abroad", "29/02/1984": "day", "12/25/1999": "day",
        "GB82 WEST 1234 5698 7654 32": "iban", "DE89370400440532013000": "iban", "555-7713": "phone", "+1 (988) 555-2485": "phone",
        "1-345-678-9012": "phone", "000-00-0000": None, "666-12-1234": None, "123-00-1234": None, "31/02/1984": None,
        "GB83 WEST 1234 5698 7654 32": None, "111-111-1111": None,
    }
    for text, kind in kinds.items():
        for key in (b"%d" % k for k in range(60)):
            new, found = pseudonyms.replace(f"see {text}, ok", key)
            assert [f["kind"] for f in found] == [kind] * (kind is not None), text
            assert pseudonyms.restore(new, found, key) == pseudonyms.replace(new, key, back=True)[0] == f"see {text}, ok"
            assert len(new) == len(text) + 8


def test_numbers_side_by_side_are_all_replaced_and_restored():
    # Invented personal data.
    phones, ssn, card = ["345-678-9012", "345-678-9013"], "123-45-6789", "4539 1488 0343 6467"
    cases = {
        " ".join(phones): ["phone"] * 2, f"{ssn} {phones[0]}": ["ssn", "phone"], f"{phones[0]} {ssn} {card}": ["phone", "ssn", "card"],
        f"12 {card}": ["card"], f"1235 {card} 123": ["card"], f"{card} {card} 10.0.0.255 {ssn}": ["card", "card", "ip", "ssn"],
        "45391 48803 436467": ["card"], "1 2 3 4 5 6 7 8 9 10 11 12": [],
    }
    for text, kinds in cases.items():
        for key in (b"%d" % k for k in range(40)):
            new, found = pseudonyms.replace(text, key)
            assert [f["kind"] for f in found] == kinds, text
            assert all(text[f["start"] : f["end"]] not in new for f in found)
            assert pseudonyms.restore(new, found, key) == text


def test_marginals_equal_brute_force_and_spans_are_found():
    scores, stay = np.array([0.3, -1, 2, 0.5]), np.array([[0.8, 0.2], [0.4, 0.6]])
    weight = np.zeros(4)
    total = clean = 0.0
    for path in range(16):
        y = [path >> k & 1 for k in range(4)]
        w = 0.5 * np.exp(sum(s for s, v in zip(scores, y) if v)) * np.prod([stay[a, b] for a, b in zip(y, y[1:])])
        total += w
        weight += w * np.array(y)
        clean += 0 if any(y) else w
    starts = np.array([True, False, False, False] * 2)
    p, spared = toxicity.chain(np.tile(scores, 2), starts, stay)
    assert np.allclose(p, np.tile(weight / total, 2))
    assert np.allclose(toxicity.per_text(spared, np.array([4, 0, 4])), [np.log(clean / total), 0, np.log(clean / total)])
    clean = sentences(300, 20)
    bad = [f"{t} vilething{k} {t[:20]}" for k, t in enumerate(sentences(60, 20, 9))]  # an invented insult
    tagger = toxicity.train(clean[:200] + bad[:40], [0] * 200 + [1] * 40)
    tags, scored = tagger.tag(clean[200:] + bad[40:])
    assert np.mean((scored >= 0.3) == np.array([False] * 100 + [True] * 20)) > 0.97
    assert all(toxicity.TOKEN.findall(text)[p.argmax()].startswith("vilething") for text, p in zip(bad[40:], tags[100:]))


@pytest.mark.parametrize("text", ["", "word"])
def test_short_texts_have_fingerprints(text):
    assert (simhash.fingerprint(text) == 0) == (text == "")
