"""Text operators against brute-force versions, exact round trips and held-out labels.

All texts, URLs and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from basketry.llm import (bpe, components, decontaminate, language, line_dedup, passage_dedup, repetition,
                          secret_scan, sharding, simhash, url_filter)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti", "va") for b in ("ban", "del", "fos", "gur", "hem")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, source) for k, t in enumerate(texts)], "doc_id int, text string, source string")


def test_repeats_match_brute_force():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab cd ef".split() + WORDS[:3]) for _ in range(rng.randrange(0, 70))) for _ in range(60)]
    texts += ["a a a a a a a a", "", "x"]
    limits = {"min_repeat": 4, "max_share": 0.5, "max_repeat": 20, "min_words": 5, "max_window_percent": 50}
    columns = repetition.measure_repetition(texts, **limits)
    for row, text in enumerate(texts):
        words = text.split()
        longest = [0] * len(words)
        for i in range(len(words)):
            for j in range(len(words)):
                k = 0
                while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                longest[i] = max(longest[i], k)
        covered = {i + k for i, n in enumerate(longest) if n >= 4 for k in range(n)}
        windows = {i + k for i, n in enumerate(longest) if n >= 3 for k in range(3)}
        share = sum(len(words[i]) for i in covered) / max(1, sum(map(len, words)))
        assert (columns[4][row], columns[6][row]) == (len(windows), max(longest, default=0))
        assert columns[5][row] == pytest.approx(share)


def test_repetitive_text_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    docs = table(spark, [prose(rng, 300), f"{passage}\n{passage}\n{passage}", "few words"])
    assert [r["kept"] for r in repetition.repetition_rules(docs).orderBy("doc_id").collect()] == [True, False, False]
    assert [r["doc_id"] for r in repetition.keep_unrepetitive(docs).collect()] == [0]


SECRET = "password=hunter2secret"


@pytest.mark.parametrize("encoded", [
    quote(quote(SECRET)), "".join(f"%{ord(c):02X}" for c in SECRET), "".join(f"\\u{ord(c):04x}" for c in SECRET),
    base64.b64encode(SECRET.encode()).decode(),
    base64.b64encode(gzip.compress(base64.b64encode(quote(SECRET).encode()))).decode()])
def test_encoded_secret_maps_to_its_place(encoded):
    found = secret_scan.decoded_findings(f"né so {encoded} fin", 10**6)
    assert ("assign", 6, 6 + len(encoded)) in found


LINES = "".join(f"line {k} of a made-up log, {k * 7919 % 1000}\n" for k in range(13)) + SECRET


@pytest.mark.parametrize("encoded", [
    base64.encodebytes(b"x" * 50 + SECRET.encode()).decode(), base64.encodebytes(gzip.compress(LINES.encode())).decode(),
    base64.encodebytes(gzip.compress(LINES.encode())).decode().replace("\n", "\\n"),
    "-----BEGIN DATA-----\n" + base64.encodebytes(b"x" * 50 + SECRET.encode()).decode(),
    *("example/" + "r" * k + "/" + base64.b64encode(data).decode() for k in range(4)
      for data in (SECRET.encode(), gzip.compress(SECRET.encode()))),
    *(base64.b64encode(data).decode() for data in (
        SECRET.encode("utf-8-sig"), SECRET.encode("utf-16"), SECRET.encode("utf-16-be"), b"\xff\0\x01" + SECRET.encode(),
        f"\x1b[31m{SECRET}\x1b[0m".encode(), gzip.compress(b"first") + gzip.compress(SECRET.encode())))])
def test_secret_in_wrapped_prefixed_or_binary_base64(encoded):
    found = secret_scan.decoded_findings(f"see {encoded} fin", 10**6)
    assert any(kind == "assign" and 4 <= start < end <= 4 + len(encoded) for kind, start, end in found)


def test_tokens_on_lines_of_their_own_keep_their_places():
    lines = [base64.b64encode(f"password=hunter2made{k}up".encode()).decode() for k in range(10, 13)]
    found = secret_scan.decoded_findings("\n".join(lines), 10**6)
    assert {("assign", k * (len(lines[0]) + 1), k * (len(lines[0]) + 1) + len(lines[0])) for k in range(3)} <= found


def test_plain_secrets_and_limits():
    assert secret_scan.plain_findings("token: abc, API_KEY='abcdef' AKIA" + "A1" * 8 + " " + "0f" * 12) == [
        ("assign", 12, 27), ("access", 29, 49), ("hex", 50, 74)]
    bomb = base64.b64encode(gzip.compress(b"0" * 1_000_000)).decode()
    assert secret_scan.decoded_findings(bomb, 100_000) == {("hex", 0, len(bomb))}


@pytest.mark.parametrize("packer", [gzip.compress, zlib.compress, bz2.compress, lzma.compress])
def test_secret_far_into_a_large_layer(packer):
    content = b"".join(b"entry %d of a made-up file\n" % k for k in range(40_000))
    encoded = base64.b64encode(packer(content + SECRET.encode() + content[:100_000])).decode()
    assert secret_scan.decoded_findings(encoded, 200_000) == {("assign", 0, len(encoded))}


@pytest.mark.parametrize("damage", [lambda data: data[:-8] + b"\0" * 8, lambda data: data[:-5],
                                    lambda data: data[:-700] + b"\xff" * 700])
def test_secret_before_the_damage_of_a_layer(damage):
    rng = random.Random(1)
    noise = bytes(rng.choice(b"qwertzuiop") for _ in range(6000)) if "700" in repr(damage.__code__.co_consts) else b""
    encoded = base64.b64encode(damage(gzip.compress(LINES.encode() + b"\n" + noise))).decode()
    assert {f[0] for f in secret_scan.decoded_findings(encoded, 10**6)} == {"assign"}


def test_tokens_equal_those_of_the_whole_text():
    encoder = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), leaf=40, keep=50)
    rng = random.Random(2)
    texts = ["", " \n a\tb ", "<|startoftext|>Hi<|endoftext|>", "don't we'll 123!!?.", "é ́x", "a\x01b \x01",
             "日本語 👍🏽", *("".join(rng.choice("thinger'sé!") for _ in range(300)) for _ in range(40)), prose(rng, 300)]
    for text, (ids, decoded, n) in zip(texts, encoder.encode(texts), strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, whole)) and n == len(whole)
        assert decoded == encoder.tokenizer.decode(whole, skip_special_tokens=False)


def test_shards_have_equal_rows_and_mixture(spark):
    rows = [(k, "t" * (k % 7), "hot" if k % 3 else f"s{k % 5}") for k in range(1000)] + [(3, "ttt", "s3")]
    found = sharding.interleaved_shards(
        spark.createDataFrame(rows, "doc_id int, text string, source string"), shards=7, buckets=16).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 1001 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    source = {k: s for k, _, s in rows}
    mixture = found.groupby(["shard", found["doc_id"].map(source)]).size().unstack(fill_value=0)
    assert (mixture.max() - mixture.min()).max() <= 2


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(30)]
    texts += [t.replace(WORDS[0], WORDS[1]) for t in texts] + [t + " more" for t in texts[:10]] + [None, "", "One", "one"]

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(t) for t in texts], np.uint64)
    for radius in (2, 6):
        group = np.arange(len(texts))
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        for _ in texts:
            group = np.array([group[row].min() for row in near])
        found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts), radius=radius).collect()}
        assert [found[k]["component_id"] for k in range(len(texts))] == group.tolist()
        assert [found[k]["fingerprint"] for k in range(len(texts))] == [f"{int(p):016x}" for p in prints]


def test_large_groups_are_cut_into_tiles_without_losing_links(spark):
    rng = np.random.default_rng(4)
    base = int(rng.integers(1 << 62))
    prints = sorted({base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 40, (600, 2))})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = simhash.near_links(frame, radius=2, tile_rows=20)
    whole = simhash.links_in_tiles(np.array(prints, np.uint64), 2, tile=50)
    components_found = len(prints) - len(whole[0])
    linked = components.connected_components(links).toPandas()
    assert linked["root"].nunique() + len(prints) - len(linked) == components_found
    assert links.count() < 60 * len(prints)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


def test_boilerplate_goes_by_number_of_sites(spark):
    wide, narrow = "all rights reserved by the site owner", "this line stands on few sites only"
    rows = [(k, f"own words of text number {k}\n {wide.upper()} \n{narrow if k < 4 else 'x'}", f"site{k}") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.without_boilerplate(docs, min_sites=5).collect()}
    assert found[0]["text"] == rows[0][1] and found[0]["removed_lines"] == 0
    assert found[1]["text"] == f"own words of text number 1\n{narrow}" and found[1]["removed_lines"] == 1


def test_short_boilerplate_goes_but_lone_brackets_stay(spark):
    rows = [(k, f"own words of text number {k}\nRead more\n}}", f"site{k}") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(docs).collect()}
    assert found == {k: text if k == 0 else f"own words of text number {k}\n}}" for k, text, _ in rows}


def test_passages_stay_where_they_occur_first(spark):
    rng = random.Random(6)
    passage = ". ".join(prose(rng, 12).replace(".", "") for _ in range(6))
    texts = [prose(rng, 90), f"{prose(rng, 30)}. {passage}. {prose(rng, 30)}", f"Intro words. {passage.upper()}!\nEnd.", "End."]
    found = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert [(r["doc_id"], r["first_id"], r["n_words"]) for r in found] == [(2, 1, 72)]
    assert texts[2][found[0]["start"]:found[0]["end"]].strip() == passage.upper()


def test_long_copies_are_found_wherever_they_begin(spark):
    rng = random.Random(16)
    vocabulary = ["".join(rng.choice("bcdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5)))
                  for _ in range(3000)]

    def words(n):
        return " ".join(w + ("." if rng.random() < ends else "") for w in rng.choices(vocabulary, k=n))

    for ends in (0.0, 0.05, 0.1, 0.2):
        copies = [words(58) for _ in range(40)]
        texts = [f"{words(40)} {copy} {words(40)}" for copy in copies * 2]
        docs = table(spark, texts)
        found = passage_dedup.repeated_passages(docs)
        spans = {r["doc_id"]: r for r in found.collect()}
        assert set(spans) == set(range(40, 80))
        for doc, r in spans.items():
            start = texts[doc].index(copies[doc - 40])
            end = start + len(copies[doc - 40])
            assert r["first_id"] == doc - 40 and start - 20 <= r["start"] and r["end"] <= end + 20
            assert min(end, r["end"]) - max(start, r["start"]) > (end - start) / 2
        left = {r["doc_id"]: r["text"] for r in passage_dedup.without_passages(docs, found).collect()}
        assert all(left[k] == texts[k][:spans[k]["start"]] + texts[k][spans[k]["end"]:] if k in spans else
                   left[k] == texts[k] for k in range(80))


def test_a_batch_loaded_twice_leaves_one_row_of_each(spark):
    rng = random.Random(12)
    docs = table(spark, [prose(rng, 40) for _ in range(30)])
    left = simhash.keep_one_of_each(docs.union(docs).repartition(5)).collect()
    assert len(left) == len({r["doc_id"] for r in left}) == simhash.keep_one_of_each(docs).count()


def test_rare_letters_are_letters():
    assert language.ngram_codes(["\U00030000\U00030001", "12"])[2].tolist() == [True, False]


def test_copied_and_rephrased_items_are_found(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("bcdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=40)) + ". " + " ".join(rng.choices(vocabulary, k=4)) for _ in range(20)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(60)]
    texts[3] += " " + items[5].upper() + " " + texts[9]
    words = items[8].split()
    for k in range(0, 36, 4):
        words[k] = rng.choice(vocabulary)
    texts[11] = texts[11] + " " + " ".join(words) + " " + texts[12]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for block in (2000, 7):
        found = decontaminate.contaminated(table(spark, texts), benchmark, block_items=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(3, 5), (11, 8)}


def test_large_benchmarks_keep_their_full_cosines(spark):
    rng = random.Random(10)
    vocabulary = ["".join(rng.choice("bcdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)) for _ in range(3000)]
    items = [decontaminate.Item.of(k, " ".join(rng.choices(vocabulary, k=48))) for k in range(2000)]
    idf = {w: rng.uniform(1, 5) for item in items for w in item.words}
    search = decontaminate.PassageSearch(items, idf, 32, 0.35, 0.75, 0.5)
    search.place(spark, 256)
    full = np.zeros((len(search.passages), len(idf)))
    for row, (k, at) in zip(full, search.passages, strict=True):
        where, weight = search.weights(items[k].words[at:at + 32])
        row[where] = weight
    for k in range(0, 2000, 40):
        words = rng.choices(sorted(idf), k=50) + items[k].words + rng.choices(sorted(idf), k=50)
        expected = {}
        for start in range(0, len(words) - 24, 8):
            where, weight = search.weights(words[start:start + 32])
            cosines = full[:, where] @ weight
            for n in np.flatnonzero(cosines >= 0.35):
                key = search.passages[n][0], start
                expected[key] = max(expected.get(key, 0), cosines[n])
        assert search.candidates(words) == pytest.approx(expected, abs=1e-4)
        assert [m[0] for m in search.matches(" ".join(words))] == [k]


def test_common_subsequence():
    item = "a b c d b".split()
    masks = {w: sum(1 << k for k, x in enumerate(item) if x == w) for w in item}
    assert decontaminate.common_subsequence(masks, 5, "b x c b b".split()) == 3


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train_language_model(docs.where("doc_id % 3 != 0"))
    held = docs.where("doc_id % 3 = 0")
    found = language.identify_languages(held, model).join(held.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97 and found["score"].between(0, 1).all()
    assert model.score(["123 !?", None])[0] == ["und", "und"]


def test_url_parts_rules_and_model(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("bad.com", "/en/", "block")]
    urls = ["http://A.com", "http://x.com/a?b", "https://w.Bad.com/en/1#t", "https://notbad.com/en/1", "no scheme", None]
    none = url_filter.UrlModel(None, [], 0.0)
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert sorted(map(tuple, url_filter.labelled_by_rules(frame, rules).collect())) == [
        ("http://x.com/a?b", 0), ("https://notbad.com/en/1", 0), ("https://w.Bad.com/en/1#t", 1)]
    found = [tuple(r)[1:] for r in url_filter.url_verdicts(frame, rules, none).orderBy("page_id").collect()]
    assert found == [("a.com", "", None, "allow"), ("x.com", "/a", "com/", "allow"),
                     ("w.bad.com", "/en/1", "bad.com/en/", "block"), ("notbad.com", "/en/1", "com/", "allow"),
                     ("", "", None, "allow"), ("", "", None, "allow")]
    rng = random.Random(8)
    rows = [(f"http://win-{rng.randrange(999)}-x.biz/{rng.randrange(10**6)}?a=1&b=2", 1) if k % 3 == 0 else
            (f"https://www.{rng.choice(WORDS)}.org/{rng.choice(WORDS)}/", 0) for k in range(900)]
    model = url_filter.train_url_model(spark.createDataFrame(rows[:600], "url string, unwanted int"), rounds=3)
    held = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(rows[600:])], "page_id int, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.url_verdicts(held, [], model).collect()}
    right = sum((verdicts[k] == "block") == bool(label) for k, (_, label) in enumerate(rows[600:]))
    assert right >= 0.98 * len(verdicts)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(9)
    clean = [". ".join(prose(rng, 12).replace(".", "") for _ in range(15)) for _ in range(12)]
    item = ". ".join(prose(rng, 10).replace(".", "") + f" q{k}" for k in range(4))
    texts = [*clean, clean[0], f"{clean[3]} {item}", "too short", "again and again " * 60]
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert found == Counter(range(len(clean)))


def test_word_pattern_is_ascii_white_space():
    text = "a\x0bb\x1cc d \x85e"
    assert text.encode().split() == [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
