"""Near duplicates, quality rules, languages, shards, mixing and tokens on small made-up documents."""

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import Row
from pyspark.sql.functions import lit

from revlens.llm import tokenizer as tk
from revlens.llm.language import UNKNOWN, codewords, identify_languages, keep_identified
from revlens.llm.mixture import mix_sources, mixed_documents
from revlens.llm.near_duplicates import BKTree, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from revlens.llm.quality import judge_documents, keep_clean
from revlens.llm.shards import pack_classes, pack_evenly, shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame([(i, t, l, s, len(t or "")) for i, t, l, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, near and exact copies, a hot source, and rows with nulls, blanks, a long text and repeated ids."""
    pick = random.Random(5)
    english = "the and with house river walking that through thing mother water stone where".split()
    german = "der und nicht schule straße gehen wasser stein zwischen mutter durch möchte über".split()
    rows = []
    for i in range(120):
        words = [pick.choice(german if i % 3 == 0 else english) + pick.choice(["", "s", "er"]) for _ in range(90)]
        rows.append((i, " ".join(words) + ".", "de" if i % 3 == 0 else "en", "hot" if i % 2 else f"s{i % 7}"))
    rows += [(200 + i, rows[1][1], "en", "hot") for i in range(40)]
    rows += [(300, rows[2][1] + " stones", "en", None), (300, rows[2][1] + " stones", "en", None)]
    rows += [(400, None, None, None), (401, "", None, "s1"), (402, " \n ", "en", "s1"), (None, rows[4][1], None, "s2")]
    rows += [(403, "Ähre " * 30000, None, "s3"), (404, "12 34 !?", "de", "s3")]
    path = tempfile.mkdtemp(prefix="revlens-test-") + "/documents"
    table(spark, rows).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def brute_fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over at most three differing bits, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    for _ in label:
        before = dict(label)
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return label


def test_near_duplicates_equal_comparing_all_pairs(docs):
    rows = docs.collect()
    found = near_duplicates(docs).collect()
    want = components([(r.doc_id, brute_fingerprint(r.text)) for r in rows if r.doc_id is not None])
    assert len(found) == len(rows)
    prints = {(r.doc_id, f"{brute_fingerprint(r.text):016x}") for r in rows}
    assert {(r.doc_id, r.fingerprint) for r in found} == prints
    assert all(r.component_id == want[r.doc_id] for r in found if r.doc_id is not None)
    assert [r.component_id for r in found if r.doc_id is None] == [4]


def test_crowded_shards_are_cut_without_losing_links(spark):
    pick = random.Random(3)
    spread = sum(1 << bit for bit in range(0, 62, 6))
    prints = list({pick.getrandbits(62) & spread for _ in range(300)} | {pick.getrandbits(62) for _ in range(50)})
    rows = spark.createDataFrame(list(enumerate(prints)), "first_id long, fingerprint long")
    links = fingerprint_links(rows, tree_size=6).collect()
    label = {i: i for i in range(len(prints))}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(list(enumerate(prints)))


def test_tree_finds_everything_within_the_radius():
    pick = random.Random(1)
    values = [pick.getrandbits(10) for _ in range(200)]
    tree = BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in range(0, 1024, 37):
        assert set(tree.within(value, 2)) == {v for v in values if (v ^ value).bit_count() <= 2}
    assert fingerprint("A b") == fingerprint("a\tB") != fingerprint("b a")


def test_one_document_of_each_group_stays(docs):
    kept = drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and 1 in ids and not set(ids) & set(range(200, 240)) and None in ids


def test_different_texts_stay_when_ids_clash_or_lack(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(60)) for word in ("stone", "river", "house"))
    rows = [(7, one), (7, two), (7, two), (8, one), (None, three), (None, three), (9, three)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [Row(doc_id=7, text=one), Row(doc_id=7, text=two), Row(doc_id=None, text=three)]))


def test_quality_counts_equal_plain_python(docs):
    for r in judge_documents(docs).collect():
        text = r.text or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Shop | Contact"
    shout = " ".join(f"W{i}!!" for i in range(70))
    rows = [(1, f"{menu}\n{good}\n\n{good}\nThis site uses cookies", "en", "s"), (2, f"{shout}\n{good}", "en", "s"), (3, good, "en", "s")]
    docs = table(spark, rows)
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert found[1].n_dup_lines == 1 and found[1].cleaned_text == f"{good}\n\n{good}"
    assert (found[2].base_failed, found[2].kept, found[3].kept) == (False, False, True)
    kept = keep_clean(docs).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in kept] == [(3, good, len(good))]


@pytest.mark.parametrize("line, stays", [
    ("Alle Rechte vorbehalten.", False), ("© 2020 Firma. TOUS DROITS RÉSERVÉS", False), ("Política de privacidad", False),
    ("Ten ways to cook rice ...", False), ("Read on…", False), ("He stopped ... and went on.", True),
    ("Nach obenauf kam er nie.", True), ("The sign upset him.", True), ("word " * 21 + "...", True),
])
def test_lines_are_judged_by_phrases_and_by_how_they_end(spark, line, stays):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    (row,) = judge_documents(table(spark, [(1, f"{good}\n{line}", "en", "s")])).collect()
    assert (row.cleaned_text == f"{good}\n{line}") == stays


def test_quality_runs_without_python_or_shuffle(docs):
    plan = judge_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange|Join", plan)


def test_languages_are_recognised_on_held_out_documents(docs):
    found = identify_languages(docs).collect()
    judged = [r for r in found if r.held_out and r.lang and r.doc_id < 400]
    assert len(judged) > 20 and all(r.lang == r.lang_pred for r in judged)
    assert {r.doc_id for r in found if r.lang_pred == UNKNOWN} == {400, 401, 402, 404}
    assert all(0 <= r.score <= 1 for r in found)
    kept = keep_identified(docs).collect()
    assert {400, 401, 402, 404}.isdisjoint(r.doc_id for r in kept) and len(kept) == len(found) - 4


def test_codewords_keep_their_distance():
    for n in (2, 3, 4, 5, 9, 40):
        code = codewords(n)
        assert code.shape[0] == n and set(np.unique(code)) == {-1, 1}
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= max(1, min(2 ** (n - 2), 3))


def test_shards_are_even_and_keep_equal_texts_together(docs):
    found = shard_documents(docs, 4).collect()
    rows = docs.where("doc_id < 403").collect()
    assert len(found) == docs.count()
    even = shard_documents(docs.where("doc_id < 403"), 3).collect()
    sizes, shard_of = Counter(), {}
    for r in even:
        sizes[r.shard] += r.size
        shard_of.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert max(sizes.values()) < 1.05 * sum(sizes.values()) / 3
    assert all(len(s) == 1 for s in shard_of.values())
    assert sum(sizes.values()) == sum(len((r.text or "").encode()) + 16 for r in rows)
    for shard in sizes:
        assert sorted(r.slot for r in even if r.shard == shard) == list(range(sum(r.shard == shard for r in even)))


def test_packing_in_runs_equals_packing_one_by_one():
    pick = random.Random(2)
    for _ in range(20):
        classes = [(s, pick.randint(1, 9)) for s in pick.sample(range(1, 60), 12)]
        rooms = []
        for size in sorted((s for s, n in classes for _ in range(n)), reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= size]
            if fits:
                rooms[min(fits, key=lambda i: (rooms[i], i))] -= size
            else:
                rooms.append(100 - size)
        assert pack_classes(classes, 100)[0] == len(rooms)
        assert len({run[3] for run in pack_evenly(classes, 5)}) <= 5


def test_mix_meets_its_targets(docs):
    found = mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    total, taken, target = 0, Counter(), {}
    for r in found:
        total += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 15000 for s in target)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, found))
    repeats = Counter(r.doc_id for r in mixed_documents(docs.where("doc_id < 300")).collect())
    again = mix_sources(docs.where("doc_id < 300")).where("taken > 0").collect()
    assert repeats == {r.doc_id: r.taken // r["size"] for r in again}


def test_tokens_equal_the_reference_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = tk.read_ranks(path)
    other = tiktoken.Encoding("own", pat_str=tk.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    odd = ["", "\x1c a\x1f  b", "▁x", "日本語 😀 it's", *("".join(chr(pick.randrange(1, 0x250)) for _ in range(99)) for _ in range(99))]
    tokenizer = tk.Tokenizer(ranks)
    for text, ids in zip(odd, tokenizer.encode(odd)):
        assert ids == other.encode_ordinary(text) and tokenizer.decode(ids) == text.encode()
    for r, d in zip(tk.tokenize_documents(docs, path).collect(), docs.collect()):
        assert r.ids == other.encode_ordinary(d.text or "") and r.n_tokens == len(r.ids)


@pytest.mark.parametrize("job", [near_duplicates, drop_near_duplicates, judge_documents, keep_clean, identify_languages,
                                 keep_identified, shard_documents, mix_sources, mixed_documents])
def test_empty_tables_give_empty_results(empty, job):
    assert job(empty).count() == 0


@pytest.mark.parametrize("job", [keep_identified, keep_clean, drop_near_duplicates, mixed_documents])
def test_stages_leave_columns_with_clashing_names_alone(docs, job):
    names = ["score", "held_out", "ambiguous", "kept", "n_words", "cleaned_text", "id", "row_key", "size", "taken", "document"]
    clashing = docs.withColumns({name: lit(f"own {name}") for name in names})
    found = job(clashing)
    assert found.columns == clashing.columns
    rows = found.collect()
    assert rows and all(r[name] == f"own {name}" for r in rows for name in names)


def test_rows_without_an_id_link_others(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words)]
    while len(texts) < 60:  # each text changes a word of the one before
        words[random.Random(len(texts)).randrange(400)] = f"new{len(texts)}"
        texts.append(" ".join(words))
    prints = [brute_fingerprint(text) for text in texts]
    apart = lambda i, j: (prints[i] ^ prints[j]).bit_count()
    a, b, c = next((i, j, k) for i in range(60) for j in range(i, 60) for k in range(j, 60)
                   if 0 < apart(i, j) <= 3 and 0 < apart(j, k) <= 3 < apart(i, k))
    rows = [(1, texts[a]), (None, texts[b]), (2, texts[c])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1, 1, 1]
