"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from idrecon.llm import decontaminate, language_model, lines, mixing, quality, range_coder, sharding, simhash, syncmers
from idrecon.llm import token_files, toxicity

SCHEMA = "doc_id long, text string, source string, copies string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeoinrst", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 9000)
    texts = [prose(i, 60) for i in range(10, 40)]
    odd = [None, "", "   \n\t", "word", "Émile 😀 café", long, long + " end"]
    return [(i, text, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(texts + odd + texts[:4] + [texts[0]] * 5)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_brute_force(documents, nothing, rows):
    marks = {i: simhash.fingerprint(text) for i, text, *_ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert simhash.drop_near_duplicates(documents).count() == len(set(group.values()))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_close_fingerprints_share_an_anchor():
    draw = np.random.default_rng(3)
    for _ in range(300):
        point = draw.integers(-2**63, 2**63 - 1, 1)
        other = point.copy()
        for bit in draw.choice(64, 4, replace=False):
            other ^= np.array([1 << int(bit)], np.uint64).view(np.int64)
        assert set(simhash.anchors(point)[1]) & set(simhash.anchors(other)[1])


def test_toxicity_finds_held_out_and_misspelt_words():
    clean = [(prose(i, 80), 0) for i in range(150)]
    toxic = [(prose(i, 40) + " you grubnax " + prose(i + 1, 40), 1) for i in range(200, 350)]
    model = toxicity.fit(clean[:100] + toxic[:100], epochs=40)  # few rows, so more passes
    assert np.mean([model.score(text) >= 0.5 for text, _ in toxic[100:]]) > 0.9
    assert np.mean([model.score(text) >= 0.5 for text, _ in clean[100:]]) < 0.1
    assert model.score(prose(400, 40) + " grubnaxx " + prose(401, 20)) > 0.5
    assert 0 <= model.score(None) <= 1 and toxicity.fit([]).score("any") == 0.5


def test_leaks_survive_replaced_words_and_leave_other_texts(spark, nothing):
    item = prose(5, 30)
    changed = item.split()
    changed[4] = changed[15] = changed[22] = "other"
    rows = [(0, prose(6, 50) + " " + item.upper() + ", " + prose(7, 50), None, ""),
            (1, " ".join(changed), None, ""), (2, prose(8, 300), None, ""), (3, None, None, ""), (None, item, None, "")]
    benchmark = spark.createDataFrame([(9, item), (4, item), (5, None), (6, "two words")], "item_id long, text string")
    found = decontaminate.leaked_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 4, 50, 30), (1, 4, 0, 27)]
    assert decontaminate.drop_contaminated(nothing, benchmark).count() == 0


def test_leaks_are_found_wherever_the_allowed_words_are_replaced(spark):
    items = {size: prose(60 + size, size).split() for size in range(6, 14)}
    rows, expected = [], set()
    for size, words in items.items():
        for places in combinations(range(size), size // 5):
            expected.add((len(rows), size))
            rows.append((len(rows), " ".join("other" if i in places else word for i, word in enumerate(words)), None, ""))
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    found = decontaminate.leaked_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_short_items_are_found_word_for_word(spark):
    words = prose(90, 5).split()
    benchmark = spark.createDataFrame([(size, " ".join(words[:size])) for size in range(6)], "item_id long, text string")
    rows = [(size, prose(91, 30) + " " + " ".join(words[:size]) + " " + prose(92, 30), None, "") for size in range(6)]
    rows.append((9, " ".join([words[1], words[2], "other", words[4]]), None, ""))
    found = decontaminate.leaked_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc, item) for doc in range(1, 6) for item in range(1, doc + 1)}


def test_mix_comes_near_targets(documents, nothing):
    taken, sizes, targets = mixing.mix_by_source(documents)
    rows = taken.collect()
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(0 <= r.copies <= 2 for r in rows) and len(rows) == documents.count()
    for source, target in targets.items():
        own = [r for r in rows if r.pattern == [source]]
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_flow_gives_shared_documents_to_the_source_that_needs_them():
    words = mixing.words_by_pattern({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert words == {("a",): 100, ("a", "b"): 100, ("b",): 10}


def test_shards_are_even_and_gapless(documents, nothing):
    rows = sharding.shard_by_size(documents, 2).collect()
    for shard in (0, 1):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len(rows) == documents.count() and sharding.shard_by_size(nothing).count() == 0


def test_shards_do_not_depend_on_the_number_of_ranges(spark):
    rows = [(i, prose(i // 10, 20 + i // 10 % 30), None, "") for i in range(4000)] + [(5000 + i, "common " * 40, None, "") for i in range(900)]
    documents, found = spark.createDataFrame(rows, SCHEMA).repartition(4), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("8", "700"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.doc_id: r for r in sharding.shard_by_size(documents).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    for start in range(0, 4000, 10):  # copies stay together, the common text is spread
        assert len({found[0][i].shard for i in range(start, start + 10)}) == 1
    sizes = np.bincount([r.shard for r in found[0].values()], [r.size for r in found[0].values()])
    assert len(sizes) == 16 and sizes.max() - sizes.min() < 0.12 * sizes.mean()


def test_coded_ids_come_back():
    draw = np.random.default_rng(1)
    for ids in ([], [7], draw.integers(0, 65536, 5000), draw.zipf(1.4, 4097) % 50000, np.tile([1, 2, 60000], 2000)):
        coded = range_coder.encode(np.array(ids, np.int64))
        assert range_coder.decode(coded).tolist() == list(ids)
    coded = range_coder.encode(draw.integers(0, 65536, 5000))
    middle = len(coded) // 2
    with pytest.raises(range_coder.CorruptBlockError):
        range_coder.decode(coded[:middle] + bytes([coded[middle] ^ 255]) + coded[middle + 1 :])


def test_edited_texts_stay_closer_than_others(documents, nothing, rows):
    found = {r.doc_id: r for r in syncmers.edited_likeness(documents).collect()}
    texts = [text or "" for _, text, *_ in rows]
    for i, text in enumerate(texts):
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[i - 1][:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(found[i].near_edited > found[i].near_next for i in range(1, 30))
    assert found[0].fingerprint == found[37].fingerprint
    assert syncmers.edited_likeness(nothing).count() == 0


def test_a_passage_shared_by_long_texts_always_counts(spark):
    rows = [(f"{prose(i, 1500)} {prose(900 + i, 60)} {prose(i + 50, 1500)}",
             f"{prose(i + 100, 700)} {prose(900 + i, 60)} {prose(i + 150, 2000)}") for i in range(12)]
    found = spark.createDataFrame(rows, "a string, b string").select(
        syncmers.likeness(syncmers.sketch("a"), syncmers.sketch("b")).alias("likeness")).collect()
    assert all(0.005 < r.likeness < 0.02 for r in found)


@pytest.mark.parametrize("broadcast", [0, lines.BROADCAST_LINES])
def test_lines_go_by_the_number_of_their_sites(spark, monkeypatch, broadcast):
    monkeypatch.setattr(lines, "BROADCAST_LINES", broadcast)
    draw = random.Random(8)
    pool = [f"a line numbered {i}" for i in range(40)] + [f"short {i}" for i in range(20)] + ["", "  "]
    rows = [(i, "\n".join(draw.choices(pool[: 5 + i % 58], k=draw.randrange(12))), f"s{draw.randrange(25)}" if i % 11 else None, "")
            for i in range(400)] + [(1000, None, "s1", ""), (1000, None, "s1", "")]
    sites: dict = {}
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    gone = {line for line, on in sites.items() if line and len(on) >= (8 if len(line.split()) > 2 else 16)}
    assert 0 < len(gone) < len(sites) - 1
    found = lines.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted(
        (i, "\n".join(line for line in (text or "").split("\n") if line.strip() not in gone)) for i, text, *_ in rows)


def test_only_widespread_lines_go(spark, nothing):
    rows = [(i, f"own line number {i}\nshared by all sites\nok\nshared by few sites" if i < 7 else
             f"own line number {i}\nshared by all sites", f"s{i}", "") for i in range(12)] + [(99, None, None, "")]
    found = {r.doc_id: r for r in lines.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == "own line number 0\nok\nshared by few sites" and found[9].text == "own line number 9"
    assert found[99].text is None and found[99].removed_lines == 0
    assert lines.remove_widespread_lines(nothing).count() == 0


def test_short_lines_go_when_they_stand_on_more_sites(spark):
    rows = [(i, f"own line number {i}\nRead more\n\t\n" + ("Yes." if i < 12 else "No."), f"s{i}", "") for i in range(20)]
    found = {r.doc_id: r.text for r in lines.remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"own line number {i}\n\t\n" + ("Yes." if i < 12 else "No.") for i in range(20)}


def test_token_files_hold_the_tokenizer_s_ids(documents, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.token_digests(documents, path).collect()}
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_digests(nothing, path).count() == 0


def test_pieces_give_the_ids_of_the_whole_text():
    encoder, draw = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(5)
    parts = ["a", "Bé", "1", ".", "'s", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u3000", "\u200b", "中",
             "😀", "<|endoftext|>", "\x00"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(10)))
        assert encoder.ids(text) == encoder.encode(text).tobytes(), repr(text)


def test_words_in_use_stay_known_after_many_others(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, draw = token_files.PieceEncoder(path), random.Random(6)
    words = ["quorvian", "Señor", "it's", "don't", "x1", "end<|endoftext|>", "l'", "état", "a_b"]
    ends = ["", ".", "...***", ",", "!?)", "'", "_", ".'s", "-", "<|endoftext|>."]
    for _ in range(300):
        texts = [" ".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(12))) for _ in range(5)]
        assert encoder.ids_of_each(texts) == [encoder.encode(text).tobytes() for text in texts]
        assert len(encoder.known) + len(encoder.earlier) < 2 * (50 + 5 * 12)  # what is kept stays small
    monkeypatch.setattr(encoder, "encode", lambda text: pytest.fail(f"{text!r} was known"))
    encoder.ids_of_each(texts)


def test_quality_tells_junk_without_labels():
    good = [prose(i, 100) for i in range(80)]
    poor = ["!!! ".join(prose(i, 60).upper().split()) for i in range(10)] + ["spam " * 90 for _ in range(6)]
    patterns: dict = {}
    for text in good + poor:
        pattern = ("site", tuple(quality.votes(text)))
        patterns[pattern] = patterns.get(pattern, 0) + 1
    known = quality.posteriors(patterns)
    model = quality.fit([(text, known["site", tuple(quality.votes(text))]) for text in good + poor])
    assert all(model.score(prose(i, 100)) > 0.5 for i in range(500, 520))
    assert all(model.score("!!! ".join(prose(i, 60).upper().split())) < 0.5 for i in range(520, 525))
    assert 0 <= model.score(None) <= 1


@pytest.mark.parametrize("size", [1, 1000])
@pytest.mark.parametrize("heuristic", range(7))
def test_a_source_s_style_is_learned_as_false_alarms(heuristic, size):
    clean = (quality.GOOD,) * 7
    flawed = [clean[:i] + (quality.POOR,) + clean[i + 1 :] for i in range(7)]
    patterns = {(f"s{i}", clean): 900 * size for i in range(10)} | {
        (f"s{i}", votes): (10 + (i + j) % 5) * size for i in range(10) for j, votes in enumerate(flawed)}
    usual = {("hot", votes): 50 * size for votes in flawed}
    found = quality.posteriors(patterns | usual | {("hot", clean): 500 * size, ("hot", flawed[heuristic]): 4200 * size})
    assert found.pop(("hot", flawed[heuristic])) > 0.9
    # Everywhere else the same vote still marks a poor text, also if the large source has none at all.
    for others in (found, quality.posteriors(patterns | {("hot", clean): 5000 * size})):
        assert all((good < 0.5) == (votes != clean) for (_, votes), good in others.items())


def test_quality_is_learned_over_a_table_with_odd_rows(spark, nothing):
    junk = ["!!! ".join(prose(i, 60).upper().split()) for i in range(30)]
    rows = [(i, prose(i, 80), f"s{i % 4}" if i % 9 else None, "x") for i in range(300)]
    rows += [(1000 + i, text, f"s{i % 4}", "x") for i, text in enumerate(junk)] + [(2000, None, None, None), (2001, "", "s1", "")] * 2
    documents = spark.createDataFrame(rows, SCHEMA)
    scored = documents.select("doc_id", quality.quality(quality.learn_quality(documents), documents["text"]).alias("score")).collect()
    assert len(scored) == len(rows)
    assert all((r.score < 0.5) == (r.doc_id >= 1000) for r in scored if r.doc_id < 2000)
    empty = nothing.select("doc_id", quality.quality(quality.learn_quality(nothing), nothing["text"]))
    assert empty.count() == 0


def test_word_frequencies_of_the_language_model_are_exact(documents, rows):
    from pyspark.sql import functions as F

    found = {r.doc_id: r for r in language_model.log_likelihoods(documents, F.col("doc_id") % 4 != 0).collect()}
    words = {i: language_model.words_of(text) + [None] for i, text, *_ in rows}
    counts: dict = {}
    for i in words:
        for word in words[i] if i % 4 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i in words:
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[i])
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert found[i].n_known == sum(w in counts for w in words[i]) and found[i].score < 0


def test_language_model_learns_from_all_training_documents(spark, monkeypatch):
    from pyspark.sql import functions as F

    for setting in ("SAMPLE_DOCUMENTS", "START_DOCUMENTS"):
        monkeypatch.setattr(language_model, setting, 0, raising=False)
    cycle = prose(3, 12).split()
    rows = [(i, " ".join((cycle * 40)[i % 12 :]), None, "") for i in range(400)]
    found = language_model.log_likelihoods(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") >= 20)
    assert all(r.score > 0.7 * r.base_score for r in found.where("doc_id < 20").collect())
