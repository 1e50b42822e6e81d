"""Near duplicates, common lines and fingerprints against plain versions."""

import collections
import hashlib

import numpy as np
import pytest

from sparestock.llm import common_lines, fingerprints
from sparestock.llm.common_lines import PerfectHash, Shard, drop_common_lines, line_index
from sparestock.llm.graph import connected_components
from sparestock.llm.near_duplicates import near_duplicates, neighbourhoods
from sparestock.llm.words import shingle_set, word_hashes

BLANKS = " \t\n\x0b\x0c\r"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({ord(b): " " for b in BLANKS}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """The smallest id that each text reaches over similar pairs."""
    sets = {i: shingles(text) for i, text in texts.items()}
    found = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= 75 * len(sets[i] | sets[j]) and found[j] < found[i]:
                    found[i], changed = found[j], True
    return sets, found


def test_near_duplicates_equal_brute_force(documents, texts):
    sets, found = groups(texts)
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), found[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
        else:
            assert row.component_id is None and row.kept


def test_near_copies_meet_in_a_bucket_full_of_other_documents(spark):
    draw = np.random.default_rng(3)
    signatures = {i: draw.bytes(200) for i in (0, 5, 6, 10, 15)}
    signatures[7] = signatures[6][:160] + draw.bytes(40)
    # In either order of a bucket, others come before and after 6 and 7.
    rows = [(i, [7, 8], bytearray(signature)) for i, signature in signatures.items()]
    classes = spark.createDataFrame(rows, "rep long, bands array<long>, signature binary")
    assert sorted(map(tuple, neighbourhoods(classes).collect())) == [(6, 6), (7, 6)]


def test_near_duplicates_of_no_documents(no_documents):
    assert near_duplicates(no_documents).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (5, None), (3, 2)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


@pytest.mark.parametrize("least", [2, 10, 13])
def test_common_lines_equal_brute_force(documents, least):
    rows = documents.collect()
    count = collections.Counter(key for row in rows for key in {line_key(line) for line in (row.text or "").split("\n")})
    want = []
    for row in rows:
        lines = (row.text or "").split("\n")
        left = [line for line in lines if not line_key(line) or count[line_key(line)] < least]
        want.append((row.doc_id or 0, "\n".join(left), len(lines), len(lines) - len(left)))
    result = drop_common_lines(documents, min_documents=least)
    assert result.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in result.collect()) == sorted(want)


def test_lines_count_once_for_each_group_of_copies(spark):
    rows = [(i, f"own {i}\nshared" if i > 3 else "copied\nshared") for i in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = spark.createDataFrame([(2, 1), (3, 1)], "doc_id long, component_id long")
    result = drop_common_lines(docs, min_documents=3, index=line_index(docs, groups)).collect()
    assert {r.doc_id: r.text for r in result} == {1: "copied", 2: "copied", 3: "copied", 4: "own 4", 5: "own 5"}


def test_an_index_beyond_memory_is_not_read_whole_for_each_batch(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD_KEYS", 100)
    monkeypatch.setattr(common_lines, "HELD_SHARDS", 6)
    docs = spark.createDataFrame([("\n".join(f"line {j}" for j in range(i % 2, 1400, 2)),) for i in range(6)], "text string")
    index = line_index(docs, least=3)
    assert index.shards > 6
    lines = common_lines.line_hashes("\n".join(f"line {j}" for j in range(2000)))
    read = []
    build = common_lines.PerfectHash
    monkeypatch.setattr(common_lines, "PerfectHash", lambda levels: read.append(1) or build(levels))
    for _ in range(5):
        assert index.documents(lines).tolist() == [3] * 1400 + [0] * 600
    assert len(read) == index.shards + 4 * (index.shards - 6)
    with pytest.raises(ValueError):
        drop_common_lines(docs, min_documents=2, index=index)


def test_common_lines_of_no_documents(no_documents):
    assert drop_common_lines(no_documents).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_perfect_hash_gives_each_key_its_own_place(n):
    keys = np.unique(np.random.default_rng(n).integers(1, 2**63, 2 * n, dtype=np.uint64))[:n]
    assert sorted(PerfectHash.build(keys).places(keys).tolist()) == list(range(n))
    strangers = keys + np.uint64(1)
    strangers = strangers[~np.isin(strangers, keys)]
    if n:
        shard = Shard.build(keys, np.arange(n) + 1)
        assert (shard.documents(keys) == np.minimum(np.arange(n) + 1, 65535)).all()
        assert not shard.documents(strangers).any()


def test_fingerprints_estimate_and_merge():
    a, b = (np.unique(np.random.default_rng(i).integers(0, 2**63, 20_000, dtype=np.uint64) * np.uint64(2)) for i in (1, 2))
    left, right = np.union1d(a, b[:10_000])[: fingerprints.SIZE], b[: fingerprints.SIZE]
    assert (fingerprints.merge(a[: fingerprints.SIZE], right) == np.union1d(a, b)[: fingerprints.SIZE]).all()
    assert abs(fingerprints.distinct_shingles(right) / len(b) - 1) < 0.4
    assert 0 < fingerprints.resemblance(left, right) <= 1
    assert fingerprints.resemblance(right, right) == fingerprints.containment(right, right) == 1
    assert (fingerprints.from_text(fingerprints.as_text(right)) == right).all()


def test_resemblance_is_near_the_truth(texts):
    longest = texts[12].split()
    edited = " ".join(longest[:20_000])
    true = shingles(texts[12]) & shingles(edited)
    share = len(true) / len(shingles(texts[12]) | shingles(edited))
    found = fingerprints.resemblance(fingerprints.fingerprint(texts[12]), fingerprints.fingerprint(edited))
    assert abs(found - share) < 0.2


def test_edited_texts_take_the_beginning_of_the_next_document(documents, texts):
    ids = sorted(texts, reverse=True)
    want = {}
    for own, following in zip(ids, ids[1:] + ids[:1]):
        text, n = texts[own] or "", len(texts[own] or "") // 3
        want[own] = hashlib.sha256((text[: len(text) - n] + (texts[following] or "")[:n]).encode()).hexdigest()
    rows = fingerprints.compare_with_edits(documents).collect()
    assert len(rows) == documents.count()
    assert all(row.edited_sha256 == want[row.doc_id] for row in rows if row.doc_id is not None)
    prints = {row.doc_id: row for row in rows}
    assert prints[1].fingerprint == prints[2].fingerprint != prints[5].fingerprint
    assert prints[2].near_next == 1.0 and 0.3 < prints[5].near_edited < 0.9


def test_fingerprints_of_no_documents(no_documents):
    assert fingerprints.compare_with_edits(no_documents).collect() == []


def test_words_are_cut_at_ascii_blanks_only():
    for text in ("a b\tc\x0bd e f  g\n", "", "\n", "é ü", "one"):
        n = len([w for w in text.translate({ord(b): " " for b in BLANKS}).split(" ") if w])
        assert len(next(word_hashes([text]))) == n
        assert len(shingle_set(next(word_hashes([text])))) == len(shingles(text))
