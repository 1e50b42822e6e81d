"""Phrases, source vocabularies and packed sequences against plain versions."""

import collections
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparestock.llm import collocations as phrases
from sparestock.llm import packing, queries
from sparestock.llm.source_audit import TERM, audit_sources, term_counts


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_collocations(rows, least, most_words, most_rows):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        longer = collections.Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most_rows], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, most_words, most_rows", [(10, 3, 2000), (2, 4, 7)])
def test_collocations_equal_plain_counts(documents, least, most_words, most_rows):
    rows = [(r.text, r.lang) for r in documents.collect()]
    found = phrases.collocations(documents, most_words=most_words, least=least, most_rows=most_rows).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, most_words, most_rows)


def test_phrases_go_on_where_a_long_text_is_cut(spark):
    text = "a b c d " * 200_000  # longer than a block
    found = phrases.collocations(spark.createDataFrame([(text, None)], "text string, lang string"), most_words=2).collect()
    assert {r.phrase: r.a for r in found} == {"a b": 200_000, "b c": 200_000, "c d": 200_000, "d a": 199_999}


def test_words_with_the_same_id_get_new_ids(spark, monkeypatch):
    codes = phrases.letter_codes
    monkeypatch.setattr(phrases, "letter_codes", lambda seed: codes(seed) * np.array([[seed > 0], [True]], np.uint64))
    docs = spark.createDataFrame([("one two, " * 12 + "six " * 3, "en")], "text string, lang string")
    assert [(r.phrase, r.a, r.l, r.n) for r in phrases.collocations(docs).collect()] == [("one two", 12, 12, 27)]


@pytest.mark.parametrize("size", [2, 3, 5])
def test_quotient_filters_give_every_phrase_back(size):
    draw = np.random.default_rng(size)
    words = [draw.integers(0, 40, 5000, dtype=np.uint64) * np.uint64(2**58) for _ in range(size)]
    want = collections.Counter(zip(*(w.tolist() for w in words)))
    times = draw.integers(1, 400, 5000)
    keys, sums = phrases.add_up(phrases.permute(words), times)
    found = {}
    for row in phrases.to_filters(keys, sums, shards=7).to_dict("records"):
        own, counted = phrases.from_filter(row, size)
        found |= zip(zip(*(w.tolist() for w in phrases.restore(own))), counted.tolist())
    assert found.keys() == want.keys() and sum(found.values()) == times.sum()


def test_keys_that_start_alike_are_kept_apart():
    keys = [np.array([5, 5, 5, 1], np.uint64), np.array([2, 1, 2, 1], np.uint64)]
    distinct, times = phrases.add_up(keys, np.array([1, 1, 1, 1]))
    assert [k.tolist() for k in distinct] == [[1, 5, 5], [1, 1, 2]] and times.tolist() == [1, 1, 2]


def plain_audit(rows, least, most_terms):
    documents, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = re.findall(TERM, lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    share = lambda count, total, terms: 1 + 10**9 * (count + 5) // (total + 5 * terms)
    found = []
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= least]
        own = {source: c for (l, source), c in counts.items() if l == lang}
        totals = {source: sum(c[t] for t in kept) for source, c in own.items()}
        p = {source: {t: share(c[t], totals[source], len(kept)) for t in kept} for source, c in own.items()}
        q = {t: share(sum(c[t] for c in own.values()), sum(totals.values()), len(kept)) for t in kept}
        for source, c in own.items():
            pairs = sorted((-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in own if other != source)
            more = sorted((q[t] - p[source][t], t.encode()) for t in kept if c[t] and p[source][t] > q[t])[:most_terms]
            for part, ranked in (("pair", pairs), ("term", more)):
                found += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("least, most_terms", [(30, 50), (3, 2), (1, 50)])
def test_source_audit_equals_plain_counts(documents, least, most_terms):
    rows = [(r.text, r.lang, r.source) for r in documents.collect()]
    assert sorted(map(tuple, audit_sources(documents, least, most_terms).collect())) == plain_audit(rows, least, most_terms)


def test_terms_in_several_chunks_count_once_for_each_document(spark):
    # Made-up texts: "tea" stands in three documents, but in five chunks of them.
    rows = [("tea, Tea. tea", "en", "a"), ("tea-tea", "en", "b"), ("(tea)", "en", "b"), ("cup cup.", "en", "a"), ("", "en", "c")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    for least in (3, 4):
        assert sorted(map(tuple, audit_sources(docs, least).collect())) == plain_audit(rows, least, 50)


def test_a_term_is_counted_once_however_it_is_written(spark):
    texts = ["Oil, oil; (OIL) \x00oil42", "engine-oil \u00d6l\u00a0x"]
    docs = spark.createDataFrame([(text, "en", "shop") for text in texts], "text string, lang string, source string")
    found = {row.term: (row.times, row.documents) for row in term_counts(docs).collect()}
    assert found == {"oil": (5, 2), "engine": (1, 1), "\u00d6l\u00a0x": (1, 1)}


def test_remembered_words_are_looked_up_without_going_through_all_of_them():
    class Remembered(dict):
        def keys(self):
            raise AssertionError("went through all remembered words")

        __iter__ = keys

    encoder = packing.Encoder(packing.default_tokenizer())
    encoder.held = Remembered()
    texts = [b"one two, two", None, b"  ", b"three one."]
    assert [list(encoder.encode(texts)) for _ in range(2)] == [encoder._whole([text or b"" for text in texts])] * 2


def test_words_with_the_separator_in_them_keep_their_ids():
    encoder = packing.Encoder(packing.default_tokenizer())
    texts = [b"a\x00b \x00 c\x00", b"\x00\x00 " * 3, b"plain words", b"cut \xe3\x80 short"]
    assert encoder.by_word and list(encoder.encode(texts)) == encoder._whole(texts)


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(documents):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
    want = collections.Counter()
    for row in documents.collect():
        own = ids(row.text)
        want.update((row.doc_id, at // 8192, at // 4, own[at : at + 8192]) for at in range(0, len(own), 8192))
    rows = packing.pack(packing.token_pieces(documents)).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == want
    by_sequence = collections.defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for parts in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_sequences_join_their_pieces(documents):
    packed = packing.pack(packing.token_pieces(documents))
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for row in packed.collect():
        assert joined[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)] == bytes(row.ids)


def test_best_fit_takes_the_tightest_sequence():
    draw = np.random.default_rng(4)
    for size in (1, 7, 100):
        lengths = sorted(draw.integers(1, size + 1, 300).tolist(), reverse=True)
        room, want = [], []
        for length in lengths:
            open_to_it = [left for left in room if left >= length]
            left = min(open_to_it, default=size)
            if open_to_it:
                room.remove(left)
            room.append(left - length)
            want.append(size - left)
        placed = list(packing.best_fit(iter(lengths), size))
        assert [offset for _, offset in placed] == want and len({s for s, _ in placed}) == len(room)


def test_statistics_of_no_documents(no_documents):
    assert phrases.collocations(no_documents).collect() == []
    assert audit_sources(no_documents).collect() == []
    assert packing.pack(packing.token_pieces(no_documents)).collect() == []


def test_queries_have_the_columns_they_promise(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_documents(spark, str(tmp_path))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.dtypes == [(n, "int" if n == "piece" else "bigint") for n in names]
    empty = {r.ids_crc32 for r in packed.where("doc_id in (6, 7)").collect()}
    assert empty == {zlib.crc32(bytes(4))}
    types = dict(queries.phrases_by_language(spark, str(tmp_path)).dtypes)
    assert types == {"lang": "string", "rank": "int", "phrase": "string"} | dict.fromkeys(["a", "l", "r", "n", "score"], "bigint")
    types = dict(queries.source_differences(spark, str(tmp_path)).dtypes)
    assert types == dict.fromkeys(["lang", "source", "part", "item"], "string") | {"value": "bigint", "rank": "int"}
