"""Language ID by held-out texts, token files and sampled pieces by exact round trips, and the pipeline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from regspark.llm import language_id, sampled_pieces, token_files
from tests.llm.conftest import tokenizer


def test_languages_of_texts_not_learned_from(docs, no_docs):
    model = language_id.fit(docs.where("doc_id < 20"), least_count=1)
    assert sorted(model.languages) == ["n", "s"]
    found = language_id.identify(docs, model)
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[i]["lang_pred"] == ("n" if i % 2 else "s") for i in range(20, 40))
    assert all(got[i]["lang_pred"] == "und" for i in (60, 61, 62, 63))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.identify(no_docs, language_id.fit(no_docs)).count() == 0


def test_repeated_texts_are_learned_from_once(spark):
    texts = [("ab", f"anna backt brot {w} und kuchen") for w in ("eins", "zwei", "drei", "vier")]
    texts += [("cd", f"carla drinks tea {w} and milk") for w in ("one", "two", "three")]
    once = language_id.fit(spark.createDataFrame(texts, "lang string, text string"))
    copied = language_id.fit(spark.createDataFrame(texts + texts[:1] * 50, "lang string, text string"))
    assert copied.languages == once.languages and (copied.table == once.table).all() and once.table.any()


def test_long_texts_lose_no_n_gram_between_chunks(monkeypatch):
    letters = language_id._letters()
    text = "some words, and MORE words 12 to cut apart; " * 40

    def grams():
        return Counter(np.concatenate(list(language_id.gram_hashes(text, letters))).tolist())

    whole = grams()
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 37)
    assert grams() == whole


def test_token_files_hold_the_tokenizer_s_ids(docs, no_docs, rows, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    parts = token_files.write_token_files(docs, f"{scratch}/a", path, end_id=2)
    got = token_files.read_token_files(parts, f"{scratch}/a").orderBy("start").collect()
    encoder = Tokenizer.from_file(path)
    want = Counter()
    for i, text, *_ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want[i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == want
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids)
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    empty = token_files.write_token_files(no_docs, f"{scratch}/b", path, end_id=2)
    assert token_files.read_token_files(empty, f"{scratch}/b").count() == 0


def test_new_words_are_encoded_together():
    encoder, whole = (token_files.WordEncoder(tokenizer("word_bpe_49k.json"), "<u2", by_word) for by_word in (True, False))
    calls, encode = [], encoder._encode
    encoder._encode = lambda texts: calls.append(len(texts)) or encode(texts)
    text = "Several new words, it's 12 of them:\nnaïve  cafés."
    assert encoder.encode(text) == whole.encode(text)
    assert calls == [1]
    text = "new, them. words:"
    assert encoder.encode(text) == whole.encode(text)
    assert calls == [1]  # only the punctuation differs from known words
    # Made up for the test: the mark itself, and punctuation that belongs to no word.
    for text in ("words with the \x01 mark", "\x01", "!\x01! in\x01side", "it's... x.,! é. 3. a.b.", "", " \n "):
        assert encoder.encode(text) == whole.encode(text)


def all_paths(lattice, place):
    """Every way from a place to its word's end, with its log chance."""
    if place < 0:
        yield (), 0.0
        return
    for entry in range(lattice.first[place], lattice.first[place + 1]):
        for rest, log_p in all_paths(lattice, int(lattice.to[entry])):
            yield (int(lattice.piece[entry]), *rest), log_p + float(lattice.log_q[entry])


def test_enough_samples_give_every_segmentation_once():
    vocabulary = sampled_pieces.Vocabulary(tokenizer("piece_bpe_32k.model"))
    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    known = {model.id_to_piece(i) for i in range(model.get_piece_size())}

    def ways(text):
        return [[]] if not text else [[text[:n], *rest] for n in range(1, len(text) + 1) if text[:n] in known
                                      for rest in ways(text[n:])]

    for text in ("on it", "the", "aaaa"):
        want = {tuple(model.piece_to_id(p) for p in way) for way in ways("▁" + text.replace(" ", "▁"))}
        (found,) = sampled_pieces.Sampler(vocabulary, 500).sample([text], np.array([3], np.uint64))
        assert len(found) == len(want) and {tuple(ids.tolist()) for ids, _, _ in found} == want
        assert sum(math.exp(log_p) for _, log_p, _ in found) == pytest.approx(1, abs=1e-4)


def test_samples_do_not_depend_on_the_texts_beside_them():
    sampler = sampled_pieces.Sampler(sampled_pieces.Vocabulary(tokenizer("piece_bpe_32k.model")), 3)
    texts = ["the other one", "x" * 3000, "", "no-one " * 50, "日本語のテキスト" * 40, "another one of these"]
    seeds = np.arange(len(texts), dtype=np.uint64) * np.uint64(99)
    together = list(sampler.sample(texts, seeds))
    for text, seed, found in zip(texts, seeds, together):
        (alone,) = sampler.sample([text], np.array([seed]))
        assert [(ids.tolist(), *rest) for ids, *rest in alone] == [(ids.tolist(), *rest) for ids, *rest in found]


def test_sampled_segmentations_are_distinct_and_follow_their_chances():
    vocabulary = sampled_pieces.Vocabulary(tokenizer("piece_bpe_32k.model"))
    lattice = sampled_pieces.Lattice([" on"], vocabulary)
    n, k = 4000, 2
    chances = {p: math.exp(v) for p, v in all_paths(lattice, int(lattice.starts[0]))}
    assert sum(chances.values()) == pytest.approx(1, abs=1e-5)
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = list(sampled_pieces.Sampler(vocabulary, k).sample(["on"] * n, seeds))
    assert all(len({tuple(ids.tolist()) for ids, _, _ in s}) == k for s in found)
    first = Counter(tuple(s[0][0].tolist()) for s in found)
    # A result's weight over its inclusion chance estimates that weight without bias.
    weighed = Counter()
    for s in found:
        for ids, log_p, log_inclusion in s:
            weighed[tuple(ids.tolist())] += math.exp(log_p - log_inclusion) / n
    for path, chance in chances.items():
        assert first[path] / n == pytest.approx(chance, abs=4 * math.sqrt(chance / n) + 1e-3)
        if chance > 0.02:
            assert weighed[path] == pytest.approx(chance, abs=0.02)


def test_pieces_decode_to_their_text(spark, docs, no_docs, rows):
    path = tokenizer("piece_bpe_32k.model")
    got = sampled_pieces.sample_pieces(docs, path).collect()
    assert all(r["restored"] for r in got)
    assert len(got) == 2 * len(rows) - sum(not r[1] for r in rows)
    again = sampled_pieces.sample_pieces(docs.repartition(1), path).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    odd = spark.createDataFrame([(1, "  two  spaces "), (2, "▁ kept ▁"), (3, "日本語 😀\n\t")], "doc_id long, text string")
    assert all(r["restored"] for r in sampled_pieces.sample_pieces(odd, path).collect())
    assert sampled_pieces.sample_pieces(no_docs, path).count() == 0


def test_every_stage_of_the_pipeline_takes_odd_and_empty_tables(spark, docs, no_docs):
    for table in (docs, no_docs):
        rows = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == table.columns
        pieces = corpus_pipeline.STAGES[-1][1](spark, rows, "").collect()
        want = {r["doc_id"]: r["text"] for r in rows.collect()}
        assert {r["doc_id"] for r in pieces} == set(want)
        decoder = sampled_pieces.Vocabulary(tokenizer("piece_bpe_32k.model"))
        assert all(decoder.decode(np.array(r["ids"], int)) == want[r["doc_id"]] for r in pieces if r["doc_id"] is not None)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert not kept & {60, 61, 62, 63} and set(range(40)) <= kept


def test_labelled_documents_of_a_language_with_little_text_stay(spark, docs):
    few = [(200, "ძველი სახლი მთის ძირას დგას", "ka"), (201, "დღეს კარგი ამინდია", "ka"), (202, "123 456", "ka"),
           (203, "ぬるぽ ガッ", None), (204, "ぬるぽ ガッ", "n")]
    rows = docs.unionByName(spark.createDataFrame(few, "doc_id long, text string, lang string"), allowMissingColumns=True)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, rows, "").collect()}
    assert {200, 201} <= kept and not {202, 203, 204} & kept
